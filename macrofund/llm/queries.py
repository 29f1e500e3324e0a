"""Queries that run the corpus operators with production settings on a folder of input tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, inline, length, lit, sha2, struct

from macrofund.llm import bpe, quality_rules
from macrofund.llm.boosting import BoostedTrees
from macrofund.llm.columns import assign_fold
from macrofund.llm.embedding_dedup import find_embedding_duplicates
from macrofund.llm.html_text import extract_articles
from macrofund.llm.jaccard_join import Similarity, find_near_duplicate_groups
from macrofund.llm.language import identify_languages, train_language_model
from macrofund.llm.line_dedup import drop_common_lines
from macrofund.llm.packing import chunk_documents, pack_chunks
from macrofund.llm.quality_classifier import score_quality, train_quality
from macrofund.llm.url_filter import ALLOW, BLOCK, apply_url_rules

WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `pages` or `embeddings`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def train_quality_classifier(spark: SparkSession, folder: str) -> BoostedTrees:
    """Train the quality classifier on four of the five label folds."""
    labels = read_table(spark, folder, "labels").filter(assign_fold("doc_id", 5) != 0)
    return train_quality(read_table(spark, folder, "documents"), labels)


def tokenize_into_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks that fit a training sequence, with token id checksums."""
    encoded = bpe.encode(
        docs.select("doc_id", "text"), get_tokenizer_path(PACKING_TOKENIZER)
    )
    chunks = chunk_documents(encoded, SEQUENCE_LENGTH, END_OF_DOCUMENT)
    return chunks.withColumn("ids_crc32", crc32("ids"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    return bpe.round_trip(docs, get_tokenizer_path(WORD_TOKENIZER)).select(
        "doc_id",
        bpe.count_token_ids("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's lines that occur in 10 or more documents, and hash the rest."""
    cleaned = drop_common_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_articles(read_table(spark, folder, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and result under the current policy."""
    metrics = quality_rules.build_quality_metrics(
        read_table(spark, folder, "documents")
    )
    base_failed = quality_rules.fails_any(col("failures"), quality_rules.BASE_RULES)
    result = quality_rules.apply_policy(metrics.withColumn("base_failed", base_failed))
    first_cols = [*metrics.columns[:6], "base_failed", "kept"]
    return result.select(
        *first_cols, *(name for name in result.columns if name not in first_cols)
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find each vector's same-label matches (cosine similarity >= 0.98) and duplicate group."""
    return find_embedding_duplicates(
        read_table(spark, folder, "embeddings"), threshold=0.98
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks = tokenize_into_chunks(read_table(spark, folder, "documents"))
    return pack_chunks(chunks.drop("ids"), SEQUENCE_LENGTH)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.9 on three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), Similarity(3, 0.9)
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One of four folds is held out from training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", assign_fold("doc_id", 4) == 2
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's quality score. One of five folds is held out from training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", assign_fold("doc_id", 5) == 0
    )
    scored = score_quality(docs, train_quality_classifier(spark, folder))
    return scored.select("doc_id", "held_out", "score", "predicted")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply `URL_RULES` to allow or block each page. Pages that match no rule are allowed."""
    entries = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.range(1).select(inline(entries)).toDF("host", "path", "verdict")
    result = apply_url_rules(read_table(spark, folder, "pages"), rules)
    return result.select("page_id", "host", "path", "rule", "verdict")
