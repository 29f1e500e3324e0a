"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input directory. Its result is
written to Parquet and read back, so executor loss never recomputes an earlier stage. All stages
handle empty input and extra columns with any name, and all but the last preserve the input columns.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from macrofund.llm.jaccard_join import Similarity, drop_near_duplicates
from macrofund.llm.line_dedup import drop_common_lines
from macrofund.llm.packing import assemble_sequences, pack_chunks
from macrofund.llm.quality_classifier import filter_by_quality_score
from macrofund.llm.quality_rules import filter_by_policy
from macrofund.llm.queries import (
    SEQUENCE_LENGTH,
    train_quality_classifier,
    read_table,
    tokenize_into_chunks,
)
from macrofund.session import build_session
from macrofund.storage.scratch import materialize_with_cleanup


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a quality classifier trained on the labelled documents in `sf_dir`.

    Rows are scored on text only, with null treated as empty. Without labels, all rows are kept.
    """
    return filter_by_quality_score(docs, train_quality_classifier(spark, sf_dir))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the current quality policy, including all with null or empty text."""
    return filter_by_policy(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and recompute `n_chars` if present.

    All rows are kept, even if their text ends up empty. Null text becomes an empty string, and
    duplicate rows count as one document.
    """
    cleaned = drop_common_lines(docs, with_counts=False)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Rows are also deduplicated by id. Rows with no words or no id are not clustered.
    """
    return drop_near_duplicates(docs, Similarity(words=5, threshold=0.8))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise rows into chunks of token `ids` and assign each chunk a position in a sequence.

    Null or empty text yields one chunk with only the end token. Duplicate rows are all packed.
    """
    packed = pack_chunks(tokenize_into_chunks(docs), SEQUENCE_LENGTH)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. The result is valid until the application exits."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, name, partial(stage, spark, docs, sf_dir)
        )
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "inputs", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session(), args.inputs)).write.parquet(args.output)


if __name__ == "__main__":
    main()
