"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams in every labeled text: each task computes partial counts, which Spark
then aggregates. The model is a log-probability matrix whose size is independent of corpus size.
Scoring broadcasts this matrix and multiplies it by each batch's sparse n-gram matrix.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from macrofund.llm.batches import make_batch_udf, flatten_code_points, iter_slices
from macrofund.llm.columns import null_to_empty, with_struct_fields

UNDETERMINED = "und"
LONGEST_NGRAM = 4
BUCKET_BITS = 17
# Limits the size of the broadcast matrix (0.5 MB per language) and of each task's partial counts.
MAX_LANGUAGES = 200

_NUM_BUCKETS = 1 << BUCKET_BITS
_LETTER = r"\p{L}"
# 2^64 divided by the golden ratio, the standard multiplicative (Fibonacci) hashing constant.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters for language identification.

    `log_likelihoods` has one row per language in sorted order, one column per hash bucket, and a
    final padding column of zeros.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def train_language_model(
    docs: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on all labeled rows whose text contains a letter, including duplicates.

    If no rows qualify, the model has no languages. Raises `ValueError` if there are more than
    `MAX_LANGUAGES` languages.
    """
    labeled = docs.select(
        null_to_empty(text).alias("text"), col(lang).cast("string").alias("lang")
    )
    labeled = labeled.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    docs_per_language = dict(
        labeled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(docs_per_language) > MAX_LANGUAGES:
        raise ValueError(f"Column {lang} has more than {MAX_LANGUAGES} languages.")
    languages = pa.array(docs_per_language, pa.string())

    partial_counts = labeled.mapInArrow(
        lambda batches: _count_ngrams(batches, languages), "cell long, ngrams long"
    )
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    counts = np.zeros((len(docs_per_language), _NUM_BUCKETS), np.float32)
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["ngrams"].to_numpy()
    is_seen = counts.any(axis=0)
    counts += smoothing
    # Zero out n-grams unseen in training, which would otherwise favor the rarest language.
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)) * is_seen
    log_likelihoods = np.pad(log_likelihoods, ((0, 0), (0, 1)))
    doc_counts = np.array(list(docs_per_language.values()), float)
    return LanguageModel(
        tuple(docs_per_language), np.log(doc_counts / doc_counts.sum()), log_likelihoods
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add each full text's most likely language as `lang_pred` and its probability as `score`.

    Texts that are null or contain no letters get `und` and a score of 0, as do all texts if the
    model has no languages. Ties resolve to the first language in sort order. All rows, including
    duplicates, and all columns are preserved; existing `lang_pred` and `score` are overwritten.
    """
    broadcast_matrix = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)
    labels = pa.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors

    def identify(texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), len(log_priors))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        if len(log_priors) and has_letter.any():
            log_joint = log_priors + _log_likelihoods(
                texts.filter(has_letter), broadcast_matrix.value
            )
            predictions[has_letter] = log_joint.argmax(axis=1)
            scores[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [labels.take(predictions), scores], ["lang_pred", "score"]
        )

    identify_udf = make_batch_udf(
        "identify", identify, "lang_pred string, score double"
    )
    return with_struct_fields(
        docs, identify_udf(null_to_empty(text)), "lang_pred", "score"
    )


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the column indices and row offsets of a sparse text-by-bucket matrix for each n.

    N-grams that cross a text boundary map to the padding column after the last bucket.
    """
    code_points, offsets = flatten_code_points(
        [f" {text.lower()} " for text in texts.to_pylist()]
    )
    code_points = np.append(
        np.maximum(code_points, ord(" ")), np.zeros(LONGEST_NGRAM, np.uint32)
    )
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(LONGEST_NGRAM):
        hashes += code_points[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        columns = (hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
        for offset_from_end in range(1, shift + 1):
            columns[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])] = (
                _NUM_BUCKETS
            )
        yield columns, offsets


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's n-gram counts for each nonzero language-by-bucket matrix cell."""
    counts_by_language = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
    for batch in batches:
        lang_indices = pc.index_in(
            batch["lang"].cast(pa.string()), languages
        ).to_numpy()
        for lang_index in np.unique(lang_indices).tolist():
            for texts in iter_slices(batch["text"].filter(lang_indices == lang_index)):
                for columns, _ in _hash_ngrams(texts):
                    counts_by_language[lang_index] += np.bincount(
                        columns, minlength=_NUM_BUCKETS
                    )[:_NUM_BUCKETS]
    for lang_index, counts in counts_by_language.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": lang_index * _NUM_BUCKETS + buckets, "ngrams": counts[buckets]}
        )


def _log_likelihoods(texts: pa.Array, matrix: np.ndarray) -> np.ndarray:
    totals = np.zeros((len(texts), len(matrix)))
    for columns, offsets in _hash_ngrams(texts):
        for lang_index, weights in enumerate(matrix):
            totals[:, lang_index] += np.add.reduceat(
                weights.take(columns), offsets[:-1], dtype=np.float64
            )
    return totals
