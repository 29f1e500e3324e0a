"""Document quality classifier using gradient-boosted trees on document-level text features.

Spark joins labels to documents and extracts features. The model is trained on a bounded sample
and shipped to executors as a few small arrays. Document text is never shuffled.
"""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from macrofund.llm.batches import (
    make_batch_udf,
    flatten_code_points,
    list_array,
    dictionary_encode_parts,
    offsets_to_segment_ids,
    segment_sums,
)
from macrofund.llm.boosting import BoostedTrees, fit_boosted_trees
from macrofund.llm.columns import null_to_empty
from macrofund.storage.scratch import materialize, scratch_block

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 50_000

# Character classes for ratio features. Explicit classes take precedence over Unicode categories.
_EXPLICIT_CHAR_CLASSES = (".", ",;:", "!?", "#*$%&|<>=_~^@\\{}[]", " \t\n\r")
_UNICODE_CHAR_CLASSES = ("Lu", ("L", "M"), "N", "P", "")


@scratch_block()
def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> BoostedTrees:
    """Train the classifier on documents labelled 0 or 1, ignoring other labels.

    Uses at most `max_rows` documents, selected by lowest id hash. Null ids never match. Duplicate
    ids are reduced to their minimum label and minimum feature vector. If no document is labelled,
    the model always predicts 0.5.
    """
    texts = docs.select(col(id_col).alias("id"), null_to_empty(text_col).alias("text"))
    targets = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    targets = (
        targets.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    targets = materialize(targets.join(texts, "id", "left_semi"), "labels")

    # Pre-filter by hash so that only about `max_rows` rows reach the final top-k.
    uniform_hash = xxhash64("id") / 2.0**64 + 0.5
    fraction = (1.1 * max_rows + 100) / max(targets.count(), 1)
    sample = (
        targets.filter(uniform_hash <= fraction)
        .orderBy(uniform_hash, "id")
        .limit(max_rows)
    )

    def featurize_batch(batch: pa.Array) -> pa.Array:
        matrix = extract_text_features(batch)
        return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    features = make_batch_udf("text_statistics", featurize_batch, "array<double>")(
        col("text")
    )
    train_df = texts.join(broadcast(sample), "id").select(
        "id", "label", features.alias("row")
    )
    table = (
        train_df.groupBy("id", "label")
        .agg(F.min("row").alias("row"))
        .toArrow()
        .sort_by("id")
    )
    n_features = extract_text_features(pa.array([""])).shape[1]
    matrix = pc.list_flatten(table["row"]).to_numpy().reshape(-1, n_features)
    return fit_boosted_trees(matrix, table["label"].to_numpy())


def quality_score(model: BoostedTrees, text_col: Column | str = "text") -> Column:
    """Return the predicted probability of label 1. Null text is scored as an empty string."""

    def score_batch(batch: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(batch)))

    return make_batch_udf("quality_score", score_batch, "double")(
        null_to_empty(text_col)
    )


def score_quality(
    docs: DataFrame,
    model: BoostedTrees,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add the columns `score` and `predicted` (1 if the score is at least `threshold`, else 0).

    All input rows and columns are preserved, including duplicate rows. Existing `score` and
    `predicted` columns are overwritten.
    """
    scored = docs.withColumn("score", quality_score(model, text_col))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality_score(
    docs: DataFrame,
    model: BoostedTrees,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score at least `threshold`, without adding columns."""
    return docs.filter(quality_score(model, text_col) >= threshold)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: lengths, character class ratios and word/line repetition."""
    code_points, char_offsets = flatten_code_points(texts.to_pylist())
    words, word_offsets, vocab = dictionary_encode_parts(
        pc.ascii_split_whitespace(texts)
    )
    lines, line_offsets, _ = dictionary_encode_parts(pc.split_pattern(texts, "\n"))
    n_chars, n_words, n_lines = map(np.diff, (char_offsets, word_offsets, line_offsets))
    word_lengths = pc.utf8_length(vocab).to_numpy().astype(np.int64)[words]

    next_words = np.roll(words, -1).astype(np.int64)
    next_words[word_offsets[1:][n_words > 0] - 1] = len(vocab)
    bigrams = pa.array(next_words << 32 | words).dictionary_encode().indices.to_numpy()
    per_word = [
        segment_sums(word_lengths, word_offsets),
        segment_sums((word_lengths <= 3).astype(np.int64), word_offsets),
        segment_sums((word_lengths > 20).astype(np.int64), word_offsets),
        segment_sums((words == next_words).astype(np.int64), word_offsets),
        *_count_repeats(words, word_offsets),
        *_count_repeats(bigrams, word_offsets),
    ]
    per_line = [n_words, *_count_repeats(lines, line_offsets)]
    groups = (
        (_count_char_classes(code_points, char_offsets), n_chars),
        (per_word, n_words),
        (per_line, n_lines),
    )
    ratios = [
        count / np.maximum(total, 1) for counts, total in groups for count in counts
    ]
    return np.column_stack([n_chars, n_words, n_lines, *ratios])


def _count_repeats(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's total and maximum per-id repeat counts, excluding first occurrences."""
    unique_keys, counts = np.unique(
        offsets_to_segment_ids(offsets) << 32 | ids, return_counts=True
    )
    segment_ids = unique_keys >> 32
    max_repeats = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(max_repeats, segment_ids, counts - 1)
    return np.bincount(segment_ids, counts - 1, len(max_repeats)), max_repeats


def _count_char_classes(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return character counts as a matrix of shape (classes, texts)."""
    occurrences = np.bincount(code_points)
    present = np.flatnonzero(occurrences)
    class_ids = np.zeros(len(occurrences), np.uint8)
    class_ids[present] = [_classify_char(chr(code_point)) for code_point in present]
    n_classes = len(_EXPLICIT_CHAR_CLASSES) + len(_UNICODE_CHAR_CLASSES)
    n_texts = len(offsets) - 1
    flat_indices = offsets_to_segment_ids(offsets) * n_classes + class_ids[code_points]
    return (
        np.bincount(flat_indices, minlength=n_texts * n_classes)
        .reshape(n_texts, n_classes)
        .T
    )


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    matches = [character in char_class for char_class in _EXPLICIT_CHAR_CLASSES]
    return [*matches, *map(category.startswith, _UNICODE_CHAR_CLASSES)].index(True)
