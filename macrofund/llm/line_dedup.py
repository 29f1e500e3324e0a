"""Line-level deduplication of text common to many documents, e.g. menus, licenses and signatures.

Lines are shuffled as fingerprints and positions. Full texts are shuffled at most once, by document,
to join them with the positions of the lines to drop.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    inline,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from macrofund.llm.columns import (
    WHITE_SPACE,
    ascii_lower,
    fingerprint,
    let,
    null_to_empty,
)
from macrofund.storage.scratch import materialize_with_cleanup, materialize


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
    with_counts: bool = True,
) -> DataFrame:
    """Remove lines whose normalized key appears in at least `min_documents` documents.

    Texts are split on line feeds. A line's key is the line with surrounding ASCII whitespace
    trimmed and A to Z lowercased. Lines with keys shorter than `min_length` are never dropped.

    Every row is preserved, even if all its lines are dropped. A null or empty text counts as one
    empty line and is returned as an empty string. A document is a distinct (id, text) pair:
    duplicate rows count once, and null is treated as a regular id. Other columns are unchanged,
    except that `with_counts` adds or overwrites `n_lines` (the original count) and `n_dropped`.
    """
    full_text = null_to_empty(text)
    doc_key = struct(col(doc_id).alias("id"), xxhash64(full_text).alias("version"))
    rows = docs.withColumn(text, full_text).select(
        struct("*").alias("row"), doc_key.alias("doc")
    )
    lines = split(col("row")[text], "\n")
    exploded = rows.select("doc", posexplode(lines).alias("position", "line"))
    find_positions = partial(
        _find_common_line_positions, exploded, min_documents, min_length
    )
    common_positions = materialize_with_cleanup(
        docs.sparkSession, "losses", find_positions
    )

    # Use a hash join to avoid sorting the texts; a partition's positions are much smaller.
    joined = rows.join(common_positions.hint("shuffle_hash"), "doc", "left")
    dropped_positions = coalesce("positions", array().cast("array<int>"))
    row = col("row").withField(
        f"`{text}`",
        let(
            lines, lambda all_lines: _join_remaining_lines(all_lines, dropped_positions)
        ),
    )
    if with_counts:
        row = row.withField("n_lines", size(lines).cast("long"))
        row = row.withField("n_dropped", size(dropped_positions).cast("long"))
    return joined.select(inline(array(row)))


def _find_common_line_positions(
    lines: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the `positions` of common lines for each document that contains any."""
    keys = lines.withColumn("line", btrim("line", lit(WHITE_SPACE)))
    keys = keys.filter(length("line") >= min_length)
    keys = keys.select(
        "doc", "position", fingerprint(ascii_lower(col("line"))).alias("key")
    )
    keys = materialize(keys.select("doc", "position", "key.*"), "lines")

    # The distinct count aggregates by (key, document) first, avoiding skew from very common lines.
    doc_counts = keys.groupBy("high", "low").agg(
        count_distinct("doc").alias("documents")
    )
    # Once materialized, this side is broadcast or reshuffled, so Spark can split a skewed key.
    common_keys = materialize(
        doc_counts.filter(col("documents") >= min_documents), "common"
    )
    common_lines = keys.join(common_keys, ["high", "low"], "left_semi")
    return common_lines.groupBy("doc").agg(collect_set("position").alias("positions"))


def _join_remaining_lines(lines: Column, dropped_positions: Column) -> Column:
    remaining_positions = array_except(
        sequence(lit(0), size(lines) - 1), dropped_positions
    )
    return array_join(
        transform(remaining_positions, lambda position: lines[position]), "\n"
    )
