"""Exact Jaccard self-join on word shingles using vertical partitioning.

The global shingle ordering is partitioned into fragments. The overlap of two documents is counted
per fragment and summed per pair, as in Rong et al., "Fast and Scalable Distributed Set Similarity
Joins" (2017). Fragments are also used for candidate generation, because similar sets must be
identical in several of them:

1. Deduplicate identical sets and prune sets that share too few segments with any other. This
   eliminates most of a corpus at the cost of one aggregation.
2. Select a leader for each segment from the sets that contain it. Each set becomes a follower of
   the leaders of all but its most frequent segments, so widely shared passages do not create
   oversized groups. Any two similar sets then share a leader, or one is the leader of the other.
3. Compare each set with its leaders. This resolves most members of a near-duplicate group.
4. Compare each set that does not match a leader with all of that leader's other followers, in
   tiles.

Barring a 64-bit hash collision, no edge that affects the groups is missed. The texts are scanned
several times instead of being shuffled, so pass a materialized table rather than an expensive plan.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    min_by,
    posexplode,
    row_number,
    size,
    struct,
    xxhash64,
)

from macrofund.llm import shingles
from macrofund.llm.batches import make_batch_udf, list_array, segment_sums, mix64
from macrofund.llm.columns import null_to_empty
from macrofund.llm.tiles import deal_tiles, find_component_roots
from macrofund.operators.components import connected_components
from macrofund.operators.lookup import join_lookup
from macrofund.storage.scratch import materialize_with_cleanup, materialize

# Leader overlaps are counted in 2^3 fragments; tile overlaps use fragments of 1024 shingles.
COUNTING_LEVEL = 3
TILE_FRAGMENT = 1024
# Approximate size of a tile block, in sets or shingles, whichever limit is reached first.
BLOCK_SETS = 256
BLOCK_SHINGLES = 1 << 18
# Broadcast up to this many ids. Above this limit, the join shuffles the texts instead.
MAX_BROADCAST_IDS = 4_000_000

Values = Column | np.ndarray


@dataclass(frozen=True)
class Similarity:
    """Match criterion: Jaccard similarity of `words`-word shingle sets is at least `threshold`."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "Shingles need a word, and a threshold is over 0 and at most 1."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def links(self, overlap: Values, total_size: Values) -> Values:
        """Return whether two sets match, given their overlap and the sum of their sizes."""
        return (
            overlap * self.ratio.denominator
            >= (total_size - overlap) * self.ratio.numerator
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per integer id, with `n_shingles` and `component_id`, the lowest id in its
    component.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle
    counts as one shingle. Documents with a null id, a null text or no words never match. Rows
    with the same id are treated as one document, using the text with the lowest hash. Other
    columns are ignored.
    """
    groups = _compute_groups(docs, similarity, doc_id, text)
    return groups.select(col("id").alias(doc_id), "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the lowest-id row, unchanged, from each group found by `find_near_duplicate_groups`.

    Rows with a null id belong to no group and are all preserved.
    """
    groups = _compute_groups(docs, similarity, doc_id, text).filter("id IS NOT NULL")
    rows = docs.select(struct("*").alias("row"), col(doc_id).cast("long").alias("id"))
    unique_rows = _filter_by_ids(
        rows, groups.filter("id != component_id OR rows > 1"), "left_anti"
    )
    duplicate_id_rows = _filter_by_ids(
        rows, groups.filter("id = component_id AND rows > 1"), "left_semi"
    )
    text_hash = xxhash64(null_to_empty(col("row")[text]))
    deduplicated = duplicate_id_rows.groupBy("id").agg(
        min_by("row", text_hash).alias("row")
    )
    return unique_rows.unionByName(deduplicated).select("row.*")


def _compute_groups(
    docs: DataFrame, similarity: Similarity, doc_id: str, text: str
) -> DataFrame:
    texts = docs.select(
        col(doc_id).cast("long").alias("id"), null_to_empty(text).alias("text")
    )

    def build_groups() -> DataFrame:
        summaries = materialize(_summarize_shingle_sets(texts, similarity), "documents")
        distinct_sets = (
            summaries.filter("key IS NOT NULL")
            .groupBy("key")
            .agg(
                F.min("id").alias("node"),
                min_by("rows", "id").alias("rows"),
                F.min("most_unshared").alias("most_unshared"),
            )
        )
        sets = materialize(
            _find_candidate_sets(texts, distinct_sets, similarity), "sets"
        )
        followers = materialize(
            _compare_to_leaders(_assign_segment_leaders(sets), sets, similarity),
            "followers",
        )
        edges = followers.filter("linked").select("node", col("leader").alias("low"))
        edges = edges.union(_link_followers(followers, sets, similarity))
        roots = distinct_sets.join(
            connected_components(edges, "node", "low"), "node", "left"
        )
        roots = roots.select("key", coalesce("root", "node").alias("root"))
        return join_lookup(summaries, roots, "key", how="left").select(
            "id", "rows", "n_shingles", coalesce("root", "id").alias("component_id")
        )

    return materialize_with_cleanup(docs.sparkSession, "groups", build_groups)


def _map_shingle_sets(
    func: Callable[[np.ndarray, np.ndarray], pa.Array],
    similarity: Similarity,
    return_type: str,
) -> Column:
    """Apply `func` to the shingle sets of the `text` column as a batch UDF."""
    batch_udf = make_batch_udf(
        func.__name__,
        lambda texts: func(*shingles.compute_shingle_sets(texts, similarity.words)),
        return_type,
    )
    return batch_udf(col("text"))


def _summarize_shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each id's row count, shingle set size and set `key` (null if it cannot match)."""

    def summarise(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        sizes = np.diff(offsets)
        high, low = (
            segment_sums(part, offsets).view(np.int64)
            for part in (hashes, mix64(hashes))
        )
        fields = [sizes, shingles.most_unshared(sizes, similarity.ratio), high, low]
        return pa.StructArray.from_arrays(
            fields, ["n_shingles", "most_unshared", "high", "low"]
        )

    schema = "n_shingles long, most_unshared long, high long, low long"
    summary = _map_shingle_sets(summarise, similarity, schema)
    rows = texts.select("id", xxhash64("text").alias("version"), summary.alias("set"))
    documents = rows.groupBy("id").agg(
        count("*").alias("rows"), min_by("set", "version").alias("set")
    )
    key = expr("if(n_shingles > 0 AND id IS NOT NULL, struct(high, low), NULL)")
    return (
        documents.select("id", "rows", "set.*")
        .withColumn("key", key)
        .drop("high", "low")
    )


def _find_candidate_sets(
    texts: DataFrame, distinct_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the distinct sets with enough shared segments to match, split into segments."""

    def build_signatures(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return list_array(
            *shingles.compute_signatures(hashes, offsets, similarity.ratio)
        )

    def split_into_segments(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        sizes = np.diff(offsets)
        bounds = shingles.compute_segment_offsets(
            hashes, offsets, np.full(len(sizes), COUNTING_LEVEL)
        )
        segments = list_array(hashes.view(np.int64), bounds)
        segments = list_array(segments, np.arange(len(offsets)) << COUNTING_LEVEL)
        fields = [sizes, segments, build_signatures(hashes, offsets)]
        return pa.StructArray.from_arrays(fields, ["size", "segments", "signatures"])

    signatures = texts.withColumn(
        "signature",
        explode(_map_shingle_sets(build_signatures, similarity, "array<long>")),
    )
    frequencies = signatures.groupBy("signature").agg(
        count("*").alias("sets"), F.min("id").alias("node")
    )
    unshared_counts = (
        frequencies.filter("sets = 1").groupBy("node").agg(count("*").alias("unshared"))
    )
    # A duplicated id's count combines the texts of all its rows, so it cannot be used for pruning.
    candidates = distinct_sets.join(unshared_counts, "node", "left").fillna(
        0, "unshared"
    )
    candidates = candidates.filter("unshared <= most_unshared OR rows > 1")
    candidates = materialize(
        candidates.select(col("node").alias("id"), "unshared"), "hopeful"
    )

    candidate_texts = _filter_by_ids(texts, candidates, "left_semi").groupBy("id")
    candidate_texts = candidate_texts.agg(
        min_by("text", xxhash64("text")).alias("text")
    ).join(candidates, "id")
    schema = "size long, segments array<array<long>>, signatures array<long>"
    sets = candidate_texts.withColumn(
        "set", _map_shingle_sets(split_into_segments, similarity, schema)
    )
    return sets.select(col("id").alias("node"), "unshared", "set.*")


def _assign_segment_leaders(sets: DataFrame) -> DataFrame:
    """Pair each `node` with each shared segment's `leader`, skipping redundant frequent ones."""
    signatures = sets.select(
        "node", "unshared", explode("signatures").alias("signature")
    )
    # The set with the fewest unshared signatures is most likely the original document.
    leader_order = expr(
        "shiftleft(unshared, 32) + pmod(xxhash64(node), shiftleft(1L, 32))"
    )
    leaders = signatures.groupBy("signature").agg(
        count("*").alias("sets"), min_by("node", leader_order).alias("leader")
    )
    signatures = join_lookup(
        signatures.drop("unshared"), leaders.filter("sets > 1"), "signature"
    )
    signatures = signatures.withColumn(
        "level", expr(f"int(pmod(signature, {1 << shingles.LEVEL_BITS}))")
    )
    frequency_window = Window.partitionBy("node", "level").orderBy(
        desc("sets"), "signature"
    )
    num_to_skip = expr(f"shiftleft(1L, level) DIV {shingles.FRAGMENTS_PER_SPARE} + 1")
    ranked = signatures.withColumn(
        "is_rare", row_number().over(frequency_window) > num_to_skip
    )
    return (
        ranked.filter("is_rare AND node != leader").select("node", "leader").distinct()
    )


def _compare_to_leaders(
    followers: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Sum per-fragment overlaps to determine whether each follower is `linked` to its leader."""
    exploded_segments = posexplode("segments").alias("fragment", "segment")
    follower_segments = followers.join(sets, "node").select(
        "node", "size", "leader", exploded_segments
    )
    leader_segments = sets.select("node", "size", exploded_segments).toDF(
        "leader", "leader_size", "fragment", "other"
    )
    overlaps = (
        follower_segments.join(leader_segments, ["leader", "fragment"])
        .withColumn("partial", size(array_intersect("segment", "other")))
        .groupBy("leader", "leader_size", "node", "size")
        .agg(F.sum("partial").alias("overlap"))
    )
    is_match = similarity.links(col("overlap"), col("size") + col("leader_size"))
    return overlaps.select("leader", "node", "size", is_match.alias("linked"))


def _link_followers(
    followers: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges spanning a leader's similar followers, unless both already match the leader."""
    members = followers.withColumn("marked", ~col("linked"))
    block_fraction = greatest(lit(1 / BLOCK_SETS), col("size") / BLOCK_SHINGLES)
    tiles = deal_tiles(members, ["leader"], block_fraction)
    tiles = tiles.join(
        sets.select("node", flatten("segments").alias("shingles")), "node"
    )
    return tiles.groupBy("leader", "tile").applyInArrow(
        lambda tile: _link_tile(tile, similarity), "node long, low long"
    )


def _link_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    nodes = tile["node"].to_numpy()
    sizes = tile["size"].to_numpy()
    rows, columns = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_row", "is_column")
    )
    hashes = pc.list_flatten(tile["shingles"]).to_numpy()
    _, ranks, frequencies = np.unique(hashes, return_inverse=True, return_counts=True)
    is_shared = frequencies[ranks] > 1
    node_indices = np.repeat(np.arange(len(nodes)), sizes)[is_shared]
    fragments, offsets = np.divmod(
        np.cumsum(frequencies > 1)[ranks[is_shared]] - 1, TILE_FRAGMENT
    )

    overlaps = np.zeros((len(rows), len(columns)), np.int64)
    for fragment in range(fragments.max(initial=-1) + 1):
        in_fragment = fragments == fragment
        segments = np.zeros((len(nodes), offsets[in_fragment].max() + 1), np.float32)
        segments[node_indices[in_fragment], offsets[in_fragment]] = 1
        overlaps += (segments[rows] @ segments[columns].T).astype(np.int64)
    left, right = np.nonzero(
        similarity.links(overlaps, sizes[rows, None] + sizes[columns])
    )
    roots = find_component_roots(nodes, rows[left], columns[right])
    return pa.table({"node": nodes, "low": roots}).filter(roots != nodes)


def _filter_by_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join a wide DataFrame with a materialized table of `ids`."""
    ids = ids.select("id")
    return df.join(
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "id", how
    )
