"""Packing of tokenized documents into fixed-capacity training sequences.

Only documents longer than a sequence are split. A single packing plan for the whole corpus is
built from the histogram of chunk lengths, which has at most `capacity` rows. Each chunk is then
assigned a slot in the plan by its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from macrofund.llm.bpe import ID_BYTES, count_token_ids
from macrofund.llm.packing_plan import PackingPattern, plan_patterns
from macrofund.storage.scratch import materialize

_SLOT_SCHEMA = "size long, from_rank long, to_rank long, first_sequence long, each long, place long"


def chunk_documents(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    doc_id: str = "doc_id",
    ids: str = "ids",
) -> DataFrame:
    """Append `end_id` to each document and split it into chunks of `capacity` token ids.

    The first chunk holds the remainder. Each output row has the document id, `piece` (zero-based
    chunk index), `start` (offset in the document), `length` and `ids`. Null `ids` are treated as
    empty, so every input row yields at least one chunk, including duplicates and rows with a null
    document id. Other columns are ignored.
    """
    terminated_ids = concat(
        coalesce(ids, lit(b"")), lit(end_id.to_bytes(ID_BYTES, "little"))
    )
    first_chunk_end = (count_token_ids("ids") - 1) % capacity + 1
    chunk_ends = sequence(first_chunk_end, count_token_ids("ids"), lit(capacity))
    chunks = docs.select(doc_id, terminated_ids.alias("ids")).select(
        doc_id, "ids", posexplode(chunk_ends).alias("piece", "end")
    )
    length = least("end", lit(capacity))
    start = col("end") - length
    token_ids = substring(
        "ids", start.cast("int") * ID_BYTES + 1, length.cast("int") * ID_BYTES
    )
    return chunks.select(
        doc_id,
        "piece",
        start.alias("start"),
        length.alias("length"),
        token_ids.alias("ids"),
    )


def pack_chunks(chunks: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and an `offset` within that sequence.

    A sequence holds at most `capacity` token ids, contiguous from offset 0. Raises `ValueError` if
    a length is null, below 1 or above `capacity`. Chunks of equal length are ordered by row hash,
    and duplicate rows each get their own slot. All columns are preserved; existing `sequence_id`
    and `offset` columns are overwritten.
    """
    spark = chunks.sparkSession
    hashable_cols = [
        chunks[f"`{name}`"] for name, dtype in chunks.dtypes if "map<" not in dtype
    ]
    rows = chunks.select(
        struct("*").alias("row"),
        col(length).cast("long").alias("size"),
        xxhash64(*hashable_cols).alias("draw"),
    )
    rows = materialize(rows, "pieces")
    valid_size = when(col("size").between(1, capacity), col("size"))
    counts = dict(rows.groupBy(valid_size).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}."
        )

    slots = spark.createDataFrame(
        list(_iter_slots(plan_patterns(counts, capacity))), _SLOT_SCHEMA
    )
    assigned = _rank_within_size(rows).join(broadcast(slots), "size")
    assigned = assigned.filter("rank >= from_rank AND rank < to_rank")
    sequence_id = expr("first_sequence + (rank - from_rank) DIV each")
    offset = expr("place + (rank - from_rank) % each * size")
    row = col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Return one row per sequence, with its `ids` and its chunks' ordered `doc_ids` and `offsets`."""
    chunk = struct("offset", col(doc_id).alias("doc_id"), "ids")
    sequences = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(chunk)).alias("all")
    )
    return sequences.select(
        "sequence_id",
        aggregate("all.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias("ids"),
        col("all.doc_id").alias("doc_ids"),
        col("all.offset").alias("offsets"),
    )


def _rank_within_size(rows: DataFrame) -> DataFrame:
    """Rank chunks of each size from 0, sharding to avoid skew when one size dominates."""
    num_shards = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("shard", pmod("draw", lit(num_shards)))
    running_total = F.sum("count").over(Window.partitionBy("size").orderBy("shard"))
    shard_offsets = (
        rows.groupBy("size", "shard")
        .count()
        .withColumn("before", running_total - col("count"))
    )
    rank_in_shard = (
        row_number().over(Window.partitionBy("size", "shard").orderBy("draw")) - 1
    )
    ranked = rows.withColumn("within", rank_in_shard).join(
        shard_offsets, ["size", "shard"]
    )
    return ranked.select("row", "size", (col("before") + col("within")).alias("rank"))


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a `_SLOT_SCHEMA` row with the assigned rank range for each pattern and chunk size."""
    next_rank, first_sequence = Counter(), 0
    for lengths, copies in patterns:
        offset = 0
        for size, chunks_per_sequence in Counter(lengths).items():
            yield size, next_rank[size], next_rank[
                size
            ] + chunks_per_sequence * copies, first_sequence, chunks_per_sequence, offset
            next_rank[size] += chunks_per_sequence * copies
            offset += chunks_per_sequence * size
        first_sequence += copies
