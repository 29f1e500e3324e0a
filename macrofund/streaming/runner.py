"""Helpers for starting streaming queries and replaying historical data through them."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lpad
from pyspark.sql.streaming import StreamingQuery

from macrofund.storage.files import Folder
from macrofund.storage.scratch import scratch_block, scratch_folder
from macrofund.storage.table import COMPRESSION
from macrofund.storage.warehouse import Warehouse

# Small row groups let a batch be read with more parallelism than it was written with.
_ROW_GROUP_BYTES = 4 << 20


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch of new or updated rows, from checkpoint `name`.

    `interval` sets a processing-time trigger, such as "5 minutes". If omitted, the query processes
    all available data and stops, which suits a scheduled run.
    """

    def process_with_cleanup(batch_df: DataFrame, _: int) -> None:
        with scratch_block():
            process_batch(batch_df)

    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.stream_checkpoint(name))
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(process_with_cleanup)
        .start()
    )


@scratch_block()
def replay(
    df: DataFrame,
    order_col: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    batches: int = 3,
) -> None:
    """Replay historical data through a stream in roughly equal batches, ordered by `order_col`.

    All batches are staged in one pass, as multiple files each, then moved into a source directory
    one by one. `start_query` runs on that source after each move, and its query must stop by itself.
    """
    spark = df.sparkSession
    bounds = df.approxQuantile(
        order_col, [i / batches for i in range(1, batches)], 0.01
    )
    batch_id = sum(((col(order_col) > bound).cast("int") for bound in bounds), lit(0))
    source_dir = scratch_folder(spark, "inbox")
    batched_df = df.withColumn("batch", lpad(batch_id, len(str(batches)), "0"))
    writer = batched_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.partitionBy("batch").parquet(f"{source_dir}/_held", compression=COMPRESSION)

    reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
    for batch_dir in Folder(spark, f"{source_dir}/_held").names():
        Folder(spark, source_dir).reveal(f"_held/{batch_dir}", batch_dir)
        start_query(reader.parquet(source_dir)).awaitTermination()
