"""Read and write landing folders, which hold one downloaded file per delivery.

Loaders take deliveries as a DataFrame with a position (ordering) column, `source_url`,
`received_at` and `content`. It comes from a landing folder or from a Parquet table that packs many
small files together. The position and `source_url` form a delivery's composite key.
"""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    regexp_extract,
    right,
    timestamp_add,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamReader

from macrofund.schemas import LONG, TIME
from macrofund.storage.files import Folder
from macrofund.storage.scratch import scratch_folder

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_landing_folder(
    reader: DataFrameReader | DataStreamReader, folder: str, position: str
) -> DataFrame:
    """Recursively read the files in `folder` as deliveries, with modification time as the position.

    `reader` is `spark.read` or `spark.readStream`, and `position` names the ordering column.
    Spark skips zero-length files, so they are treated as not delivered.
    """
    file_reader = (
        reader.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    mtime_micros = unix_micros("modificationTime")
    return file_reader.load(folder).select(
        mtime_micros.alias(position),
        col("path").alias("source_url"),
        timestamp_add("MICROSECOND", mtime_micros, lit("1970-01-01").cast(TIME)).alias(
            "received_at"
        ),
        "content",
    )


def unpack_deliveries(deliveries: DataFrame, folder: str, file_name: Column) -> None:
    """Write each packed delivery to a file from the executors. Null content gives an empty file."""
    # PyArrow requires a percent-encoded URI and the s3:// scheme instead of Hadoop's s3a://.
    uri = quote(Folder(deliveries.sparkSession, folder).uri(), safe=":/@")
    uri = uri.replace("s3a://", "s3://", 1)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
        filesystem.create_dir(root)
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                with filesystem.open_output_stream(
                    f"{root}/{name}", compression=None
                ) as file:
                    file.write(content.as_py() or b"")
            yield batch.select(["name"])

    files = deliveries.select(file_name.alias("name"), "content")
    files.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()


def stage_deliveries(deliveries: DataFrame, position: str) -> str:
    """Unpack deliveries as `<position>-<URL suffix>` in a new scratch folder and return its path."""
    folder = scratch_folder(deliveries.sparkSession, "landing")
    url_suffix = regexp_extract(right("source_url", lit(100)), r"[\w.]*\z", 0)
    unpack_deliveries(deliveries, folder, format_string("%d-%s", position, url_suffix))
    return folder


def staged_file_position() -> Column:
    """Extract the original position from the name of a file written by `stage_deliveries`."""
    return regexp_extract("source_url", r"/(-?[0-9]+)-[\w.]*\z", 1).cast(LONG)
