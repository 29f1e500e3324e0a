"""Input readers that use explicit schemas to avoid a schema inference job."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from macrofund.schemas import INPUT_SCHEMAS
from macrofund.sources.landing import read_landing_folder


def is_packed(path: str) -> bool:
    """Return whether deliveries at `path` are Parquet table rows rather than individual files."""
    return path.rstrip("/").endswith(".parquet")


def read_deliveries(
    reader: DataFrameReader | DataStreamReader, path: str, input_name: str
) -> DataFrame:
    """Read the named input from `path`, using `spark.read` or `spark.readStream`.

    Inputs are read as Parquet, except for archives and registry files, which are read as raw
    downloaded files unless `path` ends in `.parquet`.
    """
    # By default, a file stream ignores files more than a week older than the latest one seen.
    reader = reader.option("maxFileAge", "36500d")
    schema = INPUT_SCHEMAS[input_name]
    if "content" in schema.names and not is_packed(path):
        return read_landing_folder(reader, path, position=schema[0].name)
    return reader.schema(schema).parquet(path)


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table from the `<name>.parquet` file or directory under `folder`."""
    return read_deliveries(spark.read, f"{folder}/{name}.parquet", name)
