"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist. Here every write goes to a
new directory under `data`, then commits a numbered manifest under `versions` that lists the table's
directories. Nothing is ever deleted, so a job can read the table it overwrites, and readers get
snapshot isolation. Each table supports only one writer at a time.
"""

import math
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year
from pyspark.sql.types import StructType

from macrofund.functions.dates import date_literal, month_start
from macrofund.operators.dedupe import keep_last
from macrofund.operators.merge import upsert_by_key
from macrofund.operators.sizing import task_count
from macrofund.schemas import DATE, INT, TEXT, columns
from macrofund.storage.files import Folder

# A partition is compacted once it has accumulated this many amendments (merge-on-read deltas).
MAX_AMENDMENTS = 32
# High-precision decimals dominate file size, and the default codec compresses them poorly.
COMPRESSION = "zstd"

_PERIOD = "period"
_AMENDMENT = "amendment"


@dataclass(frozen=True)
class Partitioning:
    """A scheme that partitions a table into calendar periods by a date column.

    `period_of` maps a date to its partition value. `reaches` checks whether a partition can contain
    dates on or after a given date. Calendar periods have low cardinality, so they are cheap to list.
    """

    column: str
    period_of: Callable[[Column], Column]
    reaches: Callable[[str, date], bool]

    def period(self) -> Column:
        """Return the expression for each row's partition value."""
        return self.period_of(col(self.column).cast(DATE))


def by_month(column: str) -> Partitioning:
    """Partition by calendar month, using its first day as the partition value."""
    return Partitioning(
        column, month_start, lambda name, day: name >= str(day.replace(day=1))
    )


def by_year(column: str) -> Partitioning:
    """Partition by calendar year. Tables last written with monthly partitions remain readable."""
    return Partitioning(
        column, year, lambda name, day: int(name.partition("-")[0]) >= day.year
    )


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Files are sorted by `sorted_by`, falling back to the key."""

    layer: str
    name: str
    schema: StructType
    key: tuple[str, ...]
    partitioning: Partitioning | None = None
    sorted_by: tuple[str, ...] = ()


class Table:
    """A versioned table stored at a path. Reads return no rows until the first write."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._versions = Folder(spark, f"{path}/versions")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._versions.has("1")

    def periods(self) -> list[str]:
        """Return the partition values of a partitioned table, sorted as strings."""
        return sorted({_period_name(folder) for folder in self._current()[1]})

    def periods_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values that `df` would be written to."""
        periods_df = df.select(
            self.spec.partitioning.period().alias(_PERIOD)
        ).distinct()
        return [
            name for (name,) in periods_df.select(col(_PERIOD).cast(TEXT)).collect()
        ]

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the table. If `periods` is given, prune other partitions before listing files."""
        _, folders = self._current()
        return self._scan(
            [f for f in folders if periods is None or _period_name(f) in periods]
        )

    def read_in_pieces(self) -> DataFrame:
        """Read the table in tasks small enough to sort for a write without spilling.

        Spark splits each scan across all cores, so a union of scans yields smaller tasks.
        """
        df, periods = self.read(), self.periods()
        num_cores = self.spark.sparkContext.defaultParallelism
        num_scans = min(len(periods), math.ceil(task_count(df.count()) / num_cores))
        if num_scans < 2:
            return df
        return reduce(
            DataFrame.unionByName,
            (self.read(periods[i::num_scans]) for i in range(num_scans)),
        )

    def read_since(self, start_date: date | None) -> DataFrame:
        """Read rows dated on or after `start_date` with partition pruning, or all rows if None."""
        if start_date is None:
            return self.read()
        partitioning = self.spec.partitioning
        periods = [
            name for name in self.periods() if partitioning.reaches(name, start_date)
        ]
        return self.read(periods).filter(
            col(partitioning.column) >= date_literal(start_date)
        )

    def replace(self, df: DataFrame, *, is_split: bool = False) -> None:
        """Overwrite the whole table with `df`.

        Set `is_split` to skip the shuffle when each task already holds rows of only a few periods.
        """
        version, _ = self._current()
        self._publish(version + 1, self._write(df, is_split))

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df` and return it as read from storage. Skip the commit if no file is written."""
        version, folders = self._current()
        new_folders = self._write(df)
        if new_folders:
            self._publish(version + 1, folders + new_folders)
        return self._scan(new_folders)

    def amend(self, df: DataFrame) -> None:
        """Upsert `df` as a merge-on-read delta that supersedes older rows with the same key."""
        version, folders = self._current()
        self._publish(version + 1, folders + self._write(df, amendment=version + 1))
        self.compact(MAX_AMENDMENTS)

    def replace_periods(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        version, folders = self._current()
        new_folders = self._write(df)
        overwritten = {_period_name(folder) for folder in new_folders}
        if overwritten:
            unchanged = [
                folder for folder in folders if _period_name(folder) not in overwritten
            ]
            self._publish(version + 1, unchanged + new_folders)

    def compact(self, max_folders: int = 1) -> None:
        """Rewrite partitions, or an unpartitioned table, with over `max_folders` directories."""
        folder_counts = Counter(map(_period_name, self._current()[1]))
        fragmented = [
            period for period, count in folder_counts.items() if count > max_folders
        ]
        if fragmented:
            self.replace_periods(self.read(fragmented))

    def unused_folders(self) -> list[str]:
        """List directories of replaced or failed writes, safe to delete while the table is idle."""
        _, folders = self._current()
        data_path = f"{self.path}/data"
        active_ids = {folder.partition("/")[0] for folder in folders}
        unused = set(Folder(self.spark, data_path).names()) - active_ids
        if self.spec.partitioning:
            unused |= {
                f for write_id in active_ids for f in self._folders_of(write_id)
            } - set(folders)
        return [f"{data_path}/{folder}" for folder in sorted(unused)]

    def _current(self) -> tuple[int, list[str]]:
        # Versions are contiguous, so exponential search finds the latest without listing them all.
        upper = 1
        while self._versions.has(str(upper)):
            upper *= 2
        latest = bisect_left(
            range(1, upper), True, key=lambda n: not self._versions.has(str(n))
        )
        return latest, self._versions.read_text(str(latest)).split() if latest else []

    def _publish(self, version: int, folders: list[str]) -> None:
        self._versions.create_text(str(version), "\n".join(folders))

    def _scan(self, folders: list[str]) -> DataFrame:
        # A partition's oldest directory has no earlier rows to supersede, so treat it as base data.
        oldest = {_period_name(folder): folder for folder in reversed(folders)}.values()
        deltas = {folder for folder in folders if folder.startswith(_AMENDMENT)} - set(
            oldest
        )
        base_df = self._read_folders(
            [f for f in folders if f not in deltas], self.spec.schema
        )
        if not deltas:
            return base_df
        delta_schema = StructType([*self.spec.schema, *columns(**{_AMENDMENT: INT})])
        delta_df = self._read_folders(sorted(deltas), delta_schema)
        latest_df = keep_last(delta_df, self.spec.key, _AMENDMENT).drop(_AMENDMENT)
        return upsert_by_key(base_df, latest_df, self.spec.key).select(*base_df.columns)

    def _read_folders(self, folders: list[str], schema: StructType) -> DataFrame:
        paths = [f"{self.path}/data/{folder}" for folder in folders]
        if not paths:
            return self.spark.range(1).limit(0).select().to(schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(
        self, df: DataFrame, is_split: bool = False, amendment: int = 0
    ) -> list[str]:
        spec, write_id = self.spec, uuid.uuid4().hex
        df = df.select(*spec.schema.names).to(spec.schema)
        if amendment:
            df = df.withColumn(_AMENDMENT, lit(amendment))
            write_id = f"{_AMENDMENT}-{write_id}"
        partition_cols = [_PERIOD] if spec.partitioning else []
        if spec.partitioning:
            df = df.withColumn(_PERIOD, spec.partitioning.period())
            # Rebalancing splits large partitions across tasks and coalesces small ones.
            df = df if is_split else df.hint("rebalance", _PERIOD)
        df = df.sortWithinPartitions(*partition_cols, *(spec.sorted_by or spec.key))
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.partitionBy(*partition_cols).parquet(
            f"{self.path}/data/{write_id}", compression=COMPRESSION
        )
        return self._folders_of(write_id) if spec.partitioning else [write_id]

    def _folders_of(self, write_id: str) -> list[str]:
        names = Folder(self.spark, f"{self.path}/data/{write_id}").names()
        return [f"{write_id}/{name}" for name in names]


def _period_name(folder: str) -> str:
    return folder.partition("=")[2]
