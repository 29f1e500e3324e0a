"""Publish tables over JDBC to the relational database that serves the dashboards."""

import logging
import re
import uuid
from contextlib import suppress
from dataclasses import dataclass, field
from typing import Self

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession

# Spark config prefix for the `url`, `user`, `password` and `connections` settings.
SETTINGS_PREFIX = "spark.macrofund.database."

_STAGING_ATTEMPTS = 3

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """A JDBC database with a limit on concurrent Spark connections."""

    spark: SparkSession
    url: str
    credentials: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Self | None:
        """Build a `Database` from the session config, or return None if no URL is set."""
        names = ("url", "user", "password", "connections")
        settings = {
            name: spark.conf.get(SETTINGS_PREFIX + name, None) for name in names
        }
        if not settings["url"]:
            return None
        credentials = {
            name: settings[name] for name in ("user", "password") if settings[name]
        }
        return cls(
            spark,
            settings["url"],
            credentials,
            int(settings["connections"] or cls.connections),
        )

    @classmethod
    def in_process(cls, spark: SparkSession) -> Self:
        """Create an in-memory Derby database for testing in local mode. No port is opened."""
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"Executors cannot share an in-process database; set {SETTINGS_PREFIX}url."
            )
        null_stream = "java.io.OutputStream.nullOutputStream"
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.method", null_stream
        )
        return cls(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def publish(self, df: DataFrame, table: str) -> None:
        """Atomically overwrite `table` with `df`, which should be cheap to recompute.

        Executors write to a staging table, which then replaces `table` in a single transaction.
        Readers see either the old rows or the new ones, and a failed write changes nothing.
        """
        staging_table = f"{_identifier(table)}_{uuid.uuid4().hex[:12]}"
        is_derby = self.url.startswith("jdbc:derby:")
        rename_sql = (
            f"RENAME TABLE {staging_table}"
            if is_derby
            else f"ALTER TABLE {staging_table} RENAME"
        )
        try:
            self._stage(df, staging_table)
            self._write(df.limit(0), table, "ignore")
            self._run_together(
                f"DROP TABLE {table}", f"{rename_sql} TO {table.rpartition('.')[2]}"
            )
        except Exception:
            with suppress(Py4JError):
                self._run_together(f"DROP TABLE {staging_table}")
            raise

    def read(self, table: str, split_on: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on the date or numeric column `split_on`."""
        bounds_sql = f'MIN("{split_on}") AS low, MAX("{split_on}") AS high'
        lower_bound, upper_bound = self._aggregate(bounds_sql, _identifier(table))
        reader = self._reader().option("dbtable", table)
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=split_on,
                lowerBound=str(lower_bound),
                upperBound=str(upper_bound),
            )
        return reader.load()

    def _stage(self, df: DataFrame, staging_table: str) -> None:
        # Tasks commit independently, so a task retried after its commit writes duplicate rows.
        expected_count = df.count()
        for _ in range(_STAGING_ATTEMPTS):
            self._write(df, staging_table, "overwrite")
            (staged_count,) = self._aggregate("COUNT(*) AS staged", staging_table)
            if staged_count == expected_count:
                return
            log.warning(
                "%s holds %d rows instead of %d",
                staging_table,
                staged_count,
                expected_count,
            )
        raise RuntimeError(
            f"Could not stage exactly {expected_count} rows in {staging_table}."
        )

    def _options(self) -> dict[str, str | int]:
        return {"url": self.url, "numPartitions": self.connections, **self.credentials}

    def _aggregate(self, aggregates: str, table: str) -> Row:
        return (
            self._reader()
            .option("query", f"SELECT {aggregates} FROM {table}")
            .load()
            .first()
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **self._options(), fetchsize=10_000
        )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        writer = df.write.format("jdbc").options(**self._options(), batchsize=10_000)
        writer.option("dbtable", table).mode(mode).save()

    def _run_together(self, *statements: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.credentials.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _identifier(table: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+)*", table):
        raise ValueError(f"Not a plain table name: {table!r}")
    return table
