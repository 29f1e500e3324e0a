"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    transform,
    translate,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark would otherwise re-evaluate it for every reference inside a higher-order function or in
    a filter pushed down below a projection.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash of `columns`; 64-bit hashes would collide in a large corpus."""
    hashes = (xxhash64(lit(salt), *columns).alias(salt) for salt in ("high", "low"))
    return F.struct(*hashes)


def assign_fold(id_col: Column | str, n_folds: int) -> Column:
    """Hash an id to a zero-based fold, reproducibly across engines. A null id yields null."""
    column = col(id_col) if isinstance(id_col, str) else id_col
    return crc32(column.cast("string").cast("binary")) % n_folds


def with_struct_fields(df: DataFrame, struct: Column, *fields: str) -> DataFrame:
    """Add or replace a column for each of the struct's `fields`, evaluating the struct once."""
    temp_col = fields[0]
    return df.withColumn(temp_col, struct).withColumns(
        {f: col(temp_col)[f] for f in fields}
    )
