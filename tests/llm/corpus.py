"""Small test corpora and helpers. All texts are synthetic, including the malformed ones."""

import random
import re
from collections.abc import Hashable, Iterable
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from macrofund.definitions import build_definition_sql
from tests.comparison import assert_same_rows, to_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "One  two",
    "\tTabs\x0band\x0cfeeds\r\nend \n",
    "no\xa0break\u2028here\x1cor\x85there",
    "ÀÉÎ àéî İstanbul ΟΔΟΣ straße e\u0301",
    "日本語のテキスト、空白なし。 🙂🙂 \x00 \ufffd",
    "1234 5678 !!! ### <b>|</b> $%&*",
    "it's they're I'll 'tis",
]
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def random_text(
    seed: Hashable, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate random words from `alphabet`, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: Hashable, num_edits: int) -> str:
    """Replace up to `num_edits` randomly chosen words with new random words."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), min(num_edits, len(words))):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def ascii_lower(text: str) -> str:
    return text.translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential `doc_id` values starting at 0."""
    return make_token_ids_df(spark, enumerate(texts))


def make_token_ids_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(2)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns whose names are likely to collide with an operator's internal columns."""
    return df.withColumns(
        {name: lit("decoy") for name in [*names.split(), "dotted.name"]}
    )


def read_sample_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def reference_component_roots(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(result: DataFrame, folder: str, name: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(build_definition_sql(name)))
    actual = result.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, to_tuples(expected))
