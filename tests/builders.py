"""Builders for small test inputs. All funds, firms and figures in the tests are synthetic."""

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampNTZType

from macrofund.schemas import INPUT_SCHEMAS, REPORT_FIELDS

ARRIVAL_TIME = "2025-02-05T10:00:00"
OLD_HEADER = ";".join(REPORT_FIELDS).upper()
NEW_HEADER = OLD_HEADER.replace(
    "TP_FUNDO;CNPJ_FUNDO", "TP_FUNDO_CLASSE;CNPJ_FUNDO_CLASSE;ID_SUBCLASSE"
)

_AUDIT_DEFAULTS = {
    "source_url": "https://files.invalid/delivery",
    "source_api": "BCB_SGS",
    **dict.fromkeys(
        ("ingested_at", "updated_at", "received_at", "published_at"), ARRIVAL_TIME
    ),
}
_PARSERS_BY_TYPE = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from partial rows. Dates, timestamps and decimals may be strings.

    A leading `*_id` column defaults to the 1-based row number, and audit columns get defaults.
    """
    id_column = schema[0].name if schema[0].name.endswith("_id") else None

    def build_row(row_number: int, row: Mapping) -> dict:
        with_defaults = {**_AUDIT_DEFAULTS, id_column: row_number, **row}
        values = {field.name: with_defaults.get(field.name) for field in schema}
        for field in schema:
            parser = _PARSERS_BY_TYPE.get(type(field.dataType))
            if parser and values[field.name] is not None:
                values[field.name] = parser(str(values[field.name]))
        return values

    return pa.Table.from_pylist(
        [build_row(*row) for row in enumerate(rows, 1)], to_arrow_schema(schema)
    )


def input_frame(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(INPUT_SCHEMAS[name], rows), INPUT_SCHEMAS[name]
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        make_arrow_table(schema, [dict(zip(schema.names, r)) for r in rows]), schema
    )


def make_report(
    fund: str, day: object, price: object = None, **overrides: object
) -> dict:
    return {"cnpj_fundo": fund, "dt_comptc": day, "vl_quota": price, **overrides}


def csv_bytes(*lines: str, ending: str = "\n") -> bytes:
    return "".join(line + ending for line in lines).encode("latin-1")


def zip_bytes(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, member in members.items():
            archive.writestr(name, member)
    return buffer.getvalue()


def make_archive(
    period: str, *records: str, header: str = OLD_HEADER, **overrides: object
) -> dict:
    """Build the input row for an archive named after `period` (YYYY or YYYYMM)."""
    name = (
        f"HIST/inf_diario_fi_{period}"
        if len(period) == 4
        else f"inf_diario_fi_{period}"
    )
    content = zip_bytes({"reports.csv": csv_bytes(header, *records)})
    return {
        "source_url": f"https://files.invalid/{name}.zip",
        "content": content,
        **overrides,
    }
