"""Row-by-row pure Python reference implementations of the file loaders, to verify the Spark jobs."""

import csv
import io
import re
import zipfile
import zlib
from collections.abc import Callable
from datetime import date
from decimal import MAX_EMAX, MIN_EMIN, ROUND_HALF_UP, Context, Decimal

import pyarrow.parquet as pq
from pyspark.sql.types import DataType, DateType, DecimalType, NumericType

from macrofund.schemas import (
    REGISTRY_FIELDS,
    REGISTRY_TEXT_LIMITS,
    REPORT_FIELDS,
    REPORT_VALUES,
)

NULL_VALUES = {None, "", "nan", "NaN", "NA", "N/A", "NULL", "null", "None"}
TOO_LARGE = "too large"

_HIGH_PRECISION_CONTEXT = Context(prec=100, Emin=MIN_EMIN, Emax=MAX_EMAX)


def read_input_rows(folder: str, name: str) -> list[dict]:
    table = pq.read_table(f"{folder}/{name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def parse_number(text: str, dtype: DataType) -> Decimal | int | str | None:
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return None
    value = Decimal(text)
    if value.copy_abs() > 10**30:
        return TOO_LARGE
    if not isinstance(dtype, DecimalType):
        return int(value) if -(2**31) <= int(value) < 2**31 else TOO_LARGE
    value = value.quantize(
        Decimal(10) ** -dtype.scale, ROUND_HALF_UP, _HIGH_PRECISION_CONTEXT
    )
    return (
        value if value.copy_abs() < 10 ** (dtype.precision - dtype.scale) else TOO_LARGE
    )


def parse_date(text: str | None) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def read_csv(content: bytes | None) -> tuple[list[str], list[dict]]:
    text = io.StringIO((content or b"").decode("latin-1"), newline="")
    header, *records = [
        fields for fields in csv.reader(text, delimiter=";") if fields
    ] or [[]]
    return header, [dict(zip(header, fields)) for fields in records]


def type_report(record: dict) -> dict | None:
    """Cast a record to the report schema, marking overflows TOO_LARGE. Return None if invalid."""
    values = {
        name: None if record[name] in NULL_VALUES else record[name]
        for name in REPORT_FIELDS
    }
    values["cnpj_fundo"] = (values["cnpj_fundo"] or "").strip()
    values["dt_comptc"] = parse_date(values["dt_comptc"])
    for name, dtype in REPORT_FIELDS.items():
        if isinstance(dtype, NumericType) and values[name]:
            text = (
                values[name] if name == "nr_cotst" else values[name].replace(",", ".")
            )
            values[name] = parse_number(text.strip(), dtype)
    return values if values["cnpj_fundo"] and values["dt_comptc"] else None


def open_archive(content: bytes | None) -> dict:
    """Parse an archive's first CSV. Return `status`, `members`, raw `records` and `valid` rows."""
    empty_result = {"members": [], "records": [], "valid": []}
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            files = {name: archive.read(name) for name in archive.namelist()}
    except (zipfile.BadZipFile, zlib.error):
        return empty_result | {"status": "unreadable"}
    members = [name for name in files if name.lower().endswith(".csv")]
    if not members:
        return empty_result | {"status": "no_csv"}
    return open_member(files[members[0]]) | {"members": members}


def open_every_member(content: bytes | None) -> dict:
    """Return the `valid` reports of all CSV members; `status` is 'ok' unless one is rejected."""
    if not (members := open_archive(content)["members"]):
        return {"status": "unreadable"}
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        files = list(map(archive.read, members))
    parsed = [member for member in map(open_member, files) if member["records"]]
    has_invalid_member = any(
        member["status"] in ("no_key", "misfit") for member in parsed
    )
    status = (
        "refused"
        if has_invalid_member or any(map(_ends_inside_quotes, files))
        else "ok"
    )
    return {
        "status": status,
        "valid": [report for member in parsed for report in member["valid"]],
    }


def _ends_inside_quotes(content: bytes) -> bool:
    text = io.StringIO(content.decode("latin-1") + "\nEND", newline="")
    return list(csv.reader(text, delimiter=";"))[-1] != ["END"]


def open_member(content: bytes) -> dict:
    header, records = read_csv(content)
    column_map = {name: name.upper() for name in REPORT_FIELDS}
    if "CNPJ_FUNDO_CLASSE" in header:
        column_map["cnpj_fundo"] = "CNPJ_FUNDO_CLASSE"
        column_map["tp_fundo"] = (
            "TP_FUNDO_CLASSE" if "TP_FUNDO_CLASSE" in header else "TP_FUNDO"
        )
    records = [
        {name: r.get(column) or None for name, column in column_map.items()}
        for r in records
    ]
    valid = list(filter(None, map(type_report, records)))
    if not {column_map["cnpj_fundo"], "DT_COMPTC"} <= set(header):
        status = "no_key"
    elif not valid:
        status = "empty"
    else:
        status = "misfit" if any(map(_exceeds_column_limits, valid)) else "ok"
    return {"status": status, "records": records, "valid": valid}


def _exceeds_column_limits(report: dict) -> bool:
    too_long = len(report["cnpj_fundo"]) > 18 or len(report["tp_fundo"] or "") > 50
    return too_long or TOO_LARGE in report.values()


def load_archives(
    archives: list[dict], parser: Callable = open_archive
) -> dict[tuple, tuple]:
    """Load `archives` in order and return the bronze rows by key, keeping the first per key."""
    rows_by_key = {}
    for archive in archives:
        parsed = parser(archive["content"])
        for row in parsed["valid"] if parsed["status"] == "ok" else []:
            key = (row["cnpj_fundo"], row["dt_comptc"])
            rows_by_key.setdefault(
                key, (*key, *map(row.get, REPORT_VALUES), archive["source_url"])
            )
    return rows_by_key


def backfill(
    archives: list[dict], parser: Callable = open_archive
) -> dict[tuple, tuple]:
    """Load the 2000 to 2024 archives in chronological order and return the bronze rows by key."""
    names = [f"/HIST/inf_diario_fi_{year}.zip" for year in range(2000, 2021)]
    names += [
        f"/inf_diario_fi_{y}{m:02d}.zip"
        for y in range(2021, 2025)
        for m in range(1, 13)
    ]
    selected = [a for name in names for a in archives if a["source_url"].endswith(name)]
    return load_archives(selected, parser)


def merge_registry_files(registry: list[dict], files: list[dict]) -> list[dict]:
    funds = {row["cnpj_fundo"]: row for row in registry}
    for file in files:
        header, records = read_csv(file["content"])
        columns = [name for name in REGISTRY_FIELDS if name.upper() in header]
        try:
            updates = [_type_registry_record(record, columns) for record in records]
        except ValueError:
            continue
        for update in filter(None, updates):
            defaults = dict.fromkeys(REGISTRY_FIELDS) | {
                "ingested_at": file["received_at"]
            }
            audit = {
                "updated_at": file["received_at"],
                "source_url": file["source_url"],
            }
            funds[update["cnpj_fundo"]] = (
                funds.get(update["cnpj_fundo"], defaults) | update | audit
            )
    return list(funds.values())


def _type_registry_record(record: dict, columns: list[str]) -> dict | None:
    values = {
        name: None if record.get(name.upper()) in NULL_VALUES else record[name.upper()]
        for name in columns
    }
    values["cnpj_fundo"] = (values.get("cnpj_fundo") or "").strip()
    if not values["cnpj_fundo"]:
        return None
    for name, text in values.items():
        dtype = REGISTRY_FIELDS[name]
        if text is None:
            continue
        if isinstance(dtype, DateType):
            values[name] = parse_date(text)
        elif isinstance(dtype, DecimalType):
            values[name] = parse_number(text, dtype)
        if values[name] is None or values[name] is TOO_LARGE:
            raise ValueError(text)
        if len(text) > REGISTRY_TEXT_LIMITS.get(name, len(text)):
            raise ValueError(text)
    return values
