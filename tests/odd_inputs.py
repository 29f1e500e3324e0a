"""Build small input tables covering the edge cases that their schemas allow.

All data is synthetic, including the malformed text and corrupt archives.
"""

import math
import random
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from macrofund.schemas import INPUT_SCHEMAS, REPORT_FIELDS, REPORT_VALUES
from tests.builders import (
    NEW_HEADER,
    OLD_HEADER,
    make_archive,
    make_arrow_table,
    csv_bytes,
    make_report,
    zip_bytes,
)

ACTIVE_STATUS = "EM FUNCIONAMENTO NORMAL"
FUNDS = [f"F{i:02d}" for i in range(12)] + ["", " F01", "f01", "\uff26", "\U0001f600"]
DAYS = [date(2022, 1, 1) + timedelta(days=n) for n in range(1110)]
WEEKDAYS = [day for day in DAYS if day.weekday() < 5]
IDS = [
    "F01",
    " F02\xa0",
    "\tF03",
    "N1",
    "N2",
    "",
    " ",
    "\xa0",
    "nan",
    " nan",
    "NULL",
    None,
]
DATES = [
    "2024-02-29",
    "2023-02-29",
    "2024-1-5",
    "2024-01-05 ",
    "05/01/2024",
    "0000-01-01",
    "",
    None,
]
NUMBERS = [
    *(
        "1,5",
        "1.234,56",
        "2d",
        "-1.9",
        "+7",
        ".5",
        "5.",
        "1e3",
        "1,5E-2",
        " 3\xa0",
        "1 0",
        ".",
    ),
    *("0.0000005", "-0.0000005", "2147483647.9", "inf", "NaN", "0x10", "1_0", "", None),
]
OVERSIZED = ["2147483648", "1e40", "9999999999999999.9999995"]


def write_inputs(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet, using an empty table for any missing from `tables`."""
    for name, schema in INPUT_SCHEMAS.items():
        table = make_arrow_table(schema, tables.get(name, []))
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=2000)
    return str(output_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "daily_reports": _daily_reports(rng),
        "report_lines": _report_lines(
            rng, 400, NUMBERS + OVERSIZED, [*IDS, "X" * 19, "\u3000N3"]
        ),
        "report_archives": _archives(rng),
        "fund_registry": _registry(rng),
        "registry_lines": _registry_lines(rng),
        "registry_files": _registry_files(),
        **_benchmarks(rng),
        **_series(rng),
        "yearly_archives": _yearly_archives(),
    }


def _daily_reports(rng: random.Random) -> list[dict]:
    outlier_dates = (
        "0202-03-04",
        "1999-12-31",
        "2000-01-01",
        "2020-12-31",
        "2027-01-01",
    )
    rows = [make_report("F00", day, 1) for day in outlier_dates]
    rows += [
        make_report("steady", day, 1, vl_patrim_liq=100, captc_dia=0, resg_dia=0)
        for day in WEEKDAYS
    ]
    rows += [make_report("blank", day) for day in WEEKDAYS[::9]]
    for fund in FUNDS:
        price, assets = 10.0, 1e6
        for day in DAYS[rng.randrange(40) :: rng.choice([2, 3, 11])]:
            if day.month == FUNDS.index(fund) and day.year == 2023 and day.month < 4:
                continue
            growth_factor = 1 + rng.gauss(0.001, 0.01)
            inflow = rng.choice([0, 0, 500, 90000])
            price = price * growth_factor
            assets = assets * growth_factor + inflow - 300
            row = make_report(
                fund,
                day,
                f"{price:.8f}",
                tp_fundo=rng.choice(["FI"] * 30 + ["FIF", "", "é"]),
            )
            row |= {
                "vl_patrim_liq": f"{assets:.6f}",
                "vl_total": 1,
                "nr_cotst": rng.randrange(9),
            }
            row |= {"captc_dia": inflow, "resg_dia": 300}
            if rng.random() < 0.1:
                row[rng.choice(REPORT_VALUES)] = None
            if rng.random() < 0.02:
                row[rng.choice(["vl_quota", "vl_patrim_liq"])] = rng.choice(
                    [0, -3, 9000]
                )
            rows += [row, row | {"cnpj_fundo": "twin"}] if fund == "F05" else [row]
    rows += [row | {"vl_quota": 77, "tp_fundo": "ZZ"} for row in rng.sample(rows, 300)]
    rows += [dict(rows[900]) for _ in range(1500)]
    rng.shuffle(rows)
    for i, row in enumerate(rows):
        ingestion_lag = timedelta(
            days=rng.choice([-2, 1, 1, 5, 31, 200]), hours=rng.randrange(3)
        )
        row["report_id"] = (i - 3000) * 10**15
        row["ingested_at"] = (
            datetime.fromisoformat(str(row["dt_comptc"])) + ingestion_lag
        )
    return rows + rng.sample(rows, 200)


def _report_lines(
    rng: random.Random, count: int, numeric_values: list, fund_ids: list
) -> list[dict]:
    def make_line() -> dict:
        day = rng.choice(DATES) if rng.random() < 0.2 else str(rng.choice(DAYS[::40]))
        return {
            **{
                column: rng.choice(numeric_values + ["12.5"] * 40)
                for column in REPORT_VALUES
            },
            "cnpj_fundo": rng.choice(fund_ids + ["F01", "N1"] * 9),
            "dt_comptc": day,
            "tp_fundo": rng.choice(["FI"] * 9 + [" FI ", "NA", "T" * 50, None]),
            "source_url": f"https://files.invalid/{rng.randrange(90)}",
            # Daylight saving skipped the first hour of this day in São Paulo.
            "received_at": datetime(2018, 11, 4)
            + timedelta(minutes=rng.randrange(-200, 3000)),
        }

    return [make_line() for _ in range(count)]


def _archives(rng: random.Random) -> list[dict]:
    def make_csv_rows(columns: tuple) -> list[str]:
        lines = _report_lines(rng, 60, NUMBERS, IDS)
        return [
            ";".join(line.get(column) or "" for column in columns) for line in lines
        ]

    old_columns = tuple(REPORT_FIELDS)
    new_columns = (*old_columns[:2], "subclass", *old_columns[2:])
    valid_csv = csv_bytes(OLD_HEADER, *make_csv_rows(old_columns), ending="\r\n")
    uncompressed_zip = zip_bytes({"a.csv": valid_csv}, zipfile.ZIP_STORED)
    contents = [
        *(
            None,
            b"",
            b"<html>",
            uncompressed_zip[:-40],
            uncompressed_zip.replace(b"12.5", b"99.9", 1),
            zip_bytes({}),
        ),
        zip_bytes({"a.txt": valid_csv}),
        zip_bytes({"a.csv": b""}),
        zip_bytes(
            {
                "note.txt": b"x",
                "b.CSV": valid_csv,
                "a.csv": csv_bytes(OLD_HEADER, "FI;N9;2024-01-02"),
            }
        ),
    ]
    return [
        *(
            make_archive(period, *make_csv_rows(old_columns))
            for period in ("202501", "202412", "2019", "2021", "202012")
        ),
        *(
            make_archive(period, *make_csv_rows(new_columns), header=NEW_HEADER)
            for period in ("202501", "202101")
        ),
        make_archive(
            "202501",
            *make_csv_rows(old_columns[::-1]),
            header=";".join(old_columns[::-1]).upper(),
        ),
        make_archive(
            "202303",
            '"F;I";"N""4";2024-01-02;"1,5"',
            "",
            '"a\r\nb";N5;2024-01-02',
            "FI",
            '""',
        ),
        make_archive("202304", "FI;N6;2024-01-02;1", f"{'T' * 51};N6;2024-01-03;1"),
        make_archive("202501", "FI;N7;2024-01-02;1", "FI;N7;2024-01-03;1e40"),
        make_archive("202305", "FI;N8;2024-01-02;1", "FI;;2024-01-03;1e40"),
        make_archive("202306", "FI;N8", header="TP_FUNDO;CNPJ_FUNDO"),
        make_archive(
            "202307", "FI;N8;2024-03-04", header="TP_FUNDO_CLASSE;CNPJ_FUNDO;DT_COMPTC"
        ),
        make_archive(
            "202307", "FI;N8;2024-03-05", header="TP_FUNDO;CNPJ_FUNDO_CLASSE;DT_COMPTC"
        ),
        make_archive("202307", "FI;N8;0202-03-04", "FI;N8;9999-12-31"),
        make_archive("202308"),
        make_archive(
            "202309",
            *make_csv_rows(old_columns),
            source_url="https://files.invalid/inf_diario_fi_202309.zip.bak",
        ),
        *(make_archive("202310", content=content) for content in contents),
    ]


def _yearly_archives() -> list[dict]:
    def make_csv(fund: str, *days: str, price: object = 1) -> bytes:
        return csv_bytes(
            "VL_QUOTA;DT_COMPTC;CNPJ_FUNDO", *(f"{price};{d};{fund}" for d in days)
        )

    suspect_dates = (
        "0219-03-04",
        "2019-03-09",
        "2025-03-07",
        "2025-03-08",
        "2091-03-04",
    )
    valid_members = {
        "b/02.CSV": make_csv("Y1", "2019-02-01", "2019-01-31", "never", price=2),
        "01.csv": make_csv("Y1", "2019-01-31", "2025-02-05", *suspect_dates),
        "03.csv": csv_bytes(NEW_HEADER, '"F\nI";Y2;;2019-03-01;"1,5";5" disk'),
        "04.csv": b"",
        "05.csv": csv_bytes("TP_FUNDO"),
        "notes.txt": b'"',
    }
    invalid_csvs = [
        csv_bytes("CNPJ_FUNDO", "Y3"),
        make_csv("Y3", "2019-05-02", price="1e40"),
        make_csv('"Y3', "2019-05-02") + b"1;2019-05-03;Y3\n",
    ]
    invalid_archives = [
        {"01.csv": make_csv("Y3", "2019-01-02"), "05.csv": invalid_csv}
        for invalid_csv in invalid_csvs
    ]
    return [
        make_archive(
            "2020",
            content=zip_bytes({"01.csv": make_csv("Y1", "2019-02-01", "2020-01-02")}),
        ),
        make_archive("2019", content=zip_bytes(valid_members)),
        make_archive(
            "2019", content=zip_bytes({"01.csv": make_csv("Y1", "2019-01-31", price=9)})
        ),
        make_archive("2021", "FI;Y4;2021-01-04"),
        make_archive(
            "2019",
            "FI;Y4;2019-01-04",
            source_url="https://x.invalid/inf_diario_fi_2019.zip",
        ),
        make_archive("2019", content=None),
        *(
            make_archive("2019", content=zip_bytes(members))
            for members in invalid_archives
        ),
    ]


def _registry(rng: random.Random) -> list[dict]:
    return [
        {
            "cnpj_fundo": fund,
            "sit": rng.choice(
                [ACTIVE_STATUS] * 6 + ["LIQUIDAÇÃO", "LIQUIDACAO", "CANCELADA", None]
            ),
            "gestor": rng.choice(
                ["Água SA", "AGUA S.A.", "Brisa", "Não informado", "", None]
            ),
            "cpf_cnpj_gestor": rng.choice(["1", "2", "3", "4", "5", "", None]),
            "diretor": rng.choice(["1", "6", "7", "8", "", "", None, None]),
            "classe": rng.choice(["Ações", "", None]),
            "taxa_adm": rng.choice(["-1", "0.9999", "1", "2", None]),
            "fundo_exclusivo": rng.choice(["S", "N", "s", "", None]),
        }
        for fund in [*FUNDS[1:], "twin", "steady", "silent"]
    ]


def _registry_lines(rng: random.Random) -> list[dict]:
    return [
        {
            "cnpj_fundo": rng.choice([*IDS, "N1", "X" * 19]),
            "sit": rng.choice([ACTIVE_STATUS] * 9 + ["CANCELADA", "None", "S" * 81]),
            "gestor": rng.choice(["Brisa"] * 5 + ["Brisa ", None]),
            "dt_reg": rng.choice(["2020-01-01"] * 30 + DATES),
            "taxa_adm": rng.choice(
                ["1.23455"] * 30 + ["999999.99995", "999999.99994", *NUMBERS]
            ),
            "fundo_cotas": rng.choice(["S"] * 20 + ["\U0001f600", "SN", "N/A"]),
            "received_at": datetime(2025, 2, rng.randrange(1, 9)),
        }
        for _ in range(300)
    ]


def _registry_files() -> list[dict]:
    contents = [
        csv_bytes(
            "SIT;OTHER;CNPJ_FUNDO;GESTOR",
            f"{ACTIVE_STATUS};x;N1;Gestão",
            "",
            "nan;x; F02 ",
            "x;x;;x",
        ),
        csv_bytes(
            "CNPJ_FUNDO;INF_TAXA_ADM",
            'N1;"a;""b""\r\n\r\nc"',
            'F03;5" disk',
            ending="\r\n",
        ),
        csv_bytes("CNPJ_FUNDO;TAXA_ADM", "F04;1.5", "F05;1,5"),
        csv_bytes(
            "CNPJ_FUNDO;TAXA_ADM;DT_REG",
            "F04;2;2020-01-01",
            "F04;;",
            ";junk;junk",
            "N2;1e-2",
        ),
        csv_bytes("SIT", "CANCELADA"),
        csv_bytes("", "CNPJ_FUNDO", "F06").rstrip(),
        csv_bytes("CNPJ_FUNDO;SIT"),
        b"",
        None,
    ]
    return [
        {
            "content": content,
            "source_url": f"https://files.invalid/{n}",
            "received_at": f"2025-02-{20 - n}",
        }
        for n, content in enumerate(contents)
    ]


def _benchmarks(rng: random.Random) -> dict[str, list[dict]]:
    def make_series(
        days: list[date], low: float, high: float, decimals: int
    ) -> list[dict]:
        sampled_days = [day for day in days if rng.random() > 0.04]
        return [
            {"date": day, "valor": f"{rng.uniform(low, high):.{decimals}f}"}
            for day in sampled_days
        ]

    months = [
        date(year, month, 1) for year in range(2021, 2025) for month in range(1, 13)
    ]
    return {
        "selic_daily": make_series(WEEKDAYS[20:-30], 0.03, 0.05, 6),
        "ipca_monthly": make_series(months, -0.5, 1.5, 4),
        "ptax_daily": [
            *make_series(WEEKDAYS[30:-40], 5, 5.2, 4),
            {"date": "2023-06-03", "valor": -1},
        ],
    }


def _series(rng: random.Random) -> dict[str, list[dict]]:
    catalog = [
        (11, "rate", "daily", "2000-01-01", "selic_daily"),
        (12, "rate", "daily", "2024-12-01", "selic_daily"),
        (433, "inflation", "monthly", "1996-02-29", "ipca_monthly"),
        (2, "inflation", "monthly", "1999-02-28", "other"),
        (3, "fx", "daily", "2024-10-01", "other"),
        (4, "Rate", "Monthly", "2030-01-01", "other"),
        (5, "fx", "daily", "2020-01-01", "other"),
    ]
    months = [
        datetime(year, month, 1) for year in range(2006, 2026) for month in range(1, 13)
    ][:-10]
    days = [datetime(2024, 9, 1, 23, 59) + timedelta(days=n) for n in range(165)]
    edge_case_values = [
        None,
        math.nan,
        math.inf,
        0.0,
        -100.0,
        -200.0,
        0.00005,
        1.0000005,
        999999.99995,
        1e6,
        900.0,
    ]
    feed = [
        {
            "series_code": code,
            "observed_at": observed_at,
            "valor": (
                rng.choice(edge_case_values)
                if rng.random() < 0.1
                else rng.uniform(0, 1)
            ),
            "published_at": observed_at + timedelta(days=rng.choice([0, 1, 1, 60])),
        }
        for code in (11, 12, 433, 2, 3, 4, 99)
        for observed_at in (months if code in (433, 2) else days)
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    feed = [row | {"obs_id": -i} for i, row in enumerate(feed)]
    catalog_columns = ("series_code", "kind", "frequency", "start_date", "target_table")
    return {
        "series_catalog": [
            dict(zip(catalog_columns, row), series_name="series") for row in catalog
        ],
        "series_feed": feed + rng.sample(feed, 50),
    }
