"""Small edge-case input tables with ties, nulls, duplicates and special characters.

All data is synthetic, including the deliberately malformed response lines. Values are sampled
from low-cardinality lists so that rows collide and exercise every conflict-resolution rule.
"""

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.schemas import SOURCES, TABLES

TEXTS = [
    None,
    "",
    " ",
    "NA",
    "0042",
    "null",
    " padded ",
    'comma, "quote" and \\backslash\\',
    "two\nlines",
    "carriage\rreturn and\r\nboth",
    "#hash\ttab",
    '""',
    "Ünïcode Инц 株式会社",
    "￮",
    "😀",
]
SYMBOLS = [
    *("", " ", "zv", " ZV", "^IDX", "É", "😀", "￮", "A.B-C", "ZV", "ZV", "ZV", "ZV"),
    *(f"S{number}" for number in range(40)),
    *(f"LONG.COMMON-BEGINNING{number}" for number in range(30)),
]
NAMES = [
    *TEXTS[:4],
    *(
        "Alpha Mills Inc.",
        "ALPHA MILLS INC.",
        " Alpha  Mills Inc. ",
        "Alpha Mills Inc",
        "Álpha",
        "álpha",
    ),
    *(f"Firm {number} Holdings" for number in range(25)),
    "Very " * 300 + "Long",
    "Very " * 300 + "Longer",
    "😀😁😂😃😄😅😆😇😈😉😊",
    "😀😁😂😃😄😅😆😇😈😉",
]
ASSET_TYPES = ["equity"] * 6 + [
    "etf",
    "etf",
    "mutualfund",
    "index",
    "future",
    "option",
    "Equity",
]
START = dt.datetime(2025, 3, 1, tzinfo=dt.UTC)
TIMESTAMPS = [
    START + dt.timedelta(days=days, minutes=minutes, microseconds=micros)
    for days in (0, 5, 8, 16)
    for minutes in (0, 1, 30, 60)
    for micros in (-1, 0, 1)
]

MALFORMED_LINES = [
    "",
    " \t",
    "\r\n",
    "null",
    "[]",
    '"symbol"',
    '[{"symbol":"S1"}]',
    '{"symbol":"S1"',
    '{"symbol":"S1","company_officers":[{"name":"x"}',
    '{"symbol":"S1"} trailing',
    '{"symbol":"S1"}{"symbol":"S2"}',
    '{"symbol":"S1"},{}]',
    "{'symbol':'S1'}",
    "<html>busy</html>",
    "{}",
    '{"error":{"symbol":"S1"}}',
    '{"Symbol":"S1"}',
    '{"symbol":12}',
    '{"symbol":["S1"]}',
    ' {"symbol":\n"S\\u00e9\\n", "extra.field": [1, {"a": null}], "": 1e3} ',
]
WRONG_TYPE_VALUES = ["n/a", "15", "true", {}, [], [1], 1.5, 7, 2**40, True]

_VALUES_BY_COLUMN = {
    "symbol": [None, *SYMBOLS],
    "underlying_symbol": [None, None, "UNLISTED", *SYMBOLS],
    "exchange": [None, "", "VLX", "VLX", "VLX", "VLX", "vlx", "02", "E/B"],
    "market": [None, "", "xa_market", "xa_market", " a=b%20 "],
    "type": ASSET_TYPES,
    "search_type": ASSET_TYPES,
    "quote_type": [None, "", "EQUITY", "EQUITY", "EQUITY", *ASSET_TYPES],
    "query": [
        "a",
        "b",
        "c",
        "s",
        "s1",
        "s2",
        ".-",
        "zv",
        "s10",
        "lon",
        "abcd",
        "A",
        "é",
        "a\n",
        "",
        "😀😀",
    ],
    "short_name": NAMES,
    "long_name": NAMES,
    "currency": [None, "", "KRN", "KRn"],
    "sector": [None, None, "", "Media", "Mining"],
    "industry": [None, "", "Presses", "Pits"],
    "country": [None, "", "Veldara"],
    "website": [
        *[None] * 40,
        "",
        " ",
        "https://a.example",
        " HTTPS://A.example",
        "555",
    ],
    "phone": [*[None] * 60, "", "555", "556"],
    "attempt": [1, 1, 1, 2, 2, 3, 4, 5, 6],
    "valid": [None, False, True, True],
    "status": [None, 200, 200, 429, 503],
    "run_id": [1, 2, 3],
    "batch": [1, 2, 3],
    "process_id": [1, 1, 1, 2, 3],
    "level": ["INFO"] * 8 + ["SUCCESS", "ERROR", "success"],
    "message": ["text"],
    "file_name": ["a.jsonl", "b.jsonl", ""],
    "added": [dt.date(2024, month, 1) for month in (1, 6, 7, 10)]
    + [
        dt.date(2025, 3, 6),
        dt.date(2025, 4, 1),
    ],
    "first_trade_date": [
        None,
        dt.datetime(1, 1, 1, tzinfo=dt.UTC),
        dt.datetime(1961, 2, 3, 4, 5, 6, 789012, tzinfo=dt.UTC),
        dt.datetime(2023, 11, 5, 8, 30, tzinfo=dt.UTC),
        dt.datetime(2023, 11, 5, 9, 30, tzinfo=dt.UTC),
    ],
    "first_trade_date_epoch_utc": [
        None,
        -1,
        900918000,
        -62135596801,
        -62135596800,
        253402300799,
        253402300800,
        2**62,
    ],
    "company_officers": [None, [], [{"name": "A. Person", "title": None}, None]],
    "types": [
        None,
        "",
        "equity",
        "equity,etf,equity",
        "etf, equity",
        "option,",
        "bond",
    ],
}
_VALUES_BY_TYPE = {
    "string": TEXTS,
    "int": [None, -1, 0, 9, 15, 100],
    "bigint": [None, -3, 0, 5, 12, 2**40],
    "double": [None, float("nan"), float("inf"), -7.9, 12.0, 12.9, 2.0**63, -(2.0**63)],
    "timestamp": TIMESTAMPS,
}
_ROW_COUNTS = {
    "search_hits": 900,
    "company_profiles": 120,
    "landed_lines": 900,
    "watchlists": 30,
}


def _random_log_details(rng: random.Random) -> dict | None:
    run_start = {
        "types": rng.choice([None, [], ["equity", None, "equity", "etf"], ["etf"]]),
        "query_length": rng.choice([0, 1, 2, 2, 5]),
        "batch_size": rng.choice([None, 0, 19, 500, 500]),
    }
    batch_start = {
        "type": rng.choice([None, "equity", "etf"]),
        "batch": rng.choice([1, 2, 3]),
    }
    batch_end = batch_start | {
        "lookup_queries": rng.choice([None, 500]),
        "new_data": rng.choice([None, -2, -1, 0, 4]),
    }
    return rng.choice(
        [None, {}, run_start, run_start | batch_end, *[batch_start, batch_end] * 4]
    )


def _random_row(rng: random.Random, schema: StructType) -> dict:
    return {
        field.name: rng.choice(
            _VALUES_BY_COLUMN.get(field.name)
            or _VALUES_BY_TYPE.get(field.dataType.simpleString(), [None])
        )
        for field in schema
    }


def _random_json_line(rng: random.Random, source: str) -> str:
    if rng.random() < 0.15:
        return rng.choice(MALFORMED_LINES)
    fields = _random_row(rng, SOURCES.get(source, SOURCES["symbol_checks"]))
    payload = {
        name: rng.choice(WRONG_TYPE_VALUES) if rng.random() < 0.06 else value
        for name, value in fields.items()
        if name != "fetched_at"
        and str(value) not in ("nan", "inf")
        and rng.random() < 0.95
    }
    return json.dumps(payload, ensure_ascii=rng.random() < 0.5)


def _table(rng: random.Random, name: str) -> list[dict]:
    schema = TABLES[name]
    rows = [_random_row(rng, schema) for _ in range(_ROW_COUNTS.get(name, 260))]
    for index, row in enumerate(rows):
        if name == "stored_instruments":
            row["symbol"] = rng.choice(SYMBOLS[::2])
            continue
        row[schema.names[0]] = 7 * index - 50
        if name == "search_hits":
            row["request_id"] = index // 3
        elif name == "landed_lines":
            row["source"] = rng.choice([*SOURCES] * 6 + ["", "Search_Hits", "a/b"])
            row["line"] = _random_json_line(rng, row["source"])
        elif name == "watchlists":
            row["symbols"] = rng.choice(
                [None, [], *[rng.choices(_VALUES_BY_COLUMN["symbol"], k=25)] * 4]
            )
        elif name == "run_log":
            row["extra"] = _random_log_details(rng)
    if name in ("search_hits", "stored_instruments", "run_log"):
        rows += rng.choices(rows, k=30)
    rng.shuffle(rows)
    return rows


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Generate edge-case rows for every input table and write them to `output_dir`."""
    rng = random.Random(seed)
    return write_tables(output_dir, {name: _table(rng, name) for name in TABLES})
