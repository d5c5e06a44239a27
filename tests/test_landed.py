"""Tests for raw JSON line ingestion. All lines are synthetic; many are deliberately malformed."""

import os

import pytest

from tests.support import get_file_mtimes, session_conf, table, values
from tickerloom.jobs.ingest import ingest, read_quarantine
from tickerloom.schemas import SOURCES
from tickerloom.sources import landed
from tickerloom.sources.tables import Feeds, read_table


def lines(spark, source, *texts):
    return table(
        spark, "landed_lines", *[{"source": source, "line": text} for text in texts]
    )


def test_rejected_lines_get_first_matching_reason(spark):
    expected_reasons = {
        " \t\r\n": "blank",
        "\u00a0": "malformed",
        '{"symbol":"A"} x': "malformed",
        '{"symbol":"A"},{"symbol":"0"}]': "malformed",
        '{"symbol":"A","valid":NaN}': "malformed",
        '{"symbol":"A",}': "malformed",
        '{"symbol":"A","note":"\\q"}': "malformed",
        '[{"symbol":"A"}]': "malformed",
        "null": "malformed",
        '{"symbol":7}': "no_symbol",
        '{"symbol":""}': "no_symbol",
        '{"SYMBOL":"A"}': "no_symbol",
    }
    valid_lines = ['{"symbol":" "}', '{"symbol":"A","valid":"yes","x":{"a":1,"a":2}}']
    rejected_df = landed.rejected_lines(
        lines(spark, "symbol_checks", *expected_reasons, *valid_lines)
    )
    assert dict(values(rejected_df, "line", "reason")) == expected_reasons


@pytest.mark.parametrize(
    ("field", "sent", "kept"),
    [
        ("attempt", ["2", '"2"', "2.5", "true", "4294967296"], [2]),
        ("zip", ['"007"', "7", "{}", "false"], ["007"]),
        ("full_time_employees", ["3", "1e2", "0.5", '"NaN"', "[1]"], [0.5, 3.0, 100.0]),
        ("company_officers", ["[]", "[1]", "{}", '"x"'], [[]]),
    ],
)
def test_field_with_mismatched_type_becomes_null(spark, field, sent, kept):
    json_lines = [f'{{"{field}":{value},"symbol":"A"}}' for value in sent]
    parsed_df = landed.accepted_lines(
        lines(spark, "company_profiles", *json_lines), "company_profiles"
    )
    assert values(parsed_df, field) == kept + [None] * (len(sent) - len(kept))


def test_field_inventory_counts_line_with_duplicate_keys_once(spark):
    inventory_df = landed.field_inventory(
        lines(spark, "other", '{"a":1,"a":"x"}', '{"a":null}')
    )
    assert values(inventory_df, "lines", "kinds", "declared") == [
        (2, "null,number,string", False)
    ]


def test_field_inventory_parses_lines_accepted_by_ingest(spark):
    raw_df = lines(
        spark, "other", '{"symbol":"{A}","x":{"a":1,"a":2},"y":"true","z":false}'
    )
    assert values(landed.field_inventory(raw_df), "field", "kinds") == [
        ("symbol", "string"),
        ("x", "object"),
        ("y", "string"),
        ("z", "boolean"),
    ]


def test_numeric_overflow_nulls_only_affected_fields(spark):
    line = f'{{"symbol":"A","attempt":{"9" * 1_200},"full_time_employees":{"9" * 1_200},"zip":"1"}}'
    parsed_df = landed.accepted_lines(
        lines(spark, "company_profiles", line), "company_profiles"
    )
    assert values(parsed_df, "attempt", "full_time_employees", "zip") == [
        (None, None, "1")
    ]


@pytest.mark.parametrize(
    ("source", "line", "reason"),
    [
        ("symbol_checks", 'x\x1e\n{"symbol":"A"}', "malformed"),
        ("symbol_checks", "%0A 100%\r", "malformed"),
        ("symbol_checks", '\ufeff{"symbol":"A"}', "malformed"),
        ("s" * 300, '{"symbol":"A"}', "unknown_source"),
    ],
    ids=["line break", "escape sign", "byte-order mark", "long source"],
)
def test_edge_case_lines_are_quarantined_unchanged(
    spark, tmp_path, source, line, reason
):
    landed.write_raw_files(lines(spark, source, line), tmp_path / "raw")
    ingest(landed.read_raw_files(spark, tmp_path / "raw"), tmp_path / "typed")
    assert values(read_quarantine(spark, tmp_path / "typed"), "line", "reason") == [
        (line, reason)
    ]


def test_landing_and_ingest_preserve_all_lines(spark, odd_dir, tmp_path):
    source_df = read_table(spark, odd_dir, "landed_lines")
    landed.write_raw_files(source_df, tmp_path / "raw")
    raw_df = landed.read_raw_files(spark, tmp_path / "raw")
    assert values(raw_df, "line") == values(source_df, "line")

    feeds = ingest(raw_df, tmp_path / "typed")
    accepted_count = sum(getattr(feeds, source).count() for source in SOURCES)
    assert (
        accepted_count + read_quarantine(spark, tmp_path / "typed").count()
        == source_df.count()
    )
    assert len(list((tmp_path / "typed" / "quarantine").glob("reason=*"))) == 4


def test_ingest_is_ordered_and_exactly_once_after_interruption(
    spark, tmp_path, monkeypatch
):
    def write_raw_file(name, symbols, mtime):
        path = tmp_path / "raw" / "source=symbol_checks" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "".join(f'{{"symbol":"{symbol}"}}\n' for symbol in symbols) + "cut"
        )
        os.utime(path, (mtime, mtime))

    def ingest_all():
        return ingest(
            landed.read_raw_files(spark, tmp_path / "raw"), tmp_path / "typed"
        )

    write_raw_file("b", range(300), mtime=1)
    write_raw_file("a", range(300, 400), mtime=2)
    small_splits_conf = {"spark.sql.files.maxPartitionBytes": "999"}
    with monkeypatch.context() as patch, session_conf(spark, small_splits_conf):
        patch.setattr(
            "tickerloom.jobs.ingest.run_together", lambda _, writes: writes[1]()
        )
        patch.setattr(Feeds, "read", lambda *_: None)
        ingest_all()
    write_raw_file("c", range(400, 410), mtime=3)
    checks_df = ingest_all().symbol_checks.selectExpr(
        "*", "unix_seconds(fetched_at) AS second"
    )
    assert [row[1:] for row in values(checks_df, "pos", "symbol", "second")] == [
        (str(i), 1 + (i >= 300) + (i >= 400)) for i in range(410)
    ]
    assert read_quarantine(spark, tmp_path / "typed").count() == 3
    mtimes_before = get_file_mtimes(tmp_path / "typed")
    ingest_all()
    assert get_file_mtimes(tmp_path / "typed") == mtimes_before
