"""End-to-end CLI tests, from raw file ingestion to export."""

import datetime as dt
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import values
from tickerloom.cli import main
from tickerloom.jobs.export import read_export
from tickerloom.jobs.refresh import open_store
from tickerloom.logs import read_run_log
from tickerloom.plans.run_log import remaining_batches, summarize_runs
from tickerloom.queries.catalog import all_queries
from tickerloom.storage.dataset import ParquetStore

# Synthetic quote service responses, including one error page.
RAW_FILES = {
    "search_hits": '{"symbol":"A","search_type":"etf","query":"a"}\r\n<html>busy</html>\n',
    "symbol_checks": '{"symbol":"A","valid":true}\n',
    "quote_types": '{"symbol":"A","attempt":1,"quote_type":"ETF","long_name":"Alpha Tracker"}',
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda *args: main(
        ["--log-file", str(tmp_path / "log.json"), *map(str, args)], spark
    )


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("delivery")
    for source, text in RAW_FILES.items():
        (base_dir / "raw" / f"source={source}").mkdir(parents=True)
        (base_dir / "raw" / f"source={source}" / "answers.jsonl").write_text(text)
    main(["ingest", str(base_dir / "raw"), str(base_dir / "inputs")], spark)
    return base_dir / "inputs"


def test_ingest_to_export_end_to_end(spark, run, inputs, tmp_path):
    store_args = ["--storage-path", tmp_path / "store"]
    run(
        "refresh",
        "--inputs",
        inputs,
        *store_args,
        "--query-length",
        2,
        "--types",
        "etf",
    )
    run("compact", tmp_path / "compacted", *store_args)
    run(
        "export",
        tmp_path / "out.json",
        "--storage-path",
        tmp_path / "compacted",
        "--to",
        "json",
    )
    assert values(read_export(spark, tmp_path / "out.json", "json"), "long_name") == [
        "Alpha Tracker"
    ]

    start_entry, result_entry, *_ = map(
        json.loads, (tmp_path / "log.json").read_text().splitlines()
    )
    assert (start_entry["extra"]["types"], start_entry["extra"]["query_length"]) == (
        ["etf"],
        2,
    )
    assert result_entry["extra"] == {"type": "etf", "new_data": 1}
    runs_df = summarize_runs(read_run_log(spark, tmp_path / "log.json"))
    assert values(runs_df, "query_length", "new_rows", "finished") == [(2, 1, True)]


def write_raw_delivery(raw: Path, day: str, **records_by_source: list[dict]) -> None:
    for source, records in records_by_source.items():
        partition_dir = raw / f"day={day}" / f"source={source}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "answers.jsonl").write_text(
            "\n".join(map(json.dumps, records))
        )


def make_responses(*instruments: dict) -> dict[str, list[dict]]:
    defaults = {
        "search_type": "etf",
        "query": "a",
        "valid": True,
        "attempt": 1,
        "quote_type": "ETF",
    }
    return dict.fromkeys(
        RAW_FILES, [defaults | instrument for instrument in instruments]
    )


def test_follow_daily_and_backfill_load_consecutive_raw_deliveries(
    spark, run, tmp_path
):
    raw_dir = tmp_path / "raw"
    input_args = ["--inputs", tmp_path / "inputs"]
    symbol_by_day = {"2025-03-03": "A", "2025-03-04": "B"}
    for day, symbol in symbol_by_day.items():
        write_raw_delivery(raw_dir, day, **make_responses({"symbol": symbol}))
        run("ingest", raw_dir / f"day={day}", tmp_path / "inputs")
        state_args = ["--checkpoint", tmp_path / "state", "--run-date", day]
        run("follow", *input_args, "--storage-path", tmp_path / "followed", *state_args)
        run("daily", raw_dir, day, *input_args, "--storage-path", tmp_path / "daily")
    run("backfill", *input_args, "--storage-path", tmp_path / "backfilled")
    for store_name in ("followed", "daily", "backfilled"):
        rows = values(
            ParquetStore(spark, tmp_path / store_name).read(), "added", "symbol"
        )
        assert [(str(added), symbol) for added, symbol in rows] == list(
            symbol_by_day.items()
        )


@pytest.fixture(scope="module")
def weekend(spark, tmp_path_factory):
    """Ingest deliveries for a Saturday, Sunday and Monday and return the input directory."""
    base_dir = tmp_path_factory.mktemp("weekend")
    write_raw_delivery(
        base_dir / "raw",
        "2025-03-01",
        search_hits=[{"symbol": "SAT", "search_type": "etf"}],
    )
    write_raw_delivery(
        base_dir / "raw",
        "2025-03-02",
        **make_responses({"symbol": "DEEP", "query": "de"}),
    )
    excluded = [{"symbol": "LONG", "query": "lo"}, {"symbol": "LATE", "attempt": 2}]
    write_raw_delivery(
        base_dir / "raw", "2025-03-03", **make_responses({"symbol": "MON"}, *excluded)
    )
    main(["ingest", str(base_dir / "raw"), str(base_dir / "inputs")], spark)
    return base_dir / "inputs"


@pytest.fixture
def weekly(weekend, tmp_path):
    """Write a settings file and return CLI arguments pointing to it and the weekend inputs."""
    (tmp_path / "settings.toml").write_text(f"""
        run = {{ types = "etf", query_length = 1, batch_size = 500, max_retries = 2 }}
        schedule = {{ days = ["sunday", "monday"], query_length = {{ sunday = 2 }} }}
        storage.path = "{tmp_path}/store"
        log.path = "{tmp_path}/runs"
        """)
    return ["--inputs", weekend, "--settings", tmp_path / "settings.toml"]


@pytest.mark.parametrize(
    "command",
    [
        "refresh",
        "backfill",
        "resume --ledger STATE --run-date 2025-03-03",
        "follow --checkpoint STATE",
        "watch --checkpoint STATE --settle",
    ],
)
def test_all_run_modes_apply_settings_file(spark, run, weekly, tmp_path, command):
    run(
        *(tmp_path / "state" if arg == "STATE" else arg for arg in command.split()),
        *weekly,
    )
    assert values(ParquetStore(spark, tmp_path / "store").read(), "symbol") == [
        "DEEP",
        "MON",
    ]
    runs_df = summarize_runs(read_run_log(spark, tmp_path / "runs"))
    assert values(runs_df, "new_rows", "finished") == [(2, True)]


def test_scheduled_runs_are_logged_on_failure_and_success(
    spark, run, weekly, tmp_path, monkeypatch, capsys
):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(ParquetStore, "_write", None)
        run("schedule", "2025-03-02", *weekly)
    run("schedule", "2025-03-01", "2025-03-02", "2025-03-03", *weekly)
    log_df = read_run_log(spark, tmp_path / "runs")
    metric_columns = (
        "finished",
        "batches",
        "idle_batches",
        "lookup_queries",
        "new_rows",
    )
    assert values(summarize_runs(log_df), *metric_columns) == [
        (False, 0, 0, 0, 0),
        (True, 1, 0, 38, 1),
        (True, 3, 2, 1_482, 1),
    ]
    assert values(remaining_batches(log_df), "batch") == [1, 2, 3]
    run("runs", tmp_path / "runs")
    assert capsys.readouterr().out.count("true") == 2


@pytest.mark.parametrize(
    ("command", "state_option"), [("resume", "--ledger"), ("follow", "--checkpoint")]
)
def test_scheduler_commands_are_idempotent(
    spark, run, inputs, tmp_path, command, state_option
):
    for _ in range(2):
        run(
            command,
            "--inputs",
            inputs,
            "--storage-path",
            tmp_path / "store",
            state_option,
            tmp_path / "state",
            "--run-date",
            "2025-04-01",
        )
    assert values(ParquetStore(spark, tmp_path / "store").read(), "symbol") == ["A"]


@pytest.mark.parametrize("storage_type", ["dataset", "tables"])
def test_adopt_imports_external_dataset_idempotently(
    spark, run, tmp_path, storage_type
):
    row = {
        "symbol": "A",
        "type": "etf",
        "exchange": "02",
        "added": dt.datetime(2023, 10, 29),
    }
    for overrides in (
        {"full_time_employees": float("nan")},
        {"symbol": "B", "zip": "007"},
    ):
        pq.write_to_dataset(
            pa.Table.from_pylist([row | overrides]),
            tmp_path / "old",
            ["type", "exchange"],
        )
    store_args = ["--storage-type", storage_type, "--database", "adopted"]
    for _ in range(2):
        run(
            "adopt", tmp_path / "old", "--storage-path", tmp_path / "store", *store_args
        )
    stored_df = open_store(spark, tmp_path / "store", storage_type, "adopted").read()
    assert values(stored_df, "symbol", "zip", "full_time_employees") == [
        ("A", None, None),
        ("B", "007", None),
    ]
    assert values(stored_df, "exchange", "added") == [("02", dt.date(2023, 10, 29))] * 2


def test_backfill_single_day(spark, run, small_dir, tmp_path):
    date_args = ["--first-day", "2025-03-04", "--last-day", "2025-03-04"]
    run(
        "backfill",
        "--inputs",
        small_dir,
        "--storage-path",
        tmp_path / "store",
        *date_args,
    )
    assert set(
        map(str, values(ParquetStore(spark, tmp_path / "store").read(), "added"))
    ) == {"2025-03-04"}


def test_plan_and_query_commands_write_parquet(spark, run, small_dir, tmp_path, capsys):
    run("plan", tmp_path / "plan", "--query-length", 1)
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 38
    run(
        "query",
        "keyword_query_counts",
        "--inputs",
        small_dir,
        "--output",
        tmp_path / "counts",
    )
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 28


def test_missing_setting_exits_with_usage_error(run, inputs, capsys):
    with pytest.raises(SystemExit):
        run("refresh", "--inputs", inputs)
    assert "Missing settings: storage_path" in capsys.readouterr().err


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in all_queries() if f"`{name}`" not in readme] == []
