"""Tests for the Parquet store, catalog tables, versioned tables and exports."""

import csv
import json
import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.support import (
    DAY,
    get_file_mtimes,
    get_final_plan,
    make_df,
    session_conf,
    corrupt_files,
    make_directory_df,
    table,
    values,
)
from tickerloom import files
from tickerloom.jobs.adopt import import_directory
from tickerloom.jobs.export import export, export_root, export_versions, read_export
from tickerloom.jobs.listings import ListingsTable
from tickerloom.jobs.metrics import METRICS_SCHEMA, MetricsLog
from tickerloom.schemas import DIRECTORY_COLUMNS
from tickerloom.settings import SettingsError
from tickerloom.storage.catalog import TableStore
from tickerloom.storage.dataset import (
    CompactionReport,
    FileLayout,
    ParquetStore,
    SupersededError,
)
from tickerloom.storage.versions import SnapshotTable, UpsertTable
from tickerloom.workspace import materialize, get_shared_root, temporary_tables

SMALL_FILE_LAYOUT = FileLayout(rows_per_file=20, rows_per_group=8)


def make_numbered_rows(spark, numbers, **columns):
    return make_directory_df(
        spark,
        *[{"symbol": f"S{number * 37 % 101:03d}", **columns} for number in numbers],
    )


@pytest.fixture
def failing_publication(monkeypatch):
    """Return a runner that fails a job after it fully writes a version, before it is published."""

    def raise_os_error(*_):
        raise OSError("stopped")

    def run_with_failure(action):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(files, "create_text", raise_os_error)
            action()

    return run_with_failure


def test_default_file_layout():
    assert FileLayout() == FileLayout(1_000_000, 100_000, "zstd")


def test_files_are_partitioned_sorted_compressed_and_within_row_limits(spark, tmp_path):
    ParquetStore(spark, tmp_path, layout=SMALL_FILE_LAYOUT).append(
        make_numbered_rows(spark, range(50))
    )
    parquet_files = [
        pq.ParquetFile(path)
        for path in tmp_path.glob("type=equity/market=xa_market/exchange=VLX/*.parquet")
    ]
    assert sorted(file.metadata.num_rows for file in parquet_files) == [10, 20, 20]
    for file in parquet_files:
        symbols = file.read()["symbol"].to_pylist()
        assert symbols == sorted(symbols)
        row_groups = [file.metadata.row_group(i) for i in range(file.num_row_groups)]
        assert max(group.num_rows for group in row_groups) == 8
        assert row_groups[0].column(0).compression == "ZSTD"


def test_save_is_idempotent_with_null_and_special_partition_values(spark, tmp_path):
    store = ParquetStore(spark, tmp_path)
    df = make_directory_df(
        spark,
        *[
            {"symbol": "A", "exchange": code, "market": ""}
            for code in ("", None, "02", "E/B")
        ],
    )
    assert store.save(df) == {"equity": 3}
    mtimes_before = get_file_mtimes(tmp_path)
    assert store.save(df) == {}
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert values(store.read(), "exchange") == ["02", "E/B", None]


def test_save_and_compaction_preserve_path_unsafe_partition_values(spark, tmp_path):
    codes = [
        "VLX",
        "株" * 200,
        "/" * 80,
        "a\0",
        "x._COPYING_",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    df = make_directory_df(
        spark, *[{"symbol": "A", "exchange": code, "market": code} for code in codes]
    )
    store = ParquetStore(spark, tmp_path / "store")
    store.save(df.filter("exchange = 'VLX'"))
    assert store.save(df) == {"equity": 5}
    store.compact(tmp_path / "compacted")
    assert store.save(df) == {}
    assert_same_rows(store.read(), df)


def test_save_adds_version_only_when_identity_columns_change(spark, tmp_path):
    store = ParquetStore(spark, tmp_path)
    store.append(make_directory_df(spark, {"symbol": "A", "long_name": "Old"}))
    store.save(
        make_directory_df(
            spark,
            {"symbol": "A", "long_name": "Old", "city": "X"},
            {"symbol": "A", "long_name": "New"},
        )
    )
    assert values(store.read(), "long_name", "city") == [("New", None), ("Old", None)]


def test_read_and_save_prune_unrelated_partitions(spark, tmp_path):
    store = ParquetStore(spark, tmp_path)
    store.append(
        make_directory_df(spark, {"symbol": "A"}, {"symbol": "B", "type": "etf"})
    )
    corrupt_files(tmp_path, "type=etf/**/*.parquet")
    assert store.save(make_directory_df(spark, {"symbol": "A"}, {"symbol": "C"})) == {
        "equity": 1
    }
    assert values(store.read(["equity"]), "symbol") == ["A", "C"]
    assert "ReadSchema: struct<symbol:string>" in get_final_plan(
        store.read(["equity"]).select("symbol")
    )


def test_partition_pruning_handles_many_partitions_and_long_values(spark, tmp_path):
    store = ParquetStore(spark, tmp_path)
    existing_rows = [{"symbol": "A", "exchange": code} for code in ("E1", "x" * 81)]
    store.append(
        make_directory_df(spark, *existing_rows, {"symbol": "B", "exchange": "OTHER"})
    )
    corrupt_files(tmp_path, "**/exchange=OTHER/*.parquet")
    incoming_rows = [
        {"symbol": "A", "exchange": f"E{number}"} for number in range(3_000)
    ]
    assert (
        store.unsaved(make_directory_df(spark, *existing_rows, *incoming_rows)).count()
        == 2_999
    )
    assert values(store.read().filter("exchange = 'E1'"), "symbol") == ["A"]


def test_null_added_date_is_rejected_before_any_write(spark, tmp_path):
    df = make_directory_df(spark, {"symbol": "A"}, {"symbol": "B", "added": None})
    for store in (
        ParquetStore(spark, tmp_path),
        TableStore(spark, tmp_path, "undated"),
    ):
        with pytest.raises(ValueError, match="no date"):
            store.save(df)
    assert not get_file_mtimes(tmp_path)


def test_read_combines_files_with_different_schemas(spark, tmp_path):
    store = ParquetStore(spark, tmp_path)
    store.append(
        make_directory_df(spark, {"symbol": "A", "fax": "1", "zip": "2"}).drop("fax")
    )
    store.append(
        make_directory_df(spark, {"symbol": "B", "fax": "3", "zip": "4"}).drop("zip")
    )
    assert values(store.read(), "symbol", "fax", "zip") == [
        ("A", None, "2"),
        ("B", "3", None),
    ]


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = (
        spark.range(0, 40_000, 1, 8)
        .selectExpr(
            "md5(string(id)) AS symbol",
            "'equity' AS type",
            "'m' AS market",
            "'e' AS exchange",
        )
        .selectExpr("*", "current_date() AS added")
    )
    with session_conf(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        ParquetStore(spark, tmp_path, layout=FileLayout(rows_per_file=39_000)).append(
            df
        )
    assert len({path.name.split("-")[1] for path in tmp_path.rglob("*.parquet")}) >= 4


def test_compaction_minimizes_file_count_within_row_limit(
    spark, tmp_path, as_on_a_cluster
):
    store = ParquetStore(spark, tmp_path / "one", layout=SMALL_FILE_LAYOUT)
    for numbers in (range(0, 25), range(20, 45)):
        store.append(
            make_numbered_rows(spark, numbers).union(
                make_numbered_rows(spark, [1], exchange=None)
            )
        )
    expected = store.read().distinct().toArrow()

    assert store.compact(tmp_path / "two") == CompactionReport(
        files_before=6, files_after=4
    )
    assert_same_rows(store.read(), expected)
    files_per_partition = Counter(
        path.parent.name for path in (tmp_path / "two").rglob("*.parquet")
    )
    assert files_per_partition == {
        "exchange=VLX": 3,
        "exchange=__HIVE_DEFAULT_PARTITION__": 1,
    }

    assert store.save(make_numbered_rows(spark, [44, 45])) == {"equity": 1}
    assert store.compact(tmp_path / "three") == CompactionReport(
        files_before=5, files_after=4
    )
    assert store.read().count() == expected.num_rows + 1


def test_rows_saved_after_compaction_are_visible_to_all_readers(spark, tmp_path):
    store = ParquetStore(spark, tmp_path / "old")
    store.append(make_directory_df(spark, *[{"symbol": symbol} for symbol in "AAB"]))
    store.compact(tmp_path / "new")
    store.save(make_directory_df(spark, {"symbol": "C"}))
    imported_store = ParquetStore(spark, tmp_path / "adopted")
    import_directory(tmp_path / "old", imported_store)
    for df in (store.read(), spark.read.parquet(store.root), imported_store.read()):
        assert values(df, "symbol") == ["A", "B", "C"]
    with pytest.raises(SupersededError, match="new"):
        ParquetStore(spark, tmp_path / "old").append(
            make_directory_df(spark, {"symbol": "D"})
        )
    for target in ("adopted", "new/inside"):
        with pytest.raises(ValueError, match="a new folder outside"):
            store.compact(tmp_path / target)


def test_interrupted_compaction_causes_no_data_loss(
    spark, tmp_path, failing_publication
):
    store = ParquetStore(spark, tmp_path / "store")
    store.append(make_numbered_rows(spark, [1, 1, 2]))
    failing_publication(lambda: store.compact(tmp_path / "first-try"))
    assert store.read().count() == 3
    store.compact(tmp_path / "second-try")
    assert store.read().count() == 2


def test_missing_table_reads_as_empty_until_first_write(spark, tmp_path):
    store = TableStore(spark, tmp_path / "it's here", "first_write")
    assert store.read(["etf"]).isEmpty()
    assert not spark.catalog.databaseExists("first_write")
    store.save(make_directory_df(spark, {"symbol": "A", "type": "etf", "exchange": ""}))
    assert (
        store.save(
            make_directory_df(
                spark, {"symbol": "A", "type": "etf", "long_name": "Renamed"}
            )
        )
        == {}
    )
    assert [table.name for table in spark.catalog.listTables("first_write")] == ["etf"]
    assert values(spark.sql("SELECT * FROM first_write.etf"), "symbol", "exchange") == [
        ("A", "")
    ]


def test_table_data_persists_independently_of_catalog(spark, tmp_path):
    TableStore(spark, tmp_path, "earlier_session").save(
        make_directory_df(spark, {"symbol": "A"})
    )
    assert values(TableStore(spark, tmp_path, "later_session").read(), "symbol") == [
        "A"
    ]


def test_save_rejects_table_registered_at_different_location(spark, tmp_path):
    df = make_directory_df(spark, {"symbol": "A"})
    TableStore(spark, tmp_path / "one", "contested").save(df)
    with pytest.raises(ValueError, match="its files are not in"):
        TableStore(spark, tmp_path / "two", "contested").save(df)


def test_snapshot_is_fully_replaced_without_affecting_existing_readers(spark, tmp_path):
    snapshots = SnapshotTable(spark, tmp_path, spark.range(1).schema)
    assert snapshots.read().isEmpty()
    first_version = snapshots.replace(spark.range(2))
    previous_df = snapshots.read()
    snapshots.replace(previous_df.selectExpr("id + 10 AS id"))
    assert (values(previous_df, "id"), values(snapshots.read(), "id")) == (
        [0, 1],
        [10, 11],
    )
    assert snapshots.versions.superseded() == [first_version]


@pytest.mark.parametrize("full_every", [1, 2, 50])
def test_upsert_applies_each_batch_exactly_once(spark, tmp_path, full_every):
    def make_batch(*pairs):
        return make_df(spark, "key string, value int", pairs)

    upsert_table = UpsertTable(
        spark, tmp_path, make_batch().schema, ["key"], full_every
    )
    upsert_table.upsert(make_batch(("a", 1), ("b", 1)), 0)
    upsert_table.upsert(make_batch(("a", None)), 1)
    upsert_table.upsert(make_batch(("b", 99)), 1)
    upsert_table.upsert(make_batch(("c", 2)), 2)
    upsert_table.upsert(make_batch(("c", 3)), 3)
    assert values(upsert_table.read(), "key", "value") == [
        ("a", None),
        ("b", 1),
        ("c", 3),
    ]


def test_listings_merge_is_atomic_and_rerun_preserves_values(
    spark, tmp_path, failing_publication
):
    listings = ListingsTable(spark, tmp_path)
    listings.initialize(make_directory_df(spark, {"symbol": "A", "currency": "KRN"}))
    quotes_df = table(
        spark, "market_quotes", {"symbol": "A", "currency": "KRn"}, {"symbol": "B"}
    )
    failing_publication(lambda: listings.merge_quotes(quotes_df, DAY))
    assert values(listings.read(), "currency") == ["KRN"]
    listings.merge_quotes(quotes_df, DAY)
    assert values(listings.read(), "currency", "action") == [
        ("KRn", "updated"),
        (None, "inserted"),
    ]
    listings.merge_quotes(quotes_df, DAY)
    assert values(listings.read(), "currency", "action") == [
        ("KRn", "kept"),
        (None, "kept"),
    ]


def test_metrics_log_records_each_batch_once(spark, tmp_path):
    metrics = MetricsLog(spark, tmp_path / "metrics")
    metrics.append(make_df(spark, METRICS_SCHEMA.toDDL(), [(1, "etf", 1, 38, 2)]))
    metrics.append(
        make_df(
            spark,
            METRICS_SCHEMA.toDDL(),
            [(1, "etf", 1, 38, -1), (2, "etf", 1, 38, -1)],
        )
    )
    assert values(metrics.read(), "run_id", "new_data") == [(1, 2), (2, -1)]


@pytest.fixture
def awkward_store(spark, tmp_path):
    store = ParquetStore(spark, tmp_path / "store")
    store.append(
        make_directory_df(
            spark,
            {"symbol": "A", "long_name": ' "x",\\\r\ny '},
            {"symbol": "B", "type": "etf"},
        )
    )
    return store


def test_exports_are_readable_by_standard_parsers(awkward_store, tmp_path):
    [csv_file] = Path(export(awkward_store, tmp_path / "out.csv")).glob(
        "asset_type=equity/*.csv"
    )
    with csv_file.open(newline="") as file:
        [csv_row] = csv.DictReader(file)
    [json_file] = Path(export(awkward_store, tmp_path / "out.json", to="json")).glob(
        "asset_type=equity/*.json"
    )
    json_row = json.loads(json_file.read_text())

    assert csv_file.is_relative_to(tmp_path / "out")
    assert list(csv_row) == list(json_row) == list(DIRECTORY_COLUMNS)
    assert csv_row["long_name"] == json_row["long_name"] == ' "x",\\\r\ny '
    assert json_row["fax"] is None


@pytest.mark.parametrize("to", ["csv", "json"])
def test_export_round_trips_random_special_characters(spark, tmp_path, to):
    rng = random.Random(0)
    characters = "\ufeff\u2028\x85\x1a\r\n\t\"'\\, #a😀"
    texts = [
        "".join(rng.choices(characters, k=rng.randint(1, 6))) for _ in range(3_000)
    ]
    store = ParquetStore(spark, tmp_path / "store")
    store.append(
        make_directory_df(
            spark, *[{"symbol": text, "zip": text[::-1]} for text in texts]
        )
    )
    export(store, tmp_path / "out", to=to)
    assert_same_rows(read_export(spark, tmp_path / "out", to), store.read())


@pytest.mark.parametrize("to", ["csv", "json"])
def test_export_supersedes_previous_version(spark, awkward_store, tmp_path, to):
    previous_path = export(awkward_store, tmp_path / "out", to=to)
    export(awkward_store, tmp_path / "out", "etf,future", to)
    assert export_versions(spark, tmp_path / "out", to).superseded() == [previous_path]
    assert values(read_export(spark, tmp_path / "out", to), "symbol") == ["B"]
    manifest = json.loads((tmp_path / "out" / to / "current.json").read_text())
    current_files = (tmp_path / "out" / to / manifest["folder"]).rglob(f"*.{to}")
    assert [path.parent.name for path in current_files] == ["asset_type=etf"]


@pytest.mark.parametrize("choice", [{"to": "pdf"}, {"types": "equty"}])
def test_unknown_export_format_or_type_is_rejected_before_any_write(
    awkward_store, tmp_path, choice
):
    with pytest.raises(SettingsError, match="Unknown (export format|asset types)"):
        export(awkward_store, tmp_path / "out", **choice)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("path", "root"),
    [
        ("a/b.csv", "a/b"),
        ("a.d/b/", "a.d/b"),
        ("s3a://my.bucket", "s3a://my.bucket"),
        ("s3a://b/x.y.json", "s3a://b/x.y"),
    ],
)
def test_export_root_strips_only_file_extension(path, root):
    assert export_root(path) == root


def test_temporary_tables_cleans_up_only_its_own_scope(spark):
    existing_df = materialize(spark.range(1), "before")
    with temporary_tables():
        outer_df = materialize(spark.range(2), "outer")
        with temporary_tables():
            inner_file = materialize(spark.range(3), "inner").inputFiles()[0]
        assert not files.exists(spark, inner_file)
        assert outer_df.count() == 2
    assert not files.exists(spark, outer_df.inputFiles()[0])
    assert existing_df.count() == 1


def test_shared_root_defaults_to_temp_dir_in_local_mode():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert get_shared_root(session) == get_shared_root(session) == checkpoint_dirs[1]
    assert Path(checkpoint_dirs[1]).is_dir()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_root(configured_session) == "hdfs:///shared"
