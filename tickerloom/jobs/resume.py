"""Resumable refresh job that checkpoints after saving each asset type."""

import datetime as dt
import logging
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from tickerloom import files
from tickerloom.jobs.refresh import report_new_rows
from tickerloom.plans.directory import of_types
from tickerloom.plans.discovery import find_candidates
from tickerloom.plans.enrichment import merge_responses, with_added_date
from tickerloom.schemas import STRING, schema_of
from tickerloom.settings import DEFAULT_MAX_RETRIES, resolve_asset_types
from tickerloom.sources.tables import Feeds
from tickerloom.storage.base import DirectoryStore
from tickerloom.storage.versions import SnapshotTable
from tickerloom.workspace import temporary_tables

log = logging.getLogger(__name__)


class RunCheckpoint:
    """Persistent state for one run date: the candidate snapshot and the completed asset types."""

    def __init__(self, spark: SparkSession, root: files.Location, run_date: dt.date):
        self.spark = spark
        self.run_date = run_date
        checkpoint_dir = files.join(root, run_date.isoformat())
        self._finished = files.join(checkpoint_dir, "finished")
        self._candidates = SnapshotTable(
            spark,
            files.join(checkpoint_dir, "candidates"),
            schema_of(type=STRING, symbol=STRING),
        )

    def has_begun(self) -> bool:
        """Return whether the run has already been started."""
        return self._candidates.versions.latest() is not None

    def candidates(self, feeds: Feeds, store: DirectoryStore) -> DataFrame:
        """Return the run's candidates, which are snapshotted on the first attempt."""
        if not self.has_begun():
            self._candidates.replace(find_candidates(feeds, store.read()))
        return self._candidates.read()

    def finished(self) -> list[str]:
        """Return the asset types marked as complete."""
        return files.list_names(self.spark, self._finished)

    def record(self, asset_type: str) -> None:
        """Mark an asset type as complete."""
        files.create_text(self.spark, files.join(self._finished, asset_type))


def save_pending_types(
    feeds: Feeds,
    store: DirectoryStore,
    ledger: RunCheckpoint,
    types: str | Iterable[str] | None = None,
    max_retries: int = DEFAULT_MAX_RETRIES,
) -> Iterator[tuple[str, int]]:
    """Save each pending type, yield it with its new row count, then mark it as complete.

    A pending type may already be fully or partially saved. Only rows missing from the store are
    written, so the result always matches that of an uninterrupted run.
    """
    finished = ledger.finished()
    pending = [
        asset_type
        for asset_type in resolve_asset_types(types)
        if asset_type not in finished
    ]
    log.info("Types already finished: %s; still to do: %s", finished, pending)
    if not pending:
        return
    store.recover()
    is_restart = ledger.has_begun()
    candidates = of_types(ledger.candidates(feeds, store), pending)
    new_rows = with_added_date(
        merge_responses(feeds, candidates, max_retries), ledger.run_date
    )
    staged = store.stage(store.lacking(new_rows, pending) if is_restart else new_rows)
    for asset_type in pending:
        counts = store.append(staged, [asset_type])
        yield from report_new_rows(counts, [asset_type]).items()
        ledger.record(asset_type)


@temporary_tables()
def resumable_refresh(
    feeds: Feeds,
    store: DirectoryStore,
    ledger: RunCheckpoint,
    types: str | Iterable[str] | None = None,
    max_retries: int = DEFAULT_MAX_RETRIES,
) -> dict[str, int]:
    """Start or resume a checkpointed run and return the row count this call added per type."""
    return dict(save_pending_types(feeds, store, ledger, types, max_retries))
