"""Exactly-once appends to the directory, with recovery from partial writes."""

from pyspark.sql import DataFrame

from tickerloom import files
from tickerloom.schemas import DIRECTORY
from tickerloom.storage.base import DirectoryStore
from tickerloom.storage.versions import BATCH_ID, BatchTable


class Outbox:
    """A write-ahead log that records each batch before it is appended to the store.

    After a partial append, the store alone cannot identify the missing rows, because a symbol
    counts as stored once any of its rows exist. The log holds the complete batch. Recovery needs
    only the last logged batch.
    """

    def __init__(self, store: DirectoryStore, root: files.Location):
        self._store = store
        self._batches = BatchTable(store.spark, root, DIRECTORY)

    def last_batch(self) -> int | None:
        """Return the ID of the last logged batch, or None if the log is empty."""
        return max(self._batches.batch_ids(), default=None)

    def sent(self, start_batch_id: int = 0) -> DataFrame:
        """Return the rows logged from ``start_batch_id`` onward."""
        return self._batches.read(start_batch_id).drop(BATCH_ID)

    def send(self, df: DataFrame, batch_id: int) -> dict[str, int]:
        """Log a new batch's distinct rows, append them to the store and return counts per type."""
        self._batches.append(self._store.as_stored(df).distinct(), batch_id)
        return self._store.append(self.sent(batch_id))

    def complete_last(self) -> dict[str, int]:
        """Append the last batch's missing rows to the store and return counts per type."""
        if (last_batch_id := self.last_batch()) is None:
            return {}
        return self._store.add(self._store.lacking(self.sent(last_batch_id)))
