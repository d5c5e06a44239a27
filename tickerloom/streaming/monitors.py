"""Monitoring tables maintained by streaming aggregations."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom import files
from tickerloom.plans.requests import request_health
from tickerloom.plans.validity import latest_verdicts
from tickerloom.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP, schema_of
from tickerloom.storage.versions import UpsertTable
from tickerloom.streaming.runner import Inbox, process_available_batches

VALIDITY_SCHEMA = schema_of(
    symbol=STRING,
    valid=BOOLEAN,
    checked_at=TIMESTAMP,
    checks=LONG,
    last_valid_at=TIMESTAMP,
)

REQUEST_HEALTH_SCHEMA = schema_of(
    window_start=TIMESTAMP,
    search_type=STRING,
    requests=LONG,
    answered=LONG,
    throttled=LONG,
    timed_out=LONG,
    mean_elapsed_ms=DOUBLE,
)

# A few partitions suffice: requests are aggregated map-side, and the number of windows does not
# grow with request volume.
_HEALTH_STATE_PARTITIONS = 4


class SymbolValidityMonitor:
    """Tracks the latest validation result for each symbol.

    The state holds one small row per symbol, spread across ``state_partitions`` state stores. The
    default is one state store per shuffle partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: files.Location,
        state_partitions: int | None = None,
    ):
        self._state_partitions = state_partitions
        self._table = UpsertTable(
            spark, files.join(root, "table"), VALIDITY_SCHEMA, ["symbol"]
        )
        self._checkpoint = files.join(root, "checkpoint")

    def catch_up(self, inbox: Inbox) -> None:
        """Process new symbol checks. A late-arriving check never overwrites a newer one."""
        validity_df = latest_verdicts(
            inbox.stream("symbol_checks", self._state_partitions)
        )
        process_available_batches(
            validity_df, self._checkpoint, self._table.upsert, "update"
        )

    def read(self) -> DataFrame:
        """Return one row per symbol."""
        return self._table.read()


class RequestHealthMonitor:
    """Tracks throttling and timeouts per search type in five-minute windows.

    By default all late requests are counted, so the state grows by 288 rows per type per day.
    Setting ``max_lateness``, such as ``"3 days"``, adds a watermark that finalizes older windows
    and evicts them from the state.
    """

    def __init__(
        self, spark: SparkSession, root: files.Location, max_lateness: str | None = None
    ):
        keys = ["window_start", "search_type"]
        self._table = UpsertTable(
            spark, files.join(root, "table"), REQUEST_HEALTH_SCHEMA, keys
        )
        self._checkpoint = files.join(root, "checkpoint")
        self._max_lateness = max_lateness

    def catch_up(self, inbox: Inbox) -> None:
        """Process new requests and update the affected windows."""
        requests_df = inbox.stream("search_requests", _HEALTH_STATE_PARTITIONS)
        if self._max_lateness is not None:
            requests_df = requests_df.withWatermark("sent_at", self._max_lateness)
        process_available_batches(
            request_health(requests_df), self._checkpoint, self._table.upsert, "update"
        )

    def read(self) -> DataFrame:
        """Return one row per window and search type."""
        return self._table.read()
