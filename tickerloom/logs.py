"""Structured run logging: one JSON object per record, in the schema used by the run reports."""

import datetime as dt
import json
import logging
import secrets
import threading
import time
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerloom import files
from tickerloom.schemas import DATE, RUN_LOG, schema_of
from tickerloom.settings import RunSettings
from tickerloom.sources.tables import empty_table

log = logging.getLogger(__name__)

DATED_RUN_LOG = StructType([*RUN_LOG, *schema_of(run_day=DATE)])

# Log level of the final record of a successful run.
SUCCESS = logging.INFO + 5

# Use a random id because OS process ids are reused and several machines may write to one log.
PROCESS_ID = secrets.randbits(53)

_TOP_LEVEL_FIELDS = ("log_id", "run_day")
_RESERVED_FIELDS = {
    *vars(logging.makeLogRecord({})),
    "message",
    "asctime",
    *_TOP_LEVEL_FIELDS,
}


class _LogIdGenerator:
    """Generates monotonically increasing ids, clock-based to avoid collisions between processes."""

    def __init__(self):
        self._lock = threading.Lock()
        self._next = 0

    def reserve(self, count: int = 1) -> int:
        """Reserve ``count`` consecutive ids and return the first."""
        with self._lock:
            first_id = max(self._next, time.time_ns())
            self._next = first_id + count
        return first_id


reserve_log_ids = _LogIdGenerator().reserve


class JsonFormatter(logging.Formatter):
    """Formats a record as JSON in the run log schema, with custom fields nested under ``extra``."""

    def format(self, record: logging.LogRecord) -> str:
        fields = vars(record)
        fields.setdefault("log_id", reserve_log_ids())
        entry = {
            **{name: fields.get(name) for name in _TOP_LEVEL_FIELDS},
            "process_id": PROCESS_ID,
            "logged_at": dt.datetime.fromtimestamp(record.created, dt.UTC).isoformat(),
            "level": "SUCCESS" if record.levelno == SUCCESS else record.levelname,
            "message": record.getMessage(),
            "extra": {
                name: value
                for name, value in fields.items()
                if name not in _RESERVED_FIELDS
            },
        }
        return json.dumps(entry, default=str)


class _FolderHandler(logging.Handler):
    """Writes each record to a separate file, since object stores do not support appends."""

    def __init__(self, spark: SparkSession, folder: files.Location):
        super().__init__()
        self.spark = spark
        self.folder = folder

    def emit(self, record: logging.LogRecord) -> None:
        line = self.format(record)
        filename = f"{record.log_id}-{PROCESS_ID}.json"
        files.create_text(self.spark, files.join(self.folder, filename), f"{line}\n")


@contextmanager
def _attach_handler(handler: logging.Handler) -> Iterator[None]:
    handler.setFormatter(JsonFormatter())
    logger = logging.getLogger("tickerloom")
    previous_level = logger.level
    logger.setLevel(logging.INFO)
    logger.addHandler(handler)
    try:
        yield
    finally:
        logger.removeHandler(handler)
        logger.setLevel(previous_level)
        handler.close()


def json_log(log_file: str | None = None):
    """Return a context manager that appends the library's JSON logs to a local file or stderr."""
    if log_file:
        return _attach_handler(logging.FileHandler(log_file, encoding="utf-8"))
    return _attach_handler(logging.StreamHandler())


@contextmanager
def logged_run(
    spark: SparkSession, settings: RunSettings, run_day: dt.date | None = None
) -> Iterator[None]:
    """Log the start of a run with its settings, then its success or failure.

    If ``log_path`` is set, all the run's records are also written there. A process executes one run
    at a time. A query length of 0 in the start record means hits are not filtered by query length.
    """
    run_day = run_day or dt.datetime.now(dt.UTC).date()
    start_fields = {
        "run_day": run_day,
        "query_length": settings.query_length_on(run_day) or 0,
    }
    with ExitStack() as handlers:
        if settings.log_path is not None:
            handlers.enter_context(
                _attach_handler(_FolderHandler(spark, settings.log_path))
            )
        log.info("Run opened", extra=asdict(settings) | start_fields)
        try:
            yield
        except Exception as error:
            log.error("Run failed: %s", error)
            raise
        log.log(SUCCESS, "Run finished")


def read_run_log(spark: SparkSession, location: files.Location) -> DataFrame:
    """Read a log file or folder as a ``run_log`` table with ``run_day``; empty if it is missing."""
    if not files.exists(spark, location):
        return empty_table(spark, DATED_RUN_LOG)
    return spark.read.schema(DATED_RUN_LOG).json(files.join(location))
