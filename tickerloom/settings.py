"""Run settings, loaded from options or a TOML file and validated before anything is written."""

import datetime as dt
import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import MISSING, dataclass, fields
from typing import Any

from pyspark.sql import SparkSession

from tickerloom import files
from tickerloom.schemas import ASSET_TYPES

DEFAULT_BATCH_SIZE = 1_000
DEFAULT_MAX_RETRIES = 5
DEFAULT_DATABASE = "instruments"
STORAGE_TYPES = ("dataset", "tables")
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# Maps each (section, key) in a settings file to its RunSettings field.
_FILE_KEYS = {
    ("run", "types"): "types",
    ("run", "query_length"): "query_length",
    ("run", "batch_size"): "batch_size",
    ("run", "max_retries"): "max_retries",
    ("storage", "type"): "storage_type",
    ("storage", "path"): "storage_path",
    ("storage", "database"): "database",
    ("schedule", "days"): "weekdays",
    ("schedule", "query_length"): "query_length_by_weekday",
    ("log", "path"): "log_path",
}


class SettingsError(ValueError):
    """Raised when a setting is missing, unknown or invalid."""


def parse_list(values: str | Iterable[str]) -> tuple[str, ...]:
    """Return the distinct items of a comma-separated string or iterable, in order and untrimmed."""
    return tuple(
        dict.fromkeys(values.split(",") if isinstance(values, str) else values)
    )


def resolve_asset_types(types: str | Iterable[str] | None) -> tuple[str, ...]:
    """Validate and return the selected asset types, defaulting to all of them."""
    if types is None or types == "":
        return ASSET_TYPES
    try:
        selected_types = parse_list(types)
    except TypeError:
        raise SettingsError(f"types must be a list of names, not {types!r}.") from None
    unknown = [name for name in selected_types if name not in ASSET_TYPES]
    if unknown:
        raise SettingsError(
            f"Unknown asset types {unknown}; choose from {list(ASSET_TYPES)}."
        )
    return selected_types or ASSET_TYPES


def require_at_least(minimum: int, **values: Any) -> None:
    """Raise :class:`SettingsError` unless every value is an integer of at least ``minimum``."""
    for name, value in values.items():
        if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
            raise SettingsError(
                f"{name} must be a whole number from {minimum}, not {value!r}."
            )


@dataclass(frozen=True)
class RunSettings:
    """Scope, storage and schedule settings for a run.

    ``storage_type`` is ``dataset`` for partitioned Parquet or ``tables`` for one table per asset
    type in ``database``. ``query_length``, if set, limits hits to keywords up to that length.
    Responses are used only if their attempt number is below ``max_retries``. Scheduled runs execute
    on ``weekdays``, each of which may override the query length, and log their keywords in batches
    of ``batch_size``. ``log_path`` is the output folder for the run log.
    """

    storage_path: files.Location
    types: tuple[str, ...] = ASSET_TYPES
    query_length: int | None = None
    max_retries: int = DEFAULT_MAX_RETRIES
    storage_type: str = "dataset"
    database: str = DEFAULT_DATABASE
    batch_size: int = DEFAULT_BATCH_SIZE
    weekdays: tuple[str, ...] = WEEKDAYS
    query_length_by_weekday: Mapping[str, int] | None = None
    log_path: files.Location | None = None

    def __post_init__(self):
        object.__setattr__(self, "types", resolve_asset_types(self.types))
        if self.query_length is not None:
            require_at_least(1, query_length=self.query_length)
        require_at_least(2, max_retries=self.max_retries)
        require_at_least(1, batch_size=self.batch_size)
        self._check_schedule()
        for name in (
            "storage_path",
            "database",
            *["log_path"] * (self.log_path is not None),
        ):
            value = getattr(self, name)
            if not isinstance(value, files.Location) or not value:
                raise SettingsError(
                    f"{name} must be text that is not empty, not {value!r}."
                )
        if self.storage_type not in STORAGE_TYPES:
            raise SettingsError(f"storage_type must be one of {list(STORAGE_TYPES)}.")

    def _check_schedule(self) -> None:
        days = self.weekdays
        if not isinstance(days, list | tuple) or any(
            day not in WEEKDAYS for day in days
        ):
            raise SettingsError(
                f"weekdays must be a list out of {list(WEEKDAYS)}, not {days!r}."
            )
        if (lengths := self.query_length_by_weekday) is not None:
            if not isinstance(lengths, Mapping) or any(
                day not in days for day in lengths
            ):
                raise SettingsError(
                    f"Query lengths go by scheduled weekdays, not {lengths!r}."
                )
            require_at_least(1, **lengths)

    def is_scheduled(self, day: dt.date) -> bool:
        """Return whether a run is scheduled on ``day``."""
        return WEEKDAYS[day.weekday()] in self.weekdays

    def query_length_on(self, day: dt.date) -> int | None:
        """Return the query length for the weekday of ``day``, falling back to ``query_length``."""
        return (self.query_length_by_weekday or {}).get(
            WEEKDAYS[day.weekday()], self.query_length
        )


def parse_settings(text: str) -> dict[str, Any]:
    """Parse a TOML document into a dict of settings keyed by option name."""
    try:
        document = tomllib.loads(text)
    except tomllib.TOMLDecodeError as error:
        raise SettingsError(f"The settings file is not valid TOML: {error}") from error
    values = {}
    for section, entries in document.items():
        if not isinstance(entries, Mapping):
            raise SettingsError(f"{section} must stand in a section, such as [run].")
        for key, value in entries.items():
            if (section, key) not in _FILE_KEYS:
                raise SettingsError(f"Unknown setting {section}.{key}.")
            values[_FILE_KEYS[section, key]] = value
    return values


def resolve_settings(
    spark: SparkSession, settings_file: files.Location | None = None, **options: Any
) -> RunSettings:
    """Merge options with a settings file; values in the file take precedence."""
    values = {name: value for name, value in options.items() if value is not None}
    if settings_file is not None:
        if not files.exists(spark, settings_file):
            raise SettingsError(f"The settings file {settings_file} does not exist.")
        values |= parse_settings(files.read_text(spark, settings_file))
    defaults = {field.name: field.default for field in fields(RunSettings)}
    if unknown := sorted(values.keys() - defaults.keys()):
        raise SettingsError(f"Unknown settings: {', '.join(unknown)}.")
    if missing := [
        name for name, value in (defaults | values).items() if value is MISSING
    ]:
        raise SettingsError(f"Missing settings: {', '.join(missing)}.")
    return RunSettings(**values)
