"""Export the directory as CSV or JSON Lines, partitioned by asset type."""

import json
import logging
import posixpath
from collections.abc import Iterable
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import files
from tickerloom.schemas import DIRECTORY, DIRECTORY_COLUMNS
from tickerloom.settings import SettingsError, resolve_asset_types
from tickerloom.storage.base import DirectoryStore
from tickerloom.storage.versions import VersionedFolder

log = logging.getLogger(__name__)

# Limit file size because multiline CSV files are not splittable.
ROWS_PER_FILE = 1_000_000

MANIFEST = "current.json"

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Options shared by the reader and writer so that values round-trip unchanged.
FORMAT_OPTIONS = {
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "quoteAll": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {
        **_TIMESTAMP_OPTIONS,
        "ignoreNullFields": "false",
        "maxStringLen": str(2**31 - 1),
    },
}


def export_root(export_path: files.Location) -> str:
    """Return the export path without its extension, ignoring dots in bucket names."""
    path = files.join(export_path)
    return path.removesuffix(posixpath.splitext(urlsplit(path).path)[1])


def export_versions(
    spark: SparkSession, export_path: files.Location, to: str
) -> VersionedFolder:
    """Return the versioned folder holding the current and previous exports for a format."""
    if to not in FORMAT_OPTIONS:
        raise SettingsError(
            f"Unknown export format {to!r}; choose from {list(FORMAT_OPTIONS)}."
        )
    return VersionedFolder(spark, files.join(export_root(export_path), to))


def export(
    store: DirectoryStore,
    export_path: files.Location,
    types: str | Iterable[str] | None = None,
    to: str = "csv",
) -> str:
    """Export the given types, by default all seven, and return the folder that holds them.

    Each type gets a folder ``asset_type=<type>`` whose files have all 30 columns. The new export
    takes the place of the earlier one as a whole, and only once it is complete. Other programs find
    it through ``<export path>/<format>/current.json``, which names its folder, relative to that
    file. CSV cannot tell an empty string from null; JSON can, and writes its nulls out.
    """
    versions = export_versions(store.spark, export_path, to)
    types = resolve_asset_types(types)
    writer = (
        store.read(types)
        .withColumn("asset_type", F.col("type"))
        .write.format(to)
        .options(**FORMAT_OPTIONS[to], maxRecordsPerFile=ROWS_PER_FILE)
        .partitionBy("asset_type")
    )
    folder = versions.publish(writer.save)
    manifest = json.dumps(
        {"folder": posixpath.basename(folder), "format": to, "types": types}
    )
    files.create_text(
        store.spark, files.join(versions.root, MANIFEST), manifest, rewrite=True
    )
    log.info("Exported %s to %s", ", ".join(types), folder)
    return folder


def read_export(
    spark: SparkSession, export_path: files.Location, to: str = "csv"
) -> DataFrame:
    """Read the current export using the directory schema.

    Spark's CSV parser may drop NUL characters even though they are present in the files.
    """
    folder = export_versions(spark, export_path, to).current()
    reader = spark.read.format(to).schema(DIRECTORY).options(**FORMAT_OPTIONS[to])
    return reader.load(folder, mode="FAILFAST").selectExpr(*DIRECTORY_COLUMNS)
