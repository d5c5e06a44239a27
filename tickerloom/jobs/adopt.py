"""Import an externally built instrument directory."""

from collections.abc import Iterable

from tickerloom import files
from tickerloom.plans.directory import conform_to_schema, of_types
from tickerloom.session import with_conf
from tickerloom.settings import resolve_asset_types
from tickerloom.storage.base import DirectoryStore
from tickerloom.storage.dataset import resolve_current_root

_SOURCE_READ_CONF = {
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}


def import_directory(
    source: files.Location,
    store: DirectoryStore,
    types: str | Iterable[str] | None = None,
) -> dict[str, int]:
    """Import a Parquet file or dataset, preserving its dates; return the saved row count per type.

    The source may be partitioned and its files may have different columns. The import is idempotent
    and does not modify the source. A compacted dataset is read from its new root.
    """
    reader = with_conf(store.spark, _SOURCE_READ_CONF).read
    df = conform_to_schema(
        reader.parquet(resolve_current_root(store.spark, source), mergeSchema=True)
    )
    return store.save(of_types(df, resolve_asset_types(types)))
