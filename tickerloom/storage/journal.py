"""Marker files in a store's root that let a later job detect and recover interrupted appends.

An append commits file by file, and a partially written symbol already counts as stored. The store
alone therefore cannot show which rows a failed job did not write; recovery needs its staged rows.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tickerloom import files
from tickerloom.workspace import WorkTable

_BEGUN, _RECOVERED = "_APPENDING-", "_RECOVERED-"


@contextmanager
def noted_append(root: str, staged: WorkTable) -> Iterator[None]:
    """Mark an append of ``staged`` as in progress, keeping the marker and table if it fails."""
    spark = staged.rows.sparkSession
    marker_path = files.join(root, _BEGUN + uuid.uuid4().hex)
    staged.keep = True
    files.create_text(spark, marker_path, files.qualified(spark, staged.folder))
    yield
    file_system, hadoop_path = files.resolve(spark, marker_path)
    staged.keep = not file_system.delete(hadoop_path, False)


def unfinished_appends(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield the staging path of each interrupted append, then mark it as recovered."""
    names = files.list_names(spark, root)
    for name in names:
        recovered_marker = _RECOVERED + name.removeprefix(_BEGUN)
        if not name.startswith(_BEGUN) or recovered_marker in names:
            continue
        marker_path = files.join(root, name)
        # An empty marker means the job failed while writing it, before the append started.
        if staging_path := files.read_text(spark, marker_path):
            if not files.exists(spark, staging_path):
                raise FileNotFoundError(
                    f"An append was cut short and its rows in {staging_path} are gone, so some symbols "
                    f"may lack listings. Remove {marker_path} to go on without them."
                )
            yield staging_path
        files.create_text(spark, files.join(root, recovered_marker))
