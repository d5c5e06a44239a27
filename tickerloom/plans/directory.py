"""Directory transformations shared by multiple plans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.text import empty_to_null, normalize_text
from tickerloom.schemas import DIRECTORY


def conform_to_schema(rows: DataFrame) -> DataFrame:
    """Cast an externally written directory to the ``DIRECTORY`` schema.

    External files often store employee counts as floats with NaN, or dates as timestamps. Missing
    columns and failed casts become null. A null ``symbol``, ``type`` or ``added`` raises an error.
    """
    columns = []
    for field in DIRECTORY:
        value = F.col(field.name) if field.name in rows.columns else F.lit(None)
        value = value.try_cast(field.dataType)
        if field.name in ("symbol", "type", "added"):
            value = F.coalesce(
                value, F.raise_error(F.lit(f"A row has no usable {field.name}."))
            )
        columns.append(value.alias(field.name))
    return rows.select(*columns)


def of_types(rows: DataFrame, types: Sequence[str] | None) -> DataFrame:
    """Filter rows to the given asset types; ``None`` keeps all rows."""
    return rows if types is None else rows.filter(F.col("type").isin(list(types)))


def nullify_empty_venues(rows: DataFrame) -> DataFrame:
    """Replace an empty market or exchange with null, as a partitioned write does."""
    return rows.withColumns(
        {name: empty_to_null(name) for name in ("market", "exchange")}
    )


def select_equities(directory: DataFrame) -> DataFrame:
    """Return the equity rows with ``firm`` set to the normalized long name, or null if missing."""
    return directory.filter("type = 'equity'").withColumn(
        "firm", normalize_text("long_name")
    )
