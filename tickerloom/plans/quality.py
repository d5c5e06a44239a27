"""Data quality checks for the directory and imputation of missing values from existing rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.text import empty_to_null, is_null_or_empty
from tickerloom.operators.joins import anti_join, flag_matching, splittable_join
from tickerloom.operators.picking import ascending, first_per_key, date_descending
from tickerloom.plans.directory import select_equities
from tickerloom.schemas import ASSET_TYPES, IDENTITY_COLUMNS, INSTRUMENT_KEY, TIMESTAMP

# Columns that are functionally dependent on industry or sector.
TAXONOMY = {
    "industry": ("industry_disp", "industry_key"),
    "sector": ("sector_disp", "sector_key"),
}


def audit_directory(directory: DataFrame) -> DataFrame:
    """Count the rows that violate each data quality rule, per instrument."""
    rules = {
        "unknown_type": ~F.col("type").isin(*ASSET_TYPES),
        "no_exchange": is_null_or_empty("exchange"),
        "no_market": is_null_or_empty("market"),
        "no_name": is_null_or_empty("short_name") & is_null_or_empty("long_name"),
        "repeated_identity": F.col("count") > 1,
        "several_types": F.col("has_other_type"),
        "unknown_underlying": ~is_null_or_empty("underlying_symbol")
        & ~F.col("underlying_stored"),
    }
    # The rules depend only on identity columns, so evaluate them once per distinct identity.
    identities = directory.groupBy(*IDENTITY_COLUMNS).count()
    type_counts = directory.groupBy("symbol").agg(
        F.count_distinct("type").alias("types")
    )
    identities = flag_matching(
        identities, type_counts.filter("types > 1"), ["symbol"], "has_other_type"
    )
    symbols = directory.selectExpr("symbol AS underlying_symbol")
    identities = flag_matching(
        identities, symbols, ["underlying_symbol"], "underlying_stored"
    )
    violations = F.array(
        *[F.when(condition, rule) for rule, condition in rules.items()]
    )
    return (
        identities.withColumn("rule", F.explode(violations))
        .filter("rule IS NOT NULL")
        .groupBy(*INSTRUMENT_KEY, "rule")
        .agg(F.sum("count").alias("bad_rows"))
    )


def measure_completeness(directory: DataFrame) -> DataFrame:
    """Compute null, empty and exact distinct counts and the fill rate per type and column."""
    # Local times are ambiguous when DST ends, so compare timestamps as epoch microseconds.
    string_casts = {
        field.name: (F.unix_micros if field.dataType == TIMESTAMP else F.col)(
            field.name
        ).cast("string")
        for field in directory.schema
        if field.name != "type"
    }
    return (
        directory.withColumns(string_casts)
        .unpivot("type", list(string_casts), "column_name", "value")
        .groupBy("type", "column_name", "value")
        .count()
        .groupBy("type", "column_name")
        .agg(
            F.sum("count").alias("total_rows"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS null_rows"),
            F.expr("sum(IF(value = '', count, 0)) AS empty_rows"),
            F.count("value").alias("distinct_values"),
        )
        .withColumn(
            "filled_share", F.expr("(total_rows - null_rows - empty_rows) / total_rows")
        )
    )


def _most_frequent_values(directory: DataFrame, key_col: str) -> DataFrame:
    """Return the mode of each dependent column per industry or sector, as ``usual_*``."""
    counts = (
        directory.filter(~is_null_or_empty(key_col))
        .unpivot(key_col, list(TAXONOMY[key_col]), "column_name", "value")
        .filter(~is_null_or_empty("value"))
        .groupBy(key_col, "column_name", "value")
        .count()
    )
    return counts.groupBy(key_col).agg(
        *[
            F.expr(
                f"min_by(value, struct(-count, value)) FILTER (WHERE column_name = '{name}')"
            ).alias(f"usual_{name}")
            for name in TAXONOMY[key_col]
        ]
    )


def fill_taxonomy(directory: DataFrame) -> DataFrame:
    """Impute missing taxonomy keys and labels with the mode for the same industry or sector.

    Adds ``filled``, the number of values imputed in the row.
    """
    target_cols = [name for names in TAXONOMY.values() for name in names]
    df = directory
    for key_col in TAXONOMY:
        df = splittable_join(
            df, _most_frequent_values(directory, key_col), [key_col], "left"
        )
    num_filled = sum(
        (is_null_or_empty(name) & F.isnotnull(f"usual_{name}")).cast("int")
        for name in target_cols
    )
    values = {
        name: F.coalesce(empty_to_null(name), f"usual_{name}", name)
        for name in target_cols
    }
    return (
        df.withColumn("filled", num_filled)
        .withColumns(values)
        .select(*directory.columns, "filled")
    )


def find_fallback_profiles(directory: DataFrame) -> DataFrame:
    """For each equity without a profile, find the latest profile among the same firm's listings."""
    equities = select_equities(directory)
    profiles = equities.filter(~is_null_or_empty("sector"))
    columns = ["donor_symbol", "sector", "industry", "country", "website"]
    order = [date_descending("added"), ascending(*columns)]
    fallbacks = first_per_key(
        profiles.withColumnRenamed("symbol", "donor_symbol"),
        ["firm"],
        order,
        [*columns, "added"],
    )
    without_profile = anti_join(
        equities.select("symbol", "firm").distinct(), profiles, ["symbol"]
    )
    return first_per_key(
        splittable_join(without_profile, fallbacks, ["firm"], "left"),
        ["symbol"],
        order,
        columns,
    )
