"""Dry runs of merges and saves, to catch incomplete rows before they reach the directory."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.conversions import to_utc_date
from tickerloom.functions.text import empty_to_null
from tickerloom.operators.joins import anti_join, flag_matching, splittable_join
from tickerloom.operators.picking import descending, first_per_key, timestamp_descending
from tickerloom.plans.answers import (
    DESCRIPTION_COLUMNS,
    QUOTE_COLUMNS,
    as_descriptions,
    as_quotes,
    clean_descriptions,
    clean_quotes,
)
from tickerloom.plans.directory import nullify_empty_venues
from tickerloom.plans.enrichment import enrich_all
from tickerloom.plans.history import latest_versions
from tickerloom.schemas import (
    ASSET_TYPES,
    DIRECTORY,
    IDENTITY_COLUMNS,
    INSTRUMENT_KEY,
    LISTING_KEY,
    PROFILE_COLUMNS,
    STRING,
)
from tickerloom.settings import DEFAULT_MAX_RETRIES
from tickerloom.sources.tables import Responses
from tickerloom.workspace import materialize

# An identity's change kind is determined by the first of these keys with no match in the directory.
_KEYS_BY_CHANGE_KIND = {
    "new_symbol": ("symbol",),
    "new_type": INSTRUMENT_KEY,
    "new_exchange": LISTING_KEY,
    "changed": IDENTITY_COLUMNS,
}


def _unpaired(left: DataFrame, right: DataFrame, side: str) -> DataFrame:
    unmatched = anti_join(left, right, LISTING_KEY)
    unmatched = flag_matching(unmatched, right, ["symbol"], "same_symbol")
    unmatched = flag_matching(unmatched, right, ["symbol", "exchange"], "same_exchange")
    reason = F.expr(
        "CASE WHEN same_exchange THEN 'type' WHEN same_symbol THEN 'exchange' ELSE 'no_answer' END"
    )
    return unmatched.select(
        *left.columns, F.lit(side).alias("side"), reason.alias("reason")
    )


def explain_pairing(
    responses: Responses, max_retries: int = DEFAULT_MAX_RETRIES
) -> DataFrame:
    """Join descriptions to quotes and report the reason for each unmatched row.

    ``side`` is ``both`` or the source of an unmatched row. ``reason`` is ``no_answer`` if the other
    source lacks the symbol, otherwise the mismatched join key: ``exchange`` or ``type``.
    """
    join_keys = ["symbol", "exchange", "type"]
    descriptions = clean_descriptions(responses.quote_types, max_retries)
    descriptions = materialize(
        descriptions.select(*join_keys, "short_name", "long_name").distinct(),
        "descriptions",
    )
    quotes = clean_quotes(responses.market_quotes, max_retries)
    quotes = materialize(
        quotes.select(*join_keys, "currency", "market").distinct(), "quotes"
    )
    return (
        splittable_join(descriptions, quotes, join_keys)
        .withColumn("side", F.lit("both"))
        .unionByName(
            _unpaired(descriptions, quotes, "quote_types"), allowMissingColumns=True
        )
        .unionByName(
            _unpaired(quotes, descriptions, "market_quotes"), allowMissingColumns=True
        )
    )


def _with_prefixes(df: DataFrame) -> DataFrame:
    """Explode each identity into increasingly long key prefixes, one row per change kind."""
    prefixes = F.array(
        *(F.array(*columns) for columns in _KEYS_BY_CHANGE_KIND.values())
    )
    prefixes = F.posexplode(prefixes).alias("depth", "prefix")
    return nullify_empty_venues(df).select(*IDENTITY_COLUMNS, prefixes)


def preview_save(
    responses: Responses,
    directory: DataFrame,
    types: Sequence[str] = ASSET_TYPES,
    max_retries: int = DEFAULT_MAX_RETRIES,
) -> DataFrame:
    """List the identities that saving all responses would append, each with its change kind.

    ``kind`` is ``new_symbol``, ``new_type``, ``new_exchange`` or, for a known listing, ``changed``.
    """
    without_profiles = replace(
        responses, company_profiles=responses.company_profiles.limit(0)
    )
    incoming = _with_prefixes(enrich_all(without_profiles, types, max_retries))
    existing = (
        _with_prefixes(directory).selectExpr("prefix", "depth + 1 AS known").distinct()
    )
    return (
        splittable_join(incoming, existing, ["prefix"], "left")
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.expr("coalesce(max(known), 0) AS known"))
        .withColumn("kind", F.get(F.lit(list(_KEYS_BY_CHANGE_KIND)), "known"))
        .filter("kind IS NOT NULL")
        .drop("known")
    )


def _latest_values(
    responses: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each key's latest response as ``fetched_at`` and an ``answered`` map of strings."""
    string_cols = [
        col for col in columns if DIRECTORY[col].dataType == STRING and col not in keys
    ]
    order = [timestamp_descending("fetched_at"), descending("pos")]
    return first_per_key(responses, keys, order, [*string_cols, "fetched_at"]).select(
        *keys,
        F.map_from_arrays(F.lit(string_cols), F.array(*string_cols)).alias("answered"),
        "fetched_at",
    )


def find_stale_values(responses: Responses, directory: DataFrame) -> DataFrame:
    """Compare each stored listing's string columns with its latest response from each source.

    Runs skip stored symbols and saves compare only identity columns, so these differences are never
    written automatically. ``kind`` is ``changed`` if the response differs from a stored value and
    ``gap`` if it supplies a missing one. Null or empty response values are ignored, as are
    responses fetched before the date the listing was stored.
    """
    string_cols = [field.name for field in DIRECTORY if field.dataType == STRING]
    values = F.map_from_arrays(F.lit(string_cols), F.array(*string_cols)).alias(
        "stored"
    )
    latest = materialize(
        latest_versions(directory).select(*LISTING_KEY, "added", values), "latest"
    )
    venue = {"exchange": empty_to_null("exchange")}
    sources = [
        (
            as_descriptions(responses.quote_types).withColumns(venue),
            LISTING_KEY,
            DESCRIPTION_COLUMNS,
        ),
        (
            as_quotes(responses.market_quotes).withColumns(venue),
            LISTING_KEY,
            QUOTE_COLUMNS,
        ),
        (responses.company_profiles, ["symbol"], PROFILE_COLUMNS),
    ]
    joined_sources = [
        splittable_join(
            latest, _latest_values(df, keys, columns), keys, match_nulls=True
        )
        for df, keys, columns in sources
    ]
    return (
        reduce(DataFrame.union, joined_sources)
        .filter(to_utc_date("fetched_at") >= F.col("added"))
        .select("*", F.explode("answered").alias("column_name", "answered_value"))
        .withColumn("stored_value", F.expr("nullif(stored[column_name], '')"))
        .filter("answered_value != '' AND NOT answered_value <=> stored_value")
        .selectExpr(
            *(*LISTING_KEY, "column_name", "stored_value", "answered_value"),
            "fetched_at AS answered_at",
            "IF(stored_value IS NULL, 'gap', 'changed') AS kind",
        )
    )
