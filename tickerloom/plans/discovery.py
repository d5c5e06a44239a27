"""Discovery of candidates (new, valid symbols per asset type) from search hits or user lists."""

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.conversions import to_utc_date
from tickerloom.functions.keywords import is_keyword
from tickerloom.operators.picking import first_per_key
from tickerloom.operators.running import OrderedGroups
from tickerloom.plans.directory import of_types
from tickerloom.schemas import ASSET_TYPES, INSTRUMENT_KEY
from tickerloom.settings import WEEKDAYS, RunSettings
from tickerloom.sources.tables import Feeds

# Maximum number of symbols per quote request.
QUOTE_CHUNK_SIZE = 500


def fetched_on(weekdays: Iterable[str]) -> Column:
    """Return a predicate for rows fetched on any of the given days of the week, in UTC."""
    return F.weekday(to_utc_date("fetched_at")).isin(
        [WEEKDAYS.index(day) for day in weekdays]
    )


def configured_hits(hits: DataFrame, settings: RunSettings) -> DataFrame:
    """Filter batch or streaming hits by the query length limit configured for their weekday."""
    max_length = settings.query_length
    condition = F.lit(True) if max_length is None else is_keyword("query", max_length)
    for day, max_length in (settings.query_length_by_weekday or {}).items():
        condition = F.when(
            fetched_on([day]), is_keyword("query", max_length)
        ).otherwise(condition)
    return hits.filter(condition)


def hits_between(
    hits: DataFrame, start_date: dt.date | None, end_date: dt.date | None
) -> DataFrame:
    """Keep the hits fetched within an inclusive UTC date range; either bound may be ``None``."""
    fetched_at = F.col("fetched_at")
    if start_date is not None:
        hits = hits.filter(
            fetched_at >= dt.datetime.combine(start_date, dt.time.min, dt.UTC)
        )
    if end_date is not None:
        hits = hits.filter(
            fetched_at <= dt.datetime.combine(end_date, dt.time.max, dt.UTC)
        )
    return hits


def first_hits(hits: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate hits by search type and listing, keeping the first hit's pos, name and type."""
    renamed = hits.withColumnsRenamed({"short_name": "name", "quote_type": "type"})
    keys = ["search_type", "symbol", "exchange", *extra_keys]
    return first_per_key(renamed, keys, ["pos"], ["pos", "name", "type"])


def symbol_hits(hits: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """Return the hits with a non-null symbol, renaming ``search_type`` to ``type``."""
    hits_with_symbol = hits.filter("symbol IS NOT NULL").withColumnRenamed(
        "search_type", "type"
    )
    return of_types(hits_with_symbol, types)


def found_symbols(
    hits: DataFrame, types: Sequence[str] | None = ASSET_TYPES
) -> DataFrame:
    """Return the distinct (type, symbol) pairs found by searches for the given types."""
    return symbol_hits(hits, types).select(*INSTRUMENT_KEY).distinct()


def exclude_stored(pairs: DataFrame, directory: DataFrame) -> DataFrame:
    """Filter distinct (type, symbol) pairs to those not already in the directory."""
    return pairs.join(
        directory.select(*INSTRUMENT_KEY).distinct(), list(INSTRUMENT_KEY), "left_anti"
    )


def filter_ever_valid(pairs: DataFrame, checks: DataFrame) -> DataFrame:
    """Filter distinct (type, symbol) pairs to symbols that passed validation at least once."""
    return pairs.join(
        checks.filter("valid").select("symbol").distinct(), "symbol", "left_semi"
    )


def filter_candidates(
    pairs: DataFrame, directory: DataFrame, checks: DataFrame
) -> DataFrame:
    """Keep the pairs eligible for enrichment: valid and not yet stored under their type."""
    return filter_ever_valid(exclude_stored(pairs, directory), checks).select(
        *pairs.columns
    )


def find_candidates(
    feeds: Feeds, directory: DataFrame, types: Sequence[str] = ASSET_TYPES
) -> DataFrame:
    """Return the (type, symbol) candidates among the search hits."""
    return filter_candidates(
        found_symbols(feeds.search_hits, types), directory, feeds.symbol_checks
    )


def assign_request_chunks(
    candidates: DataFrame, chunk_size: int = QUOTE_CHUNK_SIZE
) -> DataFrame:
    """Assign a row number (``place``) and request ``chunk`` within each type, ordered by symbol."""
    ranked = (
        OrderedGroups.of(candidates, ["type"], ["symbol"])
        .running_sum("place", F.lit(1))
        .rows
    )
    return ranked.selectExpr(
        *INSTRUMENT_KEY, "place", f"(place - 1) DIV {chunk_size} + 1 AS chunk"
    )
