"""Merging descriptions, quotes and profiles into directory rows.

In each source only a symbol's first answering attempt counts. Descriptions pair with quotes by
listing, and a row without a partner stays, half filled. Each result gets every profile of its
symbol; a profile alone gives no row. Copies are dropped on each side before the joins, so answers
that were delivered many times do not multiply each other. No step needs all answers of a symbol in
one task: attempts are chosen by a partial aggregation, and every join can be split.
"""

import datetime as dt
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import splittable_full_join, splittable_join
from tickerloom.plans.answers import (
    DESCRIPTION_COLUMNS,
    QUOTE_COLUMNS,
    as_descriptions,
    as_profiles,
    as_quotes,
    filter_within_retry_limit,
)
from tickerloom.plans.directory import of_types
from tickerloom.schemas import (
    ASSET_TYPES,
    DIRECTORY_COLUMNS,
    LISTING_KEY,
    PROFILE_COLUMNS,
)
from tickerloom.settings import DEFAULT_MAX_RETRIES
from tickerloom.sources.tables import Responses
from tickerloom.workspace import materialize

# For each describing source, how its rows get the directory's columns, and which these are.
_SOURCES = {
    "quote_types": (as_descriptions, DESCRIPTION_COLUMNS),
    "market_quotes": (as_quotes, QUOTE_COLUMNS),
    "company_profiles": (as_profiles, ("symbol", *PROFILE_COLUMNS)),
}

IS_PROFILE = "source = 'company_profiles'"


def union_responses(
    answers: Responses,
    max_retries: int = DEFAULT_MAX_RETRIES,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Put the timely answers of all three sources, tables or streams, below each other.

    A row has its ``source``, its ``attempt``, the ``carried`` columns and the directory's columns,
    of which those of the other sources are null.
    """
    parts = [
        convert(
            filter_within_retry_limit(getattr(answers, source), max_retries)
        ).selectExpr(f"'{source}' AS source", "attempt", *carried, *columns)
        for source, (convert, columns) in _SOURCES.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)


def first_attempt_responses(
    stacked: DataFrame, wanted: DataFrame | None = None
) -> DataFrame:
    """Write out the distinct answers of each symbol's first attempt in each source.

    ``wanted`` narrows them to its (type, symbol) pairs. An answer of another type still takes part
    in deciding which attempt was first.
    """
    firsts = stacked.groupBy("symbol").agg(
        *(
            F.expr(f"min(attempt) FILTER (WHERE source = '{name}') AS {name}")
            for name in _SOURCES
        )
    )
    counts = " OR ".join(f"source = '{name}' AND attempt = {name}" for name in _SOURCES)
    if wanted is not None:
        types = wanted.groupBy("symbol").agg(F.collect_set("type").alias("types"))
        # With a measured size, few wanted symbols are broadcast and no other answer is shuffled.
        firsts = materialize(firsts.join(types, "symbol"), "first-attempts")
        counts = f"({counts}) AND ({IS_PROFILE} OR array_contains(types, type))"
    counting = (
        splittable_join(stacked, firsts, ["symbol"])
        .filter(counts)
        .select(*stacked.columns)
    )
    return materialize(
        counting.drop("attempt").distinct(), "answers", partition_by=["source"]
    )


def combine_responses(
    counting: DataFrame, profile_key: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Merge distinct stacked answers, all of which count, into distinct directory rows."""
    descriptions, quotes, profiles = (
        counting.filter(F.col("source") == source).select(
            *dict.fromkeys([*columns, *profile_key])
        )
        for source, (_, columns) in _SOURCES.items()
    )
    listings = splittable_full_join(descriptions, quotes, LISTING_KEY)
    return splittable_join(listings, profiles, profile_key, "left").distinct()


def merge_responses(
    answers: Responses,
    candidates: DataFrame | None = None,
    max_retries: int = DEFAULT_MAX_RETRIES,
) -> DataFrame:
    """Return the distinct merged rows whose (type, symbol) is a candidate, by default all."""
    return combine_responses(
        first_attempt_responses(union_responses(answers, max_retries), candidates)
    )


def enrich_all(
    answers: Responses,
    types: Sequence[str] = ASSET_TYPES,
    max_retries: int = DEFAULT_MAX_RETRIES,
) -> DataFrame:
    """Return the merged rows of every answered symbol of the given types, stored or not."""
    return of_types(merge_responses(answers, max_retries=max_retries), types)


def added_date_column(run_date: dt.date | None = None) -> Column:
    """The ``added`` column of a run: its date, by default today in UTC."""
    return F.lit(run_date or dt.datetime.now(dt.UTC).date()).alias("added")


def with_added_date(rows: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Date merged rows and put their columns in the directory's order."""
    return rows.select("*", added_date_column(run_date)).selectExpr(*DIRECTORY_COLUMNS)
