"""Infer ticker symbol changes, which the service's responses do not report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.text import empty_to_null, normalize_text
from tickerloom.operators.graphs import find_roots
from tickerloom.operators.picking import descending, first_per_key, timestamp_descending
from tickerloom.operators.running import OrderedGroups
from tickerloom.plans.validity import filter_conclusive_checks
from tickerloom.workspace import materialize

_LISTING_ATTRIBUTES = ["exchange", "type", "first_traded"]


def _lifetimes(checks: DataFrame) -> DataFrame:
    """Return each symbol's first and last valid times, with ``ended`` set if it is now invalid."""
    valid_at = F.when(F.col("valid"), F.col("fetched_at"))
    lifetimes = (
        filter_conclusive_checks(checks)
        .groupBy("symbol")
        .agg(
            F.min(valid_at).alias("first_valid_at"),
            F.max(valid_at).alias("last_valid_at"),
            F.expr("NOT max_by(valid, struct(fetched_at, pos)) AS ended"),
        )
    )
    return materialize(lifetimes.filter("first_valid_at IS NOT NULL"), "lifetimes")


def _match_keys(descriptions: DataFrame) -> DataFrame:
    """Return each symbol's latest attributes, with its firm ID and name unpivoted into ``firm``."""
    attributes = descriptions.select(
        *("symbol", "fetched_at", "pos"),
        empty_to_null("exchange").alias("exchange"),
        empty_to_null(F.lower("quote_type")).alias("type"),
        F.col("first_trade_date_epoch_utc").alias("first_traded"),
        empty_to_null("message_board_id").alias("id"),
        normalize_text("long_name").alias("name"),
    )
    order = [timestamp_descending("fetched_at"), descending("pos")]
    latest = first_per_key(
        attributes, ["symbol"], order, [*_LISTING_ATTRIBUTES, "id", "name"]
    )
    return latest.unpivot(
        ["symbol", *_LISTING_ATTRIBUTES], ["id", "name"], "by", "firm"
    ).dropna()


def _find_successor_candidates(symbols: DataFrame) -> DataFrame:
    """For each ended symbol, find the next symbol to become valid with the same match key.

    Start and end events are scanned together in reverse chronological order, which avoids a
    quadratic self-join for firms with many listings. End events sort first on equal timestamps.
    """
    ends = symbols.filter("ended").withColumns(
        {"at": F.col("last_valid_at"), "begins": F.lit(False)}
    )
    starts = symbols.withColumns({"at": F.col("first_valid_at"), "begins": F.lit(True)})
    events = ends.union(starts).withColumn("backwards", -F.unix_micros("at"))
    start_event = F.expr(
        "IF(begins, struct(at AS successor_since, symbol AS successor), NULL)"
    )
    match_key = [*_LISTING_ATTRIBUTES, "by", "firm"]
    return (
        OrderedGroups.of(events, match_key, ["backwards", "begins", "symbol"])
        .running_min("next", start_event)
        .rows.filter("NOT begins")
        .groupBy("symbol")
        .agg(F.min("next").alias("next"))
        .select("symbol", "next.*")
        .dropna()
    )


def find_successors(checks: DataFrame, descriptions: DataFrame) -> DataFrame:
    """List symbols that are no longer valid, each with the symbol that replaced it, if any.

    The ``successor`` is the next symbol to become valid with the same exchange, type, first trade
    date and firm (by ID or name). ``final_symbol`` is the last symbol in the successor chain.
    """
    lifetimes = _lifetimes(checks)
    symbols = materialize(
        lifetimes.join(_match_keys(descriptions), "symbol"), "match-keys"
    )
    successors = materialize(_find_successor_candidates(symbols), "successors")
    roots = find_roots(successors.selectExpr("symbol AS node", "successor AS parent"))
    return (
        lifetimes.filter("ended")
        .join(successors, "symbol", "left")
        .join(
            roots.selectExpr("node AS symbol", "root AS final_symbol"), "symbol", "left"
        )
        .select(
            "symbol", "last_valid_at", "successor", "successor_since", "final_symbol"
        )
    )
