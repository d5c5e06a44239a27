"""Entity resolution: group equity listings by issuer.

Matching uses all of a symbol's historical names and contact details, so a renamed listing still
matches listings that kept the old name. Two symbols are linked by:

* the same name, ignoring case, accents, punctuation, legal form, share class and Cyrillic
  spelling;
* a truncated name that is a prefix of exactly one known full name, if it contains a whole word of
  that name or the symbols have the same root;
* names that differ by one letter, if the symbols have the same root (e.g. ABC and ABC.MQ);
* the same street address plus the same phone or website, which also catches misspelt and
  transliterated names. Phone and website alone are not enough, as affiliated companies share them.

A match key is ignored when other attributes conflict: for example, a name is ambiguous if its
symbols share neither an address nor a website. Changes in one symbol's history are not conflicts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.conversions import to_utc_date
from tickerloom.functions.names import (
    extract_phone_digits,
    normalize_words,
    extract_host,
    strip_legal_form,
    strip_share_class,
)
from tickerloom.functions.text import empty_to_null, is_null_or_empty
from tickerloom.operators.graphs import connected_components, link_by_key
from tickerloom.operators.joins import (
    anti_join,
    flag_matching,
    semi_join,
    splittable_join,
)
from tickerloom.operators.running import OrderedGroups
from tickerloom.plans.directory import select_equities
from tickerloom.workspace import materialize

RECORD_COLUMNS = (
    "address1",
    "city",
    "country",
    "phone",
    "website",
    "sector",
    "industry",
)

# Per rule: the match key columns, and two columns that reject the match if both conflict.
_MATCH_RULES = {
    "name": (("name",), ("address", "site")),
    "address and phone": (("address", "number"), ("name", "site")),
    "address and site": (("address", "site"), ("name", "number")),
}


def collect_issuer_attributes(
    stored: DataFrame, quote_types: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return all names and contact details of each equity symbol, with the date ``seen``."""
    name_cols = ["long_name", "short_name"]
    seen = to_utc_date("fetched_at").alias("seen")
    listings = select_equities(stored).select(
        "symbol", *name_cols, *RECORD_COLUMNS, F.col("added").alias("seen")
    )
    quotes = quote_types.filter("lower(quote_type) = 'equity' AND symbol IS NOT NULL")
    names = listings.unionByName(
        quotes.select("symbol", *name_cols, seen), allowMissingColumns=True
    )
    contacts = semi_join(
        profiles.select("symbol", *RECORD_COLUMNS, seen), names, ["symbol"]
    )
    return materialize(
        names.unionByName(contacts, allowMissingColumns=True).distinct(), "evidence"
    )


def _complete_truncated_names(names: DataFrame) -> DataFrame:
    """Map each truncated name (``cut``) to its full name (``completed``) by unique prefix match.

    In sorted order, the full names with a given prefix lie between two bounds. Running totals at
    the bounds give their count and the sum of their hashes, which shows whether all are equal.
    """
    full_names = names.select(
        F.col("full").alias("at"), strip_legal_form("full").alias("name")
    )
    bounds = names.selectExpr(
        "cut", r"stack(2, cut, -1, cut || '\U0010FFFF', 1) AS (at, side)"
    )
    entries = full_names.withColumn("side", F.lit(0)).unionByName(
        bounds, allowMissingColumns=True
    )
    is_full = F.col("side") == 0
    return (
        OrderedGroups.of(
            entries.filter("at IS NOT NULL").distinct(), [], ["at", "side"]
        )
        .running_sum("names", is_full.cast("int"))
        .running_sum("hashes", F.when(is_full, F.hash("name")))
        .running_max("last", F.when(is_full, F.struct("at", "name")))
        .rows.filter(~is_full)
        .groupBy("cut")
        .agg(
            F.expr("sum(side * names) AS names"),
            F.expr("sum(side * hashes) AS hashes"),
            F.expr("max(last).name AS completed"),
        )
        .filter("names > 0 AND hashes = names * hash(completed)")
        .select("cut", "completed")
    )


def _normalize_attributes(attributes: DataFrame) -> DataFrame:
    """Normalize attributes for matching, returning (symbol, root, name, address, site, number)."""
    normalized = attributes.select(
        "symbol",
        empty_to_null(F.regexp_extract("symbol", r"\A[^.-]*", 0)).alias("root"),
        normalize_words(strip_share_class("long_name")).alias("full"),
        F.when(
            is_null_or_empty("long_name"),
            normalize_words(strip_share_class("short_name")),
        ).alias("cut"),
        normalize_words("address1").alias("address"),
        extract_host("website").alias("site"),
        extract_phone_digits("phone").alias("number"),
    )
    normalized = materialize(normalized.distinct(), "name-forms")
    completed = splittable_join(
        normalized, _complete_truncated_names(normalized), ["cut"], "left"
    )
    full_names = normalized.select("root", strip_legal_form("full").alias("completed"))
    completed = flag_matching(completed, full_names, ["root", "completed"], "same_root")
    is_reliable = F.expr(
        "same_root OR length(cut) >= length(substring_index(completed, ' ', 1))"
    )
    name = F.coalesce(
        strip_legal_form("full"),
        F.when(is_reliable, F.col("completed")),
        strip_legal_form("cut"),
    )
    resolved = completed.select(
        "symbol", "root", name.alias("name"), "address", "site", "number"
    )
    return materialize(resolved, "match-forms")


def _unambiguous_match_keys(df: DataFrame) -> DataFrame:
    """Return (symbol, kind, key) rows, excluding match keys with conflicting attributes."""
    structs = [
        f"struct('{kind}' AS kind, {" || '|' || ".join(key_cols)} AS key, {x} AS x, {y} AS y)"
        for kind, (key_cols, (x, y)) in _MATCH_RULES.items()
    ]
    keys = df.selectExpr("symbol", f"inline(array({', '.join(structs)}))").filter(
        "key IS NOT NULL"
    )
    # Null acts as a wildcard: its group counts the symbols that have any value for the attribute.
    counts = (
        keys.unpivot(["kind", "key", "symbol"], ["x", "y"], "evidence", "value")
        .filter("value IS NOT NULL")
        .withColumn("value", F.expr("explode(array(value, NULL))"))
        .groupBy("kind", "key", "evidence", "value")
        .agg(F.count_distinct("symbol").alias("symbols"))
    )
    conflicts = [
        f"max(symbols) FILTER (WHERE evidence = '{name}' AND value IS NOT NULL)"
        f" < max(symbols) FILTER (WHERE evidence = '{name}')"
        for name in "xy"
    ]
    key_flags = counts.groupBy("kind", "key").agg(
        F.expr(" AND ".join(conflicts)).alias("doubtful")
    )
    return anti_join(keys, key_flags.filter("doubtful"), ["kind", "key"])


def _fuzzy_match_keys(df: DataFrame) -> DataFrame:
    """Return (symbol, root, key) rows that hash each name and its single-character deletions.

    Two names share a key if they differ by one insertion, substitution or transposition. The key
    XORs hashes of (character, position), so a name takes one pass instead of one per deletion:
    characters before the deletion keep their position, and those after it shift left by one.
    """
    names = df.select("symbol", "root", "name").dropna().distinct()
    roots = (
        names.groupBy("root")
        .agg(F.expr("min(name) != max(name) AS varied"))
        .filter("varied")
    )
    letters = semi_join(names, roots, ["root"]).selectExpr(
        *("symbol", "root", "xxhash64(name) AS name"),
        "posexplode(array_append(split(name, ''), '')) AS (place, letter)",
    )

    def running_xor(shift: int, order):
        window = Window.partitionBy("symbol", "name").orderBy(order)
        char_hash = F.when(
            F.col("letter") != "", F.xxhash64("letter", F.col("place") - shift)
        )
        total = F.bit_xor(char_hash).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(total, F.lit(0))

    key = running_xor(0, F.asc("place")).bitwiseXOR(running_xor(1, F.desc("place")))
    return materialize(
        letters.select("symbol", "root", key.alias("key")), "misspellings"
    )


def match_listings(attributes: DataFrame) -> DataFrame:
    """Map each symbol to its ``issuer`` (the group's smallest symbol) and ``listings`` count."""
    normalized = _normalize_attributes(attributes)
    exact = link_by_key(_unambiguous_match_keys(normalized), "symbol", ["kind", "key"])
    fuzzy = link_by_key(_fuzzy_match_keys(normalized), "symbol", ["root", "key"])
    symbols = attributes.selectExpr("symbol AS node").distinct()
    return connected_components(symbols, exact.union(fuzzy)).toDF(
        "symbol", "issuer", "listings"
    )


def build_issuer_records(attributes: DataFrame, matches: DataFrame) -> DataFrame:
    """Build one record per issuer from the latest non-null value of each attribute.

    Full names take precedence over truncated ones, then names with lowercase Latin letters over
    all-caps or non-Latin ones.
    """
    name = F.coalesce(
        empty_to_null(F.trim("long_name")), empty_to_null(F.trim("short_name"))
    )
    joined = (
        splittable_join(attributes, matches, ["symbol"])
        .replace("", None, ["long_name", *RECORD_COLUMNS])
        .withColumn("name", F.regexp_replace(name, " +", " "))
    )
    name_priority = "struct(long_name IS NOT NULL, name RLIKE '[a-z]{2}', seen, name)"
    latest_values = [
        F.expr(
            f"max_by({column}, struct(seen, {column})) FILTER (WHERE {column} IS NOT NULL)"
        ).alias(column)
        for column in RECORD_COLUMNS
    ]
    return joined.groupBy("issuer", "listings").agg(
        F.expr(
            f"max_by(name, {name_priority}) FILTER (WHERE name IS NOT NULL) AS name"
        ),
        *latest_values,
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
    )
