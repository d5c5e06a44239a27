"""Issuer reports and entity resolution queries."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.models.issuer_matching import (
    collect_issuer_attributes,
    build_issuer_records,
    match_listings,
)
from tickerloom.plans import issuers
from tickerloom.queries.common import read_stored
from tickerloom.queries.fragments import ascii_lower_sql
from tickerloom.sources.tables import read_table

_LISTINGS_CTE = f"""listings AS (
    SELECT *, {ascii_lower_sql("trim(long_name, ' ')")} AS firm
    FROM stored_instruments WHERE type = 'equity' AND firm != '')"""


def cross_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find issuers listed on multiple exchanges and identify the listing that traded first."""
    return issuers.cross_listed_firms(read_stored(spark, data_dir))


CROSS_LISTINGS_SQL = f"""
WITH {_LISTINGS_CTE}
SELECT firm, count(DISTINCT symbol) AS symbols, count(DISTINCT exchange) AS exchanges,
       first(symbol ORDER BY first_trade_date, symbol, exchange) AS primary_symbol,
       first(exchange ORDER BY first_trade_date, symbol, exchange) AS primary_exchange
FROM listings WHERE exchange != '' GROUP BY firm HAVING symbols >= 2 AND exchanges >= 2
"""


def sector_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate issuer and employee counts by country and sector, counting each issuer once."""
    return issuers.group_related_issuers(read_stored(spark, data_dir))


SECTOR_BREAKDOWN_SQL = f"""
WITH {_LISTINGS_CTE},
firms AS (
    SELECT firm, country, sector, full_time_employees AS headcount FROM listings WHERE sector != ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY firm ORDER BY added DESC, full_time_employees DESC, country, sector))
SELECT country, sector, count(*) AS firms, try_cast(sum(headcount) AS BIGINT) AS employees,
       median(headcount::DOUBLE) AS median_employees,
       first(firm ORDER BY headcount DESC, firm) FILTER (headcount IS NOT NULL) AS largest_firm
FROM firms GROUP BY country, sector
"""


def issuer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the equities of related issuers by shared names, websites and phone numbers."""
    return issuers.issuer_families(read_stored(spark, data_dir))


ISSUER_CLUSTERS_SQL = f"""
WITH RECURSIVE contacts AS (
    SELECT symbol, unnest([1, 2, 3]) AS kind,
           {ascii_lower_sql("trim(unnest([long_name, website, phone]), ' ')")} AS value
    FROM stored_instruments WHERE type = 'equity'),
spokes AS (
    SELECT symbol AS a, min(symbol) OVER (PARTITION BY kind, value) AS b
    FROM contacts WHERE value != ''),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached (symbol, origin) AS (
    SELECT symbol, symbol FROM contacts
    UNION
    SELECT b, origin FROM reached JOIN links ON a = symbol WHERE origin < b)
SELECT symbol, min(origin) AS cluster_symbol,
       count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY symbol
"""


def similar_issuer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match company names to catch listings that exact matching misses."""
    return issuers.similar_names(read_stored(spark, data_dir), threshold=0.8)


def _read_issuer_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return collect_issuer_attributes(
        read_stored(spark, data_dir),
        read_table(spark, data_dir, "quote_types"),
        read_table(spark, data_dir, "company_profiles"),
    )


def issuer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one record per issuer, matching across truncated, changed or transliterated names."""
    attributes = _read_issuer_attributes(spark, data_dir)
    return build_issuer_records(attributes, match_listings(attributes))


def issuer_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every equity symbol to its issuer, for joining other data to the issuer records."""
    return match_listings(_read_issuer_attributes(spark, data_dir))
