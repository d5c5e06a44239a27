"""Tests that evaluate the models on held-out data. All company names are fictional."""

import logging
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql
from tests.support import DAY, make_df, make_directory_df, table, values
from tickerloom.models import sector
from tickerloom.models.issuer_matching import (
    collect_issuer_attributes,
    build_issuer_records,
    match_listings,
)
from tickerloom.models.keyword_forecast import forecast_yield
from tickerloom.plans.coverage import yield_per_keyword
from tickerloom.queries.issuers import issuer_crosswalk, issuer_matching
from tickerloom.queries.keywords import keyword_yield_forecast
from tickerloom.queries.predictions import sector_model, validity_model
from tickerloom.schemas import ASSET_TYPES
from tickerloom.sources.tables import read_table


def area_under_roc(rows):
    negatives = sorted(row.p_valid for row in rows if not row.label)
    positives = [row.p_valid for row in rows if row.label]
    u_statistic = (
        sum(bisect_left(negatives, p) + bisect_right(negatives, p) for p in positives)
        / 2
    )
    return u_statistic / len(positives) / len(negatives)


def test_validity_model_meets_auc_threshold_and_is_deterministic(
    spark, medium_dir, caplog
):
    with caplog.at_level(logging.INFO, "tickerloom"):
        scores_df = validity_model(spark, medium_dir)
    auc = area_under_roc(scores_df.collect())
    assert auc >= 0.75
    assert caplog.records[-1].area_under_roc == pytest.approx(auc, abs=0.005)
    assert_same_rows(validity_model(spark, medium_dir), scores_df)


def test_validity_model_scores_exactly_the_symbols_first_checked_since_cutoff(
    spark, odd_dir
):
    expected_sql = """
        SELECT symbol, first(valid ORDER BY fetched_at, pos) AS label FROM symbol_checks
        WHERE valid IS NOT NULL AND symbol IN (SELECT symbol FROM search_hits)
        GROUP BY symbol HAVING min(fetched_at) >= '2025-03-06 00:00:00+00'"""
    scores_df = validity_model(spark, odd_dir).filter("p_valid BETWEEN 0 AND 1")
    assert_same_rows(scores_df.drop("p_valid"), run_sql(odd_dir, expected_sql))


def test_sector_model_meets_accuracy_threshold_and_is_deterministic(spark, medium_dir):
    predictions_df = sector_model(spark, medium_dir)
    assert sector.report_accuracy(predictions_df) >= 0.5
    assert_same_rows(sector_model(spark, medium_dir), predictions_df)


def test_sector_model_classifies_all_names_outside_training_set(spark, odd_dir):
    expected_sql = """
        SELECT long_name, min(nullif(sector, '')) AS label FROM stored_instruments
        WHERE type = 'equity' AND long_name != ''
        GROUP BY long_name HAVING label IS NULL OR min(added) >= '2024-10-01'"""
    predictions_df = sector_model(spark, odd_dir).filter(
        "predicted IN ('Media', 'Mining')"
    )
    assert_same_rows(predictions_df.drop("predicted"), run_sql(odd_dir, expected_sql))


def test_sector_is_majority_class_for_unseen_words_and_null_without_training_data(
    spark, tmp_path
):
    examples = [
        ("Ar Mines", "Mining"),
        ("Bo Mines", "Mining"),
        ("Cu Mines", "Mining"),
        ("Do Press", "Media"),
    ]
    train_df = make_df(spark, "long_name string, label string", examples * 20)
    names_df = make_df(
        spark, "long_name string", [("Zed PRESS",), ("Unheard",), ("!!!",)]
    )
    sector.train(train_df, tmp_path)
    assert values(sector.predict(names_df, tmp_path), "long_name", "predicted") == [
        ("!!!", "Mining"),
        ("Unheard", "Mining"),
        ("Zed PRESS", "Media"),
    ]
    sector.train(train_df.limit(0), tmp_path)
    assert values(sector.predict(names_df, tmp_path), "predicted") == [None] * 3


def test_matching_groups_listings_by_issuer_without_merging_related_issuers(spark):
    shared_contact = {"phone": "010 555 1", "website": "https://www.group.example/"}
    listings_df = make_directory_df(
        spark,
        {
            "symbol": "A1",
            "long_name": "Norgra Sélan Engineering Inc.",
            "address1": "Quay 1",
            **shared_contact,
        },
        {"symbol": "A2", "long_name": ' NORGRA  SELAN ENGINEERING INC "B"'},
        {"symbol": "A3", "short_name": "NORGRA SELAN ENGIN"},
        {"symbol": "A4", "long_name": "Норгра Селан Енгинееринг Инц."},
        {
            "symbol": "A5",
            "long_name": "ノルグラ",
            "address1": "QUAY 1",
            "phone": "(010) 5551",
            "added": DAY,
        },
        {
            "symbol": "B1",
            "long_name": "Sister Foods Ltd.",
            "address1": "Lane 2",
            **shared_contact,
        },
        {"symbol": "B2", "long_name": "Renamed Foods"},
        {
            "symbol": "C1",
            "long_name": "First National Bank",
            "address1": "Road 3",
            "website": "c.example",
        },
        {
            "symbol": "D1",
            "long_name": "First National Bank",
            "address1": "Road 4",
            "website": "d.example",
        },
        {"symbol": "E1", "long_name": "Twin Peaks Mining"},
        {"symbol": "F1", "long_name": "Twin Peaks Mills"},
        {"symbol": "G1", "short_name": "TWIN PEAKS MI"},
        {"symbol": "H1", "long_name": "", "phone": "", "address1": ""},
        {"symbol": "I1", "long_name": "", "phone": "", "address1": ""},
        {"symbol": "J1", "long_name": "Keldu Forge B/S"},
        {"symbol": "J1.MQ", "long_name": 'Kelu Forge B/S "B"'},
        {"symbol": "K1", "long_name": "Kelda Forge B/S"},
        {"symbol": "FUND", "long_name": "Twin Peaks Mills", "type": "etf"},
    )
    quote_types_df = table(
        spark,
        "quote_types",
        {"symbol": "B1", "long_name": "Renamed Foods Ltd."},
        {"symbol": "B3"},
    )
    profiles_df = table(
        spark,
        "company_profiles",
        {
            "symbol": "B3",
            "address1": "Lane 2",
            "website": "group.example",
            "sector": "Food",
        },
    )
    attributes_df = collect_issuer_attributes(listings_df, quote_types_df, profiles_df)
    matches_df = match_listings(attributes_df)
    assert all(
        issuer == symbol[0] + "1"
        for symbol, issuer in values(matches_df, "symbol", "issuer")
    )

    records = {
        row.issuer: row
        for row in build_issuer_records(attributes_df, matches_df).collect()
    }
    assert len(records) == 11
    assert (records["A1"].listings, records["A1"].name) == (
        5,
        "Norgra Sélan Engineering Inc.",
    )
    assert (
        records["B1"].listings,
        records["B1"].name,
        records["B1"].sector,
    ) == (3, "Renamed Foods Ltd.", "Food")


def test_matching_uses_issuer_attributes_not_name_length_or_character_overlap(spark):
    def make_contact(index):
        return {"address1": f"Road {index}", "website": f"m{index}.example"}

    listings_df = make_directory_df(
        spark,
        {"symbol": "Q1", "long_name": "Quorvantix Holdings"},
        {"symbol": "Q2", "short_name": "QUORVANTIX"},
        {"symbol": "BP", "short_name": "BP"},
        {"symbol": "POST", "long_name": "Bposta Mail"},
        {"symbol": "POST.MQ", "short_name": "BPO"},
        {"symbol": "L1", "long_name": "Lomar Co. Pty. Ltd. Inc."},
        {"symbol": "L2", "long_name": "Lomar"},
        {"symbol": "SAN", "long_name": "Santo Steel"},
        {"symbol": "SAN.KQ", "long_name": "Stone Metals"},
        {"symbol": "SAN.MQ", "long_name": "Satno Steel"},
        {"symbol": "M1", "long_name": "Movers United", **make_contact(1)},
        {"symbol": "M1", "long_name": "Movers United", **make_contact(2)},
        {"symbol": "M2", "long_name": "Movers United", **make_contact(2)},
        {"symbol": "M3", "long_name": "Movers United"},
    )
    attributes_df = collect_issuer_attributes(
        listings_df, table(spark, "quote_types"), table(spark, "company_profiles")
    )
    assert values(
        match_listings(attributes_df).filter("symbol != issuer"), "symbol", "issuer"
    ) == [
        ("L2", "L1"),
        ("M2", "M1"),
        ("M3", "M1"),
        ("POST.MQ", "POST"),
        ("Q2", "Q1"),
        ("SAN.MQ", "SAN"),
    ]


def test_matches_agree_with_held_out_fax_numbers(spark, medium_dir):
    faxes_df = read_table(spark, medium_dir, "stored_instruments").filter(
        "type = 'equity' AND fax != ''"
    )
    issuers_by_fax = defaultdict(set)
    faxes_by_issuer = defaultdict(set)
    symbols_by_fax = defaultdict(set)
    for symbol, issuer, fax in values(
        issuer_crosswalk(spark, medium_dir).join(faxes_df, "symbol"),
        "symbol",
        "issuer",
        "fax",
    ):
        issuers_by_fax[fax].add(issuer)
        faxes_by_issuer[issuer].add(fax)
        symbols_by_fax[fax].add(symbol)
    shared_faxes = [fax for fax, symbols in symbols_by_fax.items() if len(symbols) > 1]
    assert len(shared_faxes) >= 10
    assert sum(len(issuers_by_fax[fax]) == 1 for fax in shared_faxes) >= 0.95 * len(
        shared_faxes
    )
    assert sum(len(faxes) == 1 for faxes in faxes_by_issuer.values()) >= 0.99 * len(
        faxes_by_issuer
    )


def test_every_equity_belongs_to_exactly_one_issuer(spark, odd_dir):
    symbols_sql = """SELECT symbol FROM stored_instruments WHERE type = 'equity' UNION
        SELECT symbol FROM quote_types WHERE lower(quote_type) = 'equity' AND symbol IS NOT NULL"""
    assert (
        sum(values(issuer_matching(spark, odd_dir), "listings"))
        == run_sql(odd_dir, symbols_sql).num_rows
    )


def test_forecast_identifies_high_yield_held_out_keywords(spark, medium_dir):
    requests_df, hits_df, known_df = (
        read_table(spark, medium_dir, name)
        for name in ("search_requests", "search_hits", "stored_instruments")
    )
    is_held_out = F.length("query") == 3
    forecast_df = forecast_yield(
        requests_df.filter(~is_held_out), hits_df.filter(~is_held_out), known_df
    )
    actual_df = yield_per_keyword(
        hits_df.filter(is_held_out), known_df
    ).withColumnRenamed("search_type", "type")
    outcomes_df = actual_df.join(forecast_df, ["type", "query"], "left").fillna(0)
    actual_yields = [
        count
        for _, _, count in values(
            outcomes_df, "expected_new_symbols", "query", "new_symbols"
        )
    ]
    top_decile = actual_yields[-len(actual_yields) // 10 :]
    assert sum(top_decile) / len(top_decile) >= 2 * sum(actual_yields) / len(
        actual_yields
    )


def test_forecast_ranks_exactly_the_unsearched_keywords(spark, odd_dir):
    forecast_df = keyword_yield_forecast(spark, odd_dir)
    searches = values(
        read_table(spark, odd_dir, "search_requests"), "search_type", "query"
    )
    assert set(values(forecast_df, "type", "query")).isdisjoint(searches)
    excluded = {
        (asset_type, query)
        for asset_type, query in searches
        if asset_type in ASSET_TYPES and len(query) == 3
    }
    assert forecast_df.count() == 7 * 38**3 - len(excluded)
    ranks, predicted_yields, running_totals = zip(
        *values(
            forecast_df.filter("type = 'equity'"),
            "rank",
            "expected_new_symbols",
            "expected_total",
        )
    )
    assert list(ranks) == list(range(1, len(ranks) + 1))
    assert list(predicted_yields) == sorted(predicted_yields, reverse=True)
    assert running_totals[-1] == pytest.approx(sum(predicted_yields))
