"""Tests for loading and validating settings from options and TOML files."""

from pathlib import Path

import pytest

from tickerloom.schemas import ASSET_TYPES
from tickerloom.settings import (
    RunSettings,
    SettingsError,
    parse_settings,
    resolve_settings,
)

REQUIRED_SETTINGS = {"storage_path": "somewhere", "query_length": 2}


def test_example_file_has_all_required_settings(spark):
    settings = resolve_settings(
        spark, Path(__file__).parents[1] / "settings.example.toml"
    )
    assert settings.types == ("equity", "etf")


@pytest.mark.parametrize(
    ("types", "expected"),
    [
        (None, ASSET_TYPES),
        ("", ASSET_TYPES),
        ([], ASSET_TYPES),
        ("etf,index,etf", ("etf", "index")),
    ],
)
def test_types_default_to_all_and_accept_comma_separated_string(types, expected):
    assert RunSettings(**REQUIRED_SETTINGS, types=types).types == expected


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"storage_path": None}, "Missing settings: storage_path"),
        ({"storage_path": ""}, "storage_path"),
        ({"query_length": 0}, "query_length"),
        ({"query_length": True}, "query_length"),
        ({"max_retries": 1}, "max_retries"),
        ({"types": "equity, etf"}, "Unknown asset types"),
        ({"types": 7}, "types"),
        ({"types": [7]}, "types"),
        ({"storage_type": "tape"}, "storage_type"),
        ({"batch_size": 0}, "batch_size"),
        ({"log_path": 5}, "log_path"),
        ({"weekdays": "monday"}, "weekdays"),
        ({"query_length_by_weekday": {"sunday": "3"}}, "sunday"),
        (
            {"weekdays": ["monday"], "query_length_by_weekday": {"sunday": 3}},
            "scheduled weekdays",
        ),
        ({"colour": "red"}, "Unknown settings: colour"),
    ],
)
def test_error_message_identifies_invalid_option(spark, options, message):
    with pytest.raises(SettingsError, match=message):
        resolve_settings(spark, **REQUIRED_SETTINGS | options)


@pytest.mark.parametrize(
    "text", ["[run", "query_length = 2", "[run]\nquery_lenght = 2"]
)
def test_malformed_file_or_unknown_key_is_rejected(text):
    with pytest.raises(SettingsError):
        parse_settings(text)


def test_missing_file_is_rejected(spark, tmp_path):
    with pytest.raises(SettingsError, match="does not exist"):
        resolve_settings(spark, tmp_path / "none.toml", **REQUIRED_SETTINGS)
