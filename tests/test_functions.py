"""Test the column functions. All addresses and credentials in the URLs are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from footfall.functions import time, urls, user_agents
from footfall.functions.text import non_empty


def evaluate_column_function(spark, function, values, dtype="string") -> dict:
    """Apply a column function and return a mapping from each input value to its result."""
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    results = df.select(function(F.col("value"))).collect()
    return {value: result for value, (result,) in zip(values, results)}


def test_whitespace_is_not_empty(spark):
    expected = {None: False, "": False, " ": True, "x": True}
    assert evaluate_column_function(spark, non_empty, expected) == expected


def test_referer_host(spark):
    expected = {
        None: "",
        "-": "",
        "www.shop.example/no-scheme": "",
        " https://shop.example": "",
        "ftp://shop.example": "",
        "HTTPS://WWW.Shop.Example": "www.shop.example",
        "http://me:pw@x@shop.example:8080/a@b": "shop.example",
        "https://shop.example?from=fan@mail.example": "shop.example",
        "https://shop.example#top": "shop.example",
        "https://shop.example:/": "shop.example:",
        "https://BÜCHER.example/ x": "bÜcher.example",
        "http://[::1]:80": "[::1]",
        "https://" + "a@" * 5000 + "long.example": "long.example",
    }
    assert evaluate_column_function(spark, urls.referer_host, expected) == expected


def test_referer_genre_id(spark):
    expected = {
        None: "",
        "/genre/5/": "",
        "https://genre/5/": "",
        "https://shop.example/genre/50266/": "50266",
        "https://shop.example/en/genre/7?genreId=8": "7",
        "https://shop.example/genre/7x/": "",
        "https://shop.example/list?a=1&genre_id=8#x": "8",
        "https://shop.example/list?subgenreId=8&back=/genre/5/": "",
    }
    assert evaluate_column_function(spark, urls.referer_genre_id, expected) == expected


def test_user_agents(spark):
    edge = "Mozilla/5.0 (Windows NT 10.0) AppleWebKit/537.36 Chrome/120.0 Safari/537.36 Edg/120.0"
    chrome = "Mozilla/5.0 (Linux; Android 14) AppleWebKit/537.36 Chrome/120.0 Mobile Safari/537.36"
    safari = "Mozilla/5.0 (iPad; CPU OS 17_1 like Mac OS X) Mobile/15E148 Safari/604.1"
    expected = {
        None: ["unknown", "unknown", "unknown"],
        "": ["unknown", "unknown", "unknown"],
        "curl/8.5.0": ["curl", "unknown", "unknown"],
        "Glide/1.0 (DeskOS 10; x64) Kit/2": ["Glide", "DeskOS", "desktop"],
        "Glide/1.0 (Slate OS 17; Tablet) Kit/2": ["Glide", "Slate OS", "tablet"],
        "Prices/2.4 (+https://prices.example/about)": ["Prices", "unknown", "bot"],
        "Mozilla/5.0 (compatible; Seekbot/2.1)": ["Seekbot", "unknown", "bot"],
        edge: ["Edge", "Windows", "desktop"],
        chrome: ["Chrome", "Android", "mobile"],
        safari: ["Safari", "iOS", "tablet"],
    }
    parsers = (
        user_agents.browser,
        user_agents.operating_system,
        user_agents.device_class,
    )
    assert (
        evaluate_column_function(
            spark, lambda col: F.array(*[parse(col) for parse in parsers]), expected
        )
        == expected
    )


def test_dates_are_utc_in_any_session_time_zone(spark):
    expected = {
        datetime(2025, 3, 30, 23, 59, 59, 999999, UTC): ("20250330", date(2025, 3, 24)),
        datetime(2025, 3, 31, tzinfo=UTC): ("20250331", date(2025, 3, 31)),
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC): (
            "19691231",
            date(1969, 12, 29),
        ),
    }

    def extract_day_and_week(timestamp):
        return F.struct(time.format_archive_date(timestamp), time.week_start(timestamp))

    assert (
        evaluate_column_function(spark, extract_day_and_week, expected, "timestamp")
        == expected
    )


def test_declared_millis_requires_exactly_thirteen_ascii_digits(spark):
    invalid_values = [
        None,
        "1743459421",
        "17434594211050",
        "1743459421105\n",
        "١" * 13,
        "-" + "1" * 12,
    ]
    expected = {"1743459421105": 1743459421105, "0" * 13: 0} | dict.fromkeys(
        invalid_values
    )
    assert evaluate_column_function(spark, time.declared_millis, expected) == expected
