"""Parse the browser, operating system and device class from a user agent string.

Major browsers include each other's tokens, so their patterns are matched in order,
most specific first. Any other user agent is parsed using the common format
``Product/version (System version; hints)``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.text import empty_to_null

UNKNOWN = "unknown"

_BROWSER_PATTERNS = {
    "Edge": r"\bEdg(?:e|A|iOS)?/",
    "Opera": r"\b(?:OPR|Opera)/",
    "Samsung Internet": r"\bSamsungBrowser/",
    "Firefox": r"\b(?:Firefox|FxiOS)/",
    "Chrome": r"\b(?:Chrome|CriOS)/",
    "Safari": r"\bSafari/",
    "Internet Explorer": r"\b(?:MSIE |Trident/)",
}
_OS_PATTERNS = {
    "Windows": r"\bWindows\b",
    "Android": r"\bAndroid\b",
    "iOS": r"\b(?:iPhone|iPad|iPod)\b",
    "macOS": r"\bMacintosh\b",
    "ChromeOS": r"\bCrOS\b",
    "Linux": r"\bLinux\b",
}
_DEVICE_PATTERNS = {
    "bot": r"(?i)bot/|\bbot\b|crawler|spider|headless|\+https?://",
    "tablet": r"\b(?:Tablet|iPad)\b|\bAndroid\b(?!.*\bMobile\b)",
    "mobile": r"\b(?:Mobile|iPhone|iPod)\b",
    "desktop": r"\A[^(]+\([^)]+\)",
}
_BOT_NAME_PATTERN = r"(?i)\b([\w-]*(?:bot|crawler|spider))/"
_FALLBACK_BROWSER_PATTERN = r"\A\s*([\w.-]+)/"
_FALLBACK_OS_PATTERN = r"\A[^(]*\((?!compatible\b)(\p{L}[\p{L} ]*?)[ \d._]*[;)]"


def _first_matching_label(agent: Column, patterns: Mapping[str, str]) -> Column:
    return F.coalesce(
        *[F.when(agent.rlike(pattern), label) for label, pattern in patterns.items()]
    )


def _extract_or_null(agent: Column, pattern: str) -> Column:
    return empty_to_null(F.regexp_extract(agent, pattern, 1))


def browser(agent: Column) -> Column:
    """Return the browser or crawler name, without its version."""
    return F.coalesce(
        _extract_or_null(agent, _BOT_NAME_PATTERN),
        _first_matching_label(agent, _BROWSER_PATTERNS),
        _extract_or_null(agent, _FALLBACK_BROWSER_PATTERN),
        F.lit(UNKNOWN),
    )


def operating_system(agent: Column) -> Column:
    """Return the operating system name, without its version."""
    return F.coalesce(
        _first_matching_label(agent, _OS_PATTERNS),
        _extract_or_null(agent, _FALLBACK_OS_PATTERN),
        F.lit(UNKNOWN),
    )


def device_class(agent: Column) -> Column:
    """Classify the device as bot, tablet, mobile, desktop or unknown."""
    return F.coalesce(_first_matching_label(agent, _DEVICE_PATTERNS), F.lit(UNKNOWN))


def is_bot_user_agent(agent: Column) -> Column:
    """Return true if the user agent identifies itself as a bot. The result is never null."""
    return F.coalesce(agent.rlike(_DEVICE_PATTERNS["bot"]), F.lit(False))
