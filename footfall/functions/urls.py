"""Extract traffic-source information from referer URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.text import empty_to_null

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PORT = r"(?i)\Ahttps?://(?:[^/?#]*@)?([^/?#]*)"
_GENRE_IN_PATH = r"(?i)\Ahttps?://[^/?#]*+[^?#]*?/genre/([0-9]+)(?:[/?#]|\z)"
_GENRE_IN_QUERY = r"(?i)\Ahttps?://[^?#]*+\?(?:[^#]*?&)?genre_?id=([0-9]+)(?:[&#]|\z)"


def referer_host(referer: Column | str) -> Column:
    """Extract the ASCII-lowercased host of an http(s) URL, without user info or port; else "".

    Browsers send spaces and non-ASCII hosts that ``parse_url`` rejects, so the
    host is extracted with a regex, without validating the rest of the URL.
    """
    host = F.regexp_replace(
        F.regexp_extract(referer, _HOST_AND_PORT, 1), r":[0-9]+\z", ""
    )
    return F.coalesce(
        F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()), F.lit("")
    )


def referer_genre_id(referer: Column | str) -> Column:
    """Extract the id from a ``/genre/<id>/`` path, falling back to ``genreId=<id>``, then ""."""
    return F.coalesce(
        empty_to_null(F.regexp_extract(referer, _GENRE_IN_PATH, 1)),
        F.regexp_extract(referer, _GENRE_IN_QUERY, 1),
        F.lit(""),
    )
