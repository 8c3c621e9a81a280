"""Remove boilerplate lines that repeat across a site's pages, such as menus and footers.

Lines are counted by fingerprint. If the resulting boilerplate table is small, it is
broadcast so the texts are not shuffled. Otherwise each page is joined with the positions
of its own boilerplate lines. Both strategies return the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.names import unique_column_name
from footfall.llm.texts import fingerprint, let, to_utf8_bytes
from footfall.operators.skew import salted_join
from footfall.storage.scratch import materialize, temporary_tables

_INLINE_WHITESPACE = " \t\v\f\r"
_MOST_LINES_TO_BROADCAST = 500_000
_MAX_LINES_PER_SITE = 2000


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 4,
    *,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Drop lines that appear on more than ``max_ratio`` of their site's pages.

    ``site`` is a column or an expression, such as the host of a URL. A line must also
    appear on at least ``min_pages`` pages, since on a small site any line exceeds the
    ratio. Lines are split on ``\\n`` and trimmed for comparison; blank lines are kept.
    Every row is returned with its cleaned text, ``n_lines`` and ``n_lines_removed``.

    A line counts once per page, and a line exactly at the ratio is kept. Pages with
    identical text, including duplicate rows, are deduplicated per site before counting,
    so mirrors of an article do not turn it into boilerplate. Rows with a null site are
    treated as one site. A null text does not count as a page, has no lines and stays
    null; a page containing only boilerplate becomes "". Texts are never truncated.
    ``doc_id`` is only used to salt the join, so it may be null or duplicated. Other
    columns pass through unless they share a name with an output column, in which case
    they are overwritten. Empty input returns an empty result.
    """
    site = F.col(site) if isinstance(site, str) else site
    site_key = fingerprint(F.to_json(F.array(site.cast("string"))))
    page_key = fingerprint(F.concat(site_key, to_utf8_bytes(text)))
    lines = F.split(text, "\n")
    line_keys = F.transform(lines, _line_key)
    dropped_col = unique_column_name("dropped", docs)
    with temporary_tables(docs.sparkSession) as materialize_temp:
        pages = materialize_temp(
            docs.filter(F.col(text).isNotNull())
            .select(
                site_key.alias("site"), page_key.alias("page"), line_keys.alias("lines")
            )
            .groupBy("site", "page", "lines")
            .agg(F.count("*").alias("copies"))
        )
        boilerplate = materialize_temp(
            _find_boilerplate_lines(pages, max_ratio, min_pages, materialize_temp)
        )
        if _is_broadcastable(boilerplate):
            flagged = _flag_lines_by_site_lookup(
                docs, boilerplate, site_key, line_keys, dropped_col
            )
        else:
            flagged = _flag_lines_by_page_join(
                docs, pages, boilerplate, page_key, doc_id, dropped_col
            )
    n_removed = F.coalesce(F.array_size(dropped_col), F.lit(0))
    output_cols = {
        text: F.when(
            n_removed > 0, _drop_lines_at(lines, F.col(dropped_col))
        ).otherwise(F.col(text)),
        "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
        "n_lines_removed": n_removed.cast("long"),
    }
    return flagged.withColumns(output_cols).drop(dropped_col)


def _is_broadcastable(boilerplate: DataFrame) -> bool:
    total, max_per_site = (
        boilerplate.groupBy("site").count().agg(F.sum("count"), F.max("count")).first()
    )
    return not total or (
        total <= _MOST_LINES_TO_BROADCAST and max_per_site <= _MAX_LINES_PER_SITE
    )


def _flag_lines_by_site_lookup(
    docs: DataFrame,
    boilerplate: DataFrame,
    site_key: Column,
    line_keys: Column,
    dropped_col: str,
) -> DataFrame:
    """Add boilerplate line positions as ``dropped_col``, using a broadcast per-site lookup."""
    site_col = unique_column_name("site", docs)
    lookup_col = unique_column_name("listed", docs)
    lookup = materialize(
        boilerplate.groupBy("site").agg(F.collect_list("line").alias("lines")), "lines"
    )
    positions = F.transform(
        line_keys, lambda key, pos: F.when(F.array_contains(lookup_col, key), pos)
    )
    return (
        docs.join(
            F.broadcast(lookup.toDF(site_col, lookup_col)),
            site_key == F.col(site_col),
            "left",
        )
        .withColumn(dropped_col, F.array_compact(positions))
        .drop(site_col, lookup_col)
    )


def _flag_lines_by_page_join(
    docs: DataFrame,
    pages: DataFrame,
    boilerplate: DataFrame,
    key: Column,
    doc_id: str,
    dropped_col: str,
) -> DataFrame:
    """Add boilerplate line positions as ``dropped_col``, using a salted join on the page key."""
    page_col = unique_column_name("page", docs)
    copies_col = unique_column_name("copies", docs)
    page_lines = pages.select(
        "site", "page", "copies", F.posexplode("lines").alias("at", "line")
    )
    positions = materialize(
        salted_join(page_lines, boilerplate, ["site", "line"], "pages", ["page"])
        .groupBy("page", "copies")
        .agg(F.collect_list("at").alias("dropped")),
        "lines",
    )
    positions = positions.toDF(page_col, copies_col, dropped_col)
    joined = salted_join(
        docs.withColumn(page_col, key),
        positions,
        [page_col],
        copies_col,
        [doc_id],
        "left",
    )
    return joined.drop(page_col, copies_col)


def _line_key(line: Column) -> Column:
    """Return the fingerprint of the trimmed line, or null if it is blank."""
    trimmed = F.btrim(line, F.lit(_INLINE_WHITESPACE))
    return F.when(trimmed != "", fingerprint(trimmed))


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int, materialize_temp: Callable
) -> DataFrame:
    """Return one row per ``site`` and boilerplate ``line``, with its page count in ``pages``."""
    site_totals = materialize_temp(
        pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    )
    repeated_lines = (
        pages.select(
            "site",
            F.explode(F.array_distinct(F.transform("lines", _to_hex))).alias("line"),
        )
        .groupBy("site", F.unhex("line").alias("line"))
        .agg(F.count("*").alias("pages"))
        .filter(F.col("line").isNotNull() & (F.col("pages") >= min_pages))
    )
    return (
        salted_join(repeated_lines, site_totals, ["site"], "site_pages", ["line"])
        .filter(F.col("pages") / F.col("site_pages") > max_ratio)
        .drop("site_pages")
    )


def _to_hex(key: Column) -> Column:
    """Hex-encode a key, since ``array_distinct`` hashes strings but compares binary pairwise."""
    return F.hex(key)


def _drop_lines_at(lines: Column, positions: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
        return F.array_join(F.transform(remaining, lambda pos: lines[pos]), "\n")

    return let(lines, join_remaining)
