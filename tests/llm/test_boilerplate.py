"""Tests for per-site boilerplate line removal. All hosts are fictitious."""

from __future__ import annotations

from collections import Counter

import pytest

from footfall.functions.urls import referer_host
from footfall.llm import boilerplate
from footfall.llm.boilerplate import remove_boilerplate
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    get_executed_plan,
    with_conflicting_columns,
)


@pytest.fixture(autouse=True, params=["broadcast", "joined"])
def either_way(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(boilerplate, "_MOST_LINES_TO_BROADCAST", 0)


def test_removes_line_only_from_sites_where_it_exceeds_max_ratio(spark):
    pages = {
        "https://a.example/1": ("menu\nhalf\none\n\nmenu", "half\none\n"),
        "http://A.example/2": (" menu\r\nhalf\n\ntwo", "half\n\ntwo"),
        "https://a.example/3": ("menu", ""),
        "https://a.example/4": ("often\noften\noften\n\n", "often\noften\noften\n\n"),
        "https://b.example/1": ("menu\nthree", "menu\nthree"),
        "https://b.example/2": ("mirrored", "mirrored"),
        "https://b.example/3": ("mirrored", "mirrored"),
        "https://b.example/4": ("mirrored", "mirrored"),
        "https://c.example/": ("alone", "alone"),
    }
    docs_df = make_documents_df(
        spark, [(1, text, None, url) for url, (text, _) in pages.items()]
    )
    result_df = remove_boilerplate(
        docs_df, referer_host("source"), max_ratio=0.5, min_pages=2
    )
    assert "Python" not in get_executed_plan(result_df)
    rows_by_url = {row.source: row for row in result_df.collect()}
    assert {url: row.text for url, row in rows_by_url.items()} == {
        url: texts[1] for url, texts in pages.items()
    }
    assert rows_by_url["https://a.example/1"][-2:] == (5, 2)


def test_removes_only_footer_from_edge_case_documents(spark):
    docs = make_edge_case_documents()
    docs_with_footer = [(doc_id, text and f"{text}\nfooter") for doc_id, text in docs]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, docs_with_footer), "n_lines"
    )
    result = remove_boilerplate(docs_df, max_ratio=0.5).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(docs)
    assert {row.n_lines for row in result if row.text is None} == {0}
    assert_columns_preserved(result)


def test_handles_skewed_site_line_and_page_without_data_loss(spark):
    docs = [(n, f"menu\npage {max(n, 1000)}", None, "hot") for n in range(3000)]
    result = (
        remove_boilerplate(make_documents_df(spark, docs))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(result) == [(n, f"page {max(n, 1000)}") for n in range(3000)]
