"""Tests that the batch jobs write all their outputs and are idempotent.

All names and IDs are synthetic, and the malformed messages and lines are intentional.
"""

from __future__ import annotations

import json
from collections import Counter

import pytest

from footfall.jobs import archive, merges
from footfall.jobs.located_counts import publish_located_totals
from footfall.operators.counts import register_tables
from footfall.operators.events import flatten_views
from footfall.sinks.lines import append_lines, read_lines
from footfall.sinks.publish import JsonLinesSink
from footfall.sinks.quarantine import read_quarantine
from footfall.sources.archive import read_archive
from footfall.sources.lookup import LookupFile
from footfall.sources.tables import Tables
from tests.builders import make_payload, make_envelope, make_df, message, view
from tests.comparing import collect_multiset


def lookup(spark, *pairs: tuple):
    return spark.createDataFrame(pairs, "product string, location string")


def line(**fields: str) -> str:
    return json.dumps({"coreProductView": "1", "products": "p1", **fields})


def write_archive(archive_dir, **days: list[str]) -> str:
    for day, lines in days.items():
        (archive_dir / f"dt={day}").mkdir(parents=True)
        (archive_dir / f"dt={day}" / "lines").write_text("\n".join(lines))
    return str(archive_dir)


def test_publish_located_totals_writes_all_outputs(spark, tmp_path):
    (tmp_path / "lookup").write_text('p1,Hall,gate 4\np1,Hall\np2,\n"p3,x"\n')
    payload = make_payload(view("p1", genre=None), view("p2"), view("p3"), view(None))
    messages = [
        message(0, 0, payload),
        message(1, 9999, payload),
        message(2, 0, b"not JSON"),
    ]
    sink = JsonLinesSink(f"{tmp_path}/output")
    for _ in range(2):
        publish_located_totals(
            make_df(spark, "tracking_messages", messages),
            LookupFile(f"{tmp_path}/lookup"),
            sink,
            quarantine=f"{tmp_path}/quarantine",
            skipped=f"{tmp_path}/skipped",
            batch="monday",
        )
    expected_line = '{"genreId":"7","products":"p1","count":"2","location":"Hall"}'
    assert collect_multiset(sink.read(spark)) == Counter({(expected_line,): 2})
    skipped_df = spark.read.parquet(f"{tmp_path}/skipped").select(
        "products", "cnt", "reason"
    )
    assert collect_multiset(skipped_df) == Counter(
        [("p2", 2, "empty_location"), ("p3", 2, "not_listed"), (None, 2, "not_listed")]
    )
    assert read_quarantine(spark, f"{tmp_path}/quarantine").select(
        "log_offset"
    ).collect() == [(2,)]


def test_registered_tables_use_archive_column_names(spark):
    history_df = make_df(
        spark, "envelope_history", [make_envelope(1, 0, view("p1"), visitorId="v1")]
    )
    register_tables(flatten_views(history_df), lookup(spark, ("p1", "Hall")))
    result = spark.sql(
        "SELECT visitorId, genreId, coreProductView, location "
        "FROM MT_EVENT_INCREMENT JOIN MT_TABLE_PRODUCTLOCATION ON products = product"
    )
    assert result.collect() == [("v1", "7", "1", "Hall")]


def test_append_leaves_existing_files_unchanged(spark, tmp_path):
    output_dir = tmp_path / "new"
    schema = "name string, age int"
    append_lines(spark.createDataFrame([("Ann", 30)], schema), str(output_dir))
    existing_files = {file: file.read_bytes() for file in output_dir.glob("part-*")}
    append_lines(
        spark.createDataFrame([("Zoë\r\nB", None), ("Ann", 30)], schema),
        str(output_dir),
    )
    assert {file: file.read_bytes() for file in existing_files} == existing_files
    assert collect_multiset(read_lines(spark, str(output_dir))) == Counter(
        {("Ann,30",): 2, ("Zoë  B,",): 1}
    )


@pytest.mark.parametrize(
    ("merge", "table"),
    [
        (merges.merge_daily_counts, merges.daily_counts_table),
        (merges.merge_daily_reach, merges.daily_reach_table),
        (merges.merge_profiles, merges.profiles_table),
    ],
)
def test_out_of_order_and_replayed_loads_match_full_load(
    spark, data_dirs, tmp_path, merge, table
):
    history_df = Tables(spark, data_dirs["odd"]).history()
    load_filters = {"early": "envelope_id < 2000", "late": "envelope_id >= 2000"}
    merge(history_df, f"{tmp_path}/whole", "all")
    for load_id in ("late", "early", "late"):
        merge(history_df.filter(load_filters[load_id]), f"{tmp_path}/parts", load_id)
    full_df, incremental_df = (
        table(spark, f"{tmp_path}/{name}").read() for name in ("whole", "parts")
    )
    assert collect_multiset(incremental_df.drop("sketch")) == collect_multiset(
        full_df.drop("sketch")
    )


def test_removed_and_readded_location_gets_two_validity_intervals(spark, tmp_path):
    hall_df = lookup(spark, ("p1", "Hall"))
    arena_df = lookup(spark, ("p1", "Arena"), ("p2", ""))
    for snapshot_df, snapshot_time in [
        (hall_df, None),
        (arena_df, 10),
        (hall_df, 20),
        (hall_df, 20),
    ]:
        merges.merge_edition(snapshot_df, str(tmp_path), snapshot_time)
    history_df = merges.location_history_table(spark, str(tmp_path)).read()
    intervals_df = history_df.selectExpr(
        "location", "unix_micros(valid_from)", "unix_micros(valid_to)"
    )
    assert collect_multiset(intervals_df) == Counter(
        [("Hall", None, 10), ("Arena", 10, 20), ("Hall", 20, None)]
    )


def test_read_archive_includes_legacy_daily_files(spark, tmp_path):
    archive_dir = write_archive(tmp_path, **{"20250218": ["new"]})
    for name in ("person_20250217.nb", "person_20250218.nb", "notes.txt"):
        (tmp_path / name).write_text("old\n")
    expected = [("20250217", "old"), ("20250218", "new"), ("20250218", "old")]
    assert sorted(read_archive(spark, archive_dir).collect()) == expected
    assert read_archive(spark, archive_dir, ["20250217"]).collect() == expected[:1]


def test_backfill_overwrites_only_days_in_range(spark, tmp_path):
    archive_dir = write_archive(
        tmp_path / "archive",
        a=[line()],
        b=[line(), line(visitorId="v2")],
        c=[line(products="p2")],
        d=[line(visitorId="v3")],
    )
    counts_path = f"{tmp_path}/counts"
    archive.backfill_counts(
        archive_dir, lookup(spark, ("p1", "Hall"), ("p2", "Hall")), counts_path
    )
    archive.backfill_counts(
        archive_dir, lookup(spark, ("p1", "Arena")), counts_path, "b", "c"
    )
    counts_df = (
        archive.backfill_table(spark, counts_path)
        .read()
        .select("file_day", "location", "cnt")
    )
    assert sorted(counts_df.collect()) == [
        ("a", "Hall", 1),
        ("b", "Arena", 1),
        ("d", "Hall", 1),
    ]


def test_compaction_is_idempotent(spark, tmp_path):
    archive_dir = write_archive(
        tmp_path / "archive", a=[line()[:9], "", line()], b=[line()]
    )
    for _ in range(2):
        archive.compact_archive(
            spark, archive_dir, f"{tmp_path}/views", f"{tmp_path}/broken"
        )
    views_df = archive.compacted_table(spark, f"{tmp_path}/views").read()
    assert views_df.select("file_day", "copies", "products").collect() == [
        ("a", 2, "p1")
    ]
    malformed_df = archive.malformed_lines_table(spark, f"{tmp_path}/broken").read()
    assert sorted(row.line for row in malformed_df.collect()) == ["", line()[:9]]


def test_erasure_removes_user_data_from_copy_and_is_idempotent(spark, tmp_path):
    retained_lines = [
        line(visitorId="shared", userId="other"),
        line(visitorId="elsewhere"),
        line(),
        line(),
    ]
    erased_lines = [line(visitorId="shared"), line(userId="leaver")[:-1]]
    write_archive(
        tmp_path / "0",
        a=[*erased_lines, *retained_lines],
        b=[line(visitorId="shared", userId="leaver")],
    )
    requests_df = spark.createDataFrame([("leaver",), ("",), (None,)], "user_id string")
    for run in (1, 2):
        archive.erase_from_archive(
            f"{tmp_path}/{run - 1}", requests_df, f"{tmp_path}/{run}"
        )
        lines_df = read_archive(spark, f"{tmp_path}/{run}")
        assert collect_multiset(lines_df) == Counter(
            ("a", text) for text in retained_lines
        )
    file_contents = [
        file.read_bytes() for file in (tmp_path / "1").rglob("*") if file.is_file()
    ]
    assert b"leaver" not in b"".join(file_contents)


def test_erasure_raises_on_missing_archive_without_writing_output(spark, tmp_path):
    requests_df = spark.sql("SELECT 'leaver' AS user_id")
    with pytest.raises(FileNotFoundError):
        archive.erase_from_archive(
            f"{tmp_path}/mistyped", requests_df, f"{tmp_path}/copy"
        )
    assert not (tmp_path / "copy").exists()
