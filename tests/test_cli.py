"""Test that the CLI dispatches to jobs and rejects invalid arguments."""

from __future__ import annotations

import json

import pytest

from footfall.cli.commands import build_parser, run
from footfall.sinks.publish import JsonLinesSink
from tests.builders import make_payload, message, view, write_tables


@pytest.fixture
def footfall(spark, tmp_path):
    """Run a CLI command, expanding ``@`` to a directory with one message and a lookup file."""
    write_tables(
        tmp_path,
        tracking_messages=[message(0, 0, make_payload(view("p1"), view("p1")))],
    )
    (tmp_path / "lookup").write_text("p1,Hall\n")

    def run_command(line: str) -> None:
        run(spark, build_parser().parse_args(line.replace("@", str(tmp_path)).split()))

    return run_command


def published(spark, output_dir) -> list[dict]:
    return [
        json.loads(row.message)
        for row in JsonLinesSink(str(output_dir)).read(spark).collect()
    ]


def test_runs_streaming_job(spark, footfall, tmp_path):
    footfall(
        "stream changed-counts --source @/tracking_messages.parquet --checkpoint @/checkpoint "
        "--mode final --lookup @/lookup --destination jsonl:@/output --window 2m/1m"
    )
    records = published(spark, tmp_path / "output")
    changes = sorted((row["window_end"], row["cnt"]) for row in records)
    assert changes == [
        ("2025-03-31T22:01:00.000000Z", 2),
        ("2025-03-31T22:03:00.000000Z", 0),
    ]


def test_runs_batch_job(spark, footfall, tmp_path):
    footfall(
        "batch located-counts --messages @/tracking_messages.parquet --lookup-file @/lookup "
        "--destination jsonl:@/output --quarantine @/quarantine --skipped @/skipped --batch all"
    )
    (record,) = published(spark, tmp_path / "output")
    assert (record["location"], record["count"]) == ("Hall", "2")


def test_query_result_is_written_or_printed(spark, footfall, tmp_path, capsys):
    footfall(
        "query sliding_counts --data-dir @ --length 1m --slide 20s --output @/output"
    )
    assert spark.read.parquet(f"{tmp_path}/output").count() == 3
    footfall("query unlocated_products --data-dir @")
    assert "not_listed" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        "stream view-totals --source topic --destination output",
        "stream view-totals --source topic --destination output --checkpoint c --window 1h/7s",
        "stream view-totals --source topic --destination output --checkpoint c --delay soon",
        "query no_such_query --data-dir data",
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(line):
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(line.split())
