"""Builders for small test inputs. All ids, names and addresses are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

START_TIME = datetime(2025, 3, 31, 22, 0, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_MAP_TYPE = pa.map_(pa.string(), pa.string())
_EVENT_TYPE = pa.struct(
    {"name": pa.string(), "properties": _MAP_TYPE, "timestamp": pa.string()}
)

ARROW_SCHEMAS = {
    "tracking_messages": {
        "log_partition": pa.int64(),
        "log_offset": pa.int64(),
        "arrived_at": _TIMESTAMP_TYPE,
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
    },
    "envelope_history": {
        "envelope_id": pa.int64(),
        "arrived_at": _TIMESTAMP_TYPE,
        "account": pa.string(),
        "events": pa.list_(_EVENT_TYPE),
        "context": _MAP_TYPE,
    },
    "location_lines": {"line_no": pa.int64(), "line": pa.string()},
    "location_editions": {
        "published_at": _TIMESTAMP_TYPE,
        "line_no": pa.int64(),
        "line": pa.string(),
    },
    "archive_lines": {
        "line_id": pa.int64(),
        "file_day": pa.string(),
        "line": pa.string(),
    },
    "visitor_labels": {
        "visitor_id": pa.string(),
        "is_bot": pa.bool_(),
        "reviewed_at": _TIMESTAMP_TYPE,
    },
    "erasure_requests": {
        "request_id": pa.int64(),
        "user_id": pa.string(),
        "requested_at": _TIMESTAMP_TYPE,
    },
    "person_records": {
        "record_id": pa.int64(),
        "load_no": pa.int32(),
        "name": pa.string(),
        "age": pa.int32(),
        "gender": pa.string(),
    },
}


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START_TIME``."""
    return START_TIME + timedelta(seconds=seconds)


def make_event(
    name: str | None, products: str | None = None, **properties: object
) -> dict:
    return {"name": name, "properties": {"products": products, **properties}}


def view(products: str | None, **properties: object) -> dict:
    defaults = {"core:productView": "1", "genreId": "7", "genre": "Jazz"}
    return make_event("productView", products, **{**defaults, **properties})


def make_payload(*events: dict | None, **context: object) -> bytes:
    return json.dumps({"account": "web", "events": events, "context": context}).encode()


def message(
    offset: int, seconds: float, value: bytes | None, partition: int = 0
) -> tuple:
    """Build a ``tracking_messages`` row."""
    return (partition, offset, timestamp_at(seconds), None, value)


def make_envelope(
    envelope_id: int, seconds: float, *events: dict | None, **context: object
) -> tuple:
    """Build an ``envelope_history`` row."""
    return (envelope_id, timestamp_at(seconds), "web", list(events), context)


def _table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(ARROW_SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the named table."""
    return spark.createDataFrame(_table(table_name, rows))


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_table(table_name, rows), path)


def write_tables(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write every table to ``data_dir`` as Parquet, empty unless its rows are given."""
    for table_name in ARROW_SCHEMAS:
        write_rows(
            data_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(data_dir)
