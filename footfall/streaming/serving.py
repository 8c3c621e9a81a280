"""A serving table with the current trailing count of every group with a known location."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from footfall.functions.time import to_micros
from footfall.operators.envelopes import decode
from footfall.operators.events import views
from footfall.operators.locations import deduplicate_lookup, get_located_rows
from footfall.operators.trailing import TRAILING_HOUR, TrailingWindow
from footfall.schemas import GROUP, GROUP_SCHEMA
from footfall.session import register_pickle_by_value
from footfall.storage.deltas import DeltaTable
from footfall.storage.files import parse_batch_number
from footfall.streaming.stream import Queries, Stream

register_pickle_by_value(__name__)

_PANES_SCHEMA = (
    f"{GROUP_SCHEMA}, pane bigint, cnt bigint, latest bigint, clock timestamp"
)
_CHANGES_SCHEMA = f"{GROUP_SCHEMA}, cnt bigint, latest bigint"
_STATE_SCHEMA = "panes array<bigint>, counts array<bigint>, latest bigint"


def get_serving_table(spark: SparkSession, path: str) -> DeltaTable:
    """Return the table maintained by ``upsert_latest_counts``.

    ``version`` is the number of the last batch that updated a row.
    """

    def merge_changes(changes_df: DataFrame) -> DataFrame:
        return changes_df.groupBy(*GROUP, "location").agg(
            F.max_by("cnt", "version").alias("cnt"),
            F.max("last_view_at").alias("last_view_at"),
            F.max("version").alias("version"),
        )

    schema = f"{GROUP_SCHEMA}, location string, cnt bigint, last_view_at timestamp, version bigint"
    return DeltaTable(spark, path, schema, merge_changes)


def upsert_latest_counts(
    stream: Stream, lookup: DataFrame, path: str, window: TrailingWindow = TRAILING_HOUR
) -> Queries:
    """Upsert the counts of the first window that ends after the latest arrival.

    Each group's panes are kept in the state store, and a batch writes only the groups with
    new or expired views. Late views are never dropped, so read order does not matter. A table
    is tied to one checkpoint and lookup: start a new table to change either.
    """
    table = get_serving_table(stream.spark, path)
    # A message without views is kept as a row with a null group, which matches no lookup row.
    views_df = views(decode(stream.messages(), GROUP), "arrived_at", *GROUP, outer=True)
    views_df = views_df.select(*GROUP, window.pane("arrived_at"), "arrived_at")
    updater = _LatestCountUpdater(window.size, to_micros(window.slide))
    changes_df = (
        views_df.mapInArrow(_preaggregate_panes, _PANES_SCHEMA)
        .withWatermark("clock", "0 seconds")
        .where(F.isnull("clock"))
        .groupBy(*GROUP)
        .applyInPandasWithState(
            updater.update,
            _CHANGES_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .withColumn("last_view_at", F.timestamp_micros("latest"))
    )

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.add(
            batch_df.withColumn(
                "version", F.lit(parse_batch_number(batch_name)).cast("bigint")
            ),
            batch_name,
        )

    return stream.for_each_batch(
        get_located_rows(changes_df, deduplicate_lookup(lookup)), upsert_batch
    )


def _preaggregate_panes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count rows per group and pane on the map side, so that hot keys shuffle few rows.

    The partial counts have a null ``clock``, so the watermark never drops them. An extra
    heartbeat row, containing only the latest arrival time, advances the watermark.
    """
    for batch in batches:
        table = pa.table(batch).append_column(
            "micros", batch["arrived_at"].cast(pa.int64())
        )
        grouped = table.group_by([*GROUP, "pane"], use_threads=False)
        partial_counts = grouped.aggregate([("micros", "count"), ("micros", "max")])
        heartbeat = table.group_by([], use_threads=False).aggregate(
            [("arrived_at", "max")]
        )
        combined = pa.concat_tables(
            [partial_counts, heartbeat], promote_options="default"
        )
        yield from combined.rename_columns(
            [*GROUP, "pane", "cnt", "latest", "clock"]
        ).to_batches()


@dataclass(frozen=True)
class _LatestCountUpdater:
    """State update function that emits a group's count whenever it may have changed."""

    size: int
    slide_micros: int

    def update(
        self, group_key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        panes, counts, latest_micros = state.get if state.exists else ([], [], -(2**63))
        pane_counts = Counter(dict(zip(panes, counts)))
        for chunk in () if state.hasTimedOut else chunks:
            latest_micros = max([latest_micros, *chunk["latest"].tolist()])
            for pane, count in zip(chunk["pane"].tolist(), chunk["cnt"].tolist()):
                pane_counts[pane] += count
        last_expired_pane = (
            state.getCurrentWatermarkMs() * 1000 // self.slide_micros + 1 - self.size
        )
        pane_counts = {
            pane: count
            for pane, count in pane_counts.items()
            if pane > last_expired_pane
        }
        if pane_counts:
            state.update((list(pane_counts), list(pane_counts.values()), latest_micros))
            # A timeout fires only once the watermark is strictly past its timestamp.
            expiry_micros = (min(pane_counts) + self.size - 1) * self.slide_micros
            state.setTimeoutTimestamp((expiry_micros - 1) // 1000)
        else:
            state.remove()
        total = sum(pane_counts.values())
        yield pd.DataFrame(
            [(*group_key, total, latest_micros)], columns=[*GROUP, "cnt", "latest"]
        )
