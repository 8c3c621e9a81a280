"""Sliding-window counts on a stream.

For a one-hour window with a ten-second slide, a windowed aggregation would keep 360
state entries per key and update all of them for every pane. Instead, a plain aggregation
sums each key's rows per pane, in the JVM and before the shuffle, and emits each pane
when it closes. A second operator converts those sums into the same steps that
``footfall.operators.trailing`` computes in batch: the count increases when a pane enters
the window and decreases when it expires.

The second operator processes one *shard*, a hash bucket of keys, at a time. Its state is
the shard's current counts and one entry per pane, so a slide writes only the incoming
pane and the counts it emits, and leaves the rest of the hour untouched.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from footfall.functions.time import to_micros
from footfall.operators.trailing import TrailingWindow
from footfall.schemas import build_string_struct
from footfall.session import register_pickle_by_value, get_shuffle_partitions
from footfall.streaming.stream import Stream

register_pickle_by_value(__name__)

_SHARDS_PER_TASK = 4
_NUMERIC_COLUMNS = ["cnt", "change", "first_window", "last_window"]
_STEPS_SCHEMA = ", ".join(
    ["key string", *[f"{name} bigint" for name in _NUMERIC_COLUMNS]]
)


def compute_sliding_steps(
    stream: Stream,
    df: DataFrame,
    keys: Sequence[str],
    window: TrailingWindow,
    keep_idle: bool = False,
) -> DataFrame:
    """Sum ``cnt`` by the string columns ``keys`` over each sliding window of ``arrived_at``.

    The result has the keys, ``cnt``, ``change``, ``first_window`` and ``last_window``.
    A window is emitted for all keys in the same micro-batch. A key is no longer emitted
    after a step with count 0, unless ``keep_idle`` is set. A late row is counted from
    the next open window and still expires at its original time.
    """
    window_config = f"{list(keys)} over {window.length} every {window.slide}"
    if (
        stored_config := stream.remember("sliding-window", window_config)
    ) != window_config:
        raise ValueError(
            f"the checkpoint holds counts of {stored_config}, not of {window_config}"
        )
    num_shards = int(
        stream.remember(
            "shards", get_shuffle_partitions(stream.spark) * _SHARDS_PER_TASK
        )
    )
    # A sum is due when its pane closes, but never before the next watermark, so none is dropped as late.
    # The column stays nullable in every mode, since the state store also checks nullability on restart.
    due_at = F.when(
        F.col("pane").isNotNull(),
        F.greatest(window.end("pane"), stream.next_watermark()),
    )
    panes_df = df.select(*keys, window.pane("arrived_at"), "cnt").withColumn(
        "due", due_at
    )
    json_key = F.to_json(F.struct(*keys), {"ignoreNullFields": "true"})
    processor = SlidingCounter(window.size, to_micros(window.slide), keep_idle)
    steps_df = (
        stream.watermarked(panes_df, "due")
        .groupBy("due", "pane", *keys)
        .agg(F.sum("cnt").alias("delta"))
        .select(json_key.alias("key"), F.col("pane").alias("first_window"), "delta")
        .withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(num_shards)))
        .groupBy("shard")
        .transformWithStateInPandas(processor, _STEPS_SCHEMA, "append", "eventTime")
    )
    parsed_df = steps_df.withColumn(
        "key", F.from_json("key", build_string_struct(keys))
    )
    return parsed_df.select(
        *[F.col("key")[name].alias(name) for name in keys], *_NUMERIC_COLUMNS
    )


class SlidingCounter(StatefulProcessor):
    """Stateful processor that converts a shard's closed panes into steps.

    It operates on tables of changes: each row adds ``delta`` to the running count of ``key`` from
    ``first_window`` onward. ``change`` is the part of ``delta`` that is new rather than carried over.
    """

    def __init__(self, size: int, slide_micros: int, keep_idle: bool) -> None:
        self._size = size
        self._slide_micros = slide_micros
        self._keep_idle = keep_idle

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._current = handle.getValueState(
            "current", "first_open bigint, counts binary"
        )
        self._leaving = handle.getMapState(
            "leaving", "first_window bigint", "changes binary"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        panes = [chunk[["key", "first_window", "delta"]] for chunk in rows]
        yield from self._advance(panes, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        yield from self._advance([], timerValues.getCurrentWatermarkInMs())

    def _advance(
        self, panes: list[pd.DataFrame], watermark_ms: int
    ) -> Iterator[pd.DataFrame]:
        first_open = watermark_ms * 1000 // self._slide_micros + 1
        prev_first_open, serialized_counts = self._current.get() or (None, None)
        if prev_first_open == first_open and not panes:
            return
        changes = self._take_due(first_open)
        if serialized_counts:
            changes.append(_deserialize_changes(serialized_counts))
        for incoming in panes:
            expiry_window = incoming.first_window + self._size
            for deltas in (
                incoming,
                incoming.assign(first_window=expiry_window, delta=-incoming.delta),
            ):
                effective_window = deltas.first_window.clip(prev_first_open)
                changes.append(
                    deltas.assign(first_window=effective_window, change=deltas.delta)
                )
        net_changes = (
            pd.concat(changes).groupby(["key", "first_window"], as_index=False).sum()
        )
        is_due = net_changes.first_window < first_open
        steps = _compute_running_counts(net_changes[is_due], first_open)
        self._keep(net_changes[~is_due])
        self._current.update(
            (first_open, _serialize_changes(self._carried_over(steps, first_open)))
        )
        self._handle.registerTimer(-(-first_open * self._slide_micros // 1000))
        yield steps[["key", *_NUMERIC_COLUMNS]]

    def _take_due(self, first_open: int) -> list[pd.DataFrame]:
        due_keys = [
            state_key for state_key in self._leaving.keys() if state_key[0] < first_open
        ]
        changes = [
            _deserialize_changes(self._leaving.getValue(state_key)[0])
            for state_key in due_keys
        ]
        for state_key in due_keys:
            self._leaving.removeKey(state_key)
        return changes

    def _keep(self, changes: pd.DataFrame) -> None:
        for window_index, window_changes in changes.groupby("first_window"):
            state_key = (int(window_index),)
            if existing := self._leaving.getValue(state_key):
                window_changes = pd.concat(
                    [_deserialize_changes(existing[0]), window_changes]
                )
            self._leaving.updateValue(state_key, (_serialize_changes(window_changes),))

    def _carried_over(self, steps: pd.DataFrame, first_open: int) -> pd.DataFrame:
        active_steps = steps[
            (steps.last_window == first_open - 1) & ((steps.cnt > 0) | self._keep_idle)
        ]
        return pd.DataFrame(
            {
                "key": active_steps.key,
                "first_window": first_open,
                "delta": active_steps.cnt,
                "change": 0,
            }
        )


def _compute_running_counts(changes: pd.DataFrame, first_open: int) -> pd.DataFrame:
    """Convert net changes, sorted by key and window, into steps through the last closed window."""
    by_key = changes.groupby("key")
    return changes.assign(
        cnt=by_key.delta.cumsum(),
        last_window=by_key.first_window.shift(-1, fill_value=first_open) - 1,
    )


def _serialize_changes(changes: pd.DataFrame) -> bytes:
    return pa.serialize_pandas(changes, nthreads=1, preserve_index=False).to_pybytes()


def _deserialize_changes(serialized: bytes) -> pd.DataFrame:
    return pa.deserialize_pandas(serialized, use_threads=False)
