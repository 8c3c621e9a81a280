"""Sliding-window counts that avoid replicating each row once per window.

With a one-hour window and a ten-second slide, a view falls into 360 windows. Spark's
``window`` function copies the row into each of them before aggregating. Here views
are first counted per slide interval (a *pane*). A pane adds to its key's count when it
enters the window and subtracts from it when it leaves, so a running sum gives *steps*:
ranges of windows, ``first_window`` to ``last_window``, with the same ``cnt``.
Joins and JSON serialization operate on the steps, and only the final output is exploded
to one row per window.

Windows are identified by index: window ``n`` ends ``n`` slides after the epoch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.rows import stack_rows
from footfall.functions.time import HOUR, floor_div, to_micros, period_index
from footfall.operators.counts import count_views
from footfall.operators.ranking import top_k
from footfall.session import get_shuffle_partitions


@dataclass(frozen=True)
class TrailingWindow:
    """Sliding windows that end at each multiple of ``slide`` and cover ``[end - length, end)``."""

    length: timedelta = HOUR
    slide: timedelta = timedelta(seconds=10)

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.length or self.length % self.slide:
            raise ValueError(
                "the window length must be a positive multiple of the slide"
            )

    @property
    def size(self) -> int:
        """The number of windows that contain any given timestamp."""
        return self.length // self.slide

    def pane(self, timestamp: Column | str) -> Column:
        """Return the index of the first window that contains the timestamp."""
        return (period_index(timestamp, self.slide) + 1).alias("pane")

    def pane_at(self, epoch_micros: int) -> int:
        """Return the ``pane`` index for a single timestamp in epoch microseconds."""
        return epoch_micros // to_micros(self.slide) + 1

    def end(self, index_col: str) -> Column:
        """Return the end timestamp of the window whose index is in ``index_col``."""
        return F.timestamp_micros(F.col(index_col) * to_micros(self.slide))


TRAILING_HOUR = TrailingWindow()
HOUR_BY_TEN_MINUTES = TrailingWindow(slide=timedelta(minutes=10))


def compute_count_steps(
    views: DataFrame, keys: Sequence[str], window: TrailingWindow
) -> DataFrame:
    """Compute each key's sliding-window row count by ``arrived_at`` as steps, in batch mode.

    The running sum restarts in every block of ``window.size`` windows. A pane is added
    in one block, carried over to the start of the next and subtracted there. Each sort
    therefore covers at most one block of a key, even for hot keys.
    """
    count, pane = F.col("cnt"), F.col("pane")
    next_block_start = (floor_div(pane, window.size) + 1) * window.size
    delta_rows = stack_rows(
        (pane, count), (next_block_start, count), (pane + window.size, -count)
    )
    block_window = Window.partitionBy(*keys, "block").orderBy("first_window")
    block_stop = (F.col("block") + 1) * window.size
    next_step_start = F.coalesce(F.lead("first_window").over(block_window), block_stop)
    return (
        count_views(views, *keys, window.pane("arrived_at"))
        .select(*keys, delta_rows.alias("first_window", "delta"))
        .withColumn("block", floor_div(F.col("first_window"), window.size))
        # An explicit partition count stops adaptive query execution from coalescing
        # partitions that are small here but grow a hundredfold in `explode_steps`.
        .repartition(get_shuffle_partitions(views.sparkSession), *keys, "block")
        .groupBy(*keys, "block", "first_window")
        .agg(F.sum("delta").alias("delta"))
        .select(
            *keys,
            F.sum("delta").over(block_window).alias("cnt"),
            "first_window",
            (next_step_start - 1).alias("last_window"),
        )
    )


def filter_nonzero_steps(steps: DataFrame) -> DataFrame:
    """Keep the steps with at least one view."""
    return steps.filter(F.col("cnt") > 0).drop("change")


def clip_steps(steps: DataFrame, window_range: range) -> DataFrame:
    """Clip the steps to the window indexes in ``window_range``."""
    bounds = {
        "first_window": F.greatest("first_window", F.lit(window_range.start)),
        "last_window": F.least("last_window", F.lit(window_range.stop - 1)),
    }
    return steps.withColumns(bounds).filter("first_window <= last_window")


def explode_steps(steps: DataFrame, window: TrailingWindow) -> DataFrame:
    """Explode each step to one row per window, replacing its bounds with ``window_end``."""
    other_cols = [
        name for name in steps.columns if name not in ("first_window", "last_window")
    ]
    exploded = steps.withColumn(
        "number", F.explode(F.sequence("first_window", "last_window"))
    )
    return exploded.select(window.end("number").alias("window_end"), *other_cols)


def top_k_per_window(
    steps: DataFrame, key: str, item_col: str, k: int, window: TrailingWindow
) -> DataFrame:
    """Return the top ``k`` items by count per window and ``key``, breaking ties by item."""
    top_items = top_k(
        explode_steps(steps, window), ["window_end", key], [F.desc("cnt"), item_col], k
    )
    return top_items.select("window_end", key, "rank", item_col, "cnt")


def compute_peak_counts(
    steps: DataFrame, keys: Sequence[str], window: TrailingWindow
) -> DataFrame:
    """Return each key's highest count, ``peak_cnt``, and the first window that reached it."""
    first_peak = F.min(F.struct((-F.col("cnt")).alias("lower"), "first_window"))
    return (
        steps.groupBy(*keys)
        .agg(F.max("cnt").alias("peak_cnt"), first_peak["first_window"].alias("number"))
        .select(*keys, "peak_cnt", window.end("number").alias("window_end"))
    )


def compute_trailing_counts(
    views: DataFrame, keys: Sequence[str], window: TrailingWindow = TRAILING_HOUR
) -> DataFrame:
    """Return ``window_end``, the keys and ``cnt`` for each window and key with any views."""
    return explode_steps(
        filter_nonzero_steps(compute_count_steps(views, keys, window)), window
    )
