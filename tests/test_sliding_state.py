"""Test the sliding window processor against brute force, with random batches and late rows."""

from __future__ import annotations

from collections import Counter
from random import Random

import pandas as pd
import pytest
from pyspark.sql.streaming.stateful_processor import TimerValues

from footfall.streaming.sliding import SlidingCounter

SLIDE_MS = 10


class FakeShardState:
    """In-memory fake of the value state, map state and timers that Spark keeps for a shard."""

    def __init__(self, size: int) -> None:
        self.value = None
        self.entries = {}
        self.timers = set()
        self.bytes_written = 0
        self.getValue, self.removeKey = self.entries.get, self.entries.pop
        self.keys, self.registerTimer = self.entries.keys, self.timers.add
        self.getValueState = self.getMapState = lambda *_: self
        self.counter = SlidingCounter(size, SLIDE_MS * 1000, keep_idle=False)
        self.counter.init(self)

    def get(self) -> tuple | None:
        return self.value

    def update(self, value: tuple) -> None:
        self.value = value
        self.bytes_written += len(value[1])

    def updateValue(self, key: tuple, value: tuple) -> None:
        self.entries[key] = value
        self.bytes_written += len(value[0])

    def batch(self, panes: list[tuple], watermark: int) -> list:
        timer_values, outputs = TimerValues(0, watermark), []
        if panes:
            columns = ["key", "first_window", "delta"]
            chunks = [pd.DataFrame([row], columns=columns) for row in panes]
            outputs += self.counter.handleInputRows((0,), iter(chunks), timer_values)
        for timer in [timer for timer in self.timers if timer <= watermark]:
            self.timers.remove(timer)
            outputs += self.counter.handleExpiredTimer((0,), timer_values, None)
        return [row for output in outputs for row in output.itertuples()]


@pytest.mark.parametrize("seed", range(15))
def test_each_window_is_emitted_once_in_the_batch_that_closes_it(seed):
    rng, size = Random(seed), 5
    shard, counts, prev_first_open = FakeShardState(size), Counter(), -100
    for watermark in [*sorted(rng.choices(range(1, 400), k=12)), 10**9]:
        first_open = watermark // SLIDE_MS + 1
        panes = [
            (rng.choice("ab"), min(first_open, 50) - rng.randint(1, 8), count)
            for count in rng.choice([[], [], [1], [1, 1, 2, 3]] if counts else [[1]])
        ]
        for key, pane, count in panes:
            counts.update(
                {
                    (key, n): count
                    for n in range(max(pane, prev_first_open), pane + size)
                }
            )
        rows = shard.batch(panes, watermark)

        emitted = [
            ((row.key, window_index), row.cnt)
            for row in rows
            if row.cnt
            for window_index in range(row.first_window, row.last_window + 1)
        ]
        expected = [
            (window_key, count)
            for window_key, count in counts.items()
            if prev_first_open <= window_key[1] < first_open
        ]
        assert sorted(emitted) == sorted(expected)
        for row in rows:
            assert row.change == row.cnt - counts[row.key, row.first_window - 1]
        prev_first_open = first_open
    assert not shard.entries


def test_state_written_per_slide_does_not_grow_as_window_fills():
    shard, bytes_per_slide = FakeShardState(60), []
    for pane in range(1, 70):
        shard.bytes_written = 0
        shard.batch([("a", pane, 1), ("b", pane, 2)], pane * SLIDE_MS)
        bytes_per_slide.append(shard.bytes_written)
    assert len(shard.entries) == 60
    assert bytes_per_slide[-1] == bytes_per_slide[0]
