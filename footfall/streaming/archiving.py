"""Jobs that archive the topic's data beyond its retention period."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from footfall.functions.time import floor_div, utc_date
from footfall.operators.envelopes import message_key
from footfall.schemas import MESSAGE_SCHEMA
from footfall.session import register_pickle_by_value
from footfall.sinks.archive import archive_messages
from footfall.streaming.stream import Queries, Stream

register_pickle_by_value(__name__)

_OFFSET_COLUMNS = ["log_partition", "log_offset"]
_OFFSETS_PER_BLOCK = 8192
# Pass timestamps through pandas as integers to avoid time zone conversion.
_TRANSFER_SCHEMA = MESSAGE_SCHEMA.replace("timestamp", "bigint")


def archive_views(stream: Stream, archive: str, quarantine: str) -> Queries:
    """Append each view exactly once to the daily archive, and quarantine malformed messages."""

    def archive_batch(messages_df: DataFrame, batch_name: str) -> None:
        archive_messages(messages_df, archive, quarantine, batch_name)

    return stream.for_each_batch(stream.messages(), archive_batch)


def land_messages(stream: Stream, path: str) -> Queries:
    """Write raw messages, with their decoded key, to a table partitioned by arrival date.

    The state is a bitmap of the offsets already written, so redeliveries are deduplicated
    however late they arrive. ``ParquetMessageSource`` can replay the table.
    """
    deduplicated_df = (
        stream.messages()
        .withColumn("arrived_at", F.unix_micros("arrived_at"))
        .mapInArrow(_deduplicate_arrow_batches, _TRANSFER_SCHEMA)
        .withColumn("block", floor_div(F.col("log_offset"), _OFFSETS_PER_BLOCK))
        .groupBy("log_partition", "block")
        .applyInPandasWithState(
            _filter_new_offsets,
            _TRANSFER_SCHEMA,
            "landed binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("arrived_at", F.timestamp_micros("arrived_at"))
        .select("*", message_key(), utc_date("arrived_at").alias("arrival_date"))
    )
    writer = (
        deduplicated_df.writeStream.format("parquet")
        .partitionBy("arrival_date")
        .option("path", path)
    )
    return stream.run({"query": writer})


def _filter_new_offsets(
    block: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    bitmap = state.get[0] if state.exists else bytes(_OFFSETS_PER_BLOCK // 8)
    seen = np.unpackbits(np.frombuffer(bitmap, np.uint8)).astype(bool)
    for chunk in chunks:
        chunk = chunk.drop_duplicates("log_offset")
        bit_indices = chunk["log_offset"].to_numpy() % _OFFSETS_PER_BLOCK
        yield chunk[~seen[bit_indices]].drop(columns="block")
        seen[bit_indices] = True
    state.update((np.packbits(seen).tobytes(),))


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by log partition and offset.

    A stateful operator has no map-side combine, so every copy of a heavily
    duplicated message would otherwise be shuffled to a single task.
    """
    for batch in batches:
        yield batch.filter(
            pa.array(~batch.select(_OFFSET_COLUMNS).to_pandas().duplicated())
        )


def read_landed_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read the messages written by ``land_messages``."""
    return spark.read.schema(
        f"{MESSAGE_SCHEMA}, message_key string, arrival_date date"
    ).parquet(path)
