"""Compare DataFrames with DuckDB reference results over the same tables."""

from __future__ import annotations

from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.plans import catalog, counting
from footfall.sources.tables import TABLE_SCHEMAS

# Maps each query name to the DuckDB SQL that produces its expected result.
REFERENCE_QUERIES = {
    name.removesuffix("_SQL").lower(): statement
    for module in catalog.QUERY_MODULES
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
} | {
    "statistics_from_sql": counting.ENRICH_WITH_LOCATION_SQL,
    "sliding_counts_stream": counting.SLIDING_COUNTS_SQL,
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection


def fetch_rows(data_dir: str, statement: str) -> list[tuple]:
    return connect(data_dir).sql(statement).fetchall()


def collect_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def assert_matches_sql(actual_df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the SQL result has the same columns, in order, and the same multiset of rows."""
    connection = connect(data_dir)
    arrow_table = actual_df.toArrow()
    connection.register("actual", arrow_table)
    connection.execute(f"CREATE TABLE expected AS {statement}")
    assert actual_df.columns == [
        row[0] for row in connection.sql("DESCRIBE expected").fetchall()
    ]
    columns = ", ".join(map(_to_comparable_sql, arrow_table.schema))
    for left, right in (("actual", "expected"), ("expected", "actual")):
        diff_sql = (
            f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
        )
        extra_rows = connection.sql(f"{diff_sql} LIMIT 5").fetchall()
        assert not extra_rows, f"only in the {left} rows: {extra_rows}"


def _to_comparable_sql(field: pa.Field) -> str:
    if pa.types.is_floating(field.type):
        return f'round("{field.name}", 12)'
    if pa.types.is_timestamp(field.type):
        return f'"{field.name}"::TIMESTAMP'
    return f'"{field.name}"'
