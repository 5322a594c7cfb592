"""Test data builders and helpers for comparing results and inspecting query plans."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corkboard.schema import MESSAGE_SCHEMA, OBJECT_SCHEMA, PIN_SCHEMA, REQUEST_SCHEMA
from corkboard.sources.dataset import SOURCE_SCHEMA

TABLE_SCHEMAS = {
    "pin_source": SOURCE_SCHEMA,
    "pin_requests": REQUEST_SCHEMA,
    "pin_messages": MESSAGE_SCHEMA,
    "pin_archive": OBJECT_SCHEMA,
}
START = datetime(2024, 5, 6)


def time_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def make_pin(**overrides) -> dict:
    """Build a synthetic raw pin from valid defaults and optional field overrides."""
    return {
        "category": "art",
        "index": 1,
        "unique_id": "pin-1",
        "title": "A title",
        "description": "A description",
        "follower_count": "12k",
        "tag_list": "diy,home",
        "is_image_or_video": "image",
        "image_src": "https://img.example/1.jpg",
        "downloaded": 1,
        "save_location": "Local save in /data/art",
    } | overrides


def body(without: str = "", **overrides) -> str:
    return json.dumps(
        {
            field: value
            for field, value in make_pin(**overrides).items()
            if field != without
        }
    )


def body_with(field: str, raw_json: str) -> str:
    """Build a payload with ``raw_json`` inserted verbatim as the value of ``field``."""
    return f'{body(without=field)[:-1]}, "{field}": {raw_json}}}'


def make_request(
    request_id: int, payload: str | None, received_at: datetime = START
) -> dict:
    return {"request_id": request_id, "received_at": received_at, "body": payload}


def make_message(
    offset: int,
    value: str | bytes | None,
    timestamp: datetime = START,
    partition: int = 0,
) -> dict:
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "pins",
        "msg_key": None,
        "msg_value": value.encode() if isinstance(value, str) else value,
        "msg_ts": timestamp,
        "msg_ts_type": 0,
    }


def make_archive_object(key: str, payload: str, modified_at: datetime = START) -> dict:
    return {"object_key": key, "modified_at": modified_at, "body": payload}


def make_source_row(**overrides) -> dict:
    row = make_pin(**overrides)
    return {"pin_index": row.pop("index"), **row}


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = PIN_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_rows(path: Path, rows: Iterable[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_data_folder(data_dir: Path, **tables: list[dict]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.execute(sql)


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Count rows for order-insensitive comparison, rounding doubles to ten significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    values = (row.values() if isinstance(row, dict) else row for row in rows)
    return Counter(
        tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
        for row in values
    )


def assert_equals_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    cursor = run_sql(sql, data_dir)
    assert df.columns == [column[0] for column in cursor.description]
    actual = to_multiset(df)
    expected = to_multiset(cursor.fetchall())
    assert (
        actual == expected
    ), f"extra {list(actual - expected)[:3]}, missing {list(expected - actual)[:3]}"


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        if node.nodeName() != "Exchange":
            return child_total
        return child_total + node.metrics().apply("shuffleRecordsWritten").value()

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
