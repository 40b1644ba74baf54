"""Test data builders and assertion helpers."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunetally import schemas
from tunetally.sources.tables import SCHEMAS

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)
HOST = "https://open.tunewick.example"


def at(seconds: float) -> datetime:
    """Return NOON offset by the given number of seconds."""
    return NOON + timedelta(seconds=seconds)


def make_df(spark: SparkSession, data, schema: StructType | str) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in data
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_link_message(track_id: str, created_at: datetime | str) -> str:
    timestamp_str = (
        created_at
        if isinstance(created_at, str)
        else created_at.strftime("%a %b %d %H:%M:%S +0000 %Y")
    )
    return json.dumps(
        {"created_at": timestamp_str, "expanded_url": f"{HOST}/track/{track_id}"}
    )


def entities(*urls: str | None) -> dict:
    return {"urls": [{"expanded_url": url} for url in urls]}


def credits(*names: str | None) -> list[dict]:
    return [{"id": f"id of {name}", "name": name} for name in names]


def make_catalog_df(spark: SparkSession, **tracks: list[str | None]) -> DataFrame:
    return make_df(
        spark,
        [(track_id, None, credits(*names)) for track_id, names in tracks.items()],
        schemas.TRACK_CATALOG,
    )


def make_shares_df(spark: SparkSession, *shares: tuple[str, float]) -> DataFrame:
    return make_df(
        spark, [(at(seconds), artist, 1) for artist, seconds in shares], schemas.SHARES
    )


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC and floats rounded to ten significant digits."""

    def normalize(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
        return float(f"{value:.10g}") if isinstance(value, float) else value

    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(map(normalize, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_rows_equal(result: DataFrame | pa.Table, expected) -> None:
    """Assert that the rows match, including duplicate counts and ignoring order."""
    actual_counts = Counter(rows(result))
    expected_counts = Counter(expected)
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:5]}, missing: {list(expected_counts - actual_counts)[:5]}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()
