"""Default query time and output helpers shared by the predefined jobs."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tunetally.sources.share_table import (
    NamedShareTable,
    ShareTable,
    ensure_share_table,
)
from tunetally.sources.tables import Tables
from tunetally.sources.workspace import create_work_folder

DEFAULT_QUERY_TIME = datetime(2024, 3, 1, 20, 20, 30, tzinfo=UTC)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the given output folder, or create a work folder if none is given."""
    return str(output).rstrip("/") if output else create_work_folder(spark, "job")


def seed_share_table(table: ShareTable, tables: Tables) -> ShareTable:
    """Seed the table with the stored shares unless it is already marked as loaded, and return it."""
    if not (table.root / "_LOADED").exists():
        table.insert_new(tables.stored_shares)
        table.root.mark("_LOADED")
    return table


def get_or_create_share_table(spark: SparkSession, folder: str) -> NamedShareTable:
    """Get or create an output folder's share table, in a database whose name is derived from the folder path."""
    database = f"tunetally_{uuid.uuid5(uuid.NAMESPACE_URL, folder).hex}"
    return ensure_share_table(spark, database, "shares", f"{folder}/shares")
