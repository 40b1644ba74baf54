"""Jobs that audit, backfill, roll up and export the share table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tunetally.operators import audits, leaderboard, maintenance
from tunetally.operators.shares import decode_links, distinct_shares
from tunetally.plans.common import resolve_output_folder, seed_share_table
from tunetally.plans.sql_terms import HAS_KEYWORDS, COMMON_CTES
from tunetally.sources.share_table import ShareTable
from tunetally.sources.tables import Tables

ROLL_UP_CUT_OFF = datetime(2024, 3, 1, tzinfo=UTC)


def _get_seeded_share_table(tables: Tables, output_dir: str) -> ShareTable:
    """Return the share table in the output directory, seeded with the stored shares."""
    return seed_share_table(ShareTable(tables.spark, f"{output_dir}/shares"), tables)


def artist_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each artist's stored rows over all time."""
    return leaderboard.artist_row_counts(Tables(spark, data_dir).stored_shares)


ARTIST_ROW_COUNTS_SQL = (
    "SELECT artist, count(*) AS row_count FROM stored_shares GROUP BY artist"
)


def store_outage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over a minute in the stored shares, to identify time ranges that need a backfill."""
    return audits.find_outage_gaps(Tables(spark, data_dir).stored_shares)


STORE_OUTAGE_GAPS_SQL = f"""{COMMON_CTES}
SELECT *, date_diff('second', last_before, first_after) AS gap_seconds
FROM (SELECT lag(created_at) OVER (ORDER BY created_at) AS last_before, created_at AS first_after FROM store)
WHERE gap_seconds > 60
"""


def reconcile_topic_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the store by hour, counting matched shares and those missing from either side."""
    tables = Tables(spark, data_dir)
    topic_shares_df = distinct_shares(
        decode_links(tables.link_messages), tables.track_catalog
    )
    return audits.reconcile(topic_shares_df, tables.stored_shares)


RECONCILE_TOPIC_WITH_STORE_SQL = f"""{COMMON_CTES}
SELECT date_trunc('hour', created_at) AS hour_start, count(sent + count) AS in_both,
    count(*) FILTER (count IS NULL) AS only_topic, count(*) FILTER (sent IS NULL) AS only_store
FROM (SELECT DISTINCT artist, created_at, 1 AS sent FROM link_shares) FULL JOIN store USING (artist, created_at)
GROUP BY 1
"""


def backfill_store_from_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the share table from archived posts, and report the rows added per hour."""
    tables = Tables(spark, data_dir)
    table = _get_seeded_share_table(tables, resolve_output_folder(spark, output))
    return maintenance.backfill(table, tables.posts, tables.track_catalog)


BACKFILL_REPORT_SQL = f"""{COMMON_CTES},
found AS (SELECT DISTINCT artist, created_at FROM post_shares WHERE lang = 'en' AND {HAS_KEYWORDS})
SELECT date_trunc('hour', created_at) AS hour_start, count(count) AS rows_before,
    count(*) - count(count) AS rows_added, count(*) AS rows_after
FROM store FULL JOIN found USING (artist, created_at) GROUP BY 1
"""


def roll_up_old_shares(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_off: datetime = ROLL_UP_CUT_OFF,
) -> DataFrame:
    """Replace rows before the cutoff with hourly totals, and return the union of the rollup and share tables."""
    output_dir = resolve_output_folder(spark, output)
    table = _get_seeded_share_table(Tables(spark, data_dir), output_dir)
    maintenance.roll_up(table, f"{output_dir}/hourly", cut_off)
    hourly_df = maintenance.read_hourly_rollup(table, f"{output_dir}/hourly").select(
        lit("hour").alias("grain"),
        "artist",
        col("hour_start").alias("period_start"),
        "total_count",
    )
    return hourly_df.union(
        table.read().select(lit("second"), "artist", "created_at", "count")
    )


ROLLED_UP_SHARES_SQL = f"""{COMMON_CTES}
SELECT grain, artist, date_trunc(grain, created_at) AS period_start, sum(count)::BIGINT AS total_count
FROM (SELECT *, if(created_at < TIMESTAMP '2024-03-01', 'hour', 'second') AS grain FROM store) GROUP BY ALL
"""


def export_shares_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the share table as JSON Lines with ISO timestamps, partitioned by day, and read it back."""
    return maintenance.export_json(
        Tables(spark, data_dir).stored_shares,
        f"{resolve_output_folder(spark, output)}/export",
    )


EXPORTED_SHARES_SQL = f"""{COMMON_CTES}
SELECT created_at::DATE AS share_day, strftime(created_at, '%Y-%m-%dT%H:%M:%S+00:00') AS created_at, artist, count
FROM store
"""
