"""Streaming ingest that writes shares immediately and retracts them when their account is banned."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, collect_set, count, explode, lit
from pyspark.sql.streaming import StreamingQuery

from tunetally.functions.times import HOUR, period_index
from tunetally.operators.feed import project_first_url
from tunetally.operators.maintenance import compact_as_needed
from tunetally.operators.shares import (
    dedupe_shares,
    resolve_artists,
    extract_timestamped_tracks,
    to_shares,
    deduplicate_track_seconds,
)
from tunetally.schemas import LONG, STRING, TIMESTAMP, record
from tunetally.sources.keyed_table import KeyedTable, TableLayout
from tunetally.sources.share_table import ShareTable
from tunetally.sources.workspace import cached, materialize
from tunetally.streaming.ingest import compact_hourly_partitions
from tunetally.streaming.queries import (
    LIVE_TRIGGER,
    Trigger,
    for_each_batch,
    union_by_name,
)

# Each claim attributes a row of the share table to an account that contributed it. Duplicates are possible.
CLAIMS = TableLayout(
    record(created_at=TIMESTAMP, artist=STRING, user_id=LONG),
    key=("artist", "created_at", "user_id"),
    time_column="created_at",
    period_column="hour",
    period_seconds=HOUR,
)


def start_moderated_ingest(
    posts: DataFrame,
    labels: DataFrame,
    catalog: DataFrame,
    shares: ShareTable,
    claims: KeyedTable,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Maintain one row in the share table for each artist and second shared by at least one non-banned account.

    A label with ``automated`` true bans its account, excluding both past and future shares. Posts without an account
    always count. Both streams may arrive out of order. This job must be the only writer to the two tables.

    The state store tracks each account's ban status and the hours in which it posted, so a batch looks up only
    its own accounts, and a ban reads only the ``CLAIMS`` partitions for that account's hours.
    """
    links = extract_timestamped_tracks(project_first_url(posts, "user_id")).select(
        "user_id", "track_id", "created_at"
    )
    bans = labels.filter(col("automated") & col("user_id").isNotNull()).select(
        "user_id", "automated"
    )
    events = union_by_name(links, bans)
    account_state = events.groupBy("user_id").agg(
        bool_or("automated").alias("is_banned"),
        collect_set(period_index("created_at", HOUR)).alias("hours"),
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        # Re-read in the tables' session, where Spark can split a skewed account key, unlike in a stateful stream.
        materialized_batch = materialize(batch, shares.spark)
        banned_accounts = materialized_batch.filter("is_banned").select(
            "user_id", "hours"
        )
        allowed_links = deduplicate_track_seconds(
            materialized_batch.filter(col("track_id").isNotNull()), "user_id"
        ).join(banned_accounts, "user_id", "anti")
        with cached(resolve_artists(allowed_links, catalog)) as new_claims:
            compact_as_needed(claims, claims.append(new_claims))
            compact_hourly_partitions(
                shares, shares.upsert(dedupe_shares(to_shares(new_claims)))
            )
        _delete_banned_rows(
            banned_accounts.join(
                materialized_batch.filter("automated"), "user_id", "left_semi"
            ),
            shares,
            claims,
        )

    return for_each_batch(
        union_by_name(account_state.filter("is_banned"), events),
        process_batch,
        checkpoint,
        trigger,
        "update",
    )


def _delete_banned_rows(
    banned_accounts: DataFrame, shares: ShareTable, claims: KeyedTable
) -> None:
    """Delete shares claimed only by banned accounts. Their claims are deleted last, so a retry finds the same rows."""
    hours = [
        row[0] for row in banned_accounts.select(explode("hours")).distinct().collect()
    ]
    if not hours:
        return
    flagged_claims = claims.read(hours).join(
        banned_accounts.select("user_id", lit(True).alias("is_void")), "user_id", "left"
    )
    claim_counts = flagged_claims.groupBy("artist", "created_at").agg(
        count("is_void").alias("void"), count("*").alias("claims")
    )
    affected_shares = materialize(claim_counts.filter(col("void") > 0))
    shares_to_delete = affected_shares.filter(col("void") == col("claims")).select(
        "artist", "created_at"
    )
    shares.delete(shares_to_delete, shares.count_by_period(shares_to_delete))
    claims.delete(
        banned_accounts.select("user_id"), claims.count_by_period(affected_shares)
    )
