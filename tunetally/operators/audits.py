"""Audits of records excluded by the counting rules, and reconciliation of the store with the topic."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    unix_seconds,
    when,
)

from tunetally.functions.times import HOUR, floor_time
from tunetally.functions.urls import first_url, is_track_link, url_host, url_section
from tunetally.functions.window import LAST_HOUR, TrailingWindow
from tunetally.operators.feed import (
    NOTICE,
    POST,
    decode_posts,
    flag_keywords,
    has_url,
    is_in_language,
)
from tunetally.operators.sequences import collapse_runs
from tunetally.operators.shares import (
    decode_links,
    lookup_artist,
    parse_times,
    project_track,
    aggregate_share_arrivals,
    extract_timestamped_tracks,
)
from tunetally.settings import BATCH_SECONDS, LANGUAGES, PHRASES

FUNNEL_STAGES = (
    "lines",
    "readable",
    "keywords",
    "language",
    "has_url",
    "track",
    "artist",
    "time",
    "stored",
    "window",
)


def feed_funnel(
    lines: DataFrame,
    catalog: DataFrame,
    as_of: datetime,
    window: TrailingWindow = LAST_HOUR,
    phrases: Sequence[str] = PHRASES,
    languages: Sequence[str] | None = LANGUAGES,
) -> DataFrame:
    """Count the records remaining after each stage between the raw feed and the dashboard total.

    The feed is scanned once. Instead of being filtered out, each line is tagged with the last step it ``reached``.
    """
    step_by_stage = {stage: step for step, stage in enumerate(FUNNEL_STAGES, 1)}
    reached = col("reached")

    def advance_step(current_step: Column, **conditions: Column) -> Column:
        """Add one step for each condition that passes, stopping at the first failure."""
        steps_passed = lit(0)
        for condition in reversed(conditions.values()):
            steps_passed = when(condition, steps_passed + 1).otherwise(0)
        return (current_step + steps_passed).alias("reached")

    posts = flag_keywords(decode_posts(lines), phrases).withColumn(
        "expanded_url", first_url(col("entities"))
    )
    step_before_lookup = advance_step(
        lit(step_by_stage["lines"]),
        readable=col("kind").isin(POST, NOTICE),
        keywords=col("has_keywords"),
        language=is_in_language(languages),
        has_url=has_url(),
        track=col("track_id").isNotNull(),
    )
    step_after_lookup = advance_step(
        reached, artist=col("artist").isNotNull(), time=col("created_at").isNotNull()
    )

    def null_unless_reached(stage: str, *columns: str) -> list[Column]:
        """Null out the columns for lines that did not reach ``stage``, so they aggregate into one row per step."""
        return [
            when(reached == step_by_stage[stage], col(name)).alias(name)
            for name in columns
        ]

    per_track = (
        parse_times(project_track(posts))
        .select(step_before_lookup, "track_id", "created_at")
        .groupBy("reached", *null_unless_reached("track", "track_id", "created_at"))
        .agg(F.count("*").alias("lines"))
    )
    per_second = (
        lookup_artist(per_track, catalog)
        .select(step_after_lookup, "artist", "created_at", "lines")
        .groupBy("reached", *null_unless_reached("time", "artist", "created_at"))
        .agg(F.sum("lines").alias("lines"))
    )
    remaining = {
        stage: F.sum(when(reached >= step_by_stage[stage], col("lines")))
        for stage in FUNNEL_STAGES
    }
    remaining["stored"] = F.count("created_at")
    remaining["window"] = count_if(window.holds(col("created_at"), as_of))
    stages = [
        struct(lit(step_by_stage[stage]), lit(stage), coalesce(count, lit(0)))
        for stage, count in remaining.items()
    ]
    funnel = per_second.agg(array(*stages).alias("stages"))
    return funnel.select(inline("stages").alias("step", "stage", "remaining"))


def same_second_loss(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare actual shares with stored rows per artist, and find the second that lost the most to deduplication."""
    peak = F.min(struct((-col("shares")).alias("order"), "created_at"))
    return (
        aggregate_share_arrivals(
            extract_timestamped_tracks(decode_links(messages)), catalog
        )
        .groupBy("artist")
        .agg(
            F.sum("shares").alias("shares"),
            F.count("*").alias("stored_rows"),
            (F.sum("shares") - F.count("*")).alias("lost"),
            peak["created_at"].alias("peak_second"),
            F.max("shares").alias("peak_shares"),
        )
    )


def credit_totals(posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count posts per artist name across all links and credits, and for the first link's first credit only."""
    urls = posexplode("entities.urls.expanded_url").alias(
        "link_position", "expanded_url"
    )
    credits = catalog.select(
        "track_id", posexplode("artists.name").alias("credit_position", "artist")
    )
    is_first = (col("link_position") == 0) & (col("credit_position") == 0)
    return (
        project_track(posts.select("post_id", urls))
        .join(credits.filter(col("artist").isNotNull()), "track_id")
        .groupBy("post_id", "artist")
        .agg(F.max(is_first).alias("is_first"))
        .groupBy("artist")
        .agg(F.count("*").alias("all_posts"), count_if("is_first").alias("first_posts"))
        .withColumn("missed_posts", col("all_posts") - col("first_posts"))
    )


def link_targets(posts: DataFrame) -> DataFrame:
    """Count all links, first links and track links per URL host and section."""
    url = col("url")
    links = posts.select(
        "post_id", posexplode("entities.urls.expanded_url").alias("position", "url")
    )
    targets = links.filter(url.isNotNull()).select(
        "post_id",
        "position",
        url_host(url).alias("host"),
        url_section(url).alias("section"),
        is_track_link(url).alias("is_track"),
    )
    return (
        targets.distinct()
        .groupBy("host", "section")
        .agg(
            F.count("*").alias("links"),
            count_if(col("position") == 0).alias("first_links"),
            count_if("is_track").alias("track_links"),
        )
    )


def reconcile(topic_shares: DataFrame, stored_shares: DataFrame) -> DataFrame:
    """Count the (artist, second) keys per clock hour found in both sources, only the topic, or only the store."""

    def tag_source(shares: DataFrame, from_topic: bool) -> DataFrame:
        return shares.select("artist", "created_at", lit(from_topic).alias("in_topic"))

    in_topic = col("topic")
    in_store = col("store")
    return (
        tag_source(topic_shares, True)
        .union(tag_source(stored_shares, False))
        .groupBy("artist", "created_at")
        .agg(
            bool_or("in_topic").alias("topic"), bool_or(~col("in_topic")).alias("store")
        )
        .groupBy(floor_time("created_at", HOUR).alias("hour_start"))
        .agg(
            count_if(in_topic & in_store).alias("in_both"),
            count_if(~in_store).alias("only_topic"),
            count_if(~in_topic).alias("only_store"),
        )
    )


def find_outage_gaps(
    shares: DataFrame, max_gap_seconds: int = 2 * BATCH_SECONDS
) -> DataFrame:
    """Find gaps longer than ``max_gap_seconds`` with no rows for any artist."""
    active_periods = collapse_runs(
        shares.select("created_at").distinct(),
        "created_at",
        max_step_seconds=max_gap_seconds,
    )
    return active_periods.filter(col("next_first").isNotNull()).select(
        col("last").alias("last_before"),
        col("next_first").alias("first_after"),
        (unix_seconds("next_first") - unix_seconds("last")).alias("gap_seconds"),
    )
