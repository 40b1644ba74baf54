"""Message arrival delays and the effect of late data on published totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_if,
    inline,
    lit,
    percentile_approx,
    unix_seconds,
    when,
)

from tunetally.functions.times import HOUR, add_seconds, floor_time, floor_to, utc_date
from tunetally.functions.window import LAST_HOUR, TrailingWindow
from tunetally.operators.joins import skew_join
from tunetally.operators.sequences import running_total
from tunetally.operators.shares import (
    decode_links,
    aggregate_share_arrivals,
    extract_timestamped_tracks,
    parse_and_filter_times,
)
from tunetally.settings import BATCH_SECONDS
from tunetally.sources.workspace import materialize


def compute_message_delays(messages: DataFrame) -> DataFrame:
    """Return ``appended_at`` and ``delay`` (whole seconds, possibly negative) for messages with a valid event time."""
    delay = unix_seconds("appended_at") - unix_seconds("created_at")
    return parse_and_filter_times(decode_links(messages)).select(
        "appended_at", delay.alias("delay")
    )


def summarize_delays_by_hour(
    messages: DataFrame, window: TrailingWindow = LAST_HOUR
) -> DataFrame:
    """Count messages per arrival hour that were early, exceeded the lag or missed the window, and compute the
    exact median and maximum delay. The median comes from a histogram to avoid sorting each hour's messages.
    """
    delay, count = col("delay"), col("count")
    histogram = materialize(
        compute_message_delays(messages)
        .groupBy(floor_time("appended_at", HOUR).alias("hour_start"), "delay")
        .count()
    )
    hourly_counts = histogram.groupBy("hour_start").agg(F.sum(count).alias("messages"))
    cumulative = running_total(
        histogram, "count", ["hour_start"], chunk=floor_to(delay, 4 * HOUR), order=delay
    )

    def count_messages_if(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    return (
        skew_join(cumulative, hourly_counts, "hour_start")
        .groupBy("hour_start", "messages")
        .agg(
            count_messages_if(delay < 0).alias("early"),
            count_messages_if(delay > window.lag_seconds).alias("over_lag"),
            count_messages_if(delay > window.reach_seconds).alias("over_window"),
            F.min(when(2 * col("running") >= col("messages"), delay)).alias(
                "median_delay"
            ),
            F.max(delay).alias("max_delay"),
        )
    )


def estimate_delay_quantiles(
    messages: DataFrame,
    per_mille: Sequence[int] = (500, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate daily delay quantiles with a mergeable sketch. Relative rank error is at most 1 / ``accuracy``."""
    quantiles = percentile_approx(
        "delay", [level / 1000 for level in per_mille], accuracy
    )
    per_day = (
        compute_message_delays(messages)
        .groupBy(utc_date("appended_at").alias("arrival_day"))
        .agg(F.count("*").alias("messages"), quantiles.alias("delay_seconds"))
        .withColumn("per_mille", lit(list(per_mille)))
    )
    per_quantile = per_day.select(
        "arrival_day", "messages", inline(arrays_zip("per_mille", "delay_seconds"))
    )
    return per_quantile.select("arrival_day", "per_mille", "messages", "delay_seconds")


def find_restated_totals(
    messages: DataFrame, catalog: DataFrame, lag_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Find hourly artist totals that late data increased after publication (``lag_seconds`` after the hour ends)."""
    hour_start = floor_time("created_at", HOUR)
    is_on_time = col("appended_at") <= add_seconds(hour_start, HOUR + lag_seconds)
    return (
        aggregate_share_arrivals(
            extract_timestamped_tracks(decode_links(messages)), catalog
        )
        .groupBy(hour_start.alias("hour_start"), "artist")
        .agg(
            count_if(is_on_time).alias("published_total"),
            F.count("*").alias("final_total"),
            F.max("appended_at").alias("settled_at"),
        )
        .filter(col("published_total") != col("final_total"))
    )
