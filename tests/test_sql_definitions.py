"""Test built-in jobs against their SQL definitions and on empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_rows_equal, rows, run_sql
from tunetally.cli import discover_jobs
from tunetally.plans import (
    audiences,
    audits,
    catalog,
    dashboard,
    feed,
    graphs,
    history,
    ingest,
    stages,
    store,
    trends,
)
from tunetally.streaming import replay

SQL_DEFINITIONS = {
    feed.decode_feed_lines: feed.DECODE_FEED_LINES_SQL,
    feed.publish_links_stream: feed.PUBLISHED_LINKS_SQL,
    feed.route_posts_to_topics: feed.ROUTE_POSTS_TO_TOPICS_SQL,
    feed.archive_posts_stream: feed.ARCHIVED_POSTS_SQL,
    feed.feed_health_stream: feed.FEED_HEALTH_SQL,
    ingest.ingest_shares_stream: ingest.INGESTED_SHARES_SQL,
    ingest.resume_ingest_into_store: ingest.STORE_AFTER_INGEST_SQL,
    ingest.ingest_with_live_catalog_stream: ingest.SHARES_BY_LIVE_CATALOG_SQL,
    ingest.retract_banned_shares_stream: ingest.SHARES_WITHOUT_BANNED_SQL,
    ingest.triage_link_messages: ingest.TRIAGE_LINK_MESSAGES_SQL,
    ingest.batch_link_counts_stream: ingest.BATCH_LINK_COUNTS_SQL,
    ingest.dedupe_shares_stream: ingest.TIMELY_SHARES_SQL,
    ingest.await_track_lookup_stream: ingest.AWAITED_LOOKUPS_SQL,
    dashboard.last_hour_leaderboard: dashboard.LAST_HOUR_LEADERBOARD_SQL,
    dashboard.last_hour_summary: dashboard.LAST_HOUR_SUMMARY_SQL,
    dashboard.refresh_leaderboard_stream: dashboard.REFRESH_SNAPSHOTS_SQL,
    dashboard.leaderboard_during_ingest_stream: dashboard.SNAPSHOTS_DURING_INGEST_SQL,
    dashboard.feed_to_leaderboard_stream: dashboard.FEED_LEADERBOARD_SQL,
    dashboard.posts_to_leaderboard: dashboard.POSTS_LEADERBOARD_SQL,
    dashboard.leaderboard_by_language: dashboard.LEADERBOARD_BY_LANGUAGE_SQL,
    dashboard.artist_totals_by_range: dashboard.ARTIST_TOTALS_BY_RANGE_SQL,
    dashboard.leaderboard_movers: dashboard.LEADERBOARD_MOVERS_SQL,
    dashboard.leader_minute_series: dashboard.LEADER_MINUTE_SERIES_SQL,
    dashboard.decayed_artist_scores: dashboard.DECAYED_ARTIST_SCORES_SQL,
    history.sliding_artist_totals: history.SLIDING_ARTIST_TOTALS_SQL,
    history.leaderboard_history: history.LEADERBOARD_HISTORY_SQL,
    history.number_one_reigns: history.NUMBER_ONE_REIGNS_SQL,
    history.artist_total_changes: history.ARTIST_TOTAL_CHANGES_SQL,
    history.hourly_and_daily_charts: history.HOURLY_AND_DAILY_CHARTS_SQL,
    history.chart_streaks: history.CHART_STREAKS_SQL,
    history.artist_share_spikes: history.ARTIST_SHARE_SPIKES_SQL,
    trends.top_tracks_last_hour: trends.TOP_TRACKS_LAST_HOUR_SQL,
    trends.top_tracks_per_artist: trends.TOP_TRACKS_PER_ARTIST_SQL,
    trends.hourly_totals_stream: trends.HOURLY_TOTALS_SQL,
    trends.sliding_totals_stream: trends.TIMELY_SLIDING_TOTALS_SQL,
    trends.share_waves_stream: trends.SHARE_WAVES_SQL,
    trends.artist_threshold_alerts_stream: trends.THRESHOLD_ALERTS_SQL,
    store.artist_row_counts: store.ARTIST_ROW_COUNTS_SQL,
    store.store_outage_gaps: store.STORE_OUTAGE_GAPS_SQL,
    store.reconcile_topic_with_store: store.RECONCILE_TOPIC_WITH_STORE_SQL,
    store.backfill_store_from_posts: store.BACKFILL_REPORT_SQL,
    store.roll_up_old_shares: store.ROLLED_UP_SHARES_SQL,
    store.export_shares_json: store.EXPORTED_SHARES_SQL,
    catalog.load_track_catalog: catalog.REVIEWED_TRACKS_SQL,
    catalog.merge_catalog_responses: catalog.MERGED_CATALOG_SQL,
    catalog.unresolved_track_worklist: catalog.UNRESOLVED_TRACK_WORKLIST_SQL,
    catalog.replay_after_catalog_update: catalog.RECOVERED_SHARES_SQL,
    catalog.artist_at_arrival_time: catalog.ARTIST_AT_ARRIVAL_TIME_SQL,
    catalog.track_artist_history: catalog.TRACK_ARTIST_HISTORY_SQL,
    catalog.lookup_failure_losses: catalog.LOOKUP_FAILURE_LOSSES_SQL,
    catalog.namesake_artists: catalog.NAMESAKE_ARTISTS_SQL,
    audits.feed_funnel_counts: audits.FEED_FUNNEL_COUNTS_SQL,
    audits.same_second_loss: audits.SAME_SECOND_LOSS_SQL,
    audits.all_credits_totals: audits.ALL_CREDITS_TOTALS_SQL,
    audits.link_target_breakdown: audits.LINK_TARGET_BREAKDOWN_SQL,
    audits.arrival_delay_by_hour: audits.ARRIVAL_DELAY_BY_HOUR_SQL,
    audits.late_data_restatement: audits.LATE_DATA_RESTATEMENT_SQL,
    audiences.distinct_sharer_leaderboard: audiences.DISTINCT_SHARER_LEADERBOARD_SQL,
    audiences.top_sharer_per_artist: audiences.TOP_SHARER_PER_ARTIST_SQL,
    audiences.co_shared_artists: audiences.CO_SHARED_ARTISTS_SQL,
    graphs.collaboration_groups: graphs.COLLABORATION_GROUPS_SQL,
    graphs.repost_cascade_roots: graphs.REPOST_CASCADE_ROOTS_SQL,
    stages.raw_feed_lines: stages.RAW_FEED_LINES_SQL,
    stages.decoded_posts: stages.DECODED_POSTS_SQL,
    stages.posts_with_keywords: stages.POSTS_WITH_KEYWORDS_SQL,
    stages.posts_in_language: stages.POSTS_IN_LANGUAGE_SQL,
    stages.posts_with_links: stages.POSTS_WITH_LINKS_SQL,
    stages.first_links: stages.FIRST_LINKS_SQL,
    stages.encoded_links: stages.ENCODED_LINKS_SQL,
    stages.republished_links: stages.REPUBLISHED_LINKS_SQL,
    stages.raw_messages: stages.RAW_MESSAGES_SQL,
    stages.decoded_links: stages.DECODED_LINKS_SQL,
    stages.url_track_ids: stages.URL_TRACK_IDS_SQL,
    stages.message_tracks: stages.MESSAGE_TRACKS_SQL,
    stages.track_links: stages.TRACK_LINKS_SQL,
    stages.parsed_times: stages.PARSED_TIMES_SQL,
    stages.checked_catalog: stages.CHECKED_CATALOG_SQL,
    stages.track_first_artists: stages.TRACK_FIRST_ARTISTS_SQL,
    stages.looked_up_links: stages.LOOKED_UP_LINKS_SQL,
    stages.resolved_links: stages.RESOLVED_LINKS_SQL,
    stages.share_rows: stages.SHARE_ROWS_SQL,
    stages.distinct_share_rows: stages.DISTINCT_SHARE_ROWS_SQL,
    stages.adopted_share_table: stages.ROWS_PER_HOUR_SQL,
    stages.upserted_share_table: ingest.STORE_AFTER_INGEST_SQL,
    stages.stored_share_rows: stages.STORED_SHARE_ROWS_SQL,
    stages.share_times_as_text: stages.SHARE_TIMES_AS_TEXT_SQL,
    stages.windows_on_arrival: stages.WINDOWS_ON_ARRIVAL_SQL,
    stages.shares_in_window: stages.SHARES_IN_WINDOW_SQL,
    stages.totals_in_window: stages.TOTALS_IN_WINDOW_SQL,
    stages.stamped_totals: stages.STAMPED_TOTALS_SQL,
    stages.all_time_top_artists: stages.ALL_TIME_TOP_ARTISTS_SQL,
    stages.total_in_window: stages.TOTAL_IN_WINDOW_SQL,
}

REPLAYED_JOBS = [
    feed.archive_posts_stream,
    ingest.dedupe_shares_stream,
    ingest.await_track_lookup_stream,
    ingest.ingest_with_live_catalog_stream,
    ingest.retract_banned_shares_stream,
    dashboard.leaderboard_during_ingest_stream,
    trends.sliding_totals_stream,
    trends.share_waves_stream,
    trends.artist_threshold_alerts_stream,
]


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", list(jobs), ids=lambda job: job.__name__)


def run_selected_jobs(request, test_func, spark, data_dir: str) -> dict[object, Future]:
    """Run the jobs selected for ``test_func`` concurrently, since each uses only one core on tables this small."""
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.function is test_func
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job_func: job_func(spark, data_dir).toArrow(), job)
            for job in jobs
        }


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    return run_selected_jobs(
        request, test_job_matches_its_definition, spark, awkward_dir
    )


@pytest.fixture(scope="module")
def many_batch_results(request, spark, awkward_dir):
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(
            replay,
            "_ROWS_PER_CORE_AND_STEP",
            190 / spark.sparkContext.defaultParallelism,
        )
        return run_selected_jobs(
            request, test_more_batches_change_nothing, spark, awkward_dir
        )


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_selected_jobs(
        request, test_job_copes_with_empty_tables, spark, empty_dir
    )


@parametrize_jobs(SQL_DEFINITIONS)
def test_job_matches_its_definition(awkward_results, awkward_dir, job):
    actual = awkward_results[job].result()
    expected = run_sql(awkward_dir, SQL_DEFINITIONS[job])
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert [
        str(dtype).replace(", tz=UTC", "") for dtype in actual.schema.types
    ] == list(map(str, expected.schema.types))
    assert_rows_equal(actual, rows(expected))


@parametrize_jobs(REPLAYED_JOBS)
def test_more_batches_change_nothing(many_batch_results, awkward_dir, job):
    assert_rows_equal(
        many_batch_results[job].result(),
        rows(run_sql(awkward_dir, SQL_DEFINITIONS[job])),
    )


@parametrize_jobs(discover_jobs().values())
def test_job_copes_with_empty_tables(empty_results, empty_dir, job):
    expected = (
        rows(run_sql(empty_dir, SQL_DEFINITIONS[job])) if job in SQL_DEFINITIONS else []
    )
    assert_rows_equal(empty_results[job].result(), expected)
