"""Tests for the streaming jobs, one micro-batch at a time. Each batch restarts the job from its checkpoint.

All messages and feed lines, including the malformed ones, are synthetic.
"""

import json
import re
import time
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    HOST,
    assert_rows_equal,
    at,
    make_catalog_df,
    credits,
    entities,
    make_df,
    make_link_message,
    rows,
    make_shares_df,
)
from tunetally import schemas
from tunetally.operators.maintenance import compact_periods
from tunetally.operators.shares import decode_links, project_track_artists
from tunetally.plans.ingest import unattended_ingest_stream
from tunetally.session import configured
from tunetally.sources.catalog import LiveCatalog, read_catalog, write_catalog
from tunetally.sources.folders import Folder
from tunetally.sources.keyed_table import KeyedTable
from tunetally.sources.share_table import ShareTable
from tunetally.sources.topics import captured_topic, folder_topic, read_messages
from tunetally.streaming import (
    dashboard,
    event_time,
    feed,
    ingest,
    live_catalog,
    lookups,
    moderation,
)
from tunetally.streaming.queries import CATCH_UP_TRIGGER, every, for_each_batch
from tunetally.streaming.replay import Capture, Replay


class FileStreamSource:
    """A Parquet directory that tests append to and jobs read as a stream."""

    def __init__(self, spark, path: Path, schema):
        path.mkdir()
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.sent = 0

    def send(self, *records: tuple) -> None:
        make_df(self.spark, records, self.schema).coalesce(1).write.mode(
            "append"
        ).parquet(self.path)

    def send_links(self, *links: tuple[str, float, float]) -> None:
        """Append a message per (track ID, event time, arrival time) tuple. Message IDs increment from 0."""
        indexed_links = enumerate(links, self.sent)
        self.send(
            *(
                (message_id, at(arrival), make_link_message(track_id, at(created)))
                for message_id, (track_id, created, arrival) in indexed_links
            )
        )
        self.sent += len(links)

    @property
    def stream(self):
        return self.spark.readStream.schema(self.schema).parquet(self.path)


class StreamingJobRunner:
    """Runs a job until all available input is processed, reusing the same arguments and checkpoint."""

    def __init__(self, tmp_path: Path, start, *args, **kwargs):
        self.checkpoint = tmp_path / "checkpoint"
        self.start = partial(
            start,
            *args,
            checkpoint=str(self.checkpoint),
            trigger=CATCH_UP_TRIGGER,
            **kwargs,
        )

    def run(self):
        query = self.start()
        query.awaitTermination()
        return query

    def run_with_a_repeat(self):
        """Run the job and replay its last batch, simulating a crash between the write and the checkpoint commit."""
        self.run()
        commits_dir = self.checkpoint / "commits"
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        return self.run()


def count_state_rows(query) -> int:
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def count_input_rows(query) -> int:
    """Return the number of rows read from the sources, counting a row each time it is read."""
    return sum(progress.numInputRows for progress in query.recentProgress)


def post(post_id: int, lang: str = "en") -> str:
    return json.dumps(
        {
            "id": post_id,
            "created_at": "t",
            "lang": lang,
            "entities": entities(f"{HOST}/{post_id}", "more"),
        }
    )


def answer(response_id: int, track_id: str, second: float) -> tuple:
    return (
        response_id,
        track_id,
        at(second),
        200,
        json.dumps({"artists": credits(f"artist {response_id}")}),
    )


def fail(*_):
    raise OSError("disk full")


@pytest.fixture
def messages(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "messages", schemas.LINK_MESSAGES)


@pytest.fixture
def lines(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "lines", schemas.FEED_LINES)


@pytest.fixture
def ticks(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "ticks", schemas.REFRESH_TICKS)


@pytest.fixture
def catalog(spark):
    return make_catalog_df(spark, A1=["Ada"], A2=["Ada", "Bo"], B1=["Bo"])


def test_publishing_resumes_without_republishing(spark, tmp_path, lines):
    topic = folder_topic(str(tmp_path / "topic"))
    job = StreamingJobRunner(tmp_path, feed.start_publishing, lines.stream, topic)
    lines.send((0, at(0), post(1)), (1, at(0), "{cut"), (2, at(0), post(2, "de")))
    job.run_with_a_repeat()
    lines.send((3, at(1), post(1)), (4, at(1), post(3)))
    job.run()
    published_df = decode_links(read_messages(spark, topic)).select("expanded_url")
    assert_rows_equal(published_df, [(f"{HOST}/{post_id}",) for post_id in (1, 1, 3)])


def test_archiving_keeps_earliest_line_per_post(spark, tmp_path, lines):
    archive = KeyedTable(spark, tmp_path / "archive", feed.POST_ARCHIVE_LAYOUT)
    quarantine = KeyedTable(spark, tmp_path / "quarantine", feed.FEED_QUARANTINE_LAYOUT)
    job = StreamingJobRunner(
        tmp_path, feed.start_archiving, lines.stream, archive, quarantine
    )
    lines.send((5, at(0), post(1)), (7, at(1), post(2, "second")), (8, at(1), "{cut"))
    job.run()
    lines.send(
        (6, at(1), post(2, "first")),
        (1, at(999_999), post(1, "late")),
        (9, at(999_999), "{cut"),
    )
    job.run_with_a_repeat()
    archived_df = archive.read().select(
        "post_id", "received_at", "lang", F.size("entities.urls")
    )
    assert_rows_equal(archived_df, [(1, at(0), "en", 2), (2, at(1), "first", 2)])
    assert_rows_equal(quarantine.read(), [(8, at(1), "{cut"), (9, at(999_999), "{cut")])


def test_archiving_deduplicates_without_join(spark, tmp_path, lines, monkeypatch):
    archive = KeyedTable(spark, tmp_path / "archive", feed.POST_ARCHIVE_LAYOUT)
    quarantine = KeyedTable(spark, tmp_path / "quarantine", feed.FEED_QUARANTINE_LAYOUT)
    job = StreamingJobRunner(
        tmp_path, feed.start_archiving, lines.stream, archive, quarantine
    )
    plans, original_write = [], KeyedTable.write

    def spy_write(table, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(table, df, *args)

    monkeypatch.setattr(KeyedTable, "write", spy_write)
    # Synthetic edge cases: duplicates, two payloads with one ID, null IDs and values, a notice and a keep-alive.
    lines.send(
        *[(0, at(0), post(1))] * 2,
        (1, at(0), post(2, "sv")),
        (1, at(0), post(2, "de")),
        (2, at(0), None),
    )
    job.run()
    lines.send(
        (3, at(1), post(1, "late")),
        (None, at(1), post(3, None)),
        (4, at(1), post(3)),
        (5, at(1), '{"id": 4}'),
    )
    lines.send(*[(6, at(1), "{cut")] * 2, (7, at(1), '{"id": null}'), (8, at(1), ""))
    job.run()
    lines.send((9, at(2), ""))
    job.run()
    archived_df = archive.read().select("post_id", "received_at", "line_id", "lang")
    assert_rows_equal(
        archived_df,
        [
            (1, at(0), 0, "en"),
            (2, at(0), 1, "de"),
            (3, at(1), None, None),
            (4, at(1), 5, None),
        ],
    )
    assert_rows_equal(quarantine.read(), [(2, at(0), None), *[(6, at(1), "{cut")] * 2])
    assert len(plans) == 4 and not any("Join" in plan for plan in plans)


def test_archiving_does_not_scan_other_daily_partitions(spark, tmp_path, lines):
    archive = KeyedTable(spark, tmp_path / "archive", feed.POST_ARCHIVE_LAYOUT)
    quarantine = KeyedTable(spark, tmp_path / "quarantine", feed.FEED_QUARANTINE_LAYOUT)
    job = StreamingJobRunner(
        tmp_path, feed.start_archiving, lines.stream, archive, quarantine
    )
    lines.send((None, at(0), post(5)))
    job.run()
    (old_file,) = tmp_path.glob("archive/*/*/*.parquet")
    original_bytes = old_file.read_bytes()
    old_file.write_bytes(b"damaged on purpose, so that reading it fails")
    lines.send(*((None, at(999_999), post(post_id)) for post_id in (1, 5, 9)))
    job.run()
    old_file.write_bytes(original_bytes)
    assert_rows_equal(
        archive.read().select("post_id", "received_at"),
        [(5, at(0)), (1, at(999_999)), (9, at(999_999))],
    )


def test_health_monitor_updates_past_minutes_with_late_data(spark, tmp_path, lines):
    health = KeyedTable(spark, tmp_path / "health", feed.FEED_HEALTH_LAYOUT)
    job = StreamingJobRunner(tmp_path, feed.start_health_monitor, lines.stream, health)
    lines.send((0, at(0), post(1)), (1, at(6000), ""))
    job.run()
    lines.send((2, at(59.9), '{"limit": {"missed": 4}}'), (3, at(1), "{cut"))
    job.run_with_a_repeat()
    assert_rows_equal(
        health.read(), [(at(0), 3, 1, 1, 0, 1, 4), (at(6000), 1, 0, 0, 1, 0, 0)]
    )


def test_ingest_stops_on_write_failure_and_recovers_without_data_loss(
    spark, tmp_path, messages, catalog, monkeypatch
):
    table = ShareTable(spark, tmp_path / "shares")
    topic = captured_topic(messages.path)
    job = StreamingJobRunner(tmp_path, ingest.start_ingest, topic, catalog, table)
    messages.send_links(
        ("A1", 0, 0), ("A2", 0, 0), ("B1", 9000, 9000), ("unknown", 1, 1)
    )
    original_write = table.write

    def fail_after_partial_write(shares_df, *args):
        original_write(shares_df.filter("artist = 'Ada'"), *args)
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(table, "write", fail_after_partial_write)
        job.run()
    messages.send_links(("A1", 0, 99_999), ("A1", -999_999, 99_999))
    job.run()
    assert_rows_equal(
        table.read(), [(at(0), "Ada", 1), (at(9000), "Bo", 1), (at(-999_999), "Ada", 1)]
    )


def test_running_ingest_picks_up_catalog_updates(spark, tmp_path, messages):
    table = ShareTable(spark, tmp_path / "shares")
    catalog_path = str(tmp_path / "catalog")
    topic = captured_topic(messages.path)
    checkpoint = str(tmp_path / "checkpoint")
    query = ingest.start_ingest(
        topic, LiveCatalog(spark, catalog_path), table, checkpoint, every(0)
    )
    try:
        for second, artist in enumerate(["Ada", "Ada renamed"]):
            write_catalog(make_catalog_df(spark, A1=[artist]), catalog_path)
            messages.send_links(("A1", second, second))
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(table.read(), [(at(0), "Ada", 1), (at(1), "Ada renamed", 1)])


def test_hourly_totals_count_late_shares_exactly_once(
    spark, tmp_path, messages, catalog
):
    shares = ShareTable(spark, tmp_path / "shares")
    totals = KeyedTable(spark, tmp_path / "totals", ingest.HOURLY_TOTALS_LAYOUT)
    job = StreamingJobRunner(
        tmp_path, ingest.start_hourly_totals, messages.stream, catalog, shares, totals
    )
    messages.send_links(("A1", 10, 10), ("B1", 20, 20))
    job.run()
    messages.send_links(("A2", 10, 99_999), ("A2", 5, 99_999), ("A1", 3600, 99_999))
    job.run_with_a_repeat()
    assert_rows_equal(
        totals.read().drop("batch"),
        [
            (at(0), "Ada", 2, at(5), at(10)),
            (at(0), "Bo", 1, at(20), at(20)),
            (at(3600), "Ada", 1, at(3600), at(3600)),
        ],
    )


def test_hourly_totals_recover_from_failure_between_table_writes(
    spark, tmp_path, messages, catalog, monkeypatch
):
    shares = ShareTable(spark, tmp_path / "shares")
    totals = KeyedTable(spark, tmp_path / "totals", ingest.HOURLY_TOTALS_LAYOUT)
    job = StreamingJobRunner(
        tmp_path, ingest.start_hourly_totals, messages.stream, catalog, shares, totals
    )
    original_write = shares.write

    def fail_after_partial_write(shares_df, *args):
        original_write(shares_df.filter(col("created_at") == at(1)), *args)
        raise OSError("disk full")

    messages.send_links(("A1", 1, 1), ("A1", 2, 2), ("A1", 3, 3))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(shares, "write", fail_after_partial_write)
        job.run()
    messages.send_links(("A2", 3, 4), ("A2", 4, 4))
    job.run()
    assert totals.retired_folders() == []
    compact_periods(totals)
    messages.send_links(("A2", 5, 5))
    StreamingJobRunner(
        tmp_path / "from the start",
        ingest.start_hourly_totals,
        messages.stream,
        catalog,
        shares,
        totals,
    ).run()
    assert_rows_equal(totals.read().drop("batch"), [(at(0), "Ada", 5, at(1), at(5))])


def test_ingest_auto_compacts_and_completes_interrupted_compaction(
    spark, tmp_path, messages, catalog, monkeypatch
):
    table = ShareTable(spark, tmp_path / "shares")
    log_path = str(tmp_path / "log")
    topic = captured_topic(messages.path).consumed_with(batch_limit=1)
    job = StreamingJobRunner(
        tmp_path, ingest.start_ingest, topic, catalog, table, batch_log=log_path
    )
    for second in range(5):
        messages.send_links(("A1", second, second), ("unknown", 0, 0))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(Folder, "mark", fail)
        job.run()
    assert table.read().count() == 4
    job.run()
    assert_rows_equal(table.read(), [(at(second), "Ada", 1) for second in range(5)])
    log_df = ingest.read_batch_log(spark, log_path).select(
        "batch_id", "messages", "files"
    )
    assert_rows_equal(
        log_df,
        [
            (batch_id, 2, file_count)
            for batch_id, file_count in enumerate([1, 2, 3, 1, 2])
        ],
    )


def test_batch_log_counts_all_messages_without_rereading_source(
    spark, tmp_path, messages, catalog
):
    table = ShareTable(spark, tmp_path / "shares")
    log_path = str(tmp_path / "log")
    topic = captured_topic(messages.path).consumed_with(batch_limit=1)
    messages.send_links(("A1", 0, 0), ("A1", 0, 0))
    # Synthetic batch with no shares: missing and truncated values, and a duplicate ID.
    messages.send((None, None, None), (0, at(1), "{cut"), (0, at(1), ""))
    query = StreamingJobRunner(
        tmp_path, ingest.start_ingest, topic, catalog, table, batch_log=log_path
    ).run()
    assert_rows_equal(table.read(), [(at(0), "Ada", 1)])
    assert_rows_equal(
        ingest.read_batch_log(spark, log_path).select("messages", "files"),
        [(2, 1), (3, None)],
    )
    assert count_input_rows(query) == 5


def test_backlog_batches_do_not_rescan_or_shuffle_catalog(
    spark, tmp_path, messages, monkeypatch
):
    tracks = [
        ("A1", credits("Ada", "Bo")),
        ("twice", credits("Cy")),
        ("twice", credits("")),
        (None, credits("Di")),
    ]
    tracks += [
        ("null", None),
        ("empty", []),
        ("gap", [None, *credits("Bo")]),
        ("nameless", credits(None, "Bo")),
    ]
    catalog_df = make_df(
        spark,
        [(track_id, None, artists) for track_id, artists in tracks],
        schemas.TRACK_CATALOG,
    )
    catalog_df.write.parquet(f"{tmp_path}/track_catalog.parquet")
    make_shares_df(spark, ("Ada", 0)).write.parquet(f"{tmp_path}/stored_shares.parquet")
    for second in range(2):
        messages.send_links(*((track_id, second, second) for track_id, _ in tracks))
    plans = []
    original_distinct_shares = ingest.distinct_shares

    def spy_distinct_shares(*args):
        plans.append(
            original_distinct_shares(*args)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        return original_distinct_shares(*args)

    monkeypatch.setattr(ingest, "distinct_shares", spy_distinct_shares)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report_df = unattended_ingest_stream(
            spark, tmp_path, topic=captured_topic(messages.path), batch_limit=1
        )
    assert_rows_equal(report_df.drop("peak_files"), [(at(0), 6, 5, 3, 8)])
    plan_above_catalog_scan, _ = plans[1].split("InMemoryTableScan [artists")
    # The only shuffle on track_id alone is on the links side of the join.
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(track_id#\d+, \d+\)",
                plan_above_catalog_scan,
            )
        )
        == 1
    )


def test_lookups_use_point_in_time_catalog_regardless_of_stream_order(
    spark, tmp_path, messages, catalog
):
    responses = FileStreamSource(spark, tmp_path / "responses", schemas.TRACK_RESPONSES)
    catalog_store = LiveCatalog(spark, f"{tmp_path}/catalog")
    table = ShareTable(spark, tmp_path / "shares")
    catalog_store.start_from(catalog)
    job = StreamingJobRunner(
        tmp_path,
        live_catalog.start_ingest_with_live_catalog,
        messages.stream,
        responses.stream,
        catalog_store,
        table,
    )
    messages.send_links(("A1", 1, 29.9), ("X", 2, 29.9), ("A1", 3, 30))
    responses.send(answer(1, "A1", 30), answer(2, "X", 29.99), answer(3, "A1", 100))
    job.run_with_a_repeat()
    expected = [(at(1), "Ada", 1), (at(2), "artist 2", 1), (at(3), "artist 1", 1)]
    assert_rows_equal(table.read(), expected)

    messages.send_links(("A1", 4, 89), ("A1", 5, 90))
    job.run()
    assert_rows_equal(table.read(), [*expected, (at(4), "artist 1", 1)])
    responses.send(answer(0, "A1", 100), (None, None, at(120), None, None))
    job.run()
    assert_rows_equal(
        table.read(), [*expected, (at(4), "artist 1", 1), (at(5), "artist 3", 1)]
    )
    published_df = project_track_artists(read_catalog(spark, f"{tmp_path}/catalog"))
    assert_rows_equal(
        published_df,
        [("A1", "artist 3"), ("A2", "Ada"), ("B1", "Bo"), ("X", "artist 2")],
    )


def test_live_lookups_read_input_once_and_asof_join_only_differing_responses(
    spark, tmp_path, messages, catalog, monkeypatch
):
    responses = FileStreamSource(spark, tmp_path / "responses", schemas.TRACK_RESPONSES)
    catalog_store = LiveCatalog(spark, f"{tmp_path}/catalog")
    table = ShareTable(spark, tmp_path / "shares")
    catalog_store.start_from(catalog)
    job = StreamingJobRunner(
        tmp_path,
        live_catalog.start_ingest_with_live_catalog,
        messages.stream,
        responses.stream,
        catalog_store,
        table,
    )
    joined_tracks = []
    original_nearest_event = live_catalog.nearest_event

    def spy_nearest_event(links_df, *args):
        joined_tracks.extend(rows(links_df.select("track_id")))
        return original_nearest_event(links_df, *args)

    monkeypatch.setattr(live_catalog, "nearest_event", spy_nearest_event)
    messages.send_links(
        ("A1", 1, 1),
        ("A1", 2, 31),
        ("A2", 3, 1),
        ("A2", 4, 31),
        ("B1", 5, 1),
        ("B1", 5, 1),
    )
    messages.send_links(("X", 6, 1), ("X", 7, 31), ("Y", 8, 1))
    # Synthetic edge cases: missing timestamps, IDs and values, a duplicate ID, and a response with no artists.
    messages.send(
        (0, None, make_link_message("B1", at(8))),
        (0, at(32), None),
        (None, at(33), make_link_message("B1", "no time")),
    )
    responses.send(
        answer(1, "A1", 30),
        answer(1, "A1", 30),
        answer(2, "A2", 0),
        (3, "A2", at(40), 200, "{}"),
    )
    responses.send(
        answer(4, "X", 0),
        answer(5, "X", 59),
        answer(6, None, 0),
        (7, "B1", at(90), 200, None),
    )
    responses.send(
        (None, *answer(8, "B1", 0)[1:]), (9, "Y", None, *answer(9, "Y", 0)[3:])
    )
    query = job.run()
    artists = [
        "Ada",
        "artist 1",
        "artist 2",
        None,
        "Bo",
        "artist 4",
        "artist 5",
        "artist 9",
    ]
    assert_rows_equal(
        table.read(),
        [(at(second), artist, 1) for second, artist in enumerate(artists, 1) if artist],
    )
    expected_catalog = [
        ("A1", "artist 1"),
        ("A2", None),
        ("B1", "Bo"),
        ("X", "artist 5"),
        (None, "artist 6"),
    ]
    assert_rows_equal(project_track_artists(catalog_store()), expected_catalog)
    assert count_input_rows(query) == 12 + 10
    assert sorted(joined_tracks) == [("A2",), ("A2",), ("X",), ("X",)]


def test_live_lookups_spread_skewed_key_across_partitions_in_any_session(
    spark, tmp_path, messages, catalog, monkeypatch
):
    responses = FileStreamSource(spark, tmp_path / "responses", schemas.TRACK_RESPONSES)
    catalog_store = LiveCatalog(spark, f"{tmp_path}/catalog")
    table = ShareTable(spark, tmp_path / "shares")
    catalog_store.start_from(catalog)
    partition_sizes = []
    original_shares_when_due = live_catalog._shares_when_due

    def spy_shares_when_due(links_df, *args):
        partition_sizes.extend(
            size for _, size in links_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_shares_when_due(links_df, *args)

    monkeypatch.setattr(live_catalog, "_shares_when_due", spy_shares_when_due)
    messages.send_links(*(("A1", second, 0) for second in range(200)))
    responses.send(answer(1, "A1", 0), answer(2, "B1", 30))
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "1m",
        "spark.sql.adaptive.nonEmptyPartitionRatioForBroadcastJoin": "0",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": False,
    }
    with configured(spark, large_data_conf):
        StreamingJobRunner(
            tmp_path,
            live_catalog.start_ingest_with_live_catalog,
            messages.stream,
            responses.stream,
            catalog_store,
            table,
        ).run()
    assert (
        sum(partition_sizes) == table.read().count() == 200
        and max(partition_sizes) < 200 / 3
    )


def test_ban_retracts_only_shares_no_other_user_posted(
    spark, tmp_path, catalog, monkeypatch
):
    posts = FileStreamSource(spark, tmp_path / "posts", schemas.POSTS)
    labels = FileStreamSource(spark, tmp_path / "labels", schemas.ACCOUNT_LABELS)
    table = ShareTable(spark, tmp_path / "shares")
    claims = KeyedTable(spark, tmp_path / "claims", moderation.CLAIMS)
    job = StreamingJobRunner(
        tmp_path,
        moderation.start_moderated_ingest,
        posts.stream,
        labels.stream,
        catalog,
        table,
        claims,
    )

    def send_posts(*shares: tuple[int | None, int]) -> None:
        links = entities(f"{HOST}/track/A1")
        posts.send(
            *(
                (0, user_id, None, at(second).isoformat(), "", "sv", links)
                for user_id, second in shares
            )
        )

    def read_share_seconds() -> list[float]:
        return sorted((row[0] - at(0)).total_seconds() for row in rows(table.read()))

    send_posts((1, 0), (1, 1), (2, 1), (None, 2), (1, 7200), (3, 3))
    labels.send((3, at(0), True), (4, at(0), True), (5, at(0), None))
    job.run()
    assert read_share_seconds() == [0, 1, 2, 7200]
    labels.send((1, at(9), True))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(claims, "delete", fail)
        job.run()
    send_posts((1, 0), (1, 4), (4, 5), (5, 6))
    job.run()
    assert read_share_seconds() == [1, 2, 6]
    labels.send((2, at(9), True))
    job.run()
    assert read_share_seconds() == [2, 6]


def test_finds_heavy_hitters_when_tracks_outnumber_counters(spark, tmp_path, messages):
    report_path = str(tmp_path / "report")
    job = StreamingJobRunner(
        tmp_path,
        ingest.start_heavy_tracks,
        messages.stream,
        report_path,
        min_fraction=0.05,
        max_error=0.01,
    )
    for batch_id in range(3):
        track_ids = (
            ["steady"] * 250
            + ["minor"] * 100
            + [f"rare{batch_id}x{i}" for i in range(4650)]
        )
        messages.send_links(*((track_id, 0, 0) for track_id in track_ids))
        job.run_with_a_repeat()
    assert rows(ingest.read_heavy_tracks(spark, report_path)) == [
        ("steady", pytest.approx(750, abs=150), 15_000)
    ]


def test_deduplication_uses_arrival_time_and_evicts_state(
    spark, tmp_path, messages, catalog
):
    output_path = str(tmp_path / "out")
    job = StreamingJobRunner(
        tmp_path, event_time.start_deduplicating, messages.stream, catalog, output_path
    )
    # The future-dated share must not evict other shares from state, or be evicted before its own event time.
    messages.send_links(("A1", 0, 0), ("B1", 500_000, 1), ("A1", 3630, 3630))
    job.run()
    messages.send_links(("A2", 0, 3630), ("B1", 0, 3630), ("B1", 1, 3631.001))
    job.run_with_a_repeat()
    messages.send((-1, at(400_000), None))
    job.run()
    messages.send_links(("B1", 500_000, 400_001))
    assert sorted(
        operator.numRowsTotal for operator in job.run().lastProgress.stateOperators
    ) == [1, 2]
    on_time_shares = [
        (at(0), "Ada"),
        (at(0), "Bo"),
        (at(3630), "Ada"),
        (at(500_000), "Bo"),
    ]
    assert_rows_equal(
        event_time.read_on_time_shares(spark, output_path),
        [(*share, 1) for share in on_time_shares],
    )
    assert_rows_equal(
        event_time.read_late_shares(output_path, catalog),
        [("Bo", at(1), 1, at(3631.001))],
    )


def test_late_skewed_key_spans_partitions_and_bypasses_state_store(
    spark, tmp_path, messages, catalog
):
    for file_index in range(3):
        messages.send_links(
            *(("A1", 0, 9000 + file_index + i / 100) for i in range(100))
        )
    query = StreamingJobRunner(
        tmp_path,
        event_time.start_deduplicating,
        messages.stream,
        catalog,
        f"{tmp_path}/out",
    ).run()
    assert (
        count_state_rows(query) == 0
        and len(list(tmp_path.glob("out/late=true/*.parquet"))) > 1
    )
    assert_rows_equal(
        event_time.read_late_shares(f"{tmp_path}/out", catalog),
        [("Ada", at(0), 300, at(9000))],
    )


def test_sliding_totals_apply_late_data_and_evict_state(
    spark, tmp_path, messages, catalog
):
    totals = KeyedTable(spark, tmp_path / "totals", event_time.SLIDING_TOTALS_LAYOUT)
    job = StreamingJobRunner(
        tmp_path, event_time.start_sliding_totals, messages.stream, catalog, totals
    )
    messages.send_links(("A1", 270, 270), ("unknown", 0, 3900))
    job.run()
    assert_rows_equal(
        totals.read(), [(at(tick), "Ada", 1) for tick in range(300, 3901, 300)]
    )
    messages.send_links(
        ("A2", 270, 3900), ("A2", 271, 3901), ("B1", 270, 3901), ("unknown", 0, 99_999)
    )
    job.run_with_a_repeat()
    messages.send_links(("A1", 272, 99_999))
    assert count_state_rows(job.run()) == 0
    assert_rows_equal(
        totals.read(),
        [
            (at(300), "Ada", 1),
            *((at(tick), "Ada", 2) for tick in range(600, 3901, 300)),
        ],
    )
    assert totals.retired_folders() == []


def test_late_share_merges_two_session_windows(spark, tmp_path, messages, catalog):
    output_path = str(tmp_path / "out")
    job = StreamingJobRunner(
        tmp_path, event_time.start_waves, messages.stream, catalog, output_path
    )
    messages.send_links(("A1", 0, 0), ("A1", 1200, 1200), ("A1", 1801, 4230))
    job.run()
    assert (
        spark.read.schema(event_time.SHARE_SESSIONS_SCHEMA)
        .parquet(output_path)
        .isEmpty()
    )
    messages.send_links(("A2", 600, 4230), ("A2", 1200, 4230), ("unknown", 0, 99_999))
    assert count_state_rows(job.run_with_a_repeat()) == 0
    assert_rows_equal(
        spark.read.parquet(output_path),
        [("Ada", at(0), at(1200), 3), ("Ada", at(1801), at(1801), 1)],
    )


def test_alert_fires_immediately_and_exactly_once(spark, tmp_path, messages, catalog):
    alerts = KeyedTable(spark, tmp_path / "alerts", event_time.ALERTS_LAYOUT)
    job = StreamingJobRunner(
        tmp_path, event_time.start_alerts, messages.stream, catalog, alerts, threshold=3
    )
    messages.send_links(("A1", 5, 5), ("A2", 5, 6), ("A1", 7, 7), ("A1", -1, 8))
    job.run()
    assert rows(alerts.read()) == []
    messages.send_links(("A2", 7, 9), ("A1", 1, 10.5), ("A1", 11, 11))
    job.run_with_a_repeat()
    assert rows(alerts.read()) == [("Ada", at(0), at(10.5))]
    messages.send_links(
        *(("A1", second, 30) for second in range(20, 25)), ("B1", 99_999, 99_999)
    )
    job.run()
    assert rows(alerts.read()) == [("Ada", at(0), at(10.5))]
    assert rows(
        spark.read.parquet(str(job.checkpoint / "carried/batch=2")).select("artist")
    ) == [("Bo",)]


def test_links_wait_for_first_response_regardless_of_stream_order(
    spark, tmp_path, messages, catalog
):
    responses = FileStreamSource(spark, tmp_path / "responses", schemas.TRACK_RESPONSES)
    table = KeyedTable(spark, tmp_path / "lookups", lookups.LOOKUPS)
    streams = messages.stream, responses.stream
    job = StreamingJobRunner(
        tmp_path, lookups.start_awaiting_lookups, *streams, catalog, table
    )

    def read_resolved_lookups() -> dict:
        lookup_rows = rows(table.read().select("message_id", "artist"))
        assert len(lookup_rows) == len(dict(lookup_rows))
        return dict(lookup_rows)

    messages.send_links(("X", 0, 0), ("Y", 0, 0), ("Z", 0, 0), ("A1", 0, 0))
    responses.send(answer(9, "X", 100))
    job.run()
    assert read_resolved_lookups() == {}
    responses.send(
        answer(8, "X", 100),
        answer(10, "Y", 3600),
        answer(11, "Z", 3600.001),
        answer(12, "W", 9000),
    )
    job.run_with_a_repeat()
    assert read_resolved_lookups() == {0: "artist 8", 1: "artist 10", 2: None}
    messages.send_links(("X", 0, 100), ("X", 0, 101), ("X", 0, 8000))
    job.run()
    assert read_resolved_lookups() == {
        0: "artist 8",
        1: "artist 10",
        2: None,
        4: "artist 8",
        5: None,
    }
    buffered_df = spark.read.parquet(str(job.checkpoint / "carried/batch=2")).dropna(
        subset="track_id"
    )
    assert_rows_equal(
        buffered_df.select("message_id", "response_id"), [(6, None), (None, 12)]
    )


def test_lookups_time_out_when_response_stream_is_idle(
    spark, tmp_path, messages, catalog
):
    idle_responses = FileStreamSource(
        spark, tmp_path / "responses", schemas.TRACK_RESPONSES
    ).stream
    table = KeyedTable(spark, tmp_path / "lookups", lookups.LOOKUPS)
    messages.send_links(("X", 0, 0), ("X", 0, 1), ("A1", 0, 7201))
    StreamingJobRunner(
        tmp_path,
        lookups.start_awaiting_lookups,
        messages.stream,
        idle_responses,
        catalog,
        table,
    ).run()
    assert_rows_equal(table.read().select("message_id", "artist"), [(0, None)])


def test_lookups_fail_on_missing_message_ids(spark, tmp_path, catalog):
    idle_responses = FileStreamSource(
        spark, tmp_path / "responses", schemas.TRACK_RESPONSES
    ).stream
    messages_without_ids = read_messages(
        spark, folder_topic(f"{tmp_path}/topic"), streaming=True
    )
    (tmp_path / "topic" / "links.json").write_text(make_link_message("X", at(0)))
    table = KeyedTable(spark, tmp_path / "lookups", lookups.LOOKUPS)
    with pytest.raises(StreamingQueryException, match="needs message ids"):
        StreamingJobRunner(
            tmp_path,
            lookups.start_awaiting_lookups,
            messages_without_ids,
            idle_responses,
            catalog,
            table,
        ).run()


def test_refresh_reads_current_rows_and_keeps_snapshots_immutable(
    spark, tmp_path, ticks
):
    shares = ShareTable(spark, tmp_path / "shares")
    snapshots = KeyedTable(spark, tmp_path / "snapshots", dashboard.SNAPSHOTS_LAYOUT)
    job = StreamingJobRunner(
        tmp_path, dashboard.start_refreshing, ticks.stream, shares.read, snapshots
    )
    shares.upsert(make_shares_df(spark, ("Bo", 0)))
    ticks.send((0, at(30.2)))
    job.run()
    shares.upsert(make_shares_df(spark, ("Ada", 0)))
    ticks.send((1, at(30.8)), (2, at(3630)))
    job.run()
    ticks.send((3, at(3631)))
    job.run_with_a_repeat()
    assert_rows_equal(
        snapshots.read(),
        [
            (at(30), 1, "Bo", 1, 1),
            (at(3630), 1, "Ada", 1, 2),
            (at(3630), 2, "Bo", 1, 2),
            (at(3631), 0, None, 0, 0),
        ],
    )


def test_snapshot_files_are_compacted(spark, tmp_path, ticks, monkeypatch):
    monkeypatch.setattr(dashboard, "_SPARE_SNAPSHOT_FILES", 1)
    shares = ShareTable(spark, tmp_path / "not written yet")
    snapshots = KeyedTable(spark, tmp_path / "snapshots", dashboard.SNAPSHOTS_LAYOUT)
    job = StreamingJobRunner(
        tmp_path, dashboard.start_refreshing, ticks.stream, shares.read, snapshots
    )
    for second in range(3):
        ticks.send((second, at(second)))
        job.run()
    assert len(snapshots.read().inputFiles()) == 1
    assert_rows_equal(
        snapshots.read(), [(at(second), 0, None, 0, 0) for second in range(3)]
    )


def test_tick_stream_triggers_refresh_without_new_data(spark, tmp_path):
    shares = ShareTable(spark, tmp_path / "shares")
    snapshots = KeyedTable(spark, tmp_path / "snapshots", dashboard.SNAPSHOTS_LAYOUT)
    created_at = datetime.now(UTC).replace(microsecond=0) - timedelta(minutes=5)
    shares.upsert(make_df(spark, [(created_at, "Ada", 1)], schemas.SHARES))
    tick_stream = dashboard.create_tick_stream(spark, 1)
    checkpoint = str(tmp_path / "checkpoint")
    query = dashboard.start_refreshing(
        tick_stream, shares.read, snapshots, checkpoint, trigger=every(1)
    )
    try:
        deadline = time.monotonic() + 120
        while (
            query.isActive
            and snapshots.read().count() < 2
            and time.monotonic() < deadline
        ):
            time.sleep(1)
        assert query.isActive
    finally:
        query.stop()
    snapshot_rows = rows(snapshots.read())
    assert len(snapshot_rows) >= 2
    assert {row[1:] for row in snapshot_rows} == {(1, "Ada", 1, 1)}


def test_snapshot_waits_for_ingest_and_includes_only_complete_batches(
    spark, tmp_path, messages, ticks, catalog
):
    shares = KeyedTable(spark, tmp_path / "shares", dashboard.VISIBLE_SHARES_LAYOUT)
    snapshots = KeyedTable(
        spark, tmp_path / "snapshots", dashboard.CHART_SNAPSHOTS_LAYOUT
    )
    inputs = messages.stream, ticks.stream, catalog
    job = StreamingJobRunner(
        tmp_path, dashboard.start_ingest_with_snapshots, *inputs, shares, snapshots
    )
    ticks.send((0, at(60.5)))
    messages.send_links(("A1", 0, 59))
    job.run()
    assert rows(snapshots.read()) == []
    ticks.send((1, at(59)), (2, at(89)), (3, at(90)))
    messages.send_links(("A1", 1, 59.999), ("B1", 0, 60), ("A2", 0, 90))
    job.run_with_a_repeat()
    assert_rows_equal(
        snapshots.read(),
        [*((at(tick), 1, "Ada", 2) for tick in (60, 89, 90)), (at(90), 2, "Bo", 1)],
    )


def test_replay_delivers_rows_exactly_once_and_in_order_across_restart(spark, tmp_path):
    captured_rows = [(i, at(i * 37 % 50)) for i in range(100)]
    batches, start_calls = [], []

    def collect_batch(batch_df, batch_id):
        batches.append(
            fail() if batch_id == 2 and len(start_calls) == 1 else rows(batch_df)
        )

    def start(stream, checkpoint, trigger):
        start_calls.append(checkpoint)
        return for_each_batch(stream, collect_batch, checkpoint, trigger)

    def make_replay() -> Replay:
        shuffled_df = make_df(spark, captured_rows, schemas.REFRESH_TICKS).repartition(
            10
        )
        return Replay(str(tmp_path), Capture(shuffled_df, "tick_at"), min_steps=5)

    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        first_replay = make_replay()
    assert len(list(tmp_path.rglob("*.parquet"))) < 8 + 5
    with pytest.raises(StreamingQueryException, match="disk full"):
        first_replay.run(start)
    make_replay().run(start)
    arrival_times = [
        arrival for batch in batches for arrival in sorted(row[1] for row in batch)
    ]
    assert [len(batch) for batch in batches] == [20] * 5 and len(start_calls) == 2
    assert arrival_times == sorted(arrival_times)
    assert sorted(row for batch in batches for row in batch) == captured_rows
