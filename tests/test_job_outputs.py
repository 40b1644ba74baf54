"""Tests for the side outputs that the built-in jobs write to their output directory."""

import json
import math
from collections import Counter
from urllib.parse import unquote

import pytest

from tests.support import assert_rows_equal, rows, run_sql
from tunetally.operators.shares import project_track_artists
from tunetally.plans import catalog, feed, ingest, learning, store
from tunetally.schemas import LONG, STRING, record
from tunetally.sources.catalog import read_catalog
from tunetally.sources.tables import Tables
from tunetally.sources.versions import read_published


def test_corrupt_lines_are_quarantined_with_raw_text(spark, awkward_dir, tmp_path):
    corrupt = feed.decode_feed_lines(spark, awkward_dir, tmp_path).filter(
        "kind = 'corrupt'"
    )
    raw = (
        Tables(spark, awkward_dir)
        .feed_lines.join(corrupt, "line_id", "left_semi")
        .select("line_id", "value")
    )
    assert_rows_equal(
        read_published(
            spark, tmp_path / "quarantine", record(line_id=LONG, corrupt_record=STRING)
        ),
        rows(raw),
    )


def test_dropped_messages_are_quarantined_with_their_outcome(
    spark, awkward_dir, tmp_path
):
    dropped = ingest.triage_link_messages(spark, awkward_dir, tmp_path).filter(
        "outcome <> 'share'"
    )
    schema = record(message_id=LONG, value=STRING, outcome=STRING)
    raw = (
        Tables(spark, awkward_dir)
        .link_messages.join(dropped, "message_id")
        .select(*schema.names)
    )
    assert_rows_equal(read_published(spark, tmp_path / "quarantine", schema), rows(raw))


def test_routed_messages_are_partitioned_by_topic(spark, awkward_dir, tmp_path):
    routed = feed.route_posts_to_topics(spark, awkward_dir, tmp_path).drop("post_id")
    written = Counter(
        (unquote(file.parent.name.removeprefix("topic=")), *json.loads(line).values())
        for file in tmp_path.glob("topics/*/topic=*/*.txt")
        for line in file.read_bytes().splitlines()
    )
    assert written == Counter(rows(routed))


def test_loaded_catalog_contains_only_accepted_tracks(spark, awkward_dir, tmp_path):
    tracks = catalog.load_track_catalog(spark, awkward_dir, tmp_path)
    accepted = tracks.filter("accepted").select("track_id", "artist")
    rejected = tracks.filter("NOT accepted")
    assert_rows_equal(
        project_track_artists(read_catalog(spark, tmp_path / "catalog")), rows(accepted)
    )
    conflicts = read_published(spark, tmp_path / "conflicts", record(track_id=STRING))
    assert_rows_equal(conflicts, rows(rejected.select("track_id")))
    failed_count = read_published(
        spark, tmp_path / "failed_responses", record(response_id=LONG)
    ).count()
    assert (
        failed_count + sum(row[1] for row in rows(tracks))
        == Tables(spark, awkward_dir).track_responses.count()
    )


def test_model_report_includes_model_and_baseline_scores(spark, awkward_dir, tmp_path):
    learning.forecast_artist_hours(spark, awkward_dir, tmp_path)
    (report_file,) = tmp_path.glob("report/*/*.json")
    assert json.loads(report_file.read_text()).keys() == {"metric", "model", "baseline"}


def test_unattended_ingest_limits_batch_size_and_file_count(
    spark, awkward_dir, tmp_path
):
    report = ingest.unattended_ingest_stream(spark, awkward_dir, tmp_path).toArrow()
    expected = run_sql(awkward_dir, ingest.HOURS_AFTER_INGEST_SQL)
    assert_rows_equal(report.select(expected.column_names), rows(expected))
    batch_limit = math.ceil(Tables(spark, awkward_dir).link_messages.count() / 10)
    assert all(
        1 <= peak_files <= 3 and 0 < largest_batch <= batch_limit
        for *_, peak_files, largest_batch in rows(report)
    )
    assert_rows_equal(
        ingest.unattended_ingest_stream(spark, awkward_dir, tmp_path), rows(report)
    )


@pytest.mark.parametrize(
    "job",
    [
        store.roll_up_old_shares,
        ingest.ingest_shares_stream,
        ingest.dedupe_shares_stream,
    ],
    ids=lambda job: job.__name__,
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_run_rows = rows(job(spark, awkward_dir, tmp_path))
    assert_rows_equal(job(spark, awkward_dir, tmp_path), first_run_rows)


def test_second_replay_recovers_no_additional_shares(spark, awkward_dir, tmp_path):
    assert not catalog.replay_after_catalog_update(
        spark, awkward_dir, tmp_path
    ).isEmpty()
    assert catalog.replay_after_catalog_update(spark, awkward_dir, tmp_path).isEmpty()
