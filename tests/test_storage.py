"""Tests for on-disk tables, catalogs and topics, including their state after a failure."""

import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from tests.support import (
    HOST,
    assert_rows_equal,
    at,
    make_catalog_df,
    credits,
    entities,
    make_df,
    rows,
    make_shares_df,
)
from tunetally import schemas
from tunetally.operators import maintenance
from tunetally.operators.catalog import upsert_catalog
from tunetally.operators.shares import project_track_artists
from tunetally.session import TABLE_SETTINGS
from tunetally.sources import keyed_table
from tunetally.sources.catalog import LiveCatalog, read_catalog, write_catalog
from tunetally.sources.folders import Folder, OwnedFolder
from tunetally.sources.share_table import ShareTable, ensure_share_table
from tunetally.sources.tables import Tables
from tunetally.sources.topics import (
    folder_topic,
    parse_kafka_records,
    read_posts,
    resolve_topic,
    write_messages,
)
from tunetally.sources.workspace import (
    materialize,
    short_lived_results,
    create_work_folder,
)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def crash(*_):
    raise SimulatedCrash


def list_data_files(path) -> set[Path]:
    return set(Path(path).rglob("*.parquet"))


@pytest.fixture
def scattered(spark, tmp_path) -> ShareTable:
    """Return a table with three hourly partitions: two with three files each and one with a single file."""
    table = ShareTable(spark, tmp_path / "shares")
    for batch in range(3):
        table.insert_new(
            make_shares_df(
                spark,
                ("Ada", batch),
                ("Bo", batch),
                ("Ada", 3600 + batch),
                ("Cy", 7200),
            )
        )
    return table


def test_upsert_inserts_new_keys_and_updates_changed_rows(spark, tmp_path):
    table = ShareTable(spark, tmp_path)
    table.upsert(
        make_df(
            spark,
            [(at(0), "Ada", 5), (at(1), "Ada", 2), (at(3600), "Bo", 1)],
            schemas.SHARES,
        )
    )
    inserted = table.upsert(
        make_shares_df(
            spark, ("Ada", 0), ("ada", 0), ("Bo", 3600), ("Bo", 3601), ("Cy", -(10**10))
        )
    )
    assert inserted.total() == 3
    expected = [
        (0, "Ada", 1),
        (0, "ada", 1),
        (1, "Ada", 2),
        (3600, "Bo", 1),
        (3601, "Bo", 1),
        (-(10**10), "Cy", 1),
    ]
    assert_rows_equal(table.read(), [(at(second), *rest) for second, *rest in expected])


def test_upsert_of_unchanged_rows_writes_no_files(spark, scattered):
    files_before = list_data_files(scattered.root.path)
    assert not scattered.upsert(make_shares_df(spark, ("Ada", 1), ("Cy", 7200))).total()
    assert list_data_files(scattered.root.path) == files_before


def test_uncommitted_files_from_crashed_writer_are_ignored(spark, tmp_path):
    batch_df = make_shares_df(spark, ("Ada", 0))
    # Spark stages a completed task's files here until the job commits.
    ShareTable(spark, tmp_path / "_temporary" / "0" / "task_0").upsert(batch_df)
    table = ShareTable(spark, tmp_path)
    table.upsert(batch_df)
    assert_rows_equal(table.read(), [(at(0), "Ada", 1)])


def test_large_partition_is_split_into_multiple_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "ROWS_PER_FILE", 100)
    table = ShareTable(spark, tmp_path)
    table.upsert(
        make_shares_df(
            spark, *(("Ada", second) for second in range(1000)), ("Bo", 3600)
        )
    )
    assert list(table.file_counts(table.current_versions()).values()) == [10, 1]


def test_read_for_prunes_partitions_outside_window(scattered):
    assert {artist for _, artist, _ in rows(scattered.read_for(at(7230)))} == {
        "Ada",
        "Cy",
    }
    assert len(scattered.read_for(at(7230)).inputFiles()) == 4
    assert len(scattered.read_for(at(7229)).inputFiles()) == 6


def test_writer_deletes_only_its_own_old_versions(spark, scattered):
    files_before = list_data_files(scattered.root.path)
    table = ShareTable(spark, scattered.root.path)
    hour = min(table.current_versions())
    for _ in range(10):
        with table.rewrite([hour]):
            pass
    assert list_data_files(table.root.path) == files_before
    assert [Path(path).name for path in table.retired_folders()] == [
        f"version={version}" for version in (0, 7, 8, 9)
    ]


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(Folder(spark, tmp_path))


def test_sql_table_reflects_existing_rows_upserts_and_compaction(spark, scattered):
    table = ensure_share_table(spark, "music", "artist_shares", scattered.root.path)
    query = "SELECT created_at, artist, count FROM music.artist_shares"
    assert spark.sql(query).count() == 10
    table.upsert(make_shares_df(spark, ("Di", 5), ("Di", 99_999)))
    maintenance.compact(table)
    table.upsert(make_shares_df(spark, ("Di", 5), ("Di", 6)))
    assert spark.sql(query).count() == 13
    assert_rows_equal(spark.sql(query), rows(table.read()))
    with pytest.raises(ValueError, match="is not the share table"):
        ensure_share_table(
            spark, "music", "artist_shares", scattered.root.path + "-elsewhere"
        )


def test_compaction_preserves_rows_and_retires_old_files(scattered):
    rows_before = rows(scattered.read())
    expected_report = [
        (at(0), 6, 2, 6, 3, 1),
        (at(3600), 3, 1, 3, 3, 1),
        (at(7200), 1, 1, 1, 1, 1),
    ]
    assert_rows_equal(maintenance.compact(scattered), expected_report)
    for path in scattered.retired_folders():
        shutil.rmtree(path)
    assert len(list_data_files(scattered.root.path)) == 3
    assert_rows_equal(scattered.read(), rows_before)


def test_crashed_compaction_leaves_table_unchanged_and_can_be_retried(
    spark, scattered, monkeypatch
):
    rows_before = rows(scattered.read())
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "mark", crash)
        maintenance.compact(scattered)
    table = ShareTable(spark, scattered.root.path)
    assert_rows_equal(table.read(), rows_before)
    table.upsert(make_shares_df(spark, ("Di", 9)))
    assert {row[-1] for row in rows(maintenance.compact(table))} == {1}
    assert_rows_equal(table.read(), [*rows_before, (at(9), "Di", 1)])


def test_compaction_aborts_on_row_count_mismatch(scattered, monkeypatch):
    rows_before = rows(scattered.read())
    original_write = scattered.write

    def write_without_bo(shares_df, *args, **kwargs):
        original_write(shares_df.filter("artist <> 'Bo'"), *args, **kwargs)

    monkeypatch.setattr(scattered, "write", write_without_bo)
    with pytest.raises(maintenance.CountMismatchError):
        maintenance.compact(scattered)
    assert_rows_equal(scattered.read(), rows_before)


@pytest.mark.parametrize("interrupted", ["compaction", "ingest"])
def test_concurrent_writes_are_detected_without_data_loss(
    spark, scattered, monkeypatch, interrupted
):
    jobs = {
        "compaction": maintenance.compact,
        "ingest": lambda table: table.upsert(make_shares_df(spark, ("Di", 9))),
    }
    job, (concurrent_job,) = jobs.pop(interrupted), jobs.values()
    rows_before = rows(scattered.read())
    original_write = scattered.write

    def write_after_concurrent_job(*args, **kwargs):
        concurrent_job(ShareTable(spark, scattered.root.path))
        original_write(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        keyed_table.ConcurrentWriteError
    ):
        patch.setattr(scattered, "write", write_after_concurrent_job)
        job(scattered)
    job(scattered)
    assert_rows_equal(scattered.read(), [*rows_before, (at(9), "Di", 1)])


def test_roll_up_counts_each_row_exactly_once(spark, scattered, tmp_path, monkeypatch):
    rollup_path = str(tmp_path / "hourly")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "mark", crash)
        maintenance.roll_up(scattered, rollup_path, at(7200))
    table = ShareTable(spark, scattered.root.path)
    assert (
        table.read().count(),
        maintenance.read_hourly_rollup(table, rollup_path).count(),
    ) == (10, 0)

    for _ in range(2):
        maintenance.roll_up(table, rollup_path, at(7200))
        assert_rows_equal(table.read(), [(at(7200), "Cy", 1)])
        totals_df = maintenance.read_hourly_rollup(table, rollup_path)
        assert_rows_equal(
            totals_df, [(at(0), "Ada", 3), (at(0), "Bo", 3), (at(3600), "Ada", 3)]
        )

    table.upsert(make_shares_df(spark, ("Bo", 50)))
    maintenance.roll_up(table, rollup_path, at(7200))
    assert_rows_equal(
        maintenance.read_hourly_rollup(table, rollup_path),
        [(at(0), "Ada", 3), (at(0), "Bo", 4), (at(3600), "Ada", 3)],
    )
    with pytest.raises(ValueError, match="full hour"):
        maintenance.roll_up(table, rollup_path, at(60))


def test_backfill_is_idempotent(spark, tmp_path):
    table = ShareTable(spark, tmp_path)
    catalog_df = make_catalog_df(spark, T=["Ada"])
    table.upsert(make_shares_df(spark, ("Ada", 0), ("Bo", 3600)))
    records = [
        (second, 1, None, at(second).isoformat(), "", "en", entities(f"{HOST}/track/T"))
        for second in (0, 1, 1)
    ]
    posts_df = make_df(spark, records, schemas.POSTS)
    assert_rows_equal(
        maintenance.backfill(table, posts_df, catalog_df),
        [(at(0), 1, 1, 2), (at(3600), 1, 0, 1)],
    )
    assert_rows_equal(
        maintenance.backfill(table, posts_df, catalog_df),
        [(at(0), 2, 0, 2), (at(3600), 1, 0, 1)],
    )


def test_export_overwrites_previous_export_for_all_readers(spark, tmp_path):
    export_path = tmp_path / "export"
    maintenance.export_json(make_shares_df(spark, ("Old", -86_400)), export_path)
    exported_df = maintenance.export_json(
        make_shares_df(spark, (' "é",\n', 5)), export_path
    )
    assert rows(exported_df) == [
        (at(0).date(), "2024-03-01T12:00:05+00:00", ' "é",\n', 1)
    ]
    assert spark.read.json(str(export_path)).count() == 1
    (file,) = export_path.rglob("*.json")
    assert file.parent == export_path / "share_day=2024-03-01"
    assert json.loads(file.read_bytes()) == {
        "created_at": "2024-03-01T12:00:05+00:00",
        "artist": ' "é",\n',
        "count": 1,
    }


def test_export_does_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        maintenance.export_json(make_shares_df(spark, ("Ada", 0)), tmp_path)
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_failed_write_preserves_previous_catalog(spark, tmp_path):
    write_catalog(make_catalog_df(spark, T=["Ada"]), tmp_path)
    failing_col = raise_error("track_id").cast("string")
    with pytest.raises(PySparkException):
        write_catalog(
            make_catalog_df(spark, T=["Bo"]).withColumn("title", failing_col), tmp_path
        )
    assert rows(project_track_artists(read_catalog(spark, tmp_path))) == [("T", "Ada")]


def test_live_catalog_picks_up_appended_parquet_files(spark, tmp_path):
    live_catalog = LiveCatalog(spark, str(tmp_path))
    for expected_count, track_id in enumerate(["T", "U"], 1):
        make_catalog_df(spark, **{track_id: ["Ada"]}).write.mode("append").parquet(
            str(tmp_path)
        )
        assert live_catalog().count() == expected_count


def test_catalog_updates_are_incremental_and_rarely_rewrite_snapshot(spark, tmp_path):
    tracks = {f"T{i * 7919}": [f"artist {i}"] for i in range(5000)}
    writer = LiveCatalog(spark, str(tmp_path))
    reader = LiveCatalog(spark, str(tmp_path))
    writer.start_from(make_catalog_df(spark, **tracks).coalesce(1))
    bulk_update = {f"V{i * 7919}": [f"band {i}"] for i in range(2000)}
    for snapshot_count, update in [
        (1, {"T0": ["Ada"], "U": ["Bo"]}),
        (1, bulk_update),
        (2, {"U": ["Cy"]}),
        (2, {"W": [None]}),
    ]:
        writer.update(make_catalog_df(spark, **update))
        tracks |= update
        assert_rows_equal(
            project_track_artists(reader()),
            [(track_id, artists[0]) for track_id, artists in tracks.items()],
        )
        assert len(list(tmp_path.glob("version=*"))) == snapshot_count


def test_upsert_catalog_is_idempotent(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    first_df = write_catalog(
        upsert_catalog(tables.track_catalog, tables.track_responses), tmp_path
    )
    second_df = write_catalog(
        upsert_catalog(read_catalog(spark, tmp_path), tables.track_responses), tmp_path
    )
    assert rows(second_df.orderBy("track_id")) == rows(first_df.orderBy("track_id"))


def test_read_catalog_loads_json_and_rejects_duplicate_tracks(spark, tmp_path):
    line = json.dumps({"track_id": "T", "artists": credits("Ada")}) + "\n"
    file = tmp_path / "tracks.json"
    file.write_text(line)
    assert rows(project_track_artists(read_catalog(spark, str(file), "json"))) == [
        ("T", "Ada")
    ]
    file.write_text(line * 2)
    with pytest.raises(ValueError, match="2 rows for track 'T'"):
        read_catalog(spark, str(file), "json")


def test_write_messages_appends_to_folder_topic(spark, tmp_path):
    topic = folder_topic(str(tmp_path))
    for _ in range(2):
        write_messages(make_df(spark, [("{}",), ("",)], "value string"), topic)
    lines_df = read_posts(spark, topic).filter(col("received_at").isNotNull())
    assert_rows_equal(lines_df.select("value"), [("{}",), ("",)] * 2)


def test_resolve_topic_parses_addresses():
    kafka_topic = resolve_topic("kafka://one:9092,two:9092/links")
    assert kafka_topic.write_options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "topic": "links",
    }
    assert (kafka_topic.source_format, kafka_topic.read_options["subscribe"]) == (
        "kafka",
        "links",
    )
    assert resolve_topic("/data/links").source_format == "text"
    assert resolve_topic("/data/links.parquet/").write_options is None
    with pytest.raises(ValueError):
        resolve_topic("kafka://one:9092")


def test_consumers_are_rate_limited_by_default_and_accept_options():
    kafka_topic = resolve_topic("kafka://one:9092/links")
    assert int(kafka_topic.read_options["maxOffsetsPerTrigger"]) > 0
    assert (
        kafka_topic.consumed_with(start="latest").read_options["startingOffsets"]
        == "latest"
    )
    options = kafka_topic.consumed_with(
        {"kafka.group.id": "charts"}, at(0), 500
    ).read_options
    expected = {
        "kafka.group.id": "charts",
        "startingTimestamp": "1709294400000",
        "maxOffsetsPerTrigger": "500",
    }
    assert expected.items() <= options.items()
    assert (
        resolve_topic("/data/links")
        .consumed_with(batch_limit=3)
        .read_options["maxFilesPerTrigger"]
        == "3"
    )
    with pytest.raises(ValueError):
        resolve_topic("/data/links").consumed_with(start="latest")


def test_captured_topic_supports_starting_timestamp(spark, tmp_path):
    make_df(
        spark, [(second, at(second), "") for second in range(3)], schemas.FEED_LINES
    ).write.parquet(path := f"{tmp_path}/feed.parquet")
    assert_rows_equal(
        read_posts(spark, resolve_topic(path).consumed_with(start=at(1))).select(
            "line_id"
        ),
        [(1,), (2,)],
    )


def test_timestamps_are_written_as_int64_for_statistics_in_any_session(spark, tmp_path):
    default_session = spark.newSession()
    for key in TABLE_SETTINGS:
        default_session.conf.unset(key)
    ShareTable(default_session, tmp_path).upsert(
        make_shares_df(default_session, ("Ada", 0))
    )
    (file,) = list_data_files(tmp_path)
    assert pq.ParquetFile(file).schema.column(0).physical_type == "INT64"


def test_parse_kafka_records_returns_messages_with_distinct_ids(spark):
    records = [(partition, 7, at(0), "é".encode()) for partition in (0, 1)]
    schema = "partition int, offset long, timestamp timestamp, value binary"
    messages = rows(parse_kafka_records(make_df(spark, records, schema)))
    assert [message[1:] for message in messages] == [(at(0), "é")] * 2
    assert messages[0][0] != messages[1][0]


def test_work_folders_use_checkpoint_dir_and_temporary_results_are_deleted(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(create_work_folder(spark, "test")).parent == checkpoint_dir
    paths_before = set(checkpoint_dir.iterdir())
    with short_lived_results():
        assert materialize(spark.range(3)).count() == 3
    assert set(checkpoint_dir.iterdir()) == paths_before
