"""End-to-end CLI tests, from a synthetic feed to chart output and table maintenance."""

import json
import subprocess
import sys
from pathlib import Path

import pytest

from tests.support import (
    HOST,
    assert_rows_equal,
    at,
    make_catalog_df,
    credits,
    entities,
    make_df,
    make_link_message,
)
from tunetally import schemas
from tunetally.cli import main
from tunetally.operators.maintenance import read_hourly_rollup
from tunetally.sources.catalog import write_catalog
from tunetally.sources.share_table import ShareTable


@pytest.fixture
def ingest_command(tmp_path) -> list[str]:
    (tmp_path / "tracks.json").write_text(
        json.dumps({"track_id": "T", "artists": credits("Ada")})
    )
    return [
        *(
            "ingest",
            f"{tmp_path}/topic",
            "--once",
            "--checkpoint",
            f"{tmp_path}/ingesting",
        ),
        *("--catalog", f"{tmp_path}/tracks.json", "--catalog-format", "json"),
        *("--shares", f"{tmp_path}/shares", "--table", tmp_path.name),
    ]


def test_pipeline_and_maintenance_when_ingest_starts_before_publish(
    spark, tmp_path, ingest_command, capsys
):
    main(ingest_command, spark)
    (tmp_path / "feed").mkdir()
    shares_args = ["--shares", f"{tmp_path}/shares"]
    for second in (0, 1):
        links = entities(f"{HOST}/track/T")
        post = {
            "id": second,
            "created_at": at(second).isoformat(),
            "lang": "sv",
            "entities": links,
        }
        (tmp_path / "feed" / f"{second}.json").write_text(
            f"{json.dumps(post)}\n\nnot JSON\n"
        )
        publish_args = [
            "--once",
            "--checkpoint",
            f"{tmp_path}/publishing",
            "--languages",
            "sv",
        ]
        main(["publish", f"{tmp_path}/feed", f"{tmp_path}/topic", *publish_args], spark)
        main(ingest_command, spark)

    main(["chart", *shares_args, "--as-of", "2024-03-01T12:01:00"], spark)
    output = capsys.readouterr().out.replace(" ", "")
    assert "|2|2|March01,2024|12:01:00|" in output and "|1|Ada|2|" in output

    main(["compact", *shares_args, "--table", tmp_path.name], spark)
    main(["retired", *shares_args], spark)
    assert capsys.readouterr().out.endswith("version=0\n")

    main(["export", *shares_args, f"{tmp_path}/export"], spark)
    assert spark.read.json(f"{tmp_path}/export").count() == 2

    rollup_args = ["--hourly", f"{tmp_path}/hourly", "--before", "2024-03-02"]
    main(["roll-up", *shares_args, "--table", tmp_path.name, *rollup_args], spark)
    assert_rows_equal(
        read_hourly_rollup(ShareTable(spark, shares_args[1]), f"{tmp_path}/hourly"),
        [(at(0), "Ada", 2)],
    )


def test_ingest_resumes_from_checkpoint_in_new_process(spark, tmp_path, ingest_command):
    (tmp_path / "topic").mkdir()
    (tmp_path / "topic" / "first.json").write_text(make_link_message("T", at(0)))
    main(ingest_command, spark)
    (tmp_path / "topic" / "second.json").write_text(
        f"{make_link_message('T', at(0))}\n{make_link_message('T', at(1))}"
    )
    project_root = Path(__file__).parent.parent
    subprocess.run(
        [sys.executable, "-m", "tunetally", *ingest_command],
        cwd=project_root,
        check=True,
        timeout=300,
    )
    assert_rows_equal(
        ShareTable(spark, tmp_path / "shares").read(),
        [(at(0), "Ada", 1), (at(1), "Ada", 1)],
    )


def test_ingest_uses_updated_catalog(spark, tmp_path):
    make_catalog_df(spark, T=["Ada"]).write.parquet(f"{tmp_path}/snapshot")
    for track_id, name in (("U", "Bo"), ("V", "Cy")):
        response = (1, track_id, at(0), 200, json.dumps({"artists": credits(name)}))
        make_df(spark, [response], schemas.TRACK_RESPONSES).write.parquet(
            path := f"{tmp_path}/{track_id}"
        )
        main(
            [
                "update-catalog",
                path,
                "--catalog",
                f"{tmp_path}/catalog",
                "--initial",
                f"{tmp_path}/snapshot",
            ],
            spark,
        )
    (tmp_path / "topic").mkdir()
    for name, track_id in (
        ("1.json", "T"),
        ("2.json", "U"),
        ("3.json", "V"),
        ("4.skip", "T"),
    ):
        (tmp_path / "topic" / name).write_text(
            make_link_message(track_id, at(int(name[0])))
        )
    path_args = [
        f"--{name}={tmp_path}/{name}"
        for name in ("checkpoint", "catalog", "shares", "batch-log")
    ]
    consumer_args = [
        "--once",
        "--batch-limit",
        "2",
        "--option",
        "pathGlobFilter=*.json",
    ]
    main(
        [
            "ingest",
            f"{tmp_path}/topic",
            "--table",
            tmp_path.name,
            *path_args,
            *consumer_args,
        ],
        spark,
    )
    assert_rows_equal(
        ShareTable(spark, tmp_path / "shares").read(),
        [(at(1), "Ada", 1), (at(2), "Bo", 1), (at(3), "Cy", 1)],
    )
    assert len(list(tmp_path.glob("batch-log/*.json"))) == 2


def test_backfill_uses_phrases_argument(spark, tmp_path):
    post = (
        1,
        1,
        None,
        at(0).isoformat(),
        "On repeat",
        "en",
        entities("https://other.test/track/T"),
    )
    make_df(spark, [post], schemas.POSTS).write.parquet(f"{tmp_path}/posts")
    write_catalog(make_catalog_df(spark, T=["Ada"]), tmp_path / "catalog")
    table_args = ["--shares", f"{tmp_path}/shares", "--table", tmp_path.name]
    main(
        [
            "backfill",
            f"{tmp_path}/posts",
            *table_args,
            "--catalog",
            f"{tmp_path}/catalog",
            "--phrases",
            "repeat on",
        ],
        spark,
    )
    assert_rows_equal(
        spark.table(f"tunetally.{tmp_path.name}").select(*schemas.SHARES.names),
        [(at(0), "Ada", 1)],
    )


def test_lists_and_runs_builtin_jobs(spark, sample_dir, tmp_path, capsys):
    main(["jobs"])
    assert "last_hour_leaderboard" in capsys.readouterr().out
    run_args = ["--as-of", "2020-01-02T03:04:05", "--save", f"{tmp_path}/result"]
    main(["run", "last_hour_summary", sample_dir, *run_args], spark)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/result"),
        [(0, "0", "January 02, 2020", "03:04:05")],
    )
    with pytest.raises(SystemExit, match="does not take as_of"):
        main(["run", "artist_row_counts", sample_dir, "--as-of", "2020-01-02"], spark)


def test_chart_fails_when_share_table_is_missing(spark, tmp_path):
    with pytest.raises(SystemExit, match="no share table"):
        main(["chart", "--shares", f"{tmp_path}/nowhere"], spark)
