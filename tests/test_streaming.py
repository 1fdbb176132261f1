"""Streaming jobs give the batch answer whatever the arrival order, batches and stops."""

import json
import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    setting,
    read_stored_rows,
    write_rows,
)
from tests.test_against_sql import STREAMING_QUERIES
from vitalrisk.plans import ingestion
from vitalrisk.sources.files import Folder
from vitalrisk.streaming import monitors, records, requests
from vitalrisk.streaming.job import STATE_DEFAULTS, STATE_STORE_SETTING, StreamJob

STREAMED_TABLES = (
    "scoring_requests",
    "holdout_scores",
    "device_scores",
    "checkups",
    "checkup_uploads",
)


def list_committed_batches(output: Path) -> list[Path]:
    commits = (output / "checkpoint" / "commits").iterdir()
    return sorted(
        (path for path in commits if path.name.isdigit()), key=lambda p: int(p.name)
    )


def delete_last_commit(output: Path) -> None:
    """Leave things as a crash would that came after a batch was written but before it was noted."""
    last = list_committed_batches(output)[-1]
    for path in (last, last.with_name(f".{last.name}.crc")):
        path.unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMING_QUERIES, ids=lambda job: job.__name__)
def test_restart_after_a_crash_with_more_rows(
    spark, awkward_dir, model_rows, tmp_path, job
):
    inbox = tmp_path / "inbox"
    output = tmp_path / "output"
    write_rows(inbox, "risk_models", model_rows)
    shuffled = {name: read_stored_rows(awkward_dir, name) for name in STREAMED_TABLES}
    for rows in shuffled.values():
        Random(3).shuffle(rows)

    def deliver(*parts):
        for name, rows in shuffled.items():
            for part in parts:
                write_rows(inbox, name, rows[part::3], f"part-{part}")

    deliver(0, 1)
    assert_matches_sql(
        job(spark, str(inbox), str(output)), STREAMING_QUERIES[job], inbox
    )
    delete_last_commit(output)
    deliver(2)
    assert_matches_sql(
        job(spark, str(inbox), str(output)), STREAMING_QUERIES[job], awkward_dir
    )
    assert len(list_committed_batches(output)) == 3


def test_a_single_file_is_streamed_in_batches_and_only_once(spark, small_dir, tmp_path):
    first = records.stream_scaler_stats(spark, small_dir, str(tmp_path)).collect()
    published = [
        json.loads(p.read_text()) for p in sorted(tmp_path.glob("v*/scaler.json"))
    ]
    assert len(published) == len(list_committed_batches(tmp_path)) == 3
    assert published[0]["mean"] != published[-1]["mean"] == [row.mean for row in first]
    assert (
        records.stream_scaler_stats(spark, small_dir, str(tmp_path)).collect() == first
    )
    assert len(list_committed_batches(tmp_path)) == 3


@pytest.mark.parametrize("job", STREAMING_QUERIES, ids=lambda job: job.__name__)
def test_a_single_file_is_refused_once_it_has_grown(
    spark, small_dir, model_rows, tmp_path, job
):
    def deliver(count):
        for name in STREAMED_TABLES:
            write_rows(tmp_path, name, read_stored_rows(small_dir, name)[:count])

    write_rows(tmp_path, "risk_models", model_rows)
    deliver(1)
    with pytest.raises(ValueError, match="cannot be polled"):
        job(spark, str(tmp_path), str(tmp_path / "out"), poll_seconds=1)
    job(spark, str(tmp_path), str(tmp_path / "out"))
    deliver(50)
    with pytest.raises(ValueError, match="has changed since"):
        job(spark, str(tmp_path), str(tmp_path / "out"))


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (requests.score_stream, "scoring_requests", "vitals"),
        (requests.stream_daily_risk_counts, "scoring_requests", "clinic_id"),
        (monitors.stream_accuracy_monitor, "holdout_scores", "label"),
        (monitors.stream_device_parity, "holdout_scores", "probability"),
        (records.stream_scaler_stats, "checkups", "age"),
        (records.stream_upload_upsert, "checkup_uploads", "payload"),
    ],
)
def test_a_missing_column_fails_before_any_write(
    spark, small_dir, tmp_path, job, table, column
):
    for name in (*STREAMED_TABLES, "risk_models"):
        stored = pq.read_table(f"{small_dir}/{name}.parquet")
        pq.write_table(
            stored.drop([column] * (name == table)), tmp_path / f"{name}.parquet"
        )
    with pytest.raises(ValueError, match=f"{column} is missing"):
        job(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_a_busy_record_is_spread_and_an_ordinary_result_held_once(spark, tmp_path):
    def result(record_id, minute, likeliest):
        probability = [float(c == likeliest) for c in range(3)]
        return {
            "record_id": record_id,
            "scored_at": at(minute),
            "probability": probability,
        }

    busy = [result(0, minute, minute % 50 == 0) for minute in range(4000)]
    ordinary = [
        result(record_id, 0, record_id % 50 == 0) for record_id in range(1, 3001)
    ]
    write_rows(tmp_path, "device_scores", [*busy, *ordinary], "crowd")
    write_rows(tmp_path, "device_scores", busy[:1], "late copy")
    write_rows(
        tmp_path, "holdout_scores", [result(i, 0, 0) for i in range(3001)], "all"
    )
    job = StreamJob(str(tmp_path), Folder(spark, str(tmp_path / "out")))
    alerts = monitors.parity_alerts(
        job.arrivals("device_scores"), job.arrivals("holdout_scores")
    )
    written = job.append_rows(alerts, "alerts")
    assert_matches_sql(
        written, STREAMING_QUERIES[monitors.stream_device_parity], tmp_path
    )

    checkpoint = str(tmp_path / "out" / "checkpoint")
    held = {}
    operators = spark.read.format("state-metadata").load(checkpoint)
    for number in {
        row.operatorId for row in operators.collect() if "Join" in row.operatorName
    }:
        reader = spark.read.format("statestore").options(
            operatorId=number, joinSide="left"
        )
        with setting(spark, STATE_STORE_SETTING, STATE_DEFAULTS[STATE_STORE_SETTING]):
            rows = reader.load(checkpoint).select("partition_id", "value.*")
            if "device_prediction" in rows.columns:
                held["salt" in rows.columns] = Counter(
                    row.partition_id for row in rows.collect()
                )
    assert held[False].total() == len(ordinary) + 1
    assert (
        held[True].total() == len(busy) > len(held[True]) * max(held[True].values()) / 2
    )
    assert len(held[True]) == spark.sparkContext.defaultParallelism


def test_a_polling_job_picks_up_files_while_it_runs(
    spark, awkward_dir, model_rows, tmp_path
):
    inbox = tmp_path / "inbox"
    output = tmp_path / "output"
    rows = read_stored_rows(awkward_dir, "scoring_requests")
    write_rows(inbox, "risk_models", model_rows)
    write_rows(inbox, "scoring_requests", rows[::2], "early")
    # Spark ignores a name with a leading underscore, so this file has not arrived yet.
    write_rows(inbox, "scoring_requests", rows[1::2], "_late")
    late = inbox / "scoring_requests.parquet" / "_late.parquet"
    os.utime(late, (0, 0))
    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            requests.score_stream, spark, str(inbox), str(output), poll_seconds=1
        )
        while not (spark.streams.active or job.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            late.rename(late.with_name("late.parquet"))
            query.processAllAvailable()
            query.stop()
        assert_matches_sql(
            job.result(), STREAMING_QUERIES[requests.score_stream], awkward_dir
        )


def test_rejected_uploads_are_quarantined_once(spark, awkward_dir, tmp_path):
    records.stream_upload_upsert(spark, awkward_dir, str(tmp_path))
    quarantine = records.quarantined_uploads(Folder(spark, str(tmp_path))).read()
    rejected = ingestion.ingest_uploads(spark, awkward_dir).where("status != 'ok'")
    assert_same_rows(
        *(df.select("upload_id", "status") for df in (quarantine, rejected))
    )


def test_a_kept_table_can_be_read_without_running_its_job(spark, awkward_dir, tmp_path):
    returned = requests.stream_daily_risk_counts(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        requests.daily_counts(Folder(spark, str(tmp_path))).read(), returned
    )


def test_a_job_leaves_the_session_as_it_was(spark, small_dir):
    with setting(spark, "spark.sql.shuffle.partitions", 123):
        monitors.stream_accuracy_monitor(spark, small_dir)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "123"
    assert not spark.streams.active
    assert all(spark.conf.get(name, None) is None for name in STATE_DEFAULTS)
