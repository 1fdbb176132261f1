"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitalrisk.sources.tables import SCHEMAS
from vitalrisk.spec import VITALS

NAN, INF = math.nan, math.inf


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {scale}"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` after 2026-01-01 00:00 UTC."""
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def write_rows(
    data_dir: Path, name: str, rows: Iterable[Mapping], part: str | None = None
) -> None:
    """Write `rows` as Parquet table `name`, or as one `part` file. Missing columns are null."""
    path = data_dir / f"{name}.parquet"
    if part:
        path = path / f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def read_stored_rows(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def load_valid_checkups(
    data_dir: str | Path,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Load the IDs, vitals and labels of valid checkups without using Spark."""
    checkups = read_stored_rows(data_dir, "checkups")
    x = np.array([[row[name] for name in VITALS] for row in checkups], dtype=float)
    y = np.array([row["risk_level"] for row in checkups], dtype=float)
    is_valid = np.isfinite(x).all(axis=1) & np.isin(y, [0, 1, 2])
    ids = np.array([row["record_id"] for row in checkups])
    return ids[is_valid], x[is_valid], y[is_valid].astype(int)


def reference_forward(scaler: Mapping, tensors: Mapping, x: np.ndarray) -> np.ndarray:
    """Compute per-record log-probabilities with an explicit forward pass. Weights may be complex."""
    t = {name: np.asarray(value) for name, value in tensors.items()}
    a = ((x - scaler["mean"]) / scaler["scale"]) @ t["w1"] + t["b1"]
    a = a * (a.real > 0)
    h = t["bn_gamma"] * (a - t["bn_mean"]) / np.sqrt(t["bn_var"] + 0.001) + t["bn_beta"]
    g = h @ t["w2"] + t["b2"]
    logits = (g * (g.real > 0)) @ t["w3"] + t["b3"]
    logits = logits - logits.real.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


class Stage(NamedTuple):
    """Scanned table locations and shuffle write record count for a completed Spark stage."""

    scanned: list[str]
    shuffled: int


@contextmanager
def _capture_event_log(spark: SparkSession) -> Iterator[list[dict]]:
    """Capture Spark events emitted inside the block. The yielded list is populated on exit."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    events = []
    conf = context.getConf().set("spark.eventLog.compress", "false")
    with TemporaryDirectory() as log_dir, setting(
        spark, "spark.sql.maxMetadataStringLength", 1000
    ):
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf.set("spark.eventLog.rolling.enabled", "false"),
            context.hadoopConfiguration(),
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            yield events
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events.extend(
            map(json.loads, (Path(log_dir) / "events").read_bytes().splitlines())
        )


@contextmanager
def logged_stages(spark: SparkSession) -> Iterator[list[Stage]]:
    """Capture Spark stages completed inside the block. The yielded list is populated on exit."""
    stages, locations = [], {}

    def record_scan_locations(node: dict) -> None:
        for metric in node["metrics"]:
            if (
                metric["name"] == "number of output rows"
                and "Location" in node["metadata"]
            ):
                locations[metric["accumulatorId"]] = node["metadata"]["Location"]
        for child in node["children"]:
            record_scan_locations(child)

    with _capture_event_log(spark) as events:
        yield stages
    for event in events:
        if "sparkPlanInfo" in event:
            record_scan_locations(event["sparkPlanInfo"])
        elif event["Event"] == "SparkListenerStageCompleted":
            accumulators = event["Stage Info"]["Accumulables"]
            records_written = [
                acc["Value"]
                for acc in accumulators
                if acc["Name"].endswith("write.recordsWritten")
            ]
            scanned = [
                locations[acc["ID"]] for acc in accumulators if acc["ID"] in locations
            ]
            stages.append(Stage(scanned, sum(records_written)))


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def table_to_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value) for value in row if isinstance(value, (int, str)) or value is None
    ]
    temporal_values = [
        value.isoformat() for value in row if hasattr(value, "isoformat")
    ]
    return (
        exact_values,
        temporal_values,
        [value for value in row if isinstance(value, float)],
    )


def _close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tolerance) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 1000)
    return a == b


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within `tolerance`."""
    actual, expected = (
        sorted(
            table_to_rows(data) if isinstance(data, DataFrame) else data,
            key=_row_sort_key,
        )
        for data in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(df, table_to_rows(expected))
