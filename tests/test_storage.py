import json
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import NAN, assert_same_rows, write_rows
from vitalrisk.operators.scoring import score
from vitalrisk.runtime import new_scratch_path, shared_folder, create_local_df
from vitalrisk.sources.files import Folder
from vitalrisk.sources.keyed_table import KeyedTable
from vitalrisk.sources.models import (
    load_model,
    read_scaler,
    save_model,
    load_stored_model,
)
from vitalrisk.sources.outputs import (
    VERSION_HINT_FILE,
    new_version,
    iter_committed_versions,
)
from vitalrisk.spec import VITALS

SCHEMA = "k int, version int, text string"
AGE_ONLY_SCALER = {"mean": [0], "scale": [1], "feature_names": ["Age"]}


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


def make_keyed_table(folder, **options):
    return KeyedTable(folder, StructType.fromDDL(SCHEMA), ["k"], **options)


@pytest.mark.parametrize("max_changes", [1, 2, 32])
def test_upsert_is_last_write_wins_regardless_of_compaction(spark, folder, max_changes):
    table = make_keyed_table(folder, max_changes=max_changes)
    assert not table.exists() and table.read().isEmpty()
    for rows in (
        [(1, 9, "a"), (None, 9, "a"), (2, 9, "a")],
        [(None, 1, None)],
        [],
        [(1, 0, "c")],
    ):
        table.upsert(create_local_df(spark, rows, SCHEMA))
    assert_same_rows(table.read(), [(1, 0, "c"), (None, 1, None), (2, 9, "a")])


def test_precedence_columns_override_write_order(spark, folder):
    table = make_keyed_table(folder, precedence=["version"])
    table.replace(create_local_df(spark, [(k, 5, "stored") for k in (1, 2, 3)], SCHEMA))
    table.upsert(create_local_df(spark, [(1, 4, "older"), (2, 6, "newer")], SCHEMA))
    assert_same_rows(
        table.read(), [(1, 5, "stored"), (2, 6, "newer"), (3, 5, "stored")]
    )


def test_small_upserts_do_not_rewrite_snapshot(spark, folder):
    def make_df(count, version):
        columns = "int(id) AS k", f"{version} AS version", "sha(string(id)) AS text"
        return spark.range(count).selectExpr(*columns)

    table = make_keyed_table(folder)
    table.replace(make_df(20_000, 0))
    (snapshot,) = table.parts()
    for k in range(100):
        table.upsert(create_local_df(spark, [(k % 70, k, "changed")], SCHEMA))
    assert table.parts()[0] == snapshot and len(table.parts()) <= table.max_changes
    changed = table.read().where("text = 'changed'")
    assert_same_rows(changed, [(k % 70, k, "changed") for k in range(30, 100)])
    assert table.read().count() == 20_000

    make_keyed_table(folder, max_changes=2).upsert(make_df(10_000, 1))
    assert [part.buckets for part in table.parts()] == [snapshot.buckets]
    assert dict(table.read().groupBy("version").count().collect()) == {
        0: 10_000,
        1: 10_000,
    }
    assert not spark.catalog.listTables()


def test_compaction_supports_non_nullable_schema(spark, folder):
    table = KeyedTable(folder / "a b's", spark.range(1).schema, ["id"], max_changes=2)
    for start in range(5):
        table.upsert(spark.range(start, start + 2))
    assert_same_rows(table.read(), spark.range(6))
    assert_same_rows(table.look_up(spark.range(4, 9)), spark.range(4, 6))


def test_version_lookup_uses_hint_and_falls_back_to_listing_if_corrupt(
    folder, monkeypatch
):
    for _ in range(3):
        with new_version(folder) as version:
            pass
    with monkeypatch.context() as patch:
        patch.delattr(Folder, "names")
        assert next(iter_committed_versions(folder)).path == version.path
    folder.write_json(VERSION_HINT_FILE, "cut off")
    assert [committed.path[-1] for committed in iter_committed_versions(folder)] == [
        "3",
        "2",
        "1",
    ]


def test_failed_upsert_leaves_table_unchanged(spark, folder):
    table = make_keyed_table(folder)
    table.replace(create_local_df(spark, [(1, 1, "stored")], SCHEMA))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "int(id) AS k",
        "2 AS version",
        "if(id = 3, raise_error('power cut'), 'new') AS text",
    )
    with pytest.raises(Exception, match="power cut"):
        table.upsert(failing_df)
    assert_same_rows(table.read(), [(1, 1, "stored")])
    table.upsert(failing_df.where("k = 1"))
    assert_same_rows(table.read(), [(1, 2, "new")])


def test_model_export_round_trips_exactly(spark, small_dir, folder):
    model = load_stored_model(spark, small_dir)
    save_model(model, folder)
    loaded = load_model(Folder(spark, f"file://{folder.path}"))
    assert loaded.scaler == model.scaler
    np.testing.assert_array_equal(loaded.network.weights, model.network.weights)
    indented_json_rows = read_scaler(folder).collect()
    folder.write_json("scaler.json", model.scaler.document())
    assert read_scaler(folder).collect() == indented_json_rows


def test_incomplete_export_is_rejected(spark, small_dir, folder):
    model = load_stored_model(spark, small_dir)
    folder.write_json("scaler.json", model.scaler.document())
    with pytest.raises(FileNotFoundError, match="network.json"):
        load_model(folder)
    folder.write_json("network.json", model.network.document() | {"b3": [0.0, 0.0]})
    with pytest.raises(ValueError, match=r"b3 has shape \(2,\), expected \(3,\)"):
        load_model(folder)


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        ({"w1": [[0.0] * 32] * 5}, "w1 has shape"),
        ({"w2": [[0.0], [0.0, 0.0]]}, "w2 is not a rectangular"),
        ({"w3": None}, "has no w3"),
        ({"b3": [0.0, NAN, 0.0]}, "b3 holds a value that is not finite"),
        ({"bn_var": [-1.0] * 32}, "negative variance"),
        ({"scaler_json": "{"}, "is unusable"),
        ({"scaler_json": "[]"}, "a scaler needs the lists"),
        ({"scaler_json": json.dumps(AGE_ONLY_SCALER)}, "expected 6"),
        ({"scaler_json": json.dumps(AGE_ONLY_SCALER | {"scale": [0]})}, "not positive"),
    ],
)
def test_malformed_stored_model_is_rejected(
    spark, model_rows, tmp_path, damage, message
):
    write_rows(tmp_path, "risk_models", [row | damage for row in model_rows])
    with pytest.raises(ValueError, match=message):
        load_stored_model(spark, str(tmp_path))


def test_unknown_model_name_raises(spark, small_dir):
    with pytest.raises(LookupError, match="no model next"):
        load_stored_model(spark, small_dir, "next")


def test_probabilities_sum_to_one_for_extreme_readings(spark, small_dir):
    extremes = create_local_df(
        spark, [(1.7e308,), (-1.7e308,), (5e-324,), (1e30,)], "v double"
    )
    records = extremes.select(*[F.col("v").alias(name) for name in VITALS])
    for row in score(records, load_stored_model(spark, small_dir), VITALS).collect():
        assert sum(row.probability) == pytest.approx(1)


def test_scratch_paths_are_under_session_checkpoint_dir(spark):
    assert new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/job-"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
