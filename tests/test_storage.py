"""Check that stored tables and models stay consistent across failures and reruns."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.fleets import write_saved_models
from tests.support import collect_tuples
from wearwatch.learning import store
from wearwatch.learning.store import (
    ModelRegistry,
    load_model,
    read_model_tables,
    save_model,
)
from wearwatch.sources import upserts
from wearwatch.sources.folders import shared_folder, short_lived_scratch
from wearwatch.sources.scratch import staged
from wearwatch.sources.tables import small_table, write_table
from wearwatch.sources.upserts import UpsertTable

TABLE_SCHEMA = "id bigint, word string"


@pytest.fixture
def table(spark, tmp_path) -> UpsertTable:
    return UpsertTable(spark, str(tmp_path), TABLE_SCHEMA, ["id"])


@pytest.mark.parametrize("compact_after", [upserts.COMPACT_AFTER, 2])
def test_upserts_and_deletes_apply_in_order(spark, table, monkeypatch, compact_after):
    monkeypatch.setattr(upserts, "COMPACT_AFTER", compact_after)
    expected, snapshots = {}, []
    for version in range(11):
        snapshots.append(sorted(expected.items()))
        updates, deleted_key = {version % 4: f"v{version}", 10 + version: None}, (
            version + 2
        ) % 4
        # Simulate a separate run for each write so that all earlier directories are retained.
        replace(table).write(
            small_table(spark, updates.items(), TABLE_SCHEMA),
            small_table(spark, [(deleted_key,)], "id long"),
        )
        expected = {
            key: word
            for key, word in (expected | updates).items()
            if key != deleted_key
        }
        assert collect_tuples(table.read()) == sorted(expected.items())
    assert [collect_tuples(table.read(before=version)) for version in (0, 4, 10)] == [
        snapshots[version] for version in (0, 4, 10)
    ]


def test_writes_are_atomic_and_idempotent_per_version(spark, table):
    table.write(small_table(spark, [(1, "first")], TABLE_SCHEMA))
    with pytest.raises(PySparkException):
        table.write(
            spark.range(9).selectExpr(
                "id", "IF(id = 8, raise_error('lost'), 'x') AS word"
            )
        )
    assert (table.last_version(), collect_tuples(table.read())) == (0, [(1, "first")])
    for word in ("second", "ignored"):
        table.write(small_table(spark, [(1, word)], TABLE_SCHEMA), version=1)
    assert collect_tuples(table.read()) == [(1, "second")]


def test_run_deletes_only_its_own_stale_directories(spark, table, tmp_path):
    table.write(small_table(spark, [(0, "earlier run")], TABLE_SCHEMA))
    reopened_table = replace(table, compact_after=2)
    for key in range(1, 7):
        reopened_table.write(small_table(spark, [(key, "later run")], TABLE_SCHEMA))
    subdirs = ("changes", "snapshots")
    retained_versions = [
        sorted(int(path.name[-1]) for path in (tmp_path / subdir).iterdir())
        for subdir in subdirs
    ]
    assert retained_versions == [[0, 5, 6], [4, 6]]
    assert (reopened_table.read().count(), reopened_table.read(before=6).count()) == (
        7,
        6,
    )


def test_short_lived_scratch_is_deleted_on_context_exit(spark):
    outer_df = staged(spark.range(5))
    with short_lived_scratch(spark):
        file, *_ = staged(outer_df).inputFiles()
        assert Path(urlparse(file).path).exists()
    assert not Path(urlparse(file).path).exists() and outer_df.count() == 5


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = staged(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_only_binary_models_are_loaded(spark, tmp_path):
    model_dir = write_saved_models(tmp_path)
    assert load_model(spark, model_dir).version == 5
    assert collect_tuples(read_model_tables(spark, model_dir)[0], "model_version") == [
        (2,),
        (3,),
        (5,),
    ]
    with pytest.raises(ValueError, match="exactly two classes"):
        load_model(spark, model_dir, version=8)
    with pytest.raises(ValueError, match="holds no model"):
        load_model(spark, model_dir, version=4)


def test_model_can_overwrite_its_source_directory(spark, tmp_path):
    model_dir = write_saved_models(tmp_path)
    model = replace(load_model(spark, model_dir), intercept=1 / 3)
    save_model(model, model_dir)
    loaded = load_model(spark, model_dir)
    assert read_model_tables(spark, model_dir)[0].count() == 1
    assert (loaded.terms, loaded.scaler) == (model.terms, model.scaler)
    assert loaded.baselines.thresholds == model.baselines.thresholds
    assert collect_tuples(loaded.baselines.preset_medians) == collect_tuples(
        model.baselines.preset_medians
    )


@pytest.mark.parametrize("lost_table", ["saved_medians", "saved_models"])
def test_failed_save_leaves_previous_model_intact(
    spark, tmp_path, monkeypatch, lost_table
):
    source_dir = write_saved_models(tmp_path)
    model_dir = f"{tmp_path}/model"
    old_model, new_model = (
        load_model(spark, source_dir, version) for version in (3, 5)
    )

    def write_or_fail(df, path):
        write_table(
            df.filter(f"IF({lost_table in path}, raise_error('lost'), true)"), path
        )

    def get_model_state(model) -> tuple:
        return (
            model.version,
            model.terms,
            collect_tuples(model.baselines.preset_medians),
        )

    save_model(old_model, model_dir)
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(store, "write_table", write_or_fail)
        save_model(new_model, model_dir)
    assert get_model_state(load_model(spark, model_dir)) == get_model_state(old_model)
    save_model(new_model, model_dir)
    assert get_model_state(load_model(spark, model_dir)) == get_model_state(new_model)


def test_aliases_resolve_only_to_complete_binary_models(spark, tmp_path):
    registry = ModelRegistry(spark, f"{tmp_path}/registry", "pumps")
    registry.adopt(write_saved_models(tmp_path))
    registry.set_alias("dev", 3)
    for version, message in [(8, "exactly two classes"), (4, "no version 4")]:
        with pytest.raises(ValueError, match=message):
            registry.set_alias("dev", version)
    for model_ref, message in [
        ("pumps@live", "no alias 'live'"),
        ("fans@dev", "named 'fans'"),
    ]:
        with pytest.raises(ValueError, match=message):
            load_model(spark, f"{tmp_path}/registry/{model_ref}")
    assert load_model(spark, f"{tmp_path}/registry/pumps@dev").intercept == -0.5


def test_registry_retains_all_versions(spark, tmp_path):
    model_dir = write_saved_models(tmp_path)
    first_model, second_model = (
        load_model(spark, model_dir, version) for version in (2, 3)
    )
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    assert registry.version_of("dev") is None
    assert registry.register(first_model, {}, {}, after=8, run_key="it's").version == 9
    assert registry.register(second_model, {"c": 1}, {"f1score": None}).version == 10
    assert registry.register(first_model, {}, {}, run_key="it's").version == 9
    for version in (10, 9):
        registry.set_alias("dev", version)
    assert registry.load(registry.version_of("dev")).terms == first_model.terms
