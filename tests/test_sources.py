"""Tests for loading offers, writing rankings and using shared storage."""

from types import SimpleNamespace

import pytest

from farerank import columns as c
from farerank.operators.scores import rank_by_score
from farerank.queries.inputs import open_tables
from farerank.session import RUNTIME_SETTINGS
from farerank.sources import storage
from farerank.sources.offers import DEFAULT_COLUMNS, load_offers
from tests.support import get_physical_plan, session_settings


def paths(data_dir):
    return f"{data_dir}/train_offers.parquet", f"{data_dir}/scoring_offers.parquet"


def test_load_offers_applies_column_pruning(spark, tiny_data):
    loaded = load_offers(spark, *paths(tiny_data))
    assert loaded.train.columns == list(DEFAULT_COLUMNS)
    assert loaded.scoring.columns == [
        name for name in DEFAULT_COLUMNS if name != c.LABEL
    ]
    assert "ReadSchema: struct<Id:bigint,ranker_id:string>" in get_physical_plan(
        loaded.scoring_ids
    )
    assert (
        loaded.count_small_searches()
        == loaded.train.groupBy(c.SEARCH_ID).count().filter("count < 11").count()
    )


def test_columns_blacklist_and_fractions_are_configurable(spark, odd_data):
    columns = [c.ID, c.SEARCH_ID, c.LABEL, c.FARE_FAMILY, "never_stored"]
    loaded = load_offers(
        spark,
        *paths(odd_data),
        columns=columns,
        blacklist=["never_stored"],
        scoring_fraction=0.5,
    )
    assert loaded.train.columns == columns[:-1]
    assert [
        df.select(c.SEARCH_ID).distinct().count()
        for df in (loaded.train, loaded.scoring)
    ] == [31, 5]


def test_missing_column_error_names_table_and_column(spark, tiny_data):
    with pytest.raises(ValueError, match=r"scoring_offers.*isAccess3D"):
        load_offers(spark, *paths(tiny_data), columns=[c.ID, c.SEARCH_ID, "isAccess3D"])


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    input_file, *_ = storage.materialise(spark.range(3), "numbers").inputFiles()
    assert spark.conf.get(storage.CHECKPOINT_DIR) in input_file


def test_find_latest_complete_path_ignores_incomplete_writes(spark, tmp_path):
    base_dir = str(tmp_path)
    assert (
        storage.find_latest_complete_path(spark, f"{base_dir}/absent", "fold-1") is None
    )
    complete_path, incomplete_path, other_path = (
        storage.unique_path(base_dir, label)
        for label in ("fold-1", "fold-1", "fold-10")
    )
    storage.write_json(spark, f"{incomplete_path}/part.json", {})
    storage.mark_complete(spark, other_path)
    assert storage.find_latest_complete_path(spark, base_dir, "fold-1") is None
    storage.mark_complete(spark, complete_path)
    assert storage.find_latest_complete_path(spark, base_dir, "fold-1") == complete_path


def test_only_temporary_tables_are_deleted_on_exit(spark):
    retained_df = storage.materialise(spark.range(3), "numbers")
    with storage.short_lived_tables(spark):
        temp_dir = (
            storage.materialise(retained_df, "copy").inputFiles()[0].rpartition("/")[0]
        )
        assert storage.is_write_complete(spark, temp_dir)
    assert storage.list_entry_names(spark, temp_dir) == []
    assert retained_df.count() == 3


def test_open_tables_does_not_override_user_config(spark, tiny_data):
    (key,) = RUNTIME_SETTINGS
    with session_settings(spark, {key: 12345}):
        open_tables(spark, tiny_data)
        assert spark.conf.get(key) == "12345"
        spark.conf.unset(key)
        open_tables(spark, tiny_data)
        assert spark.conf.get(key) == RUNTIME_SETTINGS[key]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        applicationId="on-a-cluster", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match=storage.CHECKPOINT_DIR):
        storage.scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "numbers"
        )
