"""Test that the learning curve of an imported ensemble scales its task count with input size."""

import pytest

from farerank import settings
from farerank.learning.imported import ImportedEnsemble
from tests.support import jobs_run, create_df_with_ids, session_settings, values

NODES_SCHEMA = "fold int, tree_no int, node_no int, feature string, threshold double, missing_left boolean, leaf_value double"


@pytest.mark.parametrize(
    ("broadcast_limit", "n_tasks"), [(2**20, 10), (0, 30)], ids=["counts", "join"]
)
def test_task_count_scales_with_search_count(spark, broadcast_limit, n_tasks):
    rows = [
        (f"s{search_index}", int(position == 11), float(position))
        for search_index in range(120)
        for position in range(12)
    ]
    offers_df = create_df_with_ids(
        spark, "ranker_id string, selected bigint, taxes double", *rows
    )
    splits = [(1, tree_no, 1, "taxes", 10.0, False, None) for tree_no in (2, 4, 6, 8)]
    leaves = [
        (1, tree_no, 3, None, None, None, leaf_value)
        for tree_no, leaf_value in zip((2, 4, 6, 8), (1.0, -2.0, 2.0, -1.0))
    ]
    ensemble = ImportedEnsemble.of(
        create_df_with_ids(spark, NODES_SCHEMA, *splits, *leaves), offers_df
    )
    conf_overrides = {
        settings.MAX_GROUP_ROWS: 12,
        settings.MAX_BROADCAST_BYTES: broadcast_limit,
    }
    with session_settings(spark, conf_overrides), jobs_run(spark) as job_ids:
        curve_df = ensemble.learning_curve(offers_df, patience=2)
    tracker = spark.sparkContext.statusTracker()
    stages = (
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    assert n_tasks in {stage.numTasks for stage in stages if stage}
    assert values(curve_df, "tree_no", "n_hits", by="tree_no") == [
        (2, 120),
        (4, 0),
        (6, 120),
    ]
