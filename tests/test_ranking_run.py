"""End-to-end tests for the ranking pipeline and related jobs, from raw tables to ranking output."""

import json
import math
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from farerank import cli
from farerank import columns as c
from farerank.operators import metrics
from farerank.operators.sampling import sample_searches
from farerank.operators.scores import order_by_score, order_by_price, rank_offers_by
from farerank.plans import preparation
from farerank.queries import training
from farerank.sources.tables import Tables
from tests.support import values

SHORT_RUN_CONFIG = replace(training.QUICK_RUN_PARAMS, tree_limit=4)


def hit_rate(ranked_df):
    return metrics.hit_rate(metrics.compute_outcomes_from_ranks(ranked_df)).first()


@pytest.fixture(scope="module")
def split_folder(spark, small_data, tmp_path_factory):
    """Split the labelled searches into training and holdout tables and return their parent directory."""
    split_dir = tmp_path_factory.mktemp("split")
    offers = Tables(spark, small_data).train_offers
    train_df = sample_searches(offers, 0.6)
    train_df.write.parquet(f"{split_dir}/seen")
    offers.join(train_df, c.ID, "left_anti").write.parquet(f"{split_dir}/unseen")
    return split_dir


def test_single_ranker_beats_cheapest_first_baseline_on_holdout_fold(spark, small_data):
    offers = Tables(spark, small_data).train_offers
    scored_df = training.train_ranker(spark, small_data, SHORT_RUN_CONFIG)
    assert scored_df.count() == offers.count()
    holdout_df = scored_df.filter("held_out").join(offers.select(c.ID, c.PRICE), c.ID)
    assert (
        scored_df.filter("NOT held_out")
        .join(holdout_df, c.SEARCH_ID, "left_semi")
        .isEmpty()
    )
    model_metrics, baseline_metrics = (
        hit_rate(rank_offers_by(holdout_df, order))
        for order in (order_by_score(), order_by_price())
    )
    assert model_metrics.n_eligible >= 100
    assert model_metrics.n_hits > baseline_metrics.n_hits


def test_cli_fit_score_and_check_commands(spark, tiny_data, tmp_path):
    tables = Tables(spark, tiny_data)
    scoring_arg = f"--scoring={tables.path('scoring_offers')}"
    model_arg = f"--model={tmp_path}/models"
    params = json.dumps({"tree_limit": 1, "max_depth": 2})
    assert (
        cli.main(
            [
                "fit",
                f"--train={tables.path('train_offers')}",
                model_arg,
                f"--params={params}",
                "--folds=2",
            ]
        )
        == 0
    )
    assert cli.main(["score", scoring_arg, model_arg, f"--output={tmp_path}"]) == 0
    assert (
        cli.main(["check", scoring_arg, f"--ranking={tmp_path}/ranking.parquet"]) == 0
    )
    assert (
        cli.main(["check", scoring_arg, f"--ranking={tables.path('train_offers')}"])
        == 1
    )
    headers = Counter(
        part_file.read_text().partition("\n")[0]
        for part_file in Path(tmp_path, "ranking.csv").glob("*.csv")
    )
    assert list(headers) == ["Id,ranker_id,selected"]


def test_cli_runs_predefined_job(spark, tiny_data, tmp_path):
    argv = [
        "job",
        "feature_bins",
        f"--data={tiny_data}",
        '--arguments={"n_bins": 4}',
        f"--result={tmp_path}/cuts",
    ]
    assert cli.main(argv) == 0
    assert set(
        values(spark.read.parquet(f"{tmp_path}/cuts"), "cut_no", by="cut_no")
    ) == {1, 2, 3}
