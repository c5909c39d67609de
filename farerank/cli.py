"""Command-line interface: rank offers end to end, fit a model, score offers, validate a ranking or run a job."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from farerank.learning.params import RankerParams
from farerank.operators import audits
from farerank.operators.sampling import DEFAULT_FOLDS, DEFAULT_SEED, sample_searches
from farerank.plans import ranking
from farerank.plans.preparation import PreparationOptions
from farerank.plans.selection import dropped_features
from farerank.queries import catalog
from farerank.session import build_session
from farerank.sources.offers import DEFAULT_COLUMNS, read_offers
from farerank.sources.rankings import write_ranking

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(
        logging.DEBUG if options.verbose else logging.INFO
    )
    spark = SparkSession.getActiveSession() or build_session(
        options.master, dict(options.conf)
    )
    return options.run(spark, options)


def _run_rank(spark: SparkSession, options: argparse.Namespace) -> int:
    result = ranking.rank_offers(
        spark,
        options.train,
        options.scoring,
        options.output,
        calendar_path=options.holidays,
        columns=_get_selected_columns(options),
        options=_build_preparation_options(spark, options),
        train_fraction=options.train_fraction,
        scoring_fraction=options.scoring_fraction,
        seed=options.seed,
        params=options.params,
        n_folds=options.folds,
        resume_dir=options.resume_dir,
    )
    result.validation.feature_importance().orderBy("importance_rank").show(
        truncate=False
    )
    log.info("Ranked %d offers into %s", result.ranking.count(), options.output)
    return 0


def _run_fit(spark: SparkSession, options: argparse.Namespace) -> int:
    offers_df = read_offers(spark, options.train, _get_selected_columns(options))
    calendar_df = spark.read.parquet(options.holidays) if options.holidays else None
    model, _ = ranking.fit_ranking_model(
        sample_searches(offers_df, options.train_fraction, options.seed),
        calendar_df,
        options.params,
        n_folds=options.folds,
        options=_build_preparation_options(spark, options),
        resume_dir=options.resume_dir,
    )
    log.info("Saved the model as %s", model.save(spark, options.model))
    return 0


def _score(spark: SparkSession, options: argparse.Namespace) -> int:
    ranking_df = write_ranking(
        ranking.rank_with_saved_model(spark, options.model, options.scoring),
        options.output,
    )
    log.info("Ranked %d offers into %s", ranking_df.count(), options.output)
    return 0


def _run_check(spark: SparkSession, options: argparse.Namespace) -> int:
    ranking_df = spark.read.parquet(options.ranking)
    offers_df = spark.read.parquet(options.scoring)
    n_invalid_searches = (
        audits.validate_ranks(ranking_df).filter(~F.col("is_valid")).count()
    )
    n_mismatched_offers = (
        audits.reconcile_template(offers_df, ranking_df)
        .filter(F.col("status") != "ok")
        .count()
    )
    log.info(
        "%d searches are not ranked 1 to N; %d offers are not listed once in their search",
        n_invalid_searches,
        n_mismatched_offers,
    )
    return 1 if n_invalid_searches or n_mismatched_offers else 0


def _run_job(spark: SparkSession, options: argparse.Namespace) -> int:
    overrides = {"params": options.params, "options": options.preparation}
    job_kwargs = options.arguments | {
        name: value for name, value in overrides.items() if value
    }
    result_df = catalog.discover_jobs()[options.name](spark, options.data, **job_kwargs)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(truncate=False)
    return 0


def _get_selected_columns(options: argparse.Namespace) -> list[str]:
    return list(dict.fromkeys([*options.columns, *options.extra_columns]))


def _build_preparation_options(
    spark: SparkSession, options: argparse.Namespace
) -> PreparationOptions:
    eliminated = (
        dropped_features(spark.read.parquet(options.drop_eliminated))
        if options.drop_eliminated
        else []
    )
    return replace(options.preparation, drop=[*options.preparation.drop, *eliminated])


def _parse_json_options(kind: type, text: str) -> object:
    try:
        return kind(**json.loads(text))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    training, scoring, output, model = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    parse_params = partial(_parse_json_options, RankerParams)
    parse_preparation = partial(_parse_json_options, PreparationOptions)
    training.add_argument(
        "--train", required=True, help="Parquet table of labelled offers"
    )
    training.add_argument("--holidays", help="Parquet table with a holiday_date column")
    training.add_argument(
        "--train-fraction",
        type=float,
        default=ranking.DEFAULT_TRAIN_FRACTION,
        help="share of searches to learn from",
    )
    training.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="seeds the sampling of searches"
    )
    training.add_argument(
        "--folds",
        type=int,
        default=DEFAULT_FOLDS,
        help="number of cross-validation folds",
    )
    training.add_argument(
        "--params",
        type=parse_params,
        default="{}",
        help='ranker parameters, as in {"tree_limit": 200}',
    )
    training.add_argument(
        "--columns",
        nargs="+",
        default=DEFAULT_COLUMNS,
        help="columns to read, if not the usual ones",
    )
    training.add_argument(
        "--extra-columns",
        nargs="+",
        default=(),
        help="further columns to use as features",
    )
    training.add_argument(
        "--preparation",
        type=parse_preparation,
        default="{}",
        help='drop list, encoders, thresholds, as in {"drop": ["x"]}',
    )
    training.add_argument(
        "--drop-eliminated",
        help="a result of eliminate_features whose dropped features go too",
    )
    training.add_argument(
        "--resume-dir", help="keep the training's progress here, and carry on from it"
    )
    scoring.add_argument(
        "--scoring", required=True, help="Parquet table of the offers to rank"
    )
    output.add_argument(
        "--output", required=True, help="folder for ranking.parquet and ranking.csv"
    )
    model.add_argument("--model", required=True, help="folder of saved models")

    parser = argparse.ArgumentParser(prog="farerank", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help="a Spark setting; repeatable",
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log the held-out hits after every tree"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    rank_parser = subparsers.add_parser(
        "rank", parents=[training, scoring, output], help="train, rank and write"
    )
    rank_parser.add_argument(
        "--scoring-fraction", type=float, default=1.0, help="share of searches to rank"
    )
    rank_parser.set_defaults(run=_run_rank)
    subparsers.add_parser(
        "fit", parents=[training, model], help="train and save a model"
    ).set_defaults(run=_run_fit)
    subparsers.add_parser(
        "score", parents=[model, scoring, output], help="rank with a model"
    ).set_defaults(run=_score)
    check_parser = subparsers.add_parser(
        "check",
        parents=[scoring],
        help="verify a ranking; exits with 1 if it is faulty",
    )
    check_parser.add_argument(
        "--ranking", required=True, help="Parquet table of Id, ranker_id and selected"
    )
    check_parser.set_defaults(run=_run_check)
    job_parser = subparsers.add_parser(
        "job", help="run a ready-made job on a folder of tables"
    )
    job_parser.add_argument(
        "name",
        choices=catalog.discover_jobs(),
        metavar="name",
        help="one of: %(choices)s",
    )
    job_parser.add_argument("--data", required=True, help="folder of Parquet tables")
    job_parser.add_argument(
        "--arguments",
        type=json.loads,
        default="{}",
        help='further arguments, as in {"output_dir": "x"}',
    )
    job_parser.add_argument(
        "--params", type=parse_params, help="ranker parameters, for a job that trains"
    )
    job_parser.add_argument(
        "--preparation",
        type=parse_preparation,
        help="preparation settings, for a job that takes them",
    )
    job_parser.add_argument(
        "--result",
        help="write the result to this new Parquet table instead of showing its first rows",
    )
    job_parser.set_defaults(run=_run_job)
    return parser
