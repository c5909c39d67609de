"""Tests that incremental jobs match the batch result regardless of batching, arrival order and restarts."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farerank import columns as c
from farerank import settings
from farerank.queries import incremental, incremental_sql
from farerank.sources import keyed_table, schemas
from farerank.sources.keyed_table import KeyedTable
from farerank.sources.tables import Tables, read_parquet_stream
from farerank.streaming.late_offers import upsert_offers, get_price_feature_table
from farerank.streaming.monitoring import track_daily_hit_rate
from farerank.streaming.offers import track_search_stats
from tests.odd_tables import SCHEMAS, generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    create_df_with_ids,
    session_settings,
    values,
)

N_INPUT_BATCHES = 3

# Maps each query to its reference SQL and the tables it reads as streams.
STREAMING_CASES = {
    incremental.stream_offer_cleaning: (
        incremental_sql.CLEAN_OFFERS,
        ["scoring_offers"],
    ),
    incremental.stream_search_stats: (incremental_sql.SEARCH_STATS, ["scoring_offers"]),
    incremental.stream_category_counts: (
        incremental_sql.ENCODED_CATEGORY_COUNTS,
        ["train_offers"],
    ),
    incremental.stream_ranking_upsert: (incremental_sql.LOGGED_RANKING, ["score_log"]),
    incremental.stream_best_offers: (incremental_sql.SHORTLISTS, ["scoring_offers"]),
    incremental.stream_daily_hit_rate: (
        incremental_sql.DAILY_HIT_RATES,
        ["train_offers", "holdout_scores"],
    ),
}


def deliver(data_dir: Path, batch_index: int, streamed_tables: list[str]) -> None:
    """Write a random third of each streamed table as a new file. Static tables are written in full with batch 0."""
    for name, rows in generate_edge_case_tables().items():
        if name in streamed_tables:
            rows = random.Random(name).sample(rows, len(rows))[
                batch_index::N_INPUT_BATCHES
            ]
        elif batch_index > 0:
            continue
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, SCHEMAS[name]), table_dir / "_incoming"
        )
        (table_dir / "_incoming").rename(table_dir / f"part-{batch_index}.parquet")


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash after the last micro-batch was written but before it was committed to the checkpoint."""
    for commits_dir in output_dir.glob("*checkpoint/commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("query", STREAMING_CASES, ids=lambda query: query.__name__)
def test_output_is_exactly_once_across_restarts_and_replays(spark, tmp_path, query):
    sql, streamed_tables = STREAMING_CASES[query]
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    for batch_index in range(N_INPUT_BATCHES):
        deliver(data_dir, batch_index, streamed_tables)
        assert_matches_sql(query(spark, str(data_dir), str(output_dir)), sql, data_dir)
        if batch_index == 1:
            delete_last_commit(output_dir)


def test_running_stream_picks_up_new_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACTION_INTERVAL", 2)
    data_dir = tmp_path / "data"
    deliver(data_dir, 0, ["scoring_offers"])
    offers = read_parquet_stream(
        spark,
        f"{data_dir}/scoring_offers.parquet",
        schemas.SCORING_OFFERS_SCHEMA,
        files_per_batch=1,
    )
    job = track_search_stats(
        offers, str(tmp_path / "output"), interval="100 milliseconds"
    )
    try:
        for batch_index in range(1, N_INPUT_BATCHES):
            deliver(data_dir, batch_index, ["scoring_offers"])
        job.queries[0].processAllAvailable()
        assert_matches_sql(job.read(), incremental_sql.SEARCH_STATS, data_dir)
        (state_operator,) = job.queries[0].recentProgress[0].stateOperators
        assert "rocksdbSstFileSize" in state_operator.customMetrics
    finally:
        job.stop()


def test_backlog_is_processed_in_stateless_micro_batches(spark, tmp_path):
    for batch_index in range(2):
        deliver(tmp_path / "data", batch_index, ["train_offers", "holdout_scores"])
    tables = Tables(spark, str(tmp_path / "data"))
    with session_settings(spark, {settings.MAX_BATCH_BYTES: 1}):
        offers = tables.stream("train_offers", schemas.TRAIN_OFFERS_SCHEMA)
        scores = tables.stream("holdout_scores", schemas.HOLDOUT_SCORES_SCHEMA)
    job = track_daily_hit_rate(offers, scores, str(tmp_path / "output"))
    assert_matches_sql(job.finish(), incremental_sql.DAILY_HIT_RATES, tables.folder)
    assert [progress.stateOperators for progress in job.queries[0].recentProgress] == [
        [],
        [],
    ]


def test_unparseable_offers_are_copied_to_quarantine(spark, tiny_data, tmp_path):
    clean_df = incremental.stream_offer_cleaning(spark, tiny_data, str(tmp_path))
    raw_df = spark.read.parquet(f"{tiny_data}/scoring_offers.parquet")
    expected_df = raw_df.join(clean_df.filter("n_unparsed > 0"), c.ID, "left_semi")
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        *raw_df.columns
    )
    assert quarantined_df.count() == expected_df.count() > 0
    assert quarantined_df.exceptAll(expected_df).isEmpty()


def test_late_offer_recomputes_only_affected_search(spark, tmp_path):
    offers = create_df_with_ids(
        spark,
        "ranker_id string, totalPrice double",
        ("a", 20.0),
        ("b", 7.0),
        ("a", 10.0),
    )
    table = get_price_feature_table(spark, str(tmp_path))
    for batch_filter in ("Id <= 2", "Id = 3", "Id <= 2"):
        upsert_offers(table, offers.filter(batch_filter))
    features = values(
        table.read(), "group_size", "price_rank", "price_from_median", "is_cheapest"
    )
    assert features == [(2, 2, 5.0, 0), (1, 1, 0.0, 1), (2, 1, -5.0, 1)]
    (second_batch_dir,) = tmp_path.glob("*1-changes-*")
    assert values(spark.read.parquet(str(second_batch_dir)), c.ID) == [1, 3]


def test_single_search_upsert_scans_and_compacts_small_fraction_of_table(
    spark, tmp_path, monkeypatch
):
    def count_rows(files):
        return sum(
            pq.read_metadata(urlparse(str(file)).path).num_rows for file in files
        )

    def spy_scan(table, paths):
        df = original_scan(table, paths)
        scanned_files.update(df.inputFiles())
        return df

    offers = spark.range(20_001).selectExpr(
        "id AS Id", "string(id % 2000) AS ranker_id", "double(-id) AS totalPrice"
    )
    table = get_price_feature_table(spark, str(tmp_path))
    with session_settings(spark, {settings.TABLE_BUCKETS: 50}):
        upsert_offers(table, offers.filter("Id < 20000"))
    scanned_files = set()
    original_scan = KeyedTable._scan
    monkeypatch.setattr(KeyedTable, "_scan", spy_scan)
    monkeypatch.setattr(keyed_table, "COMPACTION_INTERVAL", 2)
    upsert_offers(table, offers.filter("Id = 20000"))
    assert (
        0
        < count_rows(tmp_path.glob("*-compacted-*/*/*.parquet"))
        < count_rows(scanned_files)
        < 20_000 / 25
    )
    assert table.read().count() == 20_001
    assert values(table.read().filter("ranker_id = '0'"), "price_rank") == list(
        range(11, 0, -1)
    )


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), "Id bigint, word string", ["Id"])


def test_uncommitted_version_is_ignored(spark, table, tmp_path):
    table.upsert(create_df_with_ids(spark, "word string", "kept"), 0)
    table.upsert(create_df_with_ids(spark, "word string", "lost", "lost"), 1)
    (success_marker,) = tmp_path.glob("*1-commit-*/_SUCCESS")
    success_marker.unlink()
    assert values(table.read(), "word") == ["kept"]
    assert table.next_version() == 1


def test_compaction_keeps_every_version_readable(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACTION_INTERVAL", 3)
    for version in range(4):
        table.upsert(
            create_df_with_ids(spark, "word string", *[f"v{version}"] * (4 - version)),
            version,
        )
    assert values(table.read(), "word") == ["v3", "v2", "v1", "v0"]
    assert values(table.read(before=2), "word") == ["v1", "v1", "v1", "v0"]
    snapshots = (table.read(), table.read(before=3))
    referenced_dirs = {
        str(Path(urlparse(file).path).parent)
        for snapshot in snapshots
        for file in snapshot.inputFiles()
    }
    assert table.obsolete_folders() and not referenced_dirs & set(
        table.obsolete_folders()
    )
