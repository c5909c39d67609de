"""Test that rendezvous sharding respects weights, minimizes data movement and assigns contiguous slots."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farerank.llm import queries
from farerank.llm.sharding import (
    assign_shards,
    equal_shard_weights,
    find_moved_records,
    get_shard_for_key,
    write_shards,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    make_edge_case_rows,
    create_documents_df,
    to_sorted_tuples,
    with_conflicting_columns,
)

N_RECORDS = 20_000


@pytest.fixture
def records(spark):
    return spark.range(N_RECORDS).toDF("doc_id")


def assert_contiguous_slots(rows):
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


def test_shard_sizes_are_proportional_to_weights(records):
    counts = dict(
        records.groupBy(get_shard_for_key(F.col("doc_id"), {0: 1, 5: 3, 9: 6}))
        .count()
        .collect()
    )
    assert counts == pytest.approx({0: 2000, 5: 6000, 9: 12_000}, rel=0.07)


def test_adding_shard_moves_proportional_share_to_new_shard_only(records):
    moved_rows = find_moved_records(
        records, equal_shard_weights(9), equal_shard_weights(10)
    ).collect()
    assert {row.shard for row in moved_rows} == {9}
    assert len(moved_rows) == pytest.approx(N_RECORDS / 10, rel=0.1)


def test_removing_or_downweighting_shard_moves_only_its_records(records):
    moved_df = find_moved_records(records, equal_shard_weights(4), {0: 1, 1: 0.5, 3: 1})
    assert {row.old_shard for row in moved_df.collect()} == {1, 2}


def test_slots_are_ordered_by_key_regardless_of_integer_type_or_partitioning(records):
    baseline_rows = (
        assign_shards(records.coalesce(1), equal_shard_weights(3))
        .orderBy("doc_id")
        .collect()
    )
    repartitioned_df = assign_shards(
        records.selectExpr("int(doc_id)").repartition(7), equal_shard_weights(3)
    ).orderBy("doc_id")
    assert baseline_rows == repartitioned_df.collect()
    first_shard_slots = [row.slot for row in baseline_rows if row.shard == 0]
    assert first_shard_slots == list(range(len(first_shard_slots)))


def test_assigns_slots_to_edge_case_rows_and_hot_key(spark):
    input_rows = make_edge_case_rows() + [(99, "copy")] * 500
    rows = assign_shards(
        with_conflicting_columns(
            create_documents_df(spark, input_rows), "slot", "shard"
        ),
        equal_shard_weights(4),
    ).collect()
    assert to_sorted_tuples((row.doc_id, row.text) for row in rows) == to_sorted_tuples(
        input_rows
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert_contiguous_slots(rows)
    assert_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(create_documents_df(spark, []), equal_shard_weights(4)).count()
        == 0
    )


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        get_shard_for_key(F.col("doc_id"), weights)


def test_writes_records_to_assigned_shards(spark, records, tmp_path):
    write_shards(records, str(tmp_path / "shards"), equal_shard_weights(5))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert (
        written_df.filter(
            F.col("shard") == get_shard_for_key(F.col("doc_id"), equal_shard_weights(5))
        ).count()
        == N_RECORDS
    )


def test_shard_layout_query_covers_all_documents(spark, tiny_data):
    texts_by_id = {
        row.doc_id: row.text.encode()
        for row in spark.read.parquet(f"{tiny_data}/documents.parquet").collect()
    }
    result_df = queries.shard_layout(spark, tiny_data)
    assert result_df.columns == [
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
    ]
    rows = result_df.collect()
    assert {row[:3] for row in rows} == {
        (i, len(text) + 8, zlib.crc32(text)) for i, text in texts_by_id.items()
    }
    assert all(
        0 <= row.shard < 24 and row.grown_shard in (row.shard, 24) for row in rows
    )
    assert_contiguous_slots(rows)
    assert_no_python_udfs(result_df)
