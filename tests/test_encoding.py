"""Test frequency and label encoding."""

import math

import pytest

from farerank import columns as c
from farerank.operators import encoding
from farerank.operators.encoding import (
    CategoryEncoder,
    DepartureFrequency,
    FrequencyEncoder,
)
from tests.support import create_df_with_ids, get_physical_plan, values

AIRPORT_SCHEMA = f"{c.OUTBOUND_AIRPORT} string"


def test_label_encoding_covers_train_and_scoring_in_first_seen_order(spark):
    train_df = create_df_with_ids(spark, "kind string", "c", None, "a", "b", "c")
    scoring_df = create_df_with_ids(spark, "kind string", "d", "b")
    encoder = CategoryEncoder.fit(train_df, scoring_df)
    assert encoder.categorical == ("kind",)
    assert values(encoder.transform(train_df), "kind") == [0, -1, 1, 2, 0]
    assert values(encoder.transform(scoring_df), "kind") == [3, 2]
    assert values(
        encoder.transform(create_df_with_ids(spark, "kind string", "later")), "kind"
    ) == [-1]


def test_airports_are_encoded_by_training_frequency(spark):
    train_df = create_df_with_ids(
        spark, AIRPORT_SCHEMA, "SFO", "LAX", "SFO", None, None
    )
    scoring_df = create_df_with_ids(spark, AIRPORT_SCHEMA, "SFO", "ORD")
    encoder = CategoryEncoder.fit(train_df, scoring_df)
    assert encoder.categorical == ()
    assert values(encoder.transform(train_df), c.OUTBOUND_AIRPORT) == pytest.approx(
        list(map(math.log, (3, 2, 3, 2, 2)))
    )
    assert values(
        encoder.frequencies.transform(scoring_df, log=False), c.OUTBOUND_AIRPORT
    ) == [2, 1]


def test_frequency_columns_and_cardinality_threshold_are_configurable(spark):
    rows = [("x", "x", "x", "x"), ("y", "y", "y", "y"), ("y", "y", "y", "z")]
    train_df = create_df_with_ids(
        spark, f"{AIRPORT_SCHEMA}, listed string, two string, three string", *rows
    )
    assert CategoryEncoder.fit(
        train_df, by_frequency=["listed"], threshold=2
    ).categorical == (c.OUTBOUND_AIRPORT, "two")


def test_handles_all_null_columns_and_numeric_only_input(spark):
    train_df = create_df_with_ids(spark, f"{AIRPORT_SCHEMA}, kind string", (None, None))
    assert values(
        CategoryEncoder.fit(train_df).transform(train_df), c.OUTBOUND_AIRPORT, "kind"
    ) == [(math.log(2), -1)]
    numeric_df = create_df_with_ids(spark, "x double", 1.5)
    assert (
        CategoryEncoder.fit(numeric_df).transform(numeric_df).collect()
        == numeric_df.collect()
    )


@pytest.mark.parametrize(
    ("n_values", "n_joins"), [(10, 0), (encoding.MAX_INLINE_VALUES + 1, 1)]
)
def test_uses_join_only_for_large_vocabularies(spark, n_values, n_joins):
    train_df = create_df_with_ids(
        spark, "v string", *[str(value) for value in range(n_values)] * 2
    )
    encoded_df = FrequencyEncoder.fit(train_df, ["v"]).transform(train_df, log=False)
    assert get_physical_plan(encoded_df).count("Join") == n_joins
    assert encoded_df.columns == train_df.columns
    assert set(values(encoded_df, "v")) == {2}


def test_hub_ties_are_broken_by_name(spark):
    encoder = DepartureFrequency.fit(
        create_df_with_ids(spark, AIRPORT_SCHEMA, "C", "C", "B", "A", None, None, None),
        n_hubs=2,
    )
    result_df = encoder.transform(
        create_df_with_ids(spark, AIRPORT_SCHEMA, "A", "B", "C", "new", None)
    )
    assert values(result_df, "dep_freq", "dep_is_hub") == [
        (1, 1),
        (1, 0),
        (2, 1),
        (1, 0),
        (1, 0),
    ]


def test_hubs_from_shared_counts_include_only_departure_airports(spark):
    train_df = create_df_with_ids(
        spark,
        f"{AIRPORT_SCHEMA}, carrier string",
        ("A", "SU"),
        ("A", "SU"),
        ("B", "SU"),
    )
    counts = FrequencyEncoder.fit(train_df, [c.OUTBOUND_AIRPORT, "carrier"]).counts
    assert DepartureFrequency.fit(train_df, n_hubs=1, counts=counts).hubs == ("A",)


def test_encoder_save_load_round_trip(spark, tmp_path):
    train_df = create_df_with_ids(
        spark, f"{AIRPORT_SCHEMA}, kind string", ("A", "x"), ("A", "y"), ("B", None)
    )
    encoder = CategoryEncoder.fit(train_df)
    encoder.save(str(tmp_path))
    assert (
        CategoryEncoder.load(spark, str(tmp_path)).transform(train_df).collect()
        == encoder.transform(train_df).collect()
    )
