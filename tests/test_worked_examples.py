"""Tests of the built-in jobs against hand-computed results on small tables, all with ties and missing values."""

from datetime import datetime
from math import log, log2, sqrt

import pytest

from farerank import columns as c
from farerank.operators.features import add_offer_features
from farerank.queries import categories, evaluation, features, loading, statistics
from tests.odd_tables import INF, NAN, write_tables
from tests.support import assert_same_rows, create_sample_offers, values


def make_offers(columns, *rows):
    """Build offers with sequential IDs from 1, defaulting to search ID ``s`` and label 0 unless overridden."""
    return [
        {c.ID: i, c.SEARCH_ID: "s", c.LABEL: 0, **dict(zip(columns, row))}
        for i, row in enumerate(rows, start=1)
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(
        spark, write_tables(tmp_path, tables)
    ).collect()


def test_ensemble_scores(run):
    earlier_ts = datetime(2025, 1, 1)
    later_ts = datetime(2025, 1, 2)
    score_log_rows = [
        *(
            (1, 1, 9.0, earlier_ts),
            (1, 1, 1.0, later_ts),
            (1, 1, 2.0, later_ts),
            (1, 2, 5.0, earlier_ts),
            (1, 2, 5.0, earlier_ts),
        ),
        *(
            (2, 1, 7.0, earlier_ts),
            (2, 1, NAN, later_ts),
            (2, 2, INF, later_ts),
            (2, 2, -1.0, later_ts),
            (99, 1, 1.0, earlier_ts),
        ),
        *((4, 1, 1e308, earlier_ts), (4, 2, 1e308, earlier_ts)),
    ]
    tables = {
        "scoring_offers": make_offers([], *[()] * 4),
        "score_log": [
            dict(zip((c.ID, c.FOLD, c.SCORE, "scored_at"), row))
            for row in score_log_rows
        ],
    }
    expected = [
        (1, "s", 2, 3.5, 3.0),
        (2, "s", 1, -1.0, 0.0),
        (3, "s", 0, None, None),
        (4, "s", 2, 1e308, 0.0),
    ]
    assert_same_rows(run(evaluation.ensemble_scores, **tables), expected)
    assert_same_rows(
        run(evaluation.write_ranking, **tables),
        [(4, "s", 1), (1, "s", 2), (2, "s", 3), (3, "s", 4)],
    )


def test_label_audit(run):
    labels = zip("aabbcccdee", [1, 2, 0, 0, 0, 1, 1, 1, 0, 1])
    assert_same_rows(
        run(
            loading.label_audit,
            train_offers=make_offers([c.SEARCH_ID, c.LABEL], *labels),
        ),
        [
            ("a", 2, 1, 1, 1, "invalid"),
            ("b", 2, 0, 0, None, "none"),
            ("c", 3, 2, 0, 6, "several"),
            ("d", 1, 1, 0, 8, "no_rival"),
            ("e", 2, 1, 0, 10, "ok"),
        ],
    )


def test_small_searches_are_audited_and_reported_on_loading(run, capsys):
    tables = {
        "train_offers": make_offers([c.SEARCH_ID], *"a" * 10, *"b" * 11, "c"),
        "scoring_offers": make_offers([c.SEARCH_ID], "b"),
    }
    expected_train = [
        ("train", "a", 10, True, 2),
        ("train", "b", 11, False, 2),
        ("train", "c", 1, True, 2),
    ]
    assert_same_rows(
        run(loading.group_size_audit, **tables),
        [*expected_train, ("scoring", "b", 1, True, 1)],
    )
    assert len(run(loading.load_offers, **tables)) == 23
    assert "too small for the metric: 2\n" in capsys.readouterr().err


def test_category_drift(run):
    columns = [c.FARE_FAMILY, c.RETURN_CARRIER]
    train = make_offers(
        columns, ("a", "SU"), ("a", None), ("a", None), ("", None), (None, None)
    )
    scoring = make_offers(
        columns, ("a", None), ("a", None), ("A", None), ("A", None), (None, None)
    )
    actual = {
        row[0]: row[1:]
        for row in run(
            categories.category_drift, train_offers=train, scoring_offers=scoring
        )
    }
    assert actual[c.FARE_FAMILY] == (2, 2, 1, 2, (0.25 + 0.25 + 0.5) / 2)
    assert (actual[c.RETURN_CARRIER], actual[c.RETURN_AIRPORT]) == (
        (1, 0, 0, 0, None),
        (0, 0, 0, 0, None),
    )


def test_numeric_drift(run):
    columns = [c.PRICE, c.VIP]
    train = make_offers(columns, (1.0, True), (3.0, True), (NAN, True), (None, None))
    scoring = make_offers(columns, (5.0, None), (-INF, None))
    actual = {
        row[0]: row[1:]
        for row in run(
            statistics.numeric_drift, train_offers=train, scoring_offers=scoring
        )
    }
    assert actual[c.PRICE] == (0.5, 2.0, pytest.approx(sqrt(2)), 0.5, 5.0, None)
    assert actual[c.VIP] == (0.25, 1.0, 0.0, 1.0, None, None)
    assert not {c.ID, c.LABEL, c.COMPANY_ID, "isAccess3D"} & set(actual)


def test_carriers_present(run):
    train = make_offers(
        [c.OUTBOUND_CARRIER, c.RETURN_CARRIER],
        ("SU", "su"),
        ("SU", None),
        (None, "SU"),
        ("", None),
    )
    expected = [("SU", True, True), ("su", False, True), ("", True, False)]
    assert_same_rows(run(categories.carriers_present, train_offers=train), expected)


def test_itinerary_shape(run):
    third_segment_col = "legs0_segments2_departureFrom_airport_iata"
    train = make_offers(
        [
            c.OUTBOUND_AIRPORT,
            third_segment_col,
            c.RETURN_AIRPORT,
            "legs1_duration",
            c.RETURN_DEPARTURE,
        ],
        ("SVO", None, "LED", "01:30:00", "2025-05-01T10:00:00"),
        ("SVO", "", "LED", "1.02:30:00", "2025-05-01T10:00:00"),
        (None, "KZN", None, "95", "soon"),
        (None, None, None, None, None),
    )
    assert_same_rows(
        run(features.itinerary_shape, train_offers=train),
        [
            (1, 1, 1, 2, 2, 0, 1, 1, 1, 1),
            (2, 2, 1, 3, 2, 1, 0, 0, 0, 0),
            (3, 1, 0, 1, 1, 1, 0, 1, 0, 0),
            (4, 0, 0, 0, 1, 1, 0, 0, 0, 0),
        ],
    )


def test_price_fee_ratios(run):
    rows = (
        (99.0, 10.0, 20.0, 5.0),
        (0.0, -1.0, NAN, 3.0),
        (-1.0, 1.0, None, None),
        (INF, 1.0, 2.0, INF),
    )
    assert_same_rows(
        run(
            features.price_fee_ratios,
            train_offers=make_offers([c.PRICE, c.TAXES, *c.FEE_AMOUNTS], *rows),
        ),
        [
            (1, 9.0, 0.1, log(100), 25.0, 0.25),
            (2, None, -1.0, 0.0, 3.0, 3.0),
            (3, -0.5, None, None, 0.0, None),
            (4, None, None, None, 2.0, None),
        ],
    )


def test_membership_flags(run):
    train = make_offers(
        [c.OUTBOUND_CARRIER, c.ROUTE],
        ("S7", "MOWAER"),
        ("SU ", "LEDMOW"),
        ("u6", "mowled"),
        (None, None),
    )
    assert_same_rows(
        run(features.membership_flags, train_offers=train),
        [(1, 1, 0), (2, 0, 1), (3, 0, 0), (4, 0, 0)],
    )


def test_offer_features_accept_custom_carriers_and_routes(spark):
    features_df = add_offer_features(
        create_sample_offers(spark),
        loyalty_carriers=["U6"],
        major_carriers=["TK"],
        popular_routes=[],
    )
    flags = values(
        features_df, "ff_matches_carrier", "is_major_carrier", "is_popular_route"
    )
    assert flags == [(0, 0, 0), (0, 0, 0), (1, 0, 0), (0, 1, 0)]


@pytest.fixture(scope="module")
def scored_searches(tmp_path_factory):
    """Write four searches of 11 offers and one of 10. Only the first offer has the search's company and route."""
    searches = {
        # All scores tie, so the selected third offer ranks third. It has the highest non-missing price.
        "tied": (7, "A", {3}, [0.5] * 11, [1.0, 1.0, 9.0, *[2.0] * 7, NAN]),
        # Neither the first offer nor the selected second offer has a finite score. They tie for the lowest price.
        "unscored": (7, None, {2}, [None, INF, *[-5.0] * 9], [1.0] * 11),
        # Two offers are selected and only the earlier one is evaluated. It ranks second by both score and price.
        "twice": (
            None,
            "A",
            {5, 6},
            [*[0.0] * 4, 8.0, 9.0, *[0.0] * 5],
            [*[5.0] * 4, 2.0, 1.0, *[5.0] * 5],
        ),
        "unchosen": (8, "A", set(), [1.0] * 11, [1.0] * 11),
        "small": (9, "B", {1}, [1.0] * 10, [1.0] * 10),
    }
    train, score_rows = [], []
    for search_id, (
        company_id,
        route,
        selected_positions,
        scores,
        prices,
    ) in searches.items():
        for position, (score, price) in enumerate(
            zip(scores, prices, strict=True), start=1
        ):
            segment_fields = (
                {c.COMPANY_ID: company_id, c.ROUTE: route}
                if position == 1
                else {c.COMPANY_ID: 1, c.ROUTE: "other"}
            )
            offer = {
                c.ID: len(train) + 1,
                c.SEARCH_ID: search_id,
                c.LABEL: int(position in selected_positions),
                c.PRICE: price,
            }
            train.append(offer | segment_fields)
            score_rows += (
                [] if score is None else [{c.ID: len(train), c.FOLD: 1, c.SCORE: score}]
            )
    return write_tables(
        tmp_path_factory.mktemp("scored"),
        {"train_offers": train, "holdout_scores": score_rows},
    )


def test_compare_with_cheapest(spark, scored_searches):
    assert_same_rows(
        evaluation.compare_with_cheapest(spark, scored_searches).collect(),
        [
            ("tied", 11, 3, 3, 10, "model_only"),
            ("unscored", 11, 13, 11, 2, "cheapest_only"),
            ("twice", 11, 27, 2, 2, "both"),
            ("unchosen", 11, None, None, None, "neither"),
        ],
    )


def test_hit_rate_by_segment(spark, scored_searches):
    assert_same_rows(
        evaluation.hit_rate_by_segment(spark, scored_searches).collect(),
        [
            ("company", "7", 2, 2, 1, 0.5),
            ("company", "missing", 1, 1, 1, 1.0),
            ("company", "8", 1, 1, 0, 0.0),
            ("company", "9", 1, 0, 0, 0.0),
            ("route", "A", 3, 3, 2, 2 / 3),
            ("route", "missing", 1, 1, 0, 0.0),
            ("route", "B", 1, 0, 0, 0.0),
        ],
    )


def test_ranking_metrics_at_k(spark, scored_searches):
    expected_k3_to_k10 = [
        (k, 4, 0.5, (1 / 2 + 1 / 3) / 4, (1 / log2(3) + 1 / 2) / 4)
        for k in range(3, 11)
    ]
    expected = [
        (1, 4, 0.0, 0.0, 0.0),
        (2, 4, 0.25, 1 / 8, 1 / log2(3) / 4),
        *expected_k3_to_k10,
    ]
    assert_same_rows(
        evaluation.ranking_metrics_at_k(spark, scored_searches).collect(), expected
    )


def test_hit_rate_interval(spark, scored_searches):
    # Each ranking hits 2 of 4 searches (variance 1/4). The paired differences are 1, -1, 0 and 0 (variance 1/2).
    hit_rate_margin = 1.96 * sqrt(0.25 / 4)
    paired_margin = 1.96 * sqrt(0.5 / 4)
    actual = {
        row[0]: row[1:]
        for row in evaluation.hit_rate_interval(spark, scored_searches).collect()
    }
    assert (
        actual["model"]
        == actual["cheapest"]
        == pytest.approx(
            (4, 0.5, 0.5 - hit_rate_margin, 0.5 + hit_rate_margin), abs=1e-4
        )
    )
    assert actual["difference"] == pytest.approx(
        (4, 0.0, -paired_margin, paired_margin), abs=1e-4
    )
