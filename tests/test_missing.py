"""Tests for flagging and imputing missing values."""

from farerank.operators import missing
from tests.support import create_df_with_ids, values

NAN, INF = float("nan"), float("inf")


def test_impute_fills_by_rule_and_flags_all_columns_with_missing_values(spark):
    df = create_df_with_ids(
        spark,
        "booking_lead_days double, is_cheapest double, price_per_tax double, code bigint, complete double",
        (-1.0, 1.0, 1.0, 1, 1.0),
        (NAN, None, INF, None, 2.0),
    )
    imputed_df = missing.impute(df)
    incomplete_columns = df.columns[1:-1]
    assert imputed_df.columns == [
        *df.columns,
        *map(missing.flag_name, incomplete_columns),
    ]
    assert values(imputed_df, *incomplete_columns) == [
        (-1, 1, 1, 1),
        (-1, 0, None, None),
    ]
    assert values(imputed_df, *map(missing.flag_name, incomplete_columns)) == [
        (0, 0, 0, 0),
        (1, 1, 1, 1),
    ]
    assert dict(imputed_df.dtypes)["is_cheapest"] == "tinyint"


def test_repeated_imputation_preserves_missing_flags(spark):
    imputed_df = missing.impute(
        create_df_with_ids(spark, "x double", None, 2.0), {"x": 9}
    )
    assert values(
        missing.impute(imputed_df, {"x": 5}, flagged=["x"]), "x", "x_missing"
    ) == [(9, 1), (2, 0)]


def test_flagged_columns_from_one_table_apply_to_another(spark):
    flagged_columns = missing.find_columns_with_missing(
        create_df_with_ids(spark, "x double, y string", (None, ""))
    )
    scoring_df = missing.add_missing_flags(
        create_df_with_ids(spark, "x double, y string", (1.0, None)), flagged_columns
    )
    assert scoring_df.first().asDict() == {"Id": 1, "x": 1.0, "y": None, "x_missing": 0}


def test_constant_and_empty_columns_count_as_binary(spark):
    df = create_df_with_ids(
        spark,
        "mixed double, ones int, empty double, other int, answer boolean, text string",
        (0.0, 1, None, 1, True, "1"),
        (1.0, 1, NAN, 2, None, "0"),
    )
    assert missing.find_binary_columns(df) == ["mixed", "ones", "empty", "answer"]


def test_fill_binary_leaves_other_columns_unchanged(spark):
    df = create_df_with_ids(
        spark, "a double, b boolean, other double", (1.0, None, 1.5), (NAN, True, None)
    )
    filled_df = missing.fill_binary(df, ["a", "b", "absent"])
    assert values(filled_df, "a", "b", "other") == [(1, 0, 1.5), (0, 1, None)]
    assert filled_df.dtypes[1:] == [
        ("a", "tinyint"),
        ("b", "tinyint"),
        ("other", "double"),
    ]
    assert missing.fill_binary(filled_df, ["a", "b"]).collect() == filled_df.collect()


def test_profile_columns_are_cast_to_string_categories(spark):
    df = create_df_with_ids(
        spark,
        "sex boolean, nationality double",
        (True, 36.0),
        (False, NAN),
        (None, None),
    )
    expected = [("True", "36"), ("False", "MISSING"), ("MISSING", "MISSING")]
    assert values(missing.categorise_profile(df), "sex", "nationality") == expected
