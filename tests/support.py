"""Helpers for building small DataFrames and comparing results."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb

from farerank import columns as c
from farerank.operators.frames import create_local_dataframe

DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "TINYINT": "tinyint",
    "DOUBLE": "double",
    "FLOAT": "float",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "DATE": "date",
}


@contextmanager
def session_settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_df_with_ids(spark, schema, *rows):
    """Create a DataFrame from tuples or scalars, prepending a sequential ``Id`` column starting at 1."""
    records = [
        (index, *(row if isinstance(row, tuple) else (row,)))
        for index, row in enumerate(rows, start=1)
    ]
    return create_local_dataframe(spark, records, f"Id bigint, {schema}")


def create_sample_offers(spark):
    """Create two searches of two offers each, with numeric keys and durations and no timestamp columns."""
    columns = {
        c.ID: [1, 2, 3, 4],
        c.SEARCH_ID: [1, 1, 2, 2],
        c.LABEL: [0, 1, 0, 1],
        c.PRICE: [100, 150, 200, 120],
        c.TAXES: [10, 15, 20, 12],
        "legs0_duration": [60, 80, 90, 100],
        "legs1_duration": [70, 60, 80, 90],
        c.ROUTE: ["MOWLED"] * 4,
        **dict.fromkeys(
            (c.OUTBOUND_AIRPORT, c.RETURN_AIRPORT), ["SVO", "LED", "SVO", "AER"]
        ),
        **dict.fromkeys(
            (c.OUTBOUND_CARRIER, c.FREQUENT_FLYER), ["SU", "SU", "U6", "TK"]
        ),
        **dict.fromkeys(
            (*c.BAGGAGE_ALLOWANCES, c.VIP, c.POLICY_COMPLIANT), [1, 0, None, 0]
        ),
        **dict.fromkeys((*c.FEE_AMOUNTS, *c.CABIN_CLASSES), [1, 2, 4, 1]),
    }
    return spark.createDataFrame(list(zip(*columns.values())), list(columns))


def values(df, *columns, by="Id"):
    """Collect column values ordered by ``by``, as scalars for one column or tuples for several."""
    rows = df.orderBy(by).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match regardless of order, comparing floats within a relative tolerance."""

    def sort_key(row):
        return [repr(value) for value in row if not isinstance(value, float)]

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that the schema and rows match DuckDB's result for ``sql`` over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        expected_dtypes = [
            (name, DUCKDB_TO_SPARK_TYPES.get(dtype, dtype))
            for name, dtype, *_ in connection.sql(f"DESCRIBE {sql}").fetchall()
        ]
        expected_rows = connection.sql(sql).fetchall()
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df.collect(), expected_rows)


@contextmanager
def jobs_run(spark):
    """Yield a list that is populated on exit with the IDs of all Spark jobs this thread started in the block."""
    job_group = uuid.uuid4().hex
    sc = spark.sparkContext
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    return actual == expected
