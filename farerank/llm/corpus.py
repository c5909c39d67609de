"""The document schema shared by all operators, and helpers for processing text in Python workers.

A document has an integer ``doc_id`` and a ``text``, both nullable. Operators that append columns preserve all other
columns regardless of name, and overwrite any column with the same name as one of their outputs.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from farerank.llm.arrays import slice_by_weight
from farerank.session import ship_package

DOC_ID = "doc_id"
TEXT = "text"

# Text is processed in slices of this size because the intermediate arrays are tens of times larger than the input.
MAX_SLICE_BYTES = 1024 * 1024

# By default Spark sends Python batches of up to 64 MiB, and the JVM and the worker each hold several copies.
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchFunction = Callable[..., Sequence]


def text_or_empty() -> Column:
    """Return the text column, with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(TEXT).cast("string"), F.lit("")))


def document_key() -> Column:
    """Return a non-null key that also distinguishes documents with the same ``doc_id`` but different text."""
    return F.concat_ws(":", F.col(DOC_ID), F.hex(F.xxhash64(TEXT)))


def get_unused_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def append_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Append the given fields of ``struct_col`` as columns, evaluating the struct only once."""
    temp_col = get_unused_column_name(df, "_record")
    return (
        df.withColumn(temp_col, struct_col)
        .withColumns({name: F.col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def configure_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and lower the Arrow batch size, unless the session already sets it."""
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, 4 * MAX_SLICE_BYTES)


def append_computed_columns(
    df: DataFrame,
    batch_fn_factory: Callable[[], BatchFunction],
    schema: str,
    *input_cols: Column,
) -> DataFrame:
    """Append the columns in ``schema`` using an Arrow UDF. Only ``input_cols`` leave the JVM, and there is no shuffle.

    Each task calls ``batch_fn_factory`` once. The resulting function receives the inputs as Arrow arrays, sliced
    according to the size of the first input, and returns one array per output column.
    """
    configure_executors(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = batch_fn_factory()
        for batch in batches:
            input_arrays = batch.flatten()
            for row_slice in _iter_slices(input_arrays[0]):
                results = batch_fn(*(array[row_slice] for array in input_arrays))
                columns = [
                    pa.array(result).cast(field.type)
                    for result, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Mark the UDF nondeterministic, or Spark pushes filters on its output below the projection and evaluates it again.
    udf = F.arrow_udf(compute, output_schema).asNondeterministic()
    input_struct = F.struct(
        *(column.alias(f"input{index}") for index, column in enumerate(input_cols))
    )
    return append_struct_fields(df, udf(input_struct), output_schema.names)


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to hold at most ``MAX_SLICE_BYTES`` of text each. A larger document gets its own batch."""
    for batch in batches:
        for row_slice in _iter_slices(batch[TEXT]):
            yield batch[row_slice]


def _iter_slices(values: pa.Array) -> Iterator[slice]:
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    yield from slice_by_weight(sizes.fill_null(0).to_numpy(), MAX_SLICE_BYTES)
    # Arrow's memory pool would otherwise retain its peak allocation for the lifetime of the worker.
    pa.default_memory_pool().release_unused()
