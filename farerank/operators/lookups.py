"""Skew-tolerant joins against lookup tables of any size that have one row per key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from farerank import settings
from farerank.functions.numbers import total
from farerank.operators.frames import quoted
from farerank.operators.skew import HotKeys, row_hash
from farerank.sources.storage import materialise_with_metrics

FIELD_BYTES = 8


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's size in bytes.

    Supports numeric, string, binary and struct columns, and arrays of numbers or numeric structs.
    """
    return _estimate_struct_bytes(df.schema, lambda name: F.col(quoted(name)))


def _estimate_struct_bytes(
    schema: StructType, get_field: Callable[[str], Column]
) -> Column:
    sizes = [F.lit(FIELD_BYTES * (len(schema) + 1)).cast("bigint")]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(F.coalesce(F.octet_length(get_field(field.name)), F.lit(0)))
        elif isinstance(field.dataType, StructType):
            sizes.append(
                _estimate_struct_bytes(field.dataType, get_field(field.name).getField)
            )
        elif isinstance(field.dataType, ArrayType):
            element_type = field.dataType.elementType
            element_bytes = FIELD_BYTES * (
                len(element_type) + 2 if isinstance(element_type, StructType) else 1
            )
            sizes.append(
                element_bytes
                * F.coalesce(F.array_size(get_field(field.name)), F.lit(0))
            )
    return total(sizes)


@dataclass(frozen=True)
class Lookup:
    """A materialised lookup table with one row per key, and its estimated size in bytes."""

    table: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialise ``df`` as a lookup table and estimate its size, evaluating it only once."""
        materialised_df, (n_bytes,) = materialise_with_metrics(
            df, "lookup", [F.sum(estimate_row_bytes(df))]
        )
        return cls(materialised_df, n_bytes or 0)

    @classmethod
    def measure(cls, materialised_df: DataFrame) -> "Lookup":
        """Wrap an already materialised DataFrame and estimate its size."""
        return cls(
            materialised_df,
            materialised_df.agg(F.sum(estimate_row_bytes(materialised_df))).first()[0]
            or 0,
        )

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        n_rows: int | None = None,
        counted: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` to this lookup table; ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.

        Small lookup tables are broadcast. Larger ones use a shuffle join with hot keys salted, and the partition count
        scales with ``n_rows`` if given. The column order of ``df`` is preserved. Hot key detection scans ``counted``,
        a cheaper DataFrame with the same keys as ``df``, if provided.
        """
        spark = df.sparkSession
        if self.n_bytes <= settings.max_broadcast_bytes(spark):
            joined_df = df.join(F.broadcast(self.table), list(keys), how)
        else:
            hot_keys = HotKeys.find(
                df if counted is None else counted, keys, settings.max_group_rows(spark)
            )
            joined_df = self._salted_join(df, keys, how, hot_keys, n_rows)
        lookup_cols = (
            [name for name in self.table.columns if name not in keys]
            if how in ("left", "inner")
            else []
        )
        return joined_df.select(*map(quoted, [*df.columns, *lookup_cols]))

    def _salted_join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str,
        hot_keys: HotKeys,
        n_rows: int | None,
    ) -> DataFrame:
        def shuffle_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
            if n_rows is not None:
                n_partitions = settings.estimate_in_memory_partitions(
                    df.sparkSession, n_rows
                )
                left = left.repartition(n_partitions, *on)
                right = right.repartition(n_partitions, *on)
            return left.join(right, on, how)

        if not hot_keys:
            return shuffle_join(df, self.table, list(keys))
        n_salts_col = "_lookup_pieces"
        salt_col = "_lookup_salt"
        salted_df = hot_keys.with_pieces(df, n_salts_col).withColumn(
            salt_col, F.pmod(row_hash(df, keys), F.col(n_salts_col))
        )
        exploded_salts = F.explode(F.sequence(F.lit(0), F.col(n_salts_col) - 1))
        replicated_df = (
            hot_keys.with_pieces(self.table, n_salts_col)
            .withColumn(salt_col, exploded_salts)
            .drop(n_salts_col)
        )
        return shuffle_join(salted_df, replicated_df, [*keys, salt_col])
