"""Numeric encoders for categorical string features.

Fitted mappings are stored in a table, so columns may have any cardinality. Each column's mapping is applied as a map
literal, a broadcast join or a shuffle join, depending on its measured size.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from farerank import columns as c
from farerank import settings
from farerank.functions.numbers import to_flag
from farerank.operators.categories import (
    N_HUBS,
    VALUE,
    count_categories,
    compute_category_statistics,
    build_vocabulary,
)
from farerank.operators.frames import get_columns_by_type, get_existing_columns
from farerank.operators.lookups import Lookup, estimate_row_bytes
from farerank.operators.profiling import COLUMN_NAME, HIGH_CARDINALITY
from farerank.sources.storage import materialise, read_json, write_json

# Code assigned to null and out-of-vocabulary values.
UNKNOWN_CODE = -1

# Map literal lookups are linear scans, so they only outperform a join for small maps.
MAX_INLINE_VALUES = 512
MAX_INLINE_BYTES = 128 * 1024


@dataclass(frozen=True)
class ValueNumbers:
    """A materialised mapping table of ``column_name``, ``value`` and ``number``, with row and byte counts per column."""

    table: DataFrame
    n_values: Mapping[str, int]
    n_bytes: Mapping[str, int]

    @classmethod
    def of(cls, df: DataFrame, number_col: str) -> "ValueNumbers":
        """Materialise ``df`` and build a mapping from each value to its ``number_col``."""
        return cls.measure(materialise(df, "values"), number_col)

    @classmethod
    def measure(cls, df: DataFrame, number_col: str) -> "ValueNumbers":
        """Build a mapping from each value to its ``number_col`` in an already materialised DataFrame."""
        mapping_df = df.select(
            COLUMN_NAME, VALUE, F.col(number_col).cast("bigint").alias("number")
        )
        sizes = (
            mapping_df.groupBy(COLUMN_NAME)
            .agg(F.count("*"), F.sum(estimate_row_bytes(mapping_df)))
            .collect()
        )
        return cls(
            mapping_df,
            {name: n for name, n, _ in sizes},
            {name: n_bytes for name, _, n_bytes in sizes},
        )

    def look_up(
        self,
        df: DataFrame,
        output_cols: Mapping[str, str],
        encode: Callable[[Column], Column],
    ) -> DataFrame:
        """Map each input column in ``output_cols`` and write ``encode(number)`` to its output column.

        ``number`` is null for unknown values.
        """
        joined_df, encoded_cols = df, {}
        for name, output_col in output_cols.items():
            if name in self._literals:
                number = F.from_json(
                    F.lit(self._literals[name]), "map<string, bigint>"
                )[F.col(name).cast("string")]
            else:
                mapping_df = (
                    self.table.filter(F.col(COLUMN_NAME) == name)
                    .select(VALUE, "number")
                    .toDF(name, f"_{name}")
                )
                joined_df = Lookup(mapping_df, self.n_bytes.get(name, 0)).join(
                    joined_df, [name]
                )
                number = F.col(f"_{name}")
            encoded_cols[output_col] = encode(number)
        return joined_df.withColumns(encoded_cols).drop(
            *joined_df.columns[len(df.columns) :]
        )

    def highest(self, name: str, n: int) -> tuple[str, ...]:
        """Return a column's top ``n`` values by mapped number, breaking ties by value."""
        if name in self._literals:
            return tuple(json.loads(self._literals[name]))[:n]
        mapping_df = self.table.filter(F.col(COLUMN_NAME) == name)
        return tuple(
            row[VALUE] for row in mapping_df.orderBy(F.desc("number"), VALUE).take(n)
        )

    def save(self, path: str, **metadata: object) -> None:
        """Write the mapping table and the caller's ``metadata`` to a new directory."""
        self.table.write.parquet(f"{path}/values.parquet")
        manifest = {
            "n_values": self.n_values,
            "n_bytes": self.n_bytes,
            "notes": metadata,
        }
        write_json(self.table.sparkSession, f"{path}/values.json", manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> tuple["ValueNumbers", dict]:
        """Load the mapping table and metadata written by :meth:`save`."""
        manifest = read_json(spark, f"{path}/values.json")
        reader = spark.read.schema(
            f"{COLUMN_NAME} string, {VALUE} string, number bigint"
        )
        return (
            cls(
                reader.parquet(f"{path}/values.parquet"),
                manifest["n_values"],
                manifest["n_bytes"],
            ),
            manifest["notes"],
        )

    @cached_property
    def _literals(self) -> dict[str, str]:
        """The mappings small enough to inline, as JSON. Sorted by descending number so frequent values match first."""
        max_bytes = min(
            MAX_INLINE_BYTES, settings.max_broadcast_bytes(self.table.sparkSession)
        )
        low_cardinality_cols = (
            name
            for name, n_values in self.n_values.items()
            if n_values <= MAX_INLINE_VALUES
        )
        inline_maps = {
            name: {} for name in low_cardinality_cols if self.n_bytes[name] <= max_bytes
        }
        entries = self.table.filter(
            F.col(COLUMN_NAME).isin(list(inline_maps))
        ).collect()
        for name, value, number in sorted(
            entries, key=lambda entry: (-entry.number, entry[VALUE])
        ):
            inline_maps[name][value] = number
        return {name: json.dumps(mapping) for name, mapping in inline_maps.items()}


@dataclass(frozen=True)
class FrequencyEncoder:
    """Encodes each category as its training frequency. Null and unseen values get a count of 1."""

    columns: tuple[str, ...]
    counts: ValueNumbers

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> "FrequencyEncoder":
        """Compute value counts for the given string columns."""
        return cls(
            tuple(columns),
            ValueNumbers.of(count_categories(train_df, columns), "n_rows"),
        )

    def transform(
        self, df: DataFrame, log: bool = True, number_type: str = "float"
    ) -> DataFrame:
        """Replace each column with ``ln(1 + count)``, or with the raw count if ``log`` is false."""

        def encode(count: Column) -> Column:
            count = F.coalesce(count, F.lit(1))
            return (F.log1p(count) if log else count).cast(number_type)

        return self.counts.look_up(
            df, {name: name for name in get_existing_columns(df, self.columns)}, encode
        )


@dataclass(frozen=True)
class LabelEncoder:
    """Encodes each category as its index in the vocabulary from :func:`build_vocabulary`."""

    columns: tuple[str, ...]
    codes: ValueNumbers

    @classmethod
    def fit(
        cls, train_df: DataFrame, scoring_df: DataFrame | None, columns: Sequence[str]
    ) -> "LabelEncoder":
        """Assign codes to the values of the given string columns, including values found only in ``scoring_df``."""
        return cls(
            tuple(columns),
            ValueNumbers.of(
                build_vocabulary(
                    compute_category_statistics(train_df, scoring_df, columns)
                ),
                "code",
            ),
        )

    def transform(self, df: DataFrame, number_type: str = "int") -> DataFrame:
        """Replace each column with its codes, using -1 for null and out-of-vocabulary values."""
        output_cols = {name: name for name in get_existing_columns(df, self.columns)}
        return self.codes.look_up(
            df,
            output_cols,
            lambda code: F.coalesce(code, F.lit(UNKNOWN_CODE)).cast(number_type),
        )


@dataclass(frozen=True)
class CategoryEncoder:
    """Frequency-encodes high-cardinality columns and label-encodes the rest."""

    frequencies: FrequencyEncoder
    labels: LabelEncoder

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        scoring_df: DataFrame | None = None,
        columns: Sequence[str] | None = None,
        *,
        by_frequency: Collection[str] | None = None,
        threshold: int = HIGH_CARDINALITY,
    ) -> "CategoryEncoder":
        """Select and fit an encoding for each of ``columns``, which defaults to all string features.

        A column is frequency-encoded if it has more than ``threshold`` distinct training values, or if it is listed in
        ``by_frequency``, which defaults to the airport and carrier columns.
        """
        if columns is None:
            columns = get_columns_by_type(
                train_df, StringType, excluding=c.NON_FEATURES
            )
        if by_frequency is None:
            by_frequency = [
                name
                for name in columns
                if name.endswith("_iata") or "Carrier_code" in name
            ]
        stats_df = compute_category_statistics(
            train_df, None if set(columns) <= set(by_frequency) else scoring_df, columns
        )
        counts = ValueNumbers.measure(stats_df.filter(F.col("n_train") > 0), "n_train")
        label_cols = [
            name
            for name in columns
            if name not in by_frequency and counts.n_values.get(name, 0) <= threshold
        ]
        frequency_encoder = FrequencyEncoder(
            tuple(name for name in columns if name not in label_cols), counts
        )
        if label_cols:
            codes = ValueNumbers.of(
                build_vocabulary(stats_df.filter(F.col(COLUMN_NAME).isin(label_cols))),
                "code",
            )
        else:
            codes = ValueNumbers(counts.table.limit(0), {}, {})
        return cls(frequency_encoder, LabelEncoder(tuple(label_cols), codes))

    @property
    def categorical(self) -> tuple[str, ...]:
        """The label-encoded columns, which a model must not treat as ordinal."""
        return self.labels.columns

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its encoding as a double."""
        return self.labels.transform(
            self.frequencies.transform(df, number_type="double"), number_type="double"
        )

    def save(self, path: str) -> None:
        """Write the encoder to a new directory."""
        self.frequencies.counts.save(f"{path}/counts", columns=self.frequencies.columns)
        self.labels.codes.save(f"{path}/codes", columns=self.labels.columns)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryEncoder":
        """Load an encoder written by :meth:`save`."""
        counts, counts_metadata = ValueNumbers.load(spark, f"{path}/counts")
        codes, codes_metadata = ValueNumbers.load(spark, f"{path}/codes")
        return cls(
            FrequencyEncoder(tuple(counts_metadata["columns"]), counts),
            LabelEncoder(tuple(codes_metadata["columns"]), codes),
        )


@dataclass(frozen=True)
class DepartureFrequency:
    """Encodes an offer's first departure airport as its training frequency and a hub flag."""

    counts: ValueNumbers
    hubs: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        n_hubs: int = N_HUBS,
        counts: ValueNumbers | None = None,
    ) -> "DepartureFrequency":
        """Count training offers per departure airport, reusing ``counts`` if possible. Hub ties are broken by name."""
        if counts is None or c.OUTBOUND_AIRPORT not in counts.n_values:
            counts = FrequencyEncoder.fit(train_df, [c.OUTBOUND_AIRPORT]).counts
        return cls(counts, counts.highest(c.OUTBOUND_AIRPORT, n_hubs))

    def transform(self, offers_df: DataFrame) -> DataFrame:
        """Append ``dep_freq``, which is 1 for a null or unseen airport, and ``dep_is_hub``."""
        encoded_df = self.counts.look_up(
            offers_df,
            {c.OUTBOUND_AIRPORT: "dep_freq"},
            lambda n: F.coalesce(n, F.lit(1)),
        )
        return encoded_df.withColumn(
            "dep_is_hub", to_flag(F.col(c.OUTBOUND_AIRPORT).isin(list(self.hubs)))
        )

    def save(self, path: str) -> None:
        """Write the counts and hubs to a new directory."""
        self.counts.save(path, hubs=self.hubs)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DepartureFrequency":
        """Load the counts and hubs written by :meth:`save`."""
        counts, metadata = ValueNumbers.load(spark, path)
        return cls(counts, tuple(metadata["hubs"]))
