"""Loaders for the training and scoring offers of a ranking run."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farerank import columns as c
from farerank.operators.audits import search_sizes
from farerank.operators.frames import nullify_non_finite, require_columns
from farerank.operators.sampling import DEFAULT_SEED, sample_searches
from farerank.sources.schemas import DEFAULT_COLUMN_TYPES

DEFAULT_COLUMNS = tuple(DEFAULT_COLUMN_TYPES)

# Columns that are never loaded, even if a caller requests them.
BLACKLIST = ("legs0_segments1_duration",)

# Search keys may be numeric or strings, and the parsers accept times and durations as strings or native types.
_UNCAST_COLUMNS = (c.SEARCH_ID, *c.TIME_COLUMNS, *c.DURATIONS)


@dataclass(frozen=True)
class OfferTables:
    """The labelled training offers and unlabelled scoring offers of one run."""

    train: DataFrame
    scoring: DataFrame

    @property
    def scoring_ids(self) -> DataFrame:
        """The offer and search IDs that a ranking must cover."""
        require_columns(self.scoring, (c.ID, c.SEARCH_ID), "the scoring offers")
        return self.scoring.select(c.ID, c.SEARCH_ID)

    def count_small_searches(self) -> int:
        """Count the training searches that have too few offers to be included in the metric."""
        return search_sizes(self.train).filter("is_small").count()


def load_offers(
    spark: SparkSession,
    train_path: str,
    scoring_path: str,
    *,
    columns: Sequence[str] = DEFAULT_COLUMNS,
    blacklist: Collection[str] = BLACKLIST,
    train_fraction: float = 1.0,
    scoring_fraction: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> OfferTables:
    """Read the requested columns of both offer tables and sample a fraction of the searches in each."""
    allowed_columns = [name for name in columns if name not in blacklist]
    train_df = read_offers(spark, train_path, allowed_columns)
    scoring_df = read_offers(spark, scoring_path, allowed_columns, labelled=False)
    return OfferTables(
        sample_searches(train_df, train_fraction, seed),
        sample_searches(scoring_df, scoring_fraction, seed),
    )


def read_offers(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = DEFAULT_COLUMNS,
    labelled: bool = True,
) -> DataFrame:
    """Read only ``columns``, cast them to their declared types, and replace NaN and infinities with null.

    Raises an error listing any missing columns. The label is read only if ``labelled`` is true.
    """
    raw_df = spark.read.parquet(path)
    required_columns = [name for name in columns if labelled or name != c.LABEL]
    require_columns(raw_df, required_columns, f"the offers at {path}")
    typed_columns = (
        (
            F.col(name).cast(DEFAULT_COLUMN_TYPES[name])
            if name in DEFAULT_COLUMN_TYPES and name not in _UNCAST_COLUMNS
            else F.col(name)
        )
        for name in required_columns
    )
    return nullify_non_finite(raw_df.select(*typed_columns))
