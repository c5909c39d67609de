"""Readers for the input tables of a data directory. Each is a Parquet file or directory named ``<name>.parquet``."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farerank import settings


@dataclass(frozen=True)
class Tables:
    """Lazily reads the tables in ``folder``."""

    spark: SparkSession
    folder: str

    @cached_property
    def train_offers(self) -> DataFrame:
        """Labelled offers, with the traveller's choice in ``selected``."""
        return self.read("train_offers")

    @cached_property
    def scoring_offers(self) -> DataFrame:
        """Unlabelled offers to be ranked."""
        return self.read("scoring_offers")

    @cached_property
    def ranking_template(self) -> DataFrame:
        """The submission template for a ranking: ``Id``, ``ranker_id`` and a rank in ``selected``."""
        return self.read("ranking_template")

    @cached_property
    def holdout_scores(self) -> DataFrame:
        """The out-of-fold ``score`` of each training offer, from a ranker that held out its ``fold``."""
        return self.read("holdout_scores")

    @cached_property
    def score_log(self) -> DataFrame:
        """A log of every ``score`` that a ``fold`` model gave a scoring offer, with its ``scored_at`` timestamp."""
        return self.read("score_log")

    @cached_property
    def holiday_calendar(self) -> DataFrame:
        """Public holidays, by ``holiday_date``."""
        return self.read("holiday_calendar")

    @cached_property
    def tree_nodes(self) -> DataFrame:
        """An externally trained tree ensemble, one row per node."""
        return self.read("tree_nodes")

    def path(self, name: str) -> str:
        """Return the storage path of the table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the table with its stored schema."""
        return self.spark.read.parquet(self.path(name))

    def write_offers(
        self, output_dir: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to both offer tables and write them to ``output_dir``. Fails if they already exist."""
        output_tables = Tables(self.spark, output_dir)
        transform(self.train_offers).write.parquet(output_tables.path("train_offers"))
        transform(self.scoring_offers).write.parquet(
            output_tables.path("scoring_offers")
        )

    def stream(self, name: str, schema: StructType) -> DataFrame:
        """Read the table as a file stream."""
        # The file stream source rejects a single-file path, but accepts a glob matching either a file or a directory.
        return read_parquet_stream(
            self.spark, f"{self.folder}/{{{name}}}.parquet", schema
        )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``, using an explicit schema.

    Micro-batch size is limited by ``files_per_batch`` if given, and by ``spark.farerank.maxBatchBytes`` otherwise.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is None:
        return reader.option(
            "maxBytesPerTrigger", settings.max_batch_bytes(spark)
        ).parquet(path)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
