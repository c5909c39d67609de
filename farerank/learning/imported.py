"""Scoring and evaluation for an externally trained tree ensemble, imported as a node table."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from farerank import columns as c
from farerank import settings
from farerank.functions.numbers import finite_or_null
from farerank.functions.vectors import from_matrix, assemble_vector
from farerank.learning.trees import (
    Tree,
    add_predictions,
    unpack_feature_values,
    trees_from_nodes,
)
from farerank.operators.frames import get_columns_by_type, create_local_dataframe
from farerank.operators.lookups import Lookup, estimate_row_bytes
from farerank.operators.metrics import TOP_K, is_eligible
from farerank.session import ship_package
from farerank.sources.storage import materialise

# Stop the learning curve after this many boosting rounds without improvement.
EARLY_STOPPING_ROUNDS = 50

# Maximum boosting rounds evaluated per pass, which limits wasted work when the curve stops early.
ROUNDS_PER_PASS = 128

_SUBTOTAL, _VALUES = "subtotal", "values"
_CURVE_SCHEMA = (
    "tree_no int, n_eligible bigint, n_hits bigint, hit_rate double, is_best boolean"
)


@dataclass(frozen=True)
class ImportedEnsemble:
    """An ensemble with one model per ``fold``, each ordered by ``tree_no``. Scores are averaged across models.

    Tree sizes are estimated before the trees are sent to the executors. An ensemble that exceeds the broadcast limit
    is split into parts at boosting round boundaries, and each part requires one pass over the offers.

    Attributes:
        nodes: The node table. Splits on columns missing from the offers have a null threshold.
        features: The feature columns used by the trees.
        n_folds: The number of models.
        round_bytes: The estimated size in bytes of each boosting round's trees, by ascending ``tree_no``.
    """

    nodes: DataFrame
    features: tuple[str, ...]
    n_folds: int
    round_bytes: dict[int, int]

    @classmethod
    def of(cls, nodes: DataFrame, offers: DataFrame) -> "ImportedEnsemble":
        """Build an ensemble, matching features to the bigint and double columns of ``offers`` by exact name."""
        is_available = F.col("feature").isin(
            get_columns_by_type(offers, LongType, DoubleType)
        )
        nodes = nodes.select(
            c.FOLD,
            "tree_no",
            "node_no",
            "feature",
            "missing_left",
            F.when(is_available, finite_or_null("threshold")).alias("threshold"),
            finite_or_null("leaf_value").alias("leaf_value"),
        )
        agg_exprs = (
            F.sum(estimate_row_bytes(nodes)).alias("n_bytes"),
            F.collect_set(c.FOLD).alias("folds"),
            F.collect_set(F.when(is_available, F.col("feature"))).alias("features"),
        )
        round_stats = nodes.groupBy("tree_no").agg(*agg_exprs).collect()
        return cls(
            nodes=nodes,
            features=tuple(
                sorted({name for row in round_stats for name in row.features})
            ),
            n_folds=len({fold for row in round_stats for fold in row.folds}),
            round_bytes=dict(sorted((row.tree_no, row.n_bytes) for row in round_stats)),
        )

    def score(self, offers: DataFrame) -> DataFrame:
        """Return the ``Id``, ``ranker_id`` and ``score`` of each offer."""
        df = self._inputs(offers, (c.ID, c.SEARCH_ID))
        for index, part in enumerate(self._parts(len(self.round_bytes))):
            df = part.add_to(materialise(df, "subtotals") if index else df)
        return df.select(
            c.ID, c.SEARCH_ID, (F.col(_SUBTOTAL) / max(self.n_folds, 1)).alias(c.SCORE)
        )

    def learning_curve(
        self, offers: DataFrame, patience: int = EARLY_STOPPING_ROUNDS
    ) -> DataFrame:
        """Compute HitRate@3 per round on labelled offers, stopping after ``patience`` rounds without improvement."""
        curve, best_index = [], 0
        for tree_no, n_eligible, n_hits in self._hits_by_round(
            self._inputs(offers, (c.ID, c.SEARCH_ID, c.LABEL))
        ):
            curve.append((tree_no, n_eligible, n_hits, n_hits / max(n_eligible, 1)))
            if n_hits > curve[best_index][2]:
                best_index = len(curve) - 1
            if len(curve) - 1 - best_index >= patience:
                break
        return create_local_dataframe(
            offers.sparkSession,
            [(*row, i == best_index) for i, row in enumerate(curve)],
            _CURVE_SCHEMA,
        )

    def trees_in_parts(self) -> Iterator[dict[tuple[int, int], Tree]]:
        """Yield the trees keyed by ``(tree_no, fold)``, in ascending order and in parts within the broadcast limit."""
        return (
            trees_from_nodes(part.nodes.toArrow())
            for part in self._parts(len(self.round_bytes))
        )

    def _hits_by_round(self, df: DataFrame) -> Iterator[tuple[int, int, int]]:
        """Count hits per round without sorting: a hit means fewer than three offers outrank the chosen one."""
        previous_part, n_offers = None, df.count()
        for part in self._parts(ROUNDS_PER_PASS):
            if previous_part:
                df = materialise(previous_part.add_to(df), "subtotals")
            searches = Lookup.of(_get_eligible_searches(df))
            n_eligible, n_with_choice = searches.table.agg(
                F.count("*"), F.count(f"chosen_{c.ID}")
            ).first()
            candidates = searches.join(df, [c.SEARCH_ID], "inner", n_offers).filter(
                F.isnotnull(f"chosen_{c.ID}")
            )
            misses = part.count_misses(candidates, n_with_choice, self.n_folds)
            yield from (
                (tree_no, n_eligible, n_with_choice - misses.get(tree_no, 0))
                for tree_no in part.rounds
            )
            previous_part = part

    def _inputs(self, offers: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        ship_package(offers.sparkSession)
        return offers.select(
            *key_cols,
            assemble_vector(self.features).alias(_VALUES),
            F.lit(0.0).alias(_SUBTOTAL),
        )

    def _parts(self, max_rounds: int) -> Iterator["_Part"]:
        max_bytes = settings.max_broadcast_bytes(self.nodes.sparkSession)
        groups, n_bytes = [], 0
        for tree_no, size in self.round_bytes.items():
            if (
                not groups
                or n_bytes + size > max_bytes
                or len(groups[-1]) == max_rounds
            ):
                groups.append([])
                n_bytes = 0
            groups[-1].append(tree_no)
            n_bytes += size
        for group in groups:
            yield _Part(
                self.nodes.filter(F.col("tree_no").between(group[0], group[-1])),
                self.features,
            )


@dataclass(frozen=True)
class _Part:
    """The trees for a contiguous range of boosting rounds."""

    nodes: DataFrame
    features: tuple[str, ...]

    @cached_property
    def rounds(self) -> dict[int, list[Tree]]:
        trees = trees_from_nodes(self.nodes.toArrow())
        return {
            tree_no: [trees[key] for key in keys]
            for tree_no, keys in groupby(trees, lambda key: key[0])
        }

    def add_to(self, df: DataFrame) -> DataFrame:
        features = self.features
        trees = [tree for trees in self.rounds.values() for tree in trees]

        @F.arrow_udf("double")
        def predict(vectors: pa.Array) -> pa.Array:
            return pa.array(
                add_predictions(
                    np.zeros(len(vectors)),
                    trees,
                    unpack_feature_values(features, vectors),
                )
            )

        return df.withColumn(_SUBTOTAL, F.col(_SUBTOTAL) + predict(_VALUES))

    def count_misses(
        self, candidates: DataFrame, n_searches: int, n_folds: int
    ) -> dict[int, int]:
        """Count misses per round, shuffling each search's counts as one array into partitions of bounded size."""
        count_higher = partial(
            _count_higher_ranked, self.rounds, self.features, n_folds
        )
        tree_nos = list(self.rounds)
        misses = (
            candidates.mapInArrow(
                count_higher, "chosen_id bigint, counts array<tinyint>"
            )
            .repartition(
                settings.estimate_in_memory_partitions(
                    candidates.sparkSession, n_searches * len(tree_nos)
                ),
                "chosen_id",
            )
            .select("chosen_id", F.posexplode("counts").alias("position", "n_ahead"))
            .groupBy("chosen_id", "position")
            .agg(F.sum("n_ahead").alias("n_ahead"))
            .filter(F.col("n_ahead") >= TOP_K)
            .groupBy("position")
            .count()
        )
        return {tree_nos[position]: count for position, count in misses.collect()}


def _get_eligible_searches(df: DataFrame) -> DataFrame:
    """Return each eligible search with its chosen offer's columns, which are null if no offer was chosen."""
    chosen_struct = F.struct(
        *(F.col(name).alias(f"chosen_{name}") for name in (c.ID, _SUBTOTAL, _VALUES))
    )
    # min() on a struct forces a sort-based aggregate, so apply it to chosen offers only and count offers separately.
    chosen_df = (
        df.filter(F.col(c.LABEL) == 1)
        .groupBy(c.SEARCH_ID)
        .agg(F.min(chosen_struct).alias("_chosen"))
    )
    return (
        df.groupBy(c.SEARCH_ID)
        .agg(F.count("*").alias("n_offers"))
        .filter(is_eligible() & F.isnotnull(c.SEARCH_ID))
        .join(chosen_df, c.SEARCH_ID, "left")
        .select(c.SEARCH_ID, "_chosen.*")
    )


def _count_higher_ranked(
    rounds: dict[int, list[Tree]],
    features: Sequence[str],
    n_folds: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the offers that outrank their search's chosen offer, per batch and round, capped at ``TOP_K``."""
    for batch in batches:
        n_rows = batch.num_rows
        chosen_ids = batch[f"chosen_{c.ID}"].to_numpy()
        unique_ids, first_indices, inverse_indices = np.unique(
            chosen_ids, return_index=True, return_inverse=True
        )
        wins_ties = batch[c.ID].to_numpy() < chosen_ids
        # Append each distinct chosen offer to the batch as an extra row, so it is scored only once.
        subtotals, vectors = (
            pa.concat_arrays([batch[name], batch[f"chosen_{name}"].take(first_indices)])
            for name in (_SUBTOTAL, _VALUES)
        )
        totals = subtotals.to_numpy()
        feature_values = unpack_feature_values(features, vectors)
        counts = []
        for trees in rounds.values():
            totals = totals + add_predictions(
                np.zeros(len(totals)), trees, feature_values
            )
            scores = totals / n_folds
            offer_scores = scores[:n_rows]
            chosen_scores = scores[n_rows:].take(inverse_indices)
            ranks_higher = (offer_scores > chosen_scores) | (
                (offer_scores == chosen_scores) & wins_ties
            )
            counts.append(
                np.bincount(inverse_indices[ranks_higher], minlength=len(unique_ids))
            )
        capped_counts = np.minimum(counts, TOP_K).astype(np.int8)
        yield pa.record_batch(
            [unique_ids, from_matrix(capped_counts)], names=["chosen_id", "counts"]
        )
