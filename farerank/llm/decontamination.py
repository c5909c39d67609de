"""Detect benchmark items in documents using only built-in Spark expressions.

1. **Fingerprint.** For each document window with the same length as some item, compute the SimHash of its weighted
   shingles as the difference of two prefix sums. Only *known* shingles (those present in some item) contribute, so
   the words around a partial quotation do not add noise to the fingerprint.
2. **Look up.** Split each fingerprint into blocks. A fingerprint within Hamming distance ``radius`` of an item's has a
   block that differs in at most ``radius // n_blocks`` bits, and each item is indexed under all such variants of its
   blocks. An equi-join therefore finds every fingerprint within the radius (multi-index hashing; Norouzi, Punjani
   and Fleet, 2012).
3. **Verify.** Filter candidates on exact weighted containment: the fraction of the item's weight found in the window.

A window can only pass verification if its known shingles weigh nearly as much as an item. A prefilter pass therefore
marks the known shingles and skips windows with too few of them. This does not affect the results, and means only a
small fraction of the corpus is shuffled.
"""

import json
import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farerank import settings
from farerank.llm.corpus import (
    TEXT,
    document_key,
    get_unused_column_name,
    text_or_empty,
)
from farerank.llm.expressions import indices, let
from farerank.llm.screening import bloom_filter_join
from farerank.operators.lookups import Lookup
from farerank.sources.storage import materialise

ITEM_ID = "item_id"
LEAKS = "leaks"

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# A shingle's weight drops by one each time the number of items sharing it doubles, down-weighting common instructions.
MAX_SHINGLE_WEIGHT = 8

# Each 64-bit sum packs the vote counts for two fingerprint bits. One extra sum holds the total weight.
BITS, N_LANES = 64, 32
TOTAL_WEIGHT_INDEX = N_LANES
BOTH_HALVES_MULTIPLIER = 2**N_LANES + 1

# Windows are grouped into tiles by start position, so no task needs all the shingles of a document.
MIN_TILE_SIZE = 256

_TILE_KEYS = ["doc", "width", "tile"]


@dataclass(frozen=True)
class DecontaminationOptions:
    """Matching parameters for leak detection.

    Attributes:
        shingle_words: Number of words per shingle. A shorter item is a single shingle and must match verbatim.
        min_similarity: Minimum fraction of an item's shingle weight that a window must contain.
        radius: Maximum Hamming distance between window and item fingerprints. At a similarity of 0.8 the distance is
            about 10, or 13 if the rest of the window quotes other items. Even then it exceeds 23 only about 0.1% of
            the time.
        n_blocks: Number of blocks per fingerprint. Fewer blocks give a larger index and fewer false positive
            candidates, without changing the results.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 23
    n_blocks: int = 6

    def __post_init__(self) -> None:
        fits_fingerprint = 0 <= self.radius <= BITS and 2 <= self.n_blocks <= BITS
        if not (
            fits_fingerprint
            and self.shingle_words >= 1
            and 0 < self.min_similarity <= 1
        ):
            raise ValueError(f"Out of range: {self}")


def flag_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    options: DecontaminationOptions = DecontaminationOptions(),
) -> DataFrame:
    """Append a ``leaks`` column with the ``item_id`` and best-matching window of each benchmark item found in the text.

    Each match has a ``similarity`` (the fraction of the item's weight in the window) and ``start`` and exclusive
    ``end`` word offsets. Ties go to the earliest window. Words are lowercased runs of letters and digits. A text
    shorter than an item is compared as a whole.

    Null and empty texts in either DataFrame never match, and long texts are not truncated. Items with identical words
    are reported once, under their smallest id. Matching depends only on a row's text, so null ids and duplicate rows
    do not affect it. Other columns are preserved and an existing ``leaks`` column is overwritten. An empty benchmark
    flags nothing, and empty input gives empty output.
    """
    join_key = get_unused_column_name(docs_df, "_key")
    leak_struct = F.struct(ITEM_ID, "similarity", "start", "end")
    leaks_by_doc = _find_leaks(docs_df, benchmark_df, options).groupBy(
        F.col("doc").alias(join_key)
    )
    leaks_lookup = Lookup.of(
        leaks_by_doc.agg(F.sort_array(F.collect_list(leak_struct)).alias(LEAKS))
    )
    flagged_df = bloom_filter_join(
        leaks_lookup,
        docs_df.drop(LEAKS).withColumn(join_key, document_key()),
        [join_key],
    ).drop(join_key)
    return flagged_df.withColumn(LEAKS, F.coalesce(LEAKS, F.array()))


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    options: DecontaminationOptions = DecontaminationOptions(),
) -> DataFrame:
    """Drop the rows that :func:`flag_leaks` would flag, leaving the others unchanged."""
    join_key = get_unused_column_name(docs_df, "_key")
    contaminated_lookup = Lookup.of(
        _find_leaks(docs_df, benchmark_df, options)
        .select(F.col("doc").alias(join_key))
        .distinct()
    )
    return bloom_filter_join(
        contaminated_lookup,
        docs_df.withColumn(join_key, document_key()),
        [join_key],
        "left_anti",
    ).drop(join_key)


@dataclass(frozen=True)
class _Benchmark:
    """Lookup tables built from the benchmark.

    Attributes:
        weights: The ``weight`` of each shingle, keyed by ``hash``.
        counts: The number of occurrences (``in_item``) of each ``shingle`` in each ``item``.
        index: Each item's fingerprint and total weight, keyed by every ``probe`` that should match it.
        shapes: Each combination of shingle ``width`` and item ``size`` in shingles, with its minimum item weight
            (``lightest``). Items totalling ``n`` words have fewer than ``sqrt(2 n)`` distinct lengths, so this list
            stays small.
    """

    weights: Lookup
    counts: Lookup
    index: Lookup
    shapes: list[dict]

    @classmethod
    def of(
        cls, benchmark_df: DataFrame, options: DecontaminationOptions
    ) -> "_Benchmark":
        width = F.least(F.size("words"), F.lit(options.shingle_words))
        items_df = (
            benchmark_df.groupBy(_words().alias("words"))
            .agg(F.min(ITEM_ID).alias(ITEM_ID))
            .filter(F.size("words") > 0)
            .withColumns(
                {
                    "item": F.xxhash64("words"),
                    "width": width,
                    "size": F.size("words") - width + 1,
                }
            )
        )
        item_cols = ["item", ITEM_ID, "width", "size"]
        shingles_df = _with_shingles(items_df, indices(F.col("size")), options)
        counts_df = materialise(
            shingles_df.groupBy(*item_cols, "shingle", "hash").agg(
                F.count("*").alias("in_item")
            ),
            "shingles",
        )
        weight = F.greatest(
            MAX_SHINGLE_WEIGHT - F.floor(F.log2(F.count("*"))), F.lit(1)
        )
        weights_lookup = Lookup.of(
            counts_df.groupBy("hash").agg(weight.alias("weight"))
        )

        vote_sums = F.array(
            *(F.sum(vote * F.col("in_item")) for vote in _simhash_votes())
        )
        sums_df = (
            weights_lookup.join(counts_df, ["hash"])
            .groupBy(*item_cols)
            .agg(vote_sums.alias("sums"))
        )
        fingerprints_df = materialise(
            sums_df.select(
                *item_cols,
                _fingerprint_from_sums(F.col("sums")).alias("fingerprint"),
                F.col("sums")[TOTAL_WEIGHT_INDEX].alias("mass"),
            ),
            "items",
        )
        probe_key = F.explode(
            _build_probe_keys(options, options.radius // options.n_blocks)
        ).alias("probe")
        index_df = fingerprints_df.select(
            probe_key, "item", ITEM_ID, "mass", F.col("fingerprint").alias("item_print")
        )
        shapes = (
            fingerprints_df.groupBy("width", "size")
            .agg(F.min("mass").alias("lightest"))
            .collect()
        )
        counts_lookup = Lookup.measure(counts_df.select("item", "shingle", "in_item"))
        return cls(
            weights_lookup,
            counts_lookup,
            Lookup.of(index_df),
            [shape.asDict() for shape in shapes],
        )

    @property
    def reach(self) -> int:
        """The maximum number of shingles in any item."""
        return max((shape["size"] for shape in self.shapes), default=1)

    @property
    def tile(self) -> int:
        """The number of window start positions per tile."""
        return max(self.reach, MIN_TILE_SIZE)


def _find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, options: DecontaminationOptions
) -> DataFrame:
    benchmark = _Benchmark.of(benchmark_df, options)
    tiles_df = materialise(
        _find_candidate_tiles(docs_df, benchmark, options), "suspect-tiles"
    )
    # Tiles are small but CPU-intensive, so set the partition count explicitly instead of letting Spark choose by size.
    repartitioned_df = tiles_df.repartition(
        settings.shuffle_partitions(docs_df.sparkSession), *_TILE_KEYS
    )
    probes_df = _fingerprint_windows(repartitioned_df, benchmark, options).withColumn(
        "probe", F.explode(_build_probe_keys(options, 0))
    )
    candidates_df = (
        benchmark.index.join(probes_df, ["probe"], "inner")
        .filter(
            F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print")))
            <= options.radius
        )
        .select(*_TILE_KEYS, "offset", "length", "item", ITEM_ID, "mass")
    )
    verified_df = _compute_similarities(candidates_df, tiles_df, benchmark).filter(
        F.col("similarity") >= options.min_similarity
    )
    best_match = F.min(
        F.struct(-F.col("similarity"), "start", "end", "similarity")
    ).alias("best")
    return (
        verified_df.groupBy("doc", "item", ITEM_ID)
        .agg(best_match)
        .select("doc", ITEM_ID, "best.*")
    )


def _find_candidate_tiles(
    docs_df: DataFrame, benchmark: _Benchmark, options: DecontaminationOptions
) -> DataFrame:
    """Return tiles with enough known shingle weight, with their shingles and vote prefix sums from position ``first``."""
    texts_df = docs_df.select(document_key().alias("doc"), TEXT)
    widths = F.lit(sorted({shape["width"] for shape in benchmark.shapes})).cast(
        "array<int>"
    )
    n_shingles = F.size("words") - F.col("width") + 1
    tokenised_df = texts_df.select("doc", _words().alias("words")).withColumn(
        "width", F.explode(widths)
    )
    all_shingles_df = _with_shingles(tokenised_df, indices(n_shingles), options).select(
        "doc", "width", "position", "hash"
    )

    # A window can start in one tile and end in the next. The padding bounds the unknown shingles in a matching window:
    # in the worst case, the item's missing shingles have weight 1 and its matched shingles have the maximum weight.
    max_missing_weight = MAX_SHINGLE_WEIGHT * (1 - options.min_similarity)
    padding = math.ceil(
        benchmark.reach
        * max_missing_weight
        / (max_missing_weight + options.min_similarity)
    )
    position = F.col("position")
    tile_start = F.col("tile") * benchmark.tile
    earliest_start = F.greatest(position - benchmark.reach + 1, F.lit(0))
    min_item_weight = min((shape["lightest"] for shape in benchmark.shapes), default=0)
    spans_lookup = Lookup.of(
        bloom_filter_join(benchmark.weights, all_shingles_df, ["hash"], "inner")
        .withColumn(
            "tile",
            F.explode(
                F.sequence(
                    F.floor(earliest_start / benchmark.tile),
                    F.floor(position / benchmark.tile),
                )
            ),
        )
        .groupBy("doc", "width", "tile")
        .agg(
            F.sum("weight").alias("known"),
            F.greatest(F.min(position) - padding, tile_start)
            .cast("int")
            .alias("first"),
            (F.max(position) + padding).alias("last"),
        )
        .filter(F.col("known") >= math.floor(min_item_weight * options.min_similarity))
        .groupBy("doc")
        .agg(
            F.collect_list(F.struct("width", "tile", "first", "last")).alias(
                "stretches"
            )
        )
    )

    candidate_docs_df = bloom_filter_join(
        spans_lookup, texts_df, ["doc"], "inner"
    ).dropDuplicates(["doc"])
    spans_df = candidate_docs_df.select(
        "doc", _words().alias("words"), "stretches"
    ).select("doc", "words", F.inline("stretches"))
    span_shingles_df = _with_shingles(
        spans_df, F.sequence("first", F.least("last", n_shingles - 1)), options
    )
    weighted_df = benchmark.weights.join(
        span_shingles_df.withColumn("n_shingles", n_shingles).drop("words"), ["hash"]
    )
    cumulative_window = (
        Window.partitionBy(*_TILE_KEYS)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sums = F.array(
        *(F.sum(vote).over(cumulative_window) for vote in _simhash_votes())
    )
    return (
        weighted_df.withColumns({"sums": prefix_sums, "weight": _shingle_weight()})
        .groupBy(*_TILE_KEYS, "first", "n_shingles")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "shingle", "weight", "sums"))
            ).alias("rows")
        )
        .select(
            *_TILE_KEYS,
            "first",
            "n_shingles",
            F.arrays_zip("rows.shingle", "rows.weight").alias("shingles"),
            F.array_prepend(
                "rows.sums",
                F.array_repeat(F.lit(0).cast("bigint"), TOTAL_WEIGHT_INDEX + 1),
            ).alias("sums"),
        )
    )


def _fingerprint_windows(
    tiles_df: DataFrame, benchmark: _Benchmark, options: DecontaminationOptions
) -> DataFrame:
    """Return the ``fingerprint`` and tile ``offset`` of each window with enough known shingle weight to match."""
    shapes = F.from_json(
        F.lit(json.dumps(benchmark.shapes)),
        "array<struct<width:int,size:int,lightest:bigint>>",
    )
    prefix_sums = F.col("sums")
    threshold = options.min_similarity * (1 - 1e-9)

    def build_windows(shape: Column) -> Column:
        length = F.least(shape["size"], "n_shingles")

        def has_enough_weight(offset: Column) -> Column:
            return (
                prefix_sums[offset + length][TOTAL_WEIGHT_INDEX]
                - prefix_sums[offset][TOTAL_WEIGHT_INDEX]
                >= threshold * shape["lightest"]
            )

        def build_window(offset: Column) -> Column:
            fingerprint = _fingerprint_from_sums(
                F.zip_with(
                    prefix_sums[offset + length],
                    prefix_sums[offset],
                    lambda end, start: end - start,
                )
            )
            fields = {
                "size": shape["size"],
                "offset": offset,
                "length": length,
                "fingerprint": fingerprint,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        n_starts = F.least(
            F.size(prefix_sums) - length,
            (F.col("tile") + 1) * benchmark.tile - F.col("first"),
        )
        return F.transform(F.filter(indices(n_starts), has_enough_weight), build_window)

    tile_shapes_df = tiles_df.withColumn("shape", F.explode(shapes)).filter(
        F.col("shape.width") == F.col("width")
    )
    return tile_shapes_df.select(*_TILE_KEYS, F.inline(build_windows(F.col("shape"))))


def _compute_similarities(
    candidates_df: DataFrame, tiles_df: DataFrame, benchmark: _Benchmark
) -> DataFrame:
    """Compute the weight of the shingles shared by each window and item, counting repeats, divided by the item's weight."""
    start = F.col("first") + F.col("offset")
    pair_keys = [*_TILE_KEYS, "item", ITEM_ID, "mass", "start", "end"]
    window_shingles_df = (
        candidates_df.distinct()
        .join(tiles_df.drop("sums").hint("merge"), _TILE_KEYS)
        .withColumns(
            {"start": start, "end": start + F.col("length") + F.col("width") - 1}
        )
        .select(
            *pair_keys,
            F.inline(F.slice("shingles", F.col("offset") + 1, F.col("length"))),
        )
    )
    return (
        benchmark.counts.join(window_shingles_df, ["item", "shingle"], "inner")
        .groupBy(*pair_keys, "shingle", "weight", "in_item")
        .agg(F.count("*").alias("in_window"))
        .groupBy(*pair_keys)
        .agg(
            (
                F.sum(F.col("weight") * F.least("in_window", "in_item")) / F.col("mass")
            ).alias("similarity")
        )
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD_PATTERN), 0)


def _with_shingles(
    df: DataFrame, positions: Column, options: DecontaminationOptions
) -> DataFrame:
    """Explode ``positions`` and add the ``shingle`` of ``width`` words starting at each one, along with its ``hash``."""
    words = (
        F.when(F.col("width") > index, F.get("words", F.col("position") + index))
        for index in range(options.shingle_words)
    )
    exploded_df = df.withColumn("position", F.explode(positions))
    return exploded_df.withColumn("shingle", F.concat_ws(" ", *words)).withColumn(
        "hash", F.xxhash64("shingle")
    )


def _shingle_weight() -> Column:
    return F.coalesce("weight", F.lit(0))


def _simhash_votes() -> list[Column]:
    """Return a shingle's contribution to each SimHash sum. Shingles in no item have a null ``weight`` and add zero."""
    bit_pairs = (
        F.shiftrightunsigned("hash", lane).bitwiseAND(BOTH_HALVES_MULTIPLIER)
        for lane in range(N_LANES)
    )
    return [*(bits * _shingle_weight() for bits in bit_pairs), _shingle_weight()]


def _fingerprint_from_sums(sums: Column) -> Column:
    """Build a SimHash fingerprint by setting each bit whose votes exceed half of the total weight."""

    def pack_majority_bits(bound_sums: Column, bias: Column) -> Column:
        def append_bits(acc: Column, votes: Column) -> Column:
            return F.shiftleft(acc, 1).bitwiseOR(
                F.shiftright(votes + bias, N_LANES - 2).bitwiseAND(
                    BOTH_HALVES_MULTIPLIER
                )
            )

        return F.aggregate(
            F.slice(bound_sums, 1, N_LANES), F.lit(0).cast("bigint"), append_bits
        )

    def compute_bias(bound_sums: Column) -> Column:
        """Return the bias that, added to a count, sets bit 30 of its 32-bit half if and only if it is a majority."""
        return (
            2 ** (N_LANES - 2) - 1 - F.shiftright(bound_sums[TOTAL_WEIGHT_INDEX], 1)
        ) * BOTH_HALVES_MULTIPLIER

    return let(
        sums,
        lambda bound_sums: let(
            compute_bias(bound_sums), lambda bias: pack_majority_bits(bound_sums, bias)
        ),
    )


def _build_probe_keys(options: DecontaminationOptions, max_bit_flips: int) -> Column:
    """Return the index keys for each block of a row's ``fingerprint``, with up to ``max_bit_flips`` bits flipped."""

    def to_signed_mask(bits: range | tuple) -> int:
        return sum(-(2**bit) if bit == BITS - 1 else 2**bit for bit in bits)

    blocks = [
        range(first_bit, BITS, options.n_blocks)
        for first_bit in range(options.n_blocks)
    ]
    variants = [
        {"block": to_signed_mask(block), "errors": to_signed_mask(flipped_bits)}
        for block in blocks
        for n_flips in range(max_bit_flips + 1)
        for flipped_bits in combinations(block, n_flips)
    ]

    def build_probe_key(variant: Column) -> Column:
        bits = (
            F.col("fingerprint")
            .bitwiseAND(variant["block"])
            .bitwiseXOR(variant["errors"])
        )
        return F.xxhash64("width", "size", variant["block"], bits)

    return F.transform(
        F.from_json(
            F.lit(json.dumps(variants)), "array<struct<block:bigint,errors:bigint>>"
        ),
        build_probe_key,
    )
