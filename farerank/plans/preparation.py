"""Pipeline that transforms raw offers into the numeric feature matrix used by the ranker.

All data-dependent parameters are fitted on the training offers and recorded, so any table transformed later gets
exactly the same columns with the same semantics.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from farerank import columns as c
from farerank.operators import missing, pruning
from farerank.operators.correlation import safe_corr
from farerank.operators.encoding import CategoryEncoder, DepartureFrequency
from farerank.operators.features import (
    add_offer_features,
    add_trip_features,
    collect_holiday_days,
)
from farerank.operators.frames import (
    get_columns_by_type,
    nullify_non_finite,
    get_numeric_columns,
    get_existing_columns,
    quoted,
    require_columns,
)
from farerank.operators.parsing import coerce_numeric, normalise_timestamps
from farerank.operators.profiling import HIGH_CARDINALITY
from farerank.operators.schema import align_to_schema, get_feature_columns
from farerank.sources import storage

# Columns dropped by default during preprocessing: most are constant within a search or duplicate another column.
UNINFORMATIVE_COLUMNS = (
    "sex",
    "nationality",
    "isVip",
    "frequentFlyer",
    "n_ff_programs",
    "is_vip_freq",
    "group_size",
    "is_popular_route",
    "is_direct_leg0",
    "num_legs",
    "num_segments_leg0",
    "total_segments",
    "requestDate_hour",
    "requestDate_dow",
    "requestDate_month",
    "requestDate_quarter",
    "legs0_departureAt_dow",
    "legs0_departureAt_weekday",
    "legs0_departureAt_month",
    "legs0_departureAt_quarter",
    "legs1_departureAt_dow",
    "legs1_departureAt_weekday",
    "legs1_departureAt_month",
    "legs1_departureAt_quarter",
    "legs1_arrivalAt_quarter",
    "legs0_segments0_arrivalTo_airport_iata_missing",
    "legs0_segments0_baggageAllowance_quantity_missing",
    "legs1_segments0_baggageAllowance_quantity_missing",
    "legs1_segments0_cabinClass_missing",
)

# Precomputed features that an input table may contain. They are excluded from the feature matrix by default.
REDUNDANT_FEATURES = (
    "free_cancel",
    "free_exchange",
    "ff_SU",
    "ff_S7",
    "ff_U6",
    "ff_TK",
    "has_fees",
    "has_baggage",
    "tax_percentage",
    "n_segments_leg0",
    "n_segments_leg1",
    "group_size_log",
    "has_access_tp",
    "is_round_trip",
)

KEY_COLUMNS = (c.ID, c.SEARCH_ID, c.LABEL)

# The taxes column is dropped as redundant if these two columns are highly correlated.
_TAXES_AND_PRICE = (c.TAXES, "price_from_median")

# Columns per null bitmask aggregate, one bit each. A separate null count per column is several times more expensive.
_COLUMNS_PER_MASK = 16


@dataclass(frozen=True)
class PreparationOptions:
    """Options for building the feature matrix from raw offers. Unknown column names are ignored.

    Attributes:
        drop: Features to exclude from the matrix, such as those that ``eliminate_features`` drops.
        preprocessing_drop: Columns to drop earlier, during preprocessing, so their values are never materialised.
        frequency_encoded: String columns to frequency-encode. Defaults to the airport and carrier columns.
        max_categories: Label-encode other string columns with at most this many distinct training values.
        taxes_threshold: Drop taxes if their absolute correlation with ``price_from_median`` exceeds this value.
        low_variance_threshold: Drop features with at most this many distinct values.
        correlation_threshold: Drop features that correlate at least this strongly with an earlier feature.
    """

    drop: Collection[str] = REDUNDANT_FEATURES
    preprocessing_drop: Collection[str] = UNINFORMATIVE_COLUMNS
    frequency_encoded: Collection[str] | None = None
    max_categories: int = HIGH_CARDINALITY
    taxes_threshold: float = pruning.TAXES_THRESHOLD
    low_variance_threshold: int = pruning.LOW_VARIANCE_THRESHOLD
    correlation_threshold: float = pruning.CORRELATION_THRESHOLD


DEFAULT_OPTIONS = PreparationOptions()


@dataclass(frozen=True)
class Preprocessor:
    """Parses offers, derives all features, flags and imputes missing values, and drops the configured columns.

    Attributes:
        inputs: Raw input columns, excluding the label. Extra columns are ignored, as they would alter the features.
        holidays: Public holidays, in days since 1970-01-01.
        binary: Numeric inputs that contained only 0 and 1 in training. Their nulls are filled with 0.
        flagged: Columns that had nulls in training and therefore get a missing-value flag.
        fills: Fill value per column, applied after the missing-value flags are computed.
        dropped: Columns to drop. Their missing-value flags are kept unless also listed.
    """

    inputs: list[str]
    holidays: list[int]
    binary: list[str]
    flagged: list[str]
    fills: Mapping[str, float]
    dropped: list[str]

    @classmethod
    def draft(
        cls, train: DataFrame, holidays: list[int], drop: Collection[str]
    ) -> "Preprocessor":
        """Create a partially fitted preprocessor that can :meth:`derive` features but has no flagged columns yet."""
        return cls(
            inputs=[name for name in train.columns if name != c.LABEL],
            holidays=holidays,
            binary=missing.find_binary_columns(
                train.select(
                    *get_columns_by_type(train, NumericType, excluding=KEY_COLUMNS)
                )
            ),
            flagged=[],
            fills=missing.DEFAULT_FILLS,
            dropped=list(drop),
        )

    @classmethod
    def fit_transform(
        cls,
        train: DataFrame,
        calendar: DataFrame | None = None,
        drop: Collection[str] = UNINFORMATIVE_COLUMNS,
    ) -> tuple["Preprocessor", DataFrame]:
        """Return a preprocessor fitted on the training offers, and its output backed by a materialised table."""
        derived = DerivedOffers.store(
            cls.draft(train, collect_holiday_days(calendar), drop), train
        )
        return derived.preprocessor, derived.preprocessed

    def transform(self, offers: DataFrame) -> DataFrame:
        """Preprocess the offers. Each output row depends only on offers from the same search."""
        return self.finish(self.derive(offers))

    def derive(self, offers: DataFrame) -> DataFrame:
        """Return the inputs and all derived features. Columns in ``dropped`` retain only whether they are null."""
        require_columns(offers, self.inputs, "the offers")
        selected = offers.select(
            *(name for name in offers.columns if name in self.inputs or name == c.LABEL)
        )
        filled = missing.impute(
            missing.fill_categories(selected), dict.fromkeys(self.binary, 0), flagged=()
        )
        # UTC offsets only affect the lead time, and only if the request time is a string that can include one too.
        parsed = (
            normalise_timestamps(filled)
            if c.REQUEST_TIME in get_columns_by_type(filled, StringType)
            else filled
        )
        derived = nullify_non_finite(
            add_trip_features(add_offer_features(parsed), self.holidays)
        )
        not_null_markers = {
            name: F.when(F.isnotnull(name), True)
            for name in get_existing_columns(derived, self.dropped)
        }
        return derived.withColumns(not_null_markers).drop(
            *c.UTC_OFFSET_COLUMNS.values()
        )

    def finish(self, derived: DataFrame) -> DataFrame:
        """Impute and order the columns. Order matters because pruning keeps the first of two correlated columns.

        The order is: inputs, missing-value flags for durations, features, flags for imputed features, then all other
        flags in source column order, whether or not the source column is dropped.
        """
        imputed = missing.impute(derived, self.fills, self.flagged)
        input_columns = [
            name for name in derived.columns if name in self.inputs or name == c.LABEL
        ]
        flagged_columns = sorted(self.flagged, key=lambda name: name not in self.fills)
        column_order = [
            *input_columns,
            *map(missing.flag_name, c.DURATIONS),
            *derived.columns,
            *map(missing.flag_name, flagged_columns),
        ]
        return imputed.select(
            *(
                name
                for name in get_existing_columns(imputed, dict.fromkeys(column_order))
                if name not in self.dropped
            )
        )


@dataclass(frozen=True)
class DerivedOffers:
    """Materialised training offers with derived features, their fitted preprocessor and the tax-price correlation."""

    table: DataFrame
    preprocessor: Preprocessor
    taxes_correlation: float | None

    @classmethod
    def store(cls, preprocessor: Preprocessor, train: DataFrame) -> "DerivedOffers":
        """Derive and materialise the features, collecting metrics during the write."""
        derived = preprocessor.derive(train)
        return cls._measured(
            preprocessor,
            *storage.materialise_with_metrics(
                derived, "features", cls._measures(derived)
            ),
        )

    @classmethod
    def measure(
        cls, preprocessor: Preprocessor, materialised: DataFrame
    ) -> "DerivedOffers":
        """Build an instance by computing metrics on features that ``preprocessor`` has already derived."""
        return cls._measured(
            preprocessor,
            materialised,
            materialised.agg(*cls._measures(materialised)).first(),
        )

    @property
    def preprocessed(self) -> DataFrame:
        """The offers with missing values flagged and imputed."""
        return self.preprocessor.finish(self.table)

    @staticmethod
    def _measures(derived: DataFrame) -> list[Column]:
        null_masks = (
            " | ".join(
                f"IF({quoted(name)} IS NULL, {1 << bit}, 0)"
                for bit, name in enumerate(batch)
            )
            for batch in batched(derived.columns, _COLUMNS_PER_MASK)
        )
        return [
            _taxes_correlation(derived),
            *(F.expr(f"coalesce(bit_or({mask}), 0)") for mask in null_masks),
        ]

    @classmethod
    def _measured(
        cls, preprocessor: Preprocessor, materialised: DataFrame, metrics: Sequence
    ) -> "DerivedOffers":
        taxes_correlation, *null_masks = metrics
        null_bits = (
            mask >> bit & 1 for mask in null_masks for bit in range(_COLUMNS_PER_MASK)
        )
        flagged = [
            name
            for name, has_nulls in zip(materialised.columns, null_bits)
            if has_nulls and name not in KEY_COLUMNS
        ]
        return cls(
            materialised, replace(preprocessor, flagged=flagged), taxes_correlation
        )


@dataclass(frozen=True)
class MatrixLayout:
    """Adds departure airport frequency features to preprocessed offers and selects the key and feature columns."""

    departures: DepartureFrequency
    features: StructType

    @classmethod
    def fit(
        cls, preprocessed: DataFrame, options: PreparationOptions = DEFAULT_OPTIONS
    ) -> "MatrixLayout":
        """Determine the feature schema from the preprocessed training offers."""
        correlation = preprocessed.agg(_taxes_correlation(preprocessed)).first()[0]
        return cls.choose(
            preprocessed, options, DepartureFrequency.fit(preprocessed), correlation
        )

    @classmethod
    def choose(
        cls,
        preprocessed: DataFrame,
        options: PreparationOptions,
        departures: DepartureFrequency,
        taxes_correlation: float | None,
    ) -> "MatrixLayout":
        """Determine the feature schema as :meth:`fit` does, using precomputed statistics."""
        redundant = (
            [c.TAXES] if abs(taxes_correlation or 0) > options.taxes_threshold else []
        )
        enriched = departures.transform(preprocessed)
        return cls(
            departures,
            enriched.select(
                *get_feature_columns(enriched, [*options.drop, *redundant])
            ).schema,
        )

    def transform(self, preprocessed: DataFrame) -> DataFrame:
        """Return the keys, the label if present, and the features aligned to the training schema and column order."""
        key_fields = [
            preprocessed.schema[name]
            for name in get_existing_columns(preprocessed, KEY_COLUMNS)
        ]
        return align_to_schema(
            self.departures.transform(preprocessed),
            StructType([*key_fields, *self.features]),
        )


@dataclass(frozen=True)
class Preparation:
    """The fitted pipeline that transforms raw offers into a feature matrix."""

    preprocessor: Preprocessor
    layout: MatrixLayout
    encoder: CategoryEncoder
    features: tuple[str, ...]

    def transform(self, offers: DataFrame) -> DataFrame:
        """Build the feature matrix from raw offers: keys, the label if present, and the selected numeric features."""
        encoded = self.encode(self.preprocessor.derive(offers))
        return encoded.select(
            *get_existing_columns(encoded, KEY_COLUMNS), *self.features
        )

    def encode(self, derived: DataFrame) -> DataFrame:
        """Encode the output of :meth:`Preprocessor.derive` as keys and numeric features, including pruned ones."""
        return _encode(
            self.encoder, self.layout.transform(self.preprocessor.finish(derived))
        )

    @property
    def categorical(self) -> list[str]:
        """The names of the label-encoded features, whose codes are unordered."""
        return [name for name in self.features if name in self.encoder.categorical]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted pipeline to a new directory."""
        self.layout.departures.save(f"{path}/departures")
        self.encoder.save(f"{path}/encoder")
        metadata = {
            "preprocessor": asdict(self.preprocessor),
            "layout": self.layout.features.jsonValue(),
            "features": self.features,
        }
        storage.write_json(spark, f"{path}/preparation.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        """Load a fitted pipeline written by :meth:`save`."""
        metadata = storage.read_json(spark, f"{path}/preparation.json")
        departures = DepartureFrequency.load(spark, f"{path}/departures")
        return cls(
            preprocessor=Preprocessor(**metadata["preprocessor"]),
            layout=MatrixLayout(departures, StructType.fromJson(metadata["layout"])),
            encoder=CategoryEncoder.load(spark, f"{path}/encoder"),
            features=tuple(metadata["features"]),
        )


@dataclass(frozen=True)
class PreparedOffers:
    """A fitted pipeline, its training feature matrix, and the pruning ``verdict`` for each candidate feature."""

    preparation: Preparation
    matrix: DataFrame
    verdicts: DataFrame

    @property
    def categorical(self) -> list[str]:
        """The names of the label-encoded features, whose codes are unordered."""
        return self.preparation.categorical


def prepare_training(
    train: DataFrame,
    calendar: DataFrame | None = None,
    options: PreparationOptions = DEFAULT_OPTIONS,
    scoring: DataFrame | None = None,
) -> PreparedOffers:
    """Fit and apply preprocessing, schema alignment, encoding and feature pruning on the training offers.

    The raw ``scoring`` offers are used only to extend the label-encoding vocabulary, so a category unseen in training
    gets its own code instead of being treated as null.
    """
    preprocessor = Preprocessor.draft(
        train, collect_holiday_days(calendar), options.preprocessing_drop
    )
    return prepare_derived(DerivedOffers.store(preprocessor, train), options, scoring)


def prepare_derived(
    derived: DerivedOffers,
    options: PreparationOptions = DEFAULT_OPTIONS,
    scoring: DataFrame | None = None,
) -> PreparedOffers:
    """Run the steps of :func:`prepare_training` that follow feature derivation."""
    preprocessor = derived.preprocessor
    preprocessed = derived.preprocessed
    string_columns = get_columns_by_type(
        preprocessed, StringType, excluding=(*c.NON_FEATURES, *options.drop)
    )
    filled_scoring = (
        None
        if scoring is None
        else missing.categorise_profile(missing.fill_categories(scoring))
    )
    encoder = CategoryEncoder.fit(
        preprocessed,
        filled_scoring,
        string_columns,
        by_frequency=options.frequency_encoded,
        threshold=options.max_categories,
    )
    departures = DepartureFrequency.fit(preprocessed, counts=encoder.frequencies.counts)
    layout = MatrixLayout.choose(
        preprocessed, options, departures, derived.taxes_correlation
    )
    encoded = _encode(encoder, layout.transform(preprocessed))
    pruning_result = pruning.clean_features(
        encoded,
        layout.features.names,
        options.low_variance_threshold,
        options.correlation_threshold,
    )
    matrix = pruning_result.transform(encoded)
    preparation = Preparation(
        preprocessor, layout, encoder, tuple(get_feature_columns(matrix))
    )
    return PreparedOffers(preparation, matrix, pruning_result.report)


def _taxes_correlation(offers: DataFrame) -> Column:
    has_both_columns = set(_TAXES_AND_PRICE) <= set(
        get_columns_by_type(offers, NumericType)
    )
    return (
        safe_corr(*_TAXES_AND_PRICE) if has_both_columns else F.lit(None).cast("double")
    )


def _encode(encoder: CategoryEncoder, aligned: DataFrame) -> DataFrame:
    encoded = encoder.transform(aligned)
    return coerce_numeric(
        encoded, get_feature_columns(encoded, drop=get_numeric_columns(encoded))
    )
