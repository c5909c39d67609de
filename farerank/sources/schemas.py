"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from farerank.columns import LABEL

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
TIME = TimestampNTZType()

# Offer columns required for ranking, in storage order.
DEFAULT_COLUMN_TYPES = {
    "Id": BIGINT,
    "ranker_id": STRING,
    "selected": BIGINT,
    "profileId": BIGINT,
    "companyID": BIGINT,
    "requestDate": TIME,
    "totalPrice": DOUBLE,
    "taxes": DOUBLE,
    "legs0_departureAt": STRING,
    "legs0_arrivalAt": STRING,
    "legs0_duration": STRING,
    "legs1_departureAt": STRING,
    "legs1_arrivalAt": STRING,
    "legs1_duration": STRING,
    "legs0_segments0_departureFrom_airport_iata": STRING,
    "legs0_segments0_arrivalTo_airport_iata": STRING,
    "legs0_segments0_marketingCarrier_code": STRING,
    "legs0_segments0_cabinClass": DOUBLE,
    "legs0_segments0_baggageAllowance_quantity": DOUBLE,
    "searchRoute": STRING,
    "pricingInfo_isAccessTP": DOUBLE,
    "pricingInfo_passengerCount": BIGINT,
    "sex": BOOLEAN,
    "nationality": BIGINT,
    "isVip": BOOLEAN,
    "miniRules0_monetaryAmount": DOUBLE,
    "miniRules0_percentage": DOUBLE,
    "miniRules1_monetaryAmount": DOUBLE,
    "miniRules1_percentage": DOUBLE,
    "frequentFlyer": STRING,
    "corporateTariffCode": BIGINT,
    "legs1_segments0_baggageAllowance_quantity": DOUBLE,
    "legs1_segments0_cabinClass": DOUBLE,
    "legs1_segments0_departureFrom_airport_iata": STRING,
    "legs1_segments0_arrivalTo_airport_iata": STRING,
    "legs1_segments0_marketingCarrier_code": STRING,
}

# Optional offer columns, used for features when present.
OPTIONAL_COLUMN_TYPES = {
    "bySelf": BOOLEAN,
    "isAccess3D": BOOLEAN,
    "legs0_segments0_duration": STRING,
    "legs0_segments1_duration": STRING,
    "legs1_segments0_duration": STRING,
    "legs1_segments1_duration": STRING,
    "legs0_segments1_departureFrom_airport_iata": STRING,
    "legs0_segments2_departureFrom_airport_iata": STRING,
    "legs1_segments1_departureFrom_airport_iata": STRING,
    "legs1_segments2_departureFrom_airport_iata": STRING,
    "legs0_segments0_aircraft_code": STRING,
    "legs0_segments0_flightNumber": STRING,
    "fareFamily": STRING,
    "fareRemarks": STRING,
}


def _build_schema(
    column_types: dict[str, DataType], without: tuple[str, ...] = ()
) -> StructType:
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in column_types.items()
            if name not in without
        ]
    )


TRAIN_OFFERS_SCHEMA = _build_schema(DEFAULT_COLUMN_TYPES | OPTIONAL_COLUMN_TYPES)
SCORING_OFFERS_SCHEMA = _build_schema(
    DEFAULT_COLUMN_TYPES | OPTIONAL_COLUMN_TYPES | {"searchChannel": STRING},
    without=(LABEL, "isAccess3D"),
)
HOLDOUT_SCORES_SCHEMA = _build_schema({"Id": BIGINT, "fold": INT, "score": DOUBLE})
SCORE_LOG_SCHEMA = _build_schema(
    {"Id": BIGINT, "fold": INT, "score": DOUBLE, "scored_at": TIME}
)
