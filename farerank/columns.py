"""Column names of the offers table, grouped by role."""

ID = "Id"
SEARCH_ID = "ranker_id"
LABEL = "selected"
COMPANY_ID = "companyID"
TRAVELLER_ID = "profileId"

PRICE = "totalPrice"
TAXES = "taxes"
ROUTE = "searchRoute"
POLICY_COMPLIANT = "pricingInfo_isAccessTP"
FREQUENT_FLYER = "frequentFlyer"
VIP = "isVip"

REQUEST_TIME = "requestDate"
OUTBOUND_DEPARTURE = "legs0_departureAt"
RETURN_DEPARTURE = "legs1_departureAt"
LEG_TIMES = (OUTBOUND_DEPARTURE, "legs0_arrivalAt", RETURN_DEPARTURE, "legs1_arrivalAt")
TIME_COLUMNS = (REQUEST_TIME, *LEG_TIMES)
UTC_OFFSET_COLUMNS = {name: f"{name}_offset" for name in TIME_COLUMNS}

LEG_DURATIONS = ("legs0_duration", "legs1_duration")
SEGMENT_DURATIONS = (
    "legs0_segments0_duration",
    "legs0_segments1_duration",
    "legs1_segments0_duration",
    "legs1_segments1_duration",
)
DURATIONS = (*LEG_DURATIONS, *SEGMENT_DURATIONS)

OUTBOUND_AIRPORT = "legs0_segments0_departureFrom_airport_iata"
RETURN_AIRPORT = "legs1_segments0_departureFrom_airport_iata"
OUTBOUND_CARRIER = "legs0_segments0_marketingCarrier_code"
RETURN_CARRIER = "legs1_segments0_marketingCarrier_code"
AIRPORTS_AND_CARRIERS = (
    OUTBOUND_AIRPORT,
    "legs0_segments0_arrivalTo_airport_iata",
    OUTBOUND_CARRIER,
    RETURN_AIRPORT,
    "legs1_segments0_arrivalTo_airport_iata",
    RETURN_CARRIER,
)

BAGGAGE_ALLOWANCES = (
    "legs0_segments0_baggageAllowance_quantity",
    "legs1_segments0_baggageAllowance_quantity",
)
CABIN_CLASSES = ("legs0_segments0_cabinClass", "legs1_segments0_cabinClass")
FEE_AMOUNTS = ("miniRules0_monetaryAmount", "miniRules1_monetaryAmount")
TRAVELLER_PROFILE = ("sex", "nationality", VIP)
BOOKING_FLAGS = ("bySelf", "isAccess3D")

AIRCRAFT = "legs0_segments0_aircraft_code"
FLIGHT_NUMBER = "legs0_segments0_flightNumber"
FARE_FAMILY = "fareFamily"

# Identifiers, the label, the route and raw timestamps are passed through but never used as model features.
IDENTIFIERS = (ID, SEARCH_ID, LABEL, TRAVELLER_ID, COMPANY_ID)
NON_FEATURES = (*IDENTIFIERS, ROUTE, *TIME_COLUMNS, *UTC_OFFSET_COLUMNS.values())

# Columns added by the library.
SPLIT = "side"
FOLD = "fold"
SCORE = "score"
RANK = "predicted_rank"
