"""Small tables of edge-case values, skewed so that one search contains a third of the offers.

All values, including the malformed strings, are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from farerank import columns as c
from farerank.sources import schemas

NAN, INF = float("nan"), float("inf")
MISSING = [None, NAN, INF, -INF]
SKEWED_SEARCH_ID = "hot"

TIMES = [
    *(
        f"2025-0{month}-0{10 - month}T{3 + 2 * month:02d}:30:00"
        for month in range(1, 10)
    ),
    *(
        f"2025-05-01 23:59:59{suffix}"
        for suffix in ("", "Z", "+03:00", "-00:30", " UTC+5", " UTC+530", " UTC-23:59")
    ),
    *(
        f"2025-05-01T10:00:00{suffix}"
        for suffix in (
            "z",
            "+0300",
            "+24:00",
            " UTC",
            " UTC+24",
            " UTC+560",
            "\n",
            ".5",
        )
    ),
    "2025-03-09T02:30:00",
    "2024-02-29T09:59:59",
    "0001-01-01T00:00:00",
    "1582-10-10T06:00:00",
    "9999-12-31T23:59:59",
    "0000-01-01T00:00:00",
    "2025-02-29T10:00:00 UTC+3",
    "2025-13-01T10:00:00",
    "2025-05-01T24:00:00",
    "2025-05-01T10:00:60",
    " 2025-05-01T10:00:00",
    "２０２５-05-01T10:00:00",
    "soon",
    "",
    None,
]
DURATIONS = [
    *(
        "02:40:59",
        "2:5",
        "99:99:99",
        "PT2H30M",
        "PT45M",
        "PT3H",
        "PT1H30M15S",
        "PT1H5",
        "PT5M2H",
    ),
    *("95", "95.5", "0", "475"),
    *(
        "1.02:30:00",
        "100:00",
        "P1DT2H",
        "PT30S",
        "PT",
        "pt2h",
        "-1",
        "1e3",
        "95.",
        ".5",
        " 95",
        "95\n",
        "٩٥",
        "",
        None,
    ),
]
CODES = [
    "SVO",
    "SVO",
    "SVO",
    "LED",
    "svo",
    "SVO ",
    "",
    "missing",
    "é",
    "é",
    "～",
    "𝔸",
    'a"b\\',
    None,
]
FLIGHT_NUMBERS = [
    *map(str, range(60)),
    "0042",
    "12.",
    "+31",
    "-.5e-1",
    "\t7 ",
    "1e999",
    "417A",
    "7d",
    "NaN",
    "",
    None,
]
TEXT_VALUES_BY_COLUMN = {
    **dict.fromkeys(c.LEG_TIMES, TIMES),
    **dict.fromkeys(c.DURATIONS, DURATIONS),
    **dict.fromkeys(
        (c.OUTBOUND_CARRIER, c.RETURN_CARRIER),
        ["SU", "SU", "S7", "U6", "TK", "LH", "su", "", None],
    ),
    c.OUTBOUND_AIRPORT: [*CODES, "AER", "KZN", "OVB"],
    c.ROUTE: ["MOWLED/LEDMOW", "MOWLED", "mowled", "MOWAER", "missing", "", None],
    c.FREQUENT_FLYER: [
        "SU",
        "SU/S7",
        "U6-SU",
        "SU/",
        "SUX",
        "ЖSU",
        "𝔸SU",
        "SU²",
        "_SU",
        "😀SU",
        "TK\nS7",
        " ",
        "",
        None,
    ],
    c.FLIGHT_NUMBER: FLIGHT_NUMBERS,
}
PRICES = [*range(1000, 9000, 250), 0, -0.0, -1, -5, 999_999, 1234.56, *MISSING]
DEFAULT_VALUES_BY_TYPE = {
    "double": [0, 1, 1, 2, -1, 0.1, -0.0, 1500, *MISSING],
    "bigint": [0, 1, 11, 70417, None],
    "boolean": [True, False, None],
    "string": CODES,
}
SCORES = [0.0, -0.0, 0.25, 0.25, 0.5, -1.5, 3.0, 900.0, -900.0, *MISSING]

SCHEMAS = {
    "train_offers": to_arrow_schema(schemas.TRAIN_OFFERS_SCHEMA),
    "scoring_offers": to_arrow_schema(schemas.SCORING_OFFERS_SCHEMA),
    "holdout_scores": to_arrow_schema(schemas.HOLDOUT_SCORES_SCHEMA),
    "score_log": to_arrow_schema(schemas.SCORE_LOG_SCHEMA),
    "ranking_template": pa.schema(
        {"Id": pa.int64(), "ranker_id": pa.string(), "selected": pa.int64()}
    ),
    "holiday_calendar": pa.schema(
        {"holiday_date": pa.date32(), "holiday_name": pa.string()}
    ),
    "tree_nodes": pa.schema(
        {
            "node_id": pa.int64(),
            **dict.fromkeys(("fold", "tree_no", "node_no"), pa.int32()),
            "feature": pa.string(),
            "threshold": pa.float64(),
            "missing_left": pa.bool_(),
            **dict.fromkeys(("gain", "leaf_value"), pa.float64()),
        }
    ),
}


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    train_offers = _generate_offers(rng, schemas.TRAIN_OFFERS_SCHEMA, 30)
    scoring_offers = _generate_offers(rng, schemas.SCORING_OFFERS_SCHEMA, 10)
    for offer in rng.sample(scoring_offers, 20):
        offer.update(
            dict.fromkeys(
                (c.FARE_FAMILY, c.OUTBOUND_AIRPORT), rng.choice(["new", "newer"])
            )
        )
    timestamps = [
        datetime(2025, 11, 2, 1, 30) + timedelta(microseconds=offset)
        for offset in range(3)
    ]
    return {
        "train_offers": train_offers,
        "scoring_offers": scoring_offers,
        "holdout_scores": [
            {
                "Id": offer["Id"],
                "fold": rng.choice([1, 1, 1, 1, 2, 7]),
                "score": rng.choice(SCORES),
            }
            for offer in [*rng.sample(train_offers, len(train_offers) - 40), {"Id": 1}]
        ],
        "score_log": [
            {
                "Id": offer["Id"],
                "fold": rng.randint(1, 3),
                "score": rng.choice(SCORES),
                "scored_at": rng.choice(timestamps),
            }
            for offer in rng.choices(
                [*scoring_offers[10:], {"Id": 1}], k=5 * len(scoring_offers)
            )
        ],
        "ranking_template": _generate_template_rows(rng, scoring_offers),
        "holiday_calendar": [
            {"holiday_date": day}
            for day in (date(2025, 5, 1), date(2025, 5, 1), date(2025, 3, 9))
        ],
        "tree_nodes": [
            {"node_id": index, **node}
            for index, node in enumerate(_generate_tree_nodes(rng))
        ],
    }


def _generate_offers(rng: random.Random, schema, n_searches: int) -> list[dict]:
    search_sizes = {
        f"s{index}": rng.choice([1, 2, 10, 11, 12, 19, 24])
        for index in range(n_searches)
    }
    search_sizes[SKEWED_SEARCH_ID] = sum(search_sizes.values()) // 2
    search_ids = [
        search_id for search_id, size in search_sizes.items() for _ in range(size)
    ]
    rng.shuffle(search_ids)
    values_by_column = {
        f.name: TEXT_VALUES_BY_COLUMN.get(
            f.name, DEFAULT_VALUES_BY_TYPE.get(f.dataType.simpleString(), [None])
        )
        for f in schema
    }
    offers = []
    for offer_id, search_id in zip(
        rng.sample(range(2**33, 2**33 + 5000), len(search_ids)), search_ids
    ):
        offer = {name: rng.choice(values) for name, values in values_by_column.items()}
        request_time = datetime(2025, 3, 9, 2, 15, 0, 250) + timedelta(
            days=9 * search_sizes[search_id] + rng.randint(-1, 0)
        )
        offer |= {
            c.ID: offer_id,
            c.SEARCH_ID: search_id,
            c.LABEL: rng.choices([0, 1, 2], [88, 11, 1])[0],
            c.PRICE: rng.choice(MISSING if search_id == "s3" else PRICES),
            c.REQUEST_TIME: (
                None
                if search_id == "s4"
                else rng.choice([request_time, request_time, None])
            ),
            "pricingInfo_passengerCount": 1,
            "miniRules1_percentage": offer["miniRules0_percentage"],
            "nationality": rng.choice([-128, 5, None]),
        }
        offers.append(offer)
    return offers


def _generate_template_rows(rng: random.Random, offers: list[dict]) -> list[dict]:
    rows, search_sizes = [], {}
    for offer in offers:
        search_sizes[offer[c.SEARCH_ID]] = search_sizes.get(offer[c.SEARCH_ID], 0) + 1
        rows.append(
            {
                c.ID: offer[c.ID],
                c.SEARCH_ID: offer[c.SEARCH_ID],
                c.LABEL: search_sizes[offer[c.SEARCH_ID]],
            }
        )
    invalid_overrides = [
        {c.LABEL: None},
        {c.LABEL: 0},
        {c.LABEL: -3},
        {c.LABEL: 2**62},
        {c.SEARCH_ID: "S1"},
        {c.ID: 5},
    ]
    for row, override in zip(
        rng.sample(rows, len(invalid_overrides)), invalid_overrides
    ):
        row.update(override)
    return [*rows[1:], rows[-1]]


def _generate_tree_nodes(rng: random.Random):
    features = [
        c.PRICE,
        c.PRICE,
        c.TAXES,
        "nationality",
        c.ID,
        c.LABEL,
        "TOTALPRICE",
        "sex",
        c.ROUTE,
        "absent",
        "",
    ]
    for fold, tree_no in (
        (fold, tree_no)
        for fold in (1, 2, 9)
        for tree_no in range(0, 180, 2)
        if rng.random() < 0.4
    ):
        stack = [1]
        while stack:
            node = {"fold": fold, "tree_no": tree_no, "node_no": stack.pop()}
            node["leaf_value"] = rng.choice(
                [*(step / 8 for step in range(-9, 9)), *MISSING]
            )
            if node["node_no"] < 8 and rng.random() < 0.8:
                stack += [2 * node["node_no"], 2 * node["node_no"] + 1]
                node |= {
                    "feature": rng.choice(features),
                    "threshold": rng.choice(
                        [0, 1, 5, 3000, 6000, 2**33 + 2500, *MISSING]
                    ),
                    "missing_left": rng.choice([True, False, None]),
                    "gain": rng.choice([0.5, 2.0, 7.25, *MISSING]),
                }
            if rng.random() < 0.95:
                yield node
