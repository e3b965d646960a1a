"""A small synthetic dataset in which nearly every row is an edge case.

Few locations and coarse timestamps make ties, overlaps and exact boundary values common.
"""

import datetime
import math
import random

from cabstand.schemas import CHARGES, TRIP_COLUMNS
from tests.builders import (
    CSV_HEADER,
    make_csv_record,
    make_file_lines,
    monthly_file_name,
    parse_timestamp,
    make_trip,
    make_zone,
)

_MONTHS = ("2023-12", "2024-01", "2024-03", "2025-01")

# Around midnight, year end, a leap day, both DST transitions and the Unix epoch.
_EDGE_CASE_TIMESTAMPS = (
    "2023-12-31 23:30:00",
    "2024-01-31 23:45:00",
    "2024-02-29 12:00:00",
    "2024-03-10 01:40:00",
    "2024-03-31 08:00:00",
    "2024-11-03 00:50:00",
    "2025-01-05 09:00:00",
    "1969-12-31 23:20:00",
    "2090-06-01 00:00:00",
)

# (tip, total): tips below, at and above the cost, half cents, and amounts that overflow as cents.
_PAYMENTS = (
    (2.0, 15.0),
    (0.0, 7.5),
    (2.0, 12.0),
    (10.1, 20.2),
    (6.0, 11.99),
    (1.0, 2.675),
    (1.005, 2.005),
    (5.004, 10.008),
    (9.0, 4.0),
    (-1.0, 3.0),
    (0.0, 0.0),
    (3e9, 5e9 + 0.25),
    (math.nan, 9.0),
    (1.0, math.nan),
)


def build_tables(with_infinities: bool = True) -> dict[str, list[dict]]:
    rng = random.Random(7)
    trips = _trips(rng, with_infinities)
    return {
        "trips": trips,
        "trip_reissues": _make_reissues(rng, trips),
        "legacy_trips": _make_legacy_trips(),
        "trip_csv_lines": _make_csv_lines(rng),
        "taxi_zone": _zones(),
        "zone_csv_lines": make_file_lines({"zones.csv": _ZONE_LINES}),
        "load_runs": _make_load_runs(),
    }


def _trips(rng: random.Random, with_infinities: bool) -> list[dict]:
    payments = [
        *_PAYMENTS,
        *([(math.inf, 5.0), (1.0, math.inf)] if with_infinities else []),
    ]
    trips = []
    for _ in range(400):
        offset = datetime.timedelta(
            minutes=5 * rng.randrange(18), microseconds=rng.choice([0, 0, 0, 1])
        )
        tip, total = rng.choice(payments)
        row = make_trip(
            parse_timestamp(rng.choice(_EDGE_CASE_TIMESTAMPS)) + offset,
            rng.choice([5, 5, 10, 30, 0, -1, 0.01, 3000]),
            (rng.choice([1, 1, 1, 2, 3, 4, 99]), rng.choice([1, 2, 2, 3, -1])),
            vendorid=rng.choice([1, 2]),
            payment_type=rng.choice([1, 2]),
            store_and_fwd_flag=rng.choice(
                ["N", "N", "n", " N", "", "Ñ", 'a,"b"', "x" * 400]
            ),
            fare_amount=rng.choice(
                [10.0, 10.0, 10.1, 10.1, 10.1, 10.1, 10.4, 13.0, math.nan]
            ),
            extra=rng.choice([0.0, 0.0, 0.005, 0.01, 2e-7, -0.0]),
            tip_amount=tip,
            total_amount=total,
        )
        trips.append(
            {**row, rng.choice(TRIP_COLUMNS): None} if rng.random() < 0.4 else row
        )

    for week, pickups in enumerate([2, 2, 2, 2, 4, 1, 0, 3]):
        start = parse_timestamp("2024-04-01 10:00:00") + datetime.timedelta(weeks=week)
        trips += [make_trip(start, route=(5, 6))] * pickups + [
            make_trip(start, route=(6, 7))
        ]
    outlier_boundary_fares = [10.0] * 4 + [10.1] * 5 + [10.4, 10.5]
    trips += [
        make_trip(route=(7, 8), fare_amount=fare) for fare in outlier_boundary_fares
    ]
    trips += (
        [make_trip()] * 200
        + [_make_refund(make_trip())] * 3
        + [dict.fromkeys(TRIP_COLUMNS)] * 2
    )
    trips += rng.sample(trips, 30) + [
        _make_refund(row) for row in rng.choices(trips[:60], k=60)
    ]
    rng.shuffle(trips)
    return [
        {
            **row,
            "source_file": monthly_file_name(rng.choice(_MONTHS)),
            "file_row": position * 997 - 5000,
        }
        for position, row in enumerate(trips)
    ]


def _make_refund(trip: dict) -> dict:
    amount_columns = [
        name for name in (*CHARGES, "total_amount") if trip[name] is not None
    ]
    return {**trip, **{name: -trip[name] for name in amount_columns}}


def _make_reissues(rng: random.Random, trips: list[dict]) -> list[dict]:
    january_trips = [
        row for row in trips if row["source_file"] == monthly_file_name("2024-01")
    ]
    corrected_trips = [
        *january_trips[30:],
        *[{**row, "total_amount": 1.0} for row in january_trips[:10]],
    ]
    reissues = {
        ("2024-01", "2024-09-01"): [*corrected_trips, make_trip("2024-01-20 10:00:00")],
        ("2024-01", "2024-05-01"): [*january_trips, make_trip("2024-01-21 10:00:00")],
        ("2025-04", "2025-06-01"): rng.sample(trips, 20),
    }
    return [
        {
            **row,
            "source_file": monthly_file_name(month),
            "issued_at": parse_timestamp(issued_at),
        }
        for (month, issued_at), rows in reissues.items()
        for row in rows
    ]


def _make_legacy_trips() -> list[dict]:
    passenger_counts = [1.0, -3.0, 2.5, math.nan, None, 2.0**63, 1e300]
    vendor_ids = [1, 2**31 - 1, 2**31, -(2**31), -(2**40), None, 7]
    return [
        make_trip(
            source_file=monthly_file_name("2023-11"),
            passenger_count=count,
            vendorid=vendor_id,
        )
        for count, vendor_id in zip(passenger_counts, vendor_ids, strict=True)
    ]


def _make_csv_lines(rng: random.Random) -> list[dict]:
    valid_lines = [
        make_csv_record(),
        "",
        make_csv_record(),
        make_csv_record(
            passenger_count="2.00", store_and_fwd_flag="NA", extra="N/A", airport_fee=""
        ),
        make_csv_record(
            tpep_pickup_datetime="2024-03-10 02:30:00", store_and_fwd_flag=' "é '
        ),
        make_csv_record(
            tpep_pickup_datetime="2000-02-29 23:59:59", total_amount="-0.005"
        ),
        "," * 18,
    ]
    malformed_lines = [
        make_csv_record(tpep_pickup_datetime="2100-02-29 00:00:00"),
        make_csv_record(tpep_dropoff_datetime="2024-01-01 24:00:00", extra="x"),
        make_csv_record(tpep_dropoff_datetime="2024-1-01 10:00:00"),
        make_csv_record(vendorid="1.5"),
        make_csv_record(pulocationid="1234567890"),
        make_csv_record(fare_amount=" 1"),
        make_csv_record(airport_fee="1e3"),
        make_csv_record() + ",",
        make_csv_record()[:40],
        CSV_HEADER,
        "   ",
    ]
    lines = make_file_lines(
        {
            "trips_2021-01.csv.gz": ["", CSV_HEADER, *valid_lines],
            "trips_2021-01.csv": [CSV_HEADER.upper(), *valid_lines[:2]],
            "un dated=50%.csv": [CSV_HEADER, *valid_lines],
            "trips_2021-02.csv": [CSV_HEADER, *valid_lines, *malformed_lines],
            "trips_2021-03.CSV": [CSV_HEADER, *valid_lines],
            "swapped.csv": [
                CSV_HEADER.replace("extra,mta_tax", "mta_tax,extra"),
                *valid_lines,
            ],
            "headless.csv": [*valid_lines, CSV_HEADER],
            "header_only.csv": [CSV_HEADER],
            "blank.csv": ["", ""],
            "page.csv.gz": ["<html>", "<p>Sorry, not found</p>", "12", "</html>"],
        }
    )
    rng.shuffle(lines)
    return [{**line, "line_no": line["line_no"] * 30_000 - 70_000} for line in lines]


def _zones() -> list[dict]:
    return [
        make_zone(1, "North", "Harbor"),
        make_zone(2, "North", "Zócalo"),
        make_zone(2, "north ", "Álamo"),
        make_zone(3, "South"),
        make_zone(3, "South"),
        make_zone(4, None, None),
        make_zone(5, ""),
        make_zone(2**40, "Unused"),
        make_zone(None, "Nowhere"),
    ]


_ZONE_LINES = (
    "",
    "0,A header that looks like a zone,b,c",
    '1,"North","Harbor, East","Core"',
    '"2",West,"The ""Old"" Mill",N/A',
    '2,"NA", padded ,""',
    ',Nowhere,"""",x',
    "-1,Offshore,a,b",
    "3,South,Somewhere,Core",
    '3,Sou"th,a,b',
    '3,"South" ,a,b',
    '3,"South,a,b',
    "4,Too,few",
    "4,One,too,many,fields",
    "x5,North,a,b",
    "1234567890123456789,North,a,b",
    "",
    "14 rows",
)


def _make_load_runs() -> list[dict]:
    attempts = [
        ("2024-01", "2024-02-02 06:00", "failed"),
        ("2024-01", "2024-02-02 06:00", "success"),
        ("2024-01", None, "failed"),
        ("2024-03", "2024-05-02 06:00", None),
        ("2024-03", "2024-04-02 06:00", "success"),
        ("2024-06", "2025-01-02 06:00", "failed"),
    ]
    return [
        {
            "attempt_id": attempt_id,
            "logical_time": parse_timestamp(f"{month}-01 00:00"),
            "started_at": started_at and parse_timestamp(started_at),
            "outcome": outcome,
        }
        for attempt_id, (month, started_at, outcome) in enumerate(attempts)
    ]
