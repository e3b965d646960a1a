"""Tests for the five core reports, using eight trips with manually computed results."""

import pytest

from cabstand.operators.zones import with_zones
from cabstand.schemas import ZONE
from tests.builders import (
    row_multiset,
    parse_date,
    make_df,
    rows,
    make_trip,
    make_trips_df,
    make_zone,
)

# Pickup time, minutes, route, passengers, miles, tip and total.
TRIPS = [
    ("2024-01-01 08:00", 10, (1, 3), 1, 2.0, 2.0, 12.0),
    ("2024-01-01 09:00", 30, (2, 3), 4, 5.5, 30.0, 50.0),
    ("2024-01-01 23:50", 15, (3, 1), None, 3.0, 10.1, 20.2),
    ("2024-01-02 10:00", 0, (99, 2), 2, 0.0, 0.0, -7.5),
    ("2024-01-02 11:00", -1, (4, 99), 1, 1.0, 5.0, 8.0),
    ("2024-01-02 12:00", 20, (1, None), 3, 4.0, 1.0, 2.675),
    ("2023-12-31 23:59", 10, (3, 3), 1, 1.5, None, None),
    ("2024-01-02 13:00", 1500, (3, 1), 0, 9.0, 6.0, 11.99),
]
NEW_YEARS_EVE = parse_date("2023-12-31")
FIRST = parse_date("2024-01-01")
SECOND = parse_date("2024-01-02")


@pytest.fixture(scope="module")
def joined(spark):
    columns = ("passenger_count", "trip_distance", "tip_amount", "total_amount")
    trips = [
        make_trip(*row[:3], **dict(zip(columns, row[3:], strict=True))) for row in TRIPS
    ]
    zones = [
        make_zone(1, "North"),
        make_zone(2, "North"),
        make_zone(3, "South"),
        make_zone(4, None),
    ]
    return with_zones(make_trips_df(spark, trips), make_df(spark, zones, ZONE))


def test_duplicate_zone_id_fans_out_pickup_and_dropoff_joins(spark):
    zones_df = make_df(
        spark,
        [make_zone(1, "North"), make_zone(1, "North"), make_zone(None, "Nowhere")],
        ZONE,
    )
    trips_df = make_trips_df(
        spark, [make_trip(route=route) for route in [(1, 1), (1, 2), (None, None)]]
    )
    assert row_multiset(with_zones(trips_df, zones_df), "file_row", "puborough") == {
        (0, "North"): 4,
        (1, "North"): 2,
        (2, None): 1,
    }
