"""Test error bounds and invariants of queries with approximate or non-deterministic results."""

import bisect
import datetime
import math
from collections import Counter, defaultdict

import pytest

from cabstand.explore import trips
from cabstand.plans import queries as plans
from cabstand.quality import queries as quality
from cabstand.reports import estimates
from cabstand.reports import queries as reports
from cabstand.schemas import PICKUP_TIME, POSITION, ROUTE, TRIP
from cabstand.sources.dataset import Dataset
from tests.builders import row_multiset, rows


@pytest.fixture(params=["awkward", "medium"])
def data(request, spark, awkward_dir, medium):
    return Dataset(spark, awkward_dir) if request.param == "awkward" else medium


def test_approx_quantiles_are_within_rank_tolerance(spark, data):
    groups = defaultdict(list)
    for row in data.trips().toArrow().to_pylist():
        for measure in ("total_amount", "tip_amount", "trip_distance"):
            if row[measure] is not None and math.isfinite(row[measure]):
                groups[row["source_file"], measure].append(row[measure])
                groups[None, measure].append(row[measure])

    result = reports.approx_fare_quantiles(spark, data.folder).collect()
    assert Counter((row.source_file, row.measure) for row in result) == dict.fromkeys(
        groups, 3
    )
    for row in result:
        values = sorted(groups[row.source_file, row.measure])
        min_rank = bisect.bisect_left(values, row.estimate) + 1
        max_rank = bisect.bisect_right(values, row.estimate)
        target_rank = row.percentile * len(values) / 100
        tolerance = 0.001 * len(values) + 1
        assert row.value_count == len(values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_distinct_routes_are_within_five_percent(spark, data):
    routes_by_date = defaultdict(list)
    for pickup_time, *route in rows(data.trips().select(PICKUP_TIME, *ROUTE).dropna()):
        routes_by_date[pickup_time.date()].append(tuple(route))

    result = reports.approx_distinct_routes(spark, data.folder).collect()
    assert {row.date: row.trips_count for row in result} == {
        d: len(r) for d, r in routes_by_date.items()
    }
    for row in result:
        window_routes = set().union(
            *[routes_by_date[row.date - datetime.timedelta(lag)] for lag in range(28)]
        )
        assert row.routes_day == pytest.approx(
            len(set(routes_by_date[row.date])), rel=0.05, abs=2
        )
        assert row.routes_28_days == pytest.approx(len(window_routes), rel=0.05, abs=2)


def test_distinct_routes_ignore_duplicates_and_row_order(spark):
    trips_df = spark.range(0, 60_000, 1, 1).selectExpr(
        f"make_timestamp_ntz(2024, 1, 1 + int(log2(id + 1)), 0, 0, 0) AS {PICKUP_TIME}",
        "int(id % 250) AS pulocationid",
        "int(id / 250) AS dolocationid",
    )
    without_duplicates, with_duplicates = (
        row_multiset(estimates.approx_distinct_routes(input_df).drop("trips_count"))
        for input_df in (trips_df, trips_df.union(trips_df).repartition(7))
    )
    assert without_duplicates == with_duplicates


def test_stratified_sample_returns_source_rows_from_every_location(spark, data):
    sample_df = reports.stratified_trip_sample(spark, data.folder)
    stratum_sizes = row_multiset(data.trips(), "pulocationid")
    assert row_multiset(sample_df, "pulocationid") == {
        key: math.ceil(n / 100) for key, n in stratum_sizes.items()
    }
    assert sample_df.drop("weight").exceptAll(data.trips()).isEmpty()


def test_previews_return_subset_of_source_rows(spark, data):
    joined_df = data.joined_trips().drop(*POSITION)
    preview_df = quality.preview_joined_trips(spark, data.folder)
    assert preview_df.count() == 100 and preview_df.exceptAll(joined_df).isEmpty()
    empty_df = quality.preview_joined_trips(spark, data.folder, rows=0)
    assert empty_df.isEmpty() and empty_df.dtypes == joined_df.dtypes
    assert trips.preview_trips(spark, data.folder, rows=5).count() == 5


def test_listings_sort_nulls_last_ascending_and_first_descending(spark, small_dir):
    def asc_nulls_last(value):
        return value is None, value or 0

    def desc_nulls_first(value):
        return value is not None, -(value or 0)

    result = rows(trips.trips_by_dropoff(spark, small_dir), "date", "location")
    assert result == sorted(
        result, key=lambda row: (asc_nulls_last(row[0]), asc_nulls_last(row[1]))
    )
    result = rows(trips.tips_by_date(spark, small_dir), "date", "tip_amount")
    assert result == sorted(
        result, key=lambda row: (asc_nulls_last(row[0]), desc_nulls_first(row[1]))
    )
    result = rows(trips.locations_by_revenue(spark, small_dir), "total_revenue")
    assert result == sorted(result, key=lambda row: desc_nulls_first(row[0]))
