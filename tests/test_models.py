import datetime
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabstand.functions.wallclock import trip_duration_minutes
from cabstand.models import anomalies, duration, forecast, queries, rhythms, tariff
from cabstand.operators.frames import create_local_df
from cabstand.schemas import DROPOFF_TIME, PICKUP_TIME
from tests.builders import parse_date, rows, make_trip, make_trips_df

NEW_YEAR = "2025-01-01"
EDGE_CASE_INPUTS = [
    make_trip(trip_distance=miles, fare_amount=miles, route=route, payment_type=None)
    for miles in (None, math.nan, math.inf, -1.0, 0.0, 1e300)
    for route in ((None, None), (-(2**31), 2**31 - 1))
]


def metrics(evaluation):
    return dict(rows(evaluation.metrics, "predictor", "value"))


class TestTariff:
    def test_matches_numpy_least_squares(self, spark):
        rng = random.Random(1)
        features = [(rng.uniform(0.1, 30), rng.randint(1, 180)) for _ in range(200)]
        fares = [
            3 + 2.5 * miles + 0.4 * minutes + rng.gauss(0, 1)
            for miles, minutes in features
        ]
        eligible_trips = [
            make_trip(minutes=minutes, trip_distance=miles, fare_amount=fare)
            for (miles, minutes), fare in zip(features, fares, strict=True)
        ]
        excluded_trips = [
            make_trip(ratecodeid=2),
            make_trip(minutes=0.99),
            make_trip(minutes=180.01),
            *EDGE_CASE_INPUTS,
        ]
        design_matrix = np.column_stack([np.ones(len(features)), features])
        coefficients, (sse,), *_ = np.linalg.lstsq(design_matrix, fares)

        (fit,) = rows(
            tariff.fare_tariff_model(
                make_trips_df(spark, eligible_trips + excluded_trips)
            )
        )
        assert fit[1:] == pytest.approx(
            (200, *coefficients, math.sqrt(sse / 200)), rel=1e-9
        )

    def test_returns_null_without_unique_solution(self, spark):
        features_by_file = {
            "two trips": [(1.0, 5), (2.0, 9)],
            "same miles": [(0.1, minutes) for minutes in range(1, 30)],
            "on a line": [(0.1 * n, 3 * n + 1) for n in range(1, 30)],
            "exact": [(1.0, 5), (2.0, 9), (7.0, 11)],
        }
        trips = [
            make_trip(
                minutes=minutes,
                trip_distance=miles,
                fare_amount=miles * 9,
                source_file=name,
            )
            for name, features in features_by_file.items()
            for miles, minutes in features
        ]
        rmse_rows = rows(
            tariff.fare_tariff_model(make_trips_df(spark, trips)), "source_file", "rmse"
        )
        assert dict(rmse_rows) == {
            **dict.fromkeys(features_by_file),
            "exact": pytest.approx(0, abs=1e-10),
        }


class TestDuration:
    def test_outperforms_median_by_distance_baseline_on_holdout(self, medium, lake):
        trips = medium.trips().toArrow().to_pandas()
        trips["minutes"] = (
            trips[DROPOFF_TIME] - trips[PICKUP_TIME]
        ).dt.total_seconds() / 60
        trips = trips[trips.minutes.between(1, 180)].assign(
            miles=np.floor(trips.trip_distance)
        )
        train = trips[trips[PICKUP_TIME] < NEW_YEAR]
        holdout = trips[trips[PICKUP_TIME] >= NEW_YEAR]
        medians = holdout.miles.map(train.groupby("miles").minutes.median())
        baseline_mae = (
            (medians.fillna(train.minutes.median()) - holdout.minutes).abs().mean()
        )

        evaluation = duration.evaluate_duration_model(medium.trips(), lake)
        pairs = rows(evaluation.predictions, "actual_minutes", "predicted_minutes")
        actual, predicted = np.array(pairs).T
        model_mae = np.abs(actual - predicted).mean()
        assert len(actual) == len(holdout)
        assert model_mae < 0.8 * baseline_mae
        assert metrics(evaluation) == pytest.approx(
            {"model": model_mae, "baseline": baseline_mae}, rel=0.005
        )

    @pytest.mark.parametrize(
        "training",
        [[], [make_trip()], [make_trip(), make_trip(minutes=20)], EDGE_CASE_INPUTS],
    )
    def test_predictions_stay_in_range_for_small_training_sets_and_edge_cases(
        self, spark, training
    ):
        train_df = make_trips_df(spark, training).withColumn(
            "actual_minutes", F.col("file_row") + 5.0
        )
        predictions_df = duration.DurationModel.fit(train_df).predict(
            make_trips_df(spark, EDGE_CASE_INPUTS)
        )
        assert all(
            1 <= minutes <= 180
            for (minutes,) in rows(predictions_df, "predicted_minutes")
        )

    @pytest.mark.parametrize("miles", [None, 0.0, 5000.0])
    def test_training_includes_trips_with_invalid_distance(self, spark, miles):
        trips_df = make_trips_df(
            spark, [make_trip(minutes=10), make_trip(minutes=40, trip_distance=miles)]
        )
        model = duration.DurationModel.fit(
            trips_df.withColumn("actual_minutes", trip_duration_minutes())
        )
        assert model.predict(trips_df).first().predicted_minutes == pytest.approx(20)


class TestForecast:
    HISTORY = "pulocationid int, date date, pickups long"

    def test_pickup_weights_decay_with_age_but_stay_positive(self, spark):
        start = parse_date("2025-03-01")
        ages = {1: 1, 2: 400, 3: 400 + 7 * 90}
        history = [
            (location, start - datetime.timedelta(age), 100)
            for location, age in ages.items()
        ]
        forecast_df = forecast.forecast_pickups(
            create_local_df(spark, history, self.HISTORY), start, 1
        )
        forecasts = dict(rows(forecast_df, "pulocationid", "forecast_pickups"))
        assert forecasts[1] > forecasts[2] > forecasts[3] > 0
        assert forecasts[2] == pytest.approx(2**7 * forecasts[3])

    @pytest.mark.parametrize("first_day", ["2024-06-03", "2025-03-01"])
    def test_outperforms_seasonal_naive_baseline(self, medium, lake, first_day):
        start = parse_date(first_day)
        pickups = rows(
            medium.trips().select("pulocationid", F.to_date(PICKUP_TIME)).dropna()
        )
        counts = Counter(pickups)
        evaluation = forecast.evaluate_demand_forecast(medium.trips(), lake, start)
        predictions = evaluation.predictions.collect()

        assert len(predictions) == 28 * len(
            {location for location, date in counts if date < start}
        )
        for location, date, actual, baseline, predicted in predictions:
            baseline_date = start + datetime.timedelta((date - start).days % 7 - 7)
            assert (actual, baseline) == (
                counts[location, date],
                counts[location, baseline_date],
            )
            assert 0 <= predicted < math.inf
        errors = metrics(evaluation)
        assert errors["model"] == pytest.approx(
            sum((r[4] - r[2]) ** 2 for r in predictions)
        )
        assert errors["model"] < 0.8 * errors["baseline"]

    def test_captures_weekly_seasonality_without_data_leakage(self, spark):
        start = parse_date("2025-03-01")

        def expected_pickups(location, date):
            return 9000 if (date.weekday() >= 5) == (location == 1) else 3000

        dates = [start + datetime.timedelta(offset) for offset in range(-70, 28)]
        history = [
            (loc, d, expected_pickups(loc, d) if d < start else 1)
            for loc in (1, 2)
            for d in dates
        ]
        forecast_df = forecast.forecast_pickups(
            create_local_df(spark, history, self.HISTORY), start, 28
        )
        for location, date, predicted in rows(forecast_df):
            assert predicted == pytest.approx(expected_pickups(location, date), rel=0.1)


class TestRhythms:
    def test_assigns_each_location_to_nearest_centroid(self, medium):
        result = np.array(sorted(rows(rhythms.zone_profile_clusters(medium.trips()))))
        ids, pickups, peak_hours, labels, distances = result.T
        counts = np.zeros((len(ids), 24))
        pickup_hours_df = (
            medium.trips().select("pulocationid", F.hour(PICKUP_TIME)).dropna()
        )
        for location, hour in rows(pickup_hours_df):
            counts[np.searchsorted(ids, location), hour] += 1
        profiles = counts / counts.sum(axis=1, keepdims=True)
        cluster_ids = np.unique(labels)
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in cluster_ids]
        )
        centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)

        assert (
            cluster_ids.tolist()
            == [ids[labels == label].min() for label in cluster_ids]
            and len(cluster_ids) == 4
        )
        assert (pickups == counts.sum(axis=1)).all() and (
            peak_hours == counts.argmax(axis=1)
        ).all()
        assert (cluster_ids[centroid_distances.argmin(axis=1)] == labels).all()
        assert distances == pytest.approx(centroid_distances.min(axis=1), abs=1e-10)
        repartitioned_result_df = rhythms.zone_profile_clusters(
            medium.trips().repartition(5)
        )
        assert (
            np.array(sorted(rows(repartitioned_result_df))).tolist() == result.tolist()
        )

    def test_equal_profiles_share_a_cluster(self, spark):
        hours = {
            1: [8],
            2: [8, 8],
            3: [8, 20, 20],
            4: [8, 8, 20, 20, 20, 20],
            None: [3],
        }
        trips = [
            make_trip(f"2024-01-01 {h:02}:00", route=(loc, 1))
            for loc in hours
            for h in hours[loc]
        ]
        clusters_df = rhythms.zone_profile_clusters(make_trips_df(spark, trips))
        assert dict(rows(clusters_df, "pulocationid", "cluster_id")) == {
            1: 1,
            2: 1,
            3: 3,
            4: 3,
        }


def test_injected_anomalies_are_flagged_with_correct_reason(medium):
    trips_df = medium.trips()
    normal_df = trips_df.where(
        "ratecodeid = 1 AND payment_type = 1 AND trip_distance BETWEEN 2 AND 4"
        " AND fare_amount BETWEEN 10 AND 25 AND total_amount > 0 AND tip_amount >= 0"
        " AND tpep_dropoff_datetime > tpep_pickup_datetime AND file_row < 8"
    )
    # These anomalies are synthetic.
    anomaly_exprs = {
        "distance": {"trip_distance": "trip_distance * 10000"},
        "duration": {
            "tpep_dropoff_datetime": "tpep_pickup_datetime + INTERVAL 20 HOURS"
        },
        "fare": {
            "fare_amount": "fare_amount + 80",
            "total_amount": "total_amount + 80",
        },
        "tip": {"tip_amount": "tip_amount + 900", "total_amount": "total_amount + 900"},
        "total": {"total_amount": "total_amount + 20"},
    }
    for reason, exprs in anomaly_exprs.items():
        anomalous_df = normal_df.withColumns(
            {column: F.expr(sql) for column, sql in exprs.items()}
        )
        trips_df = trips_df.unionByName(
            anomalous_df.withColumn("source_file", F.lit(reason))
        )

    scores = (
        anomalies.trip_anomaly_scores(trips_df, medium.zones()).toArrow().to_pandas()
    )
    is_injected = scores.source_file.isin(anomaly_exprs)
    assert len(scores) == trips_df.count() and is_injected.sum() > 50
    assert scores[is_injected].suspect.all()
    assert (scores.main_reason == scores.source_file)[is_injected].mean() > 0.9
    assert scores[~is_injected].suspect.mean() < 0.1


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.trip_duration_model, "predicted_minutes"),
        (queries.zone_demand_forecast, "forecast_pickups"),
        (queries.zone_profile_clusters, "distance"),
        (queries.trip_anomaly_scores, "anomaly_score"),
    ],
)
def test_edge_case_trips_produce_finite_results(spark, awkward_dir, query, column):
    values = rows(query(spark, awkward_dir), column)
    assert values and all(0 <= value < math.inf for (value,) in values)
