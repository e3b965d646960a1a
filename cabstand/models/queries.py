"""Entry points for running the models on a dataset directory.

Predictive models write their predictions, along with model and baseline error metrics, to the
lake at ``lake_dir``, or to scratch space if it is not set.
"""

from pyspark.sql import DataFrame, SparkSession

from cabstand.models import anomalies, duration, forecast, rhythms, tariff
from cabstand.sources.dataset import Dataset
from cabstand.storage.lake import Lake


def fare_tariff_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effective base fare, per-mile rate and per-minute rate of each monthly file."""
    return tariff.fare_tariff_model(Dataset(spark, data_dir).trips())


def trip_duration_model(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Train the duration model on trips before 2025 and return predictions for later trips."""
    trips = Dataset(spark, data_dir).trips()
    lake = Lake.at(spark, lake_dir)
    return duration.evaluate_duration_model(trips, lake).predictions.drop(
        "baseline_minutes"
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Forecast every location's daily pickups for the first four weeks of March 2025."""
    trips = Dataset(spark, data_dir).trips()
    lake = Lake.at(spark, lake_dir)
    return forecast.evaluate_demand_forecast(trips, lake).predictions


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations by their hourly pickup profile."""
    return rhythms.zone_profile_clusters(Dataset(spark, data_dir).trips())


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trip by how far its distance, time and charges deviate from its peer group."""
    dataset = Dataset(spark, data_dir)
    return anomalies.trip_anomaly_scores(dataset.trips(), dataset.zones())
