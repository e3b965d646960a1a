"""Entry points for running the network analyses on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.network import catchments, communities, flow_rank, travel_times
from cabstand.sources.dataset import Dataset


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by their PageRank in the trip graph."""
    return flow_rank.zone_flow_rank(Dataset(spark, data_dir).trips())


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the travel time matrix from shortest paths over observed routes."""
    return travel_times.zone_travel_times(Dataset(spark, data_dir).trips())


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into monthly catchment areas by their most frequent destinations."""
    return catchments.zone_catchments(Dataset(spark, data_dir).trips())


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into service areas using community detection on the trip graph."""
    return communities.zone_communities(Dataset(spark, data_dir).trips())
