"""Enrich trips with zone names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.operators.joins import broadcast_if_small

ZONE_COLUMNS = ("puborough", "puzone", "doborough", "dozone", "service_zone")


def with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup and drop-off borough and zone, and the pickup service zone.

    Left joins keep every trip: a null or unmatched id gives null names. Duplicate ids in the
    lookup fan out the matching trips, for both pickup and drop-off.
    """
    lookup = broadcast_if_small(zones)
    return _join_dropoff(_join_pickup(trips, lookup), lookup).select(
        *trips.columns, *ZONE_COLUMNS
    )


def with_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add only the pickup columns of :func:`with_zones`."""
    return _join_pickup(trips, broadcast_if_small(zones))


def with_dropoff_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add only the drop-off columns of :func:`with_zones`."""
    return _join_dropoff(trips, broadcast_if_small(zones))


def with_zone_labels(
    rows: DataFrame, zones: DataFrame, label_col: str, **ids: str
) -> DataFrame:
    """Add zone labels without fan-out, deduplicating the lookup to the minimum label per id.

    Each keyword argument maps an output column to the id column to look up.
    """
    lookup = broadcast_if_small(
        zones.groupBy("locationid").agg(F.min(label_col).alias(label_col))
    )
    for output_col, id_col in ids.items():
        rows = _join_zone_lookup(rows, lookup, id_col, **{output_col: label_col})
    return rows


def _join_pickup(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    aliases = {
        "puborough": "borough",
        "puzone": "zone_name",
        "service_zone": "service_zone",
    }
    return _join_zone_lookup(trips, lookup, "pulocationid", **aliases)


def _join_dropoff(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    return _join_zone_lookup(
        trips, lookup, "dolocationid", doborough="borough", dozone="zone_name"
    )


def _join_zone_lookup(
    rows: DataFrame, lookup: DataFrame, id_col: str, **aliases: str
) -> DataFrame:
    zone_cols = [
        F.col(source_col).alias(alias) for alias, source_col in aliases.items()
    ]
    aliased_lookup = lookup.select(F.col("locationid").alias("_zone_id"), *zone_cols)
    return rows.join(aliased_lookup, F.col(id_col) == F.col("_zone_id"), "left").drop(
        "_zone_id"
    )
