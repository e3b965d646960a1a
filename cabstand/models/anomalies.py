"""Score trips by their deviation from similar trips to detect meter faults and fraud.

Each check compares one trip metric with its peer group, such as the fares of trips with the same
rate code, distance and duration. Peer baselines use quartiles, so a few outliers in a small
group cannot skew the baseline enough to appear normal.
"""

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.basics import all_not_null, is_finite, sum_of
from cabstand.functions.wallclock import is_weekend, trip_duration_minutes
from cabstand.operators.frames import split_codegen_stage
from cabstand.operators.joins import broadcast_if_small
from cabstand.operators.zones import with_zone_labels
from cabstand.schemas import CHARGES, PICKUP_TIME, POSITION, ROUTE
from cabstand.storage.scratch import checkpoint

# Metrics are compared on a log scale, in bins of this width (about 2%).
_BIN_WIDTH = 0.02

# Lower bound on the spread, for peer groups with no variance (e.g. flat fares).
_MIN_SPREAD = 0.1

# Number of standard deviations between a normal distribution's median and its quartiles.
_QUARTILE_Z_SCORE = NormalDist().inv_cdf(0.75)


class AnomalyCheck(NamedTuple):
    """A metric and the key columns of its coarse (``peers``) and fine (``closest``) peer groups."""

    name: str
    quantity: Column
    peers: Sequence[str]
    closest: Sequence[str]


def get_anomaly_checks() -> list[AnomalyCheck]:
    """Return the metrics to check and their peer group definitions."""
    # airport_fee is null in files that predate the fee; any other null charge makes the sum null.
    total_charges = sum_of(
        F.zeroifnull(c) if c == "airport_fee" else F.col(c) for c in CHARGES
    )
    tariff_keys = ["ratecodeid", "miles_band"]
    return [
        AnomalyCheck(
            "distance", F.col("trip_distance") * 10, ["puborough", "doborough"], ROUTE
        ),
        AnomalyCheck(
            "duration",
            F.col("minutes"),
            ["miles_band"],
            ["miles_band", "hour", "is_weekend"],
        ),
        AnomalyCheck(
            "fare", F.col("fare_amount"), tariff_keys, [*tariff_keys, "minutes_band"]
        ),
        AnomalyCheck(
            "tip", F.col("tip_amount"), ["payment_type"], ["payment_type", "fare_band"]
        ),
        AnomalyCheck("total", F.col("total_amount") - total_charges, [], ["vendorid"]),
    ]


def trip_anomaly_scores(
    trips: DataFrame, zones: DataFrame, min_peers: int = 30, threshold: float = 8.0
) -> DataFrame:
    """Score every trip and report the ``main_reason`` for those flagged as ``suspect``.

    Each ``<check>_deviation`` is a signed robust z-score against the finest peer group with at
    least ``min_peers`` trips, falling back to all trips. It is null if the metric is missing.
    ``anomaly_score`` is the L2 norm of these z-scores.
    """
    checks = get_anomaly_checks()
    check_names = [check.name for check in checks]
    columns = {
        name: value for check in checks for name, value in _check_columns(check).items()
    }
    metrics = _with_peer_group_keys(trips, zones).withColumns(columns)
    baselines = broadcast_if_small(
        checkpoint(_compute_peer_baselines(_histogram(metrics, check_names), min_peers))
    )

    metrics = split_codegen_stage(metrics)
    for name in check_names:
        join_key = f"{name}_closest"
        metrics = metrics.join(
            baselines.toDF(join_key, f"{name}_norm"), join_key, "left"
        )
    scored = metrics.withColumns(
        {f"{name}_deviation": _robust_z_score(name) for name in check_names}
    )
    abs_z_scores = {
        name: F.abs(F.coalesce(f"{name}_deviation", F.lit(0.0))) for name in check_names
    }
    score = F.col("anomaly_score")
    is_suspect = F.col("suspect")
    reason = F.coalesce(
        *[F.when(z == F.col("largest"), name) for name, z in abs_z_scores.items()]
    )
    return (
        scored.withColumn(
            "anomaly_score", F.sqrt(sum_of(z * z for z in abs_z_scores.values()))
        )
        .withColumns(
            {
                "suspect": score >= threshold,
                "largest": F.greatest(*abs_z_scores.values()),
            }
        )
        .select(
            *POSITION,
            score,
            is_suspect,
            F.when(is_suspect, reason).alias("main_reason"),
            *[f"{name}_deviation" for name in check_names],
        )
    )


def _with_peer_group_keys(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the key columns that define peer groups."""
    borough_columns = {"puborough": "pulocationid", "doborough": "dolocationid"}
    enriched = with_zone_labels(trips, zones, "borough", **borough_columns).withColumn(
        "minutes", trip_duration_minutes()
    )
    return enriched.withColumns(
        {
            "hour": F.hour(PICKUP_TIME),
            "is_weekend": is_weekend(PICKUP_TIME),
            "miles_band": _log_bucket(F.col("trip_distance")),
            "minutes_band": _log_bucket(F.col("minutes")),
            "fare_band": _log_bucket(F.col("fare_amount")),
        }
    )


def _safe_log(value: Column) -> Column:
    """Return the signed log1p, which is also defined for zero and negative values."""
    return F.signum(value) * F.log1p(F.abs(value))


def _log_bucket(value: Column) -> Column:
    return F.rint(_safe_log(value * 4) * 4)


def _check_columns(check: AnomalyCheck) -> dict[str, Column]:
    """Return columns for a check's log-scaled value and its two hashed peer group keys."""

    def hash_key(level: str, key_columns: Sequence[str]) -> Column:
        # xxhash64 skips nulls, so hash each column first to preserve its position in the key.
        return F.xxhash64(F.lit(f"{check.name} {level}"), *map(F.xxhash64, key_columns))

    return {
        f"{check.name}_value": F.when(
            is_finite(check.quantity), _safe_log(check.quantity)
        ),
        f"{check.name}_peers": hash_key("peers", check.peers),
        f"{check.name}_closest": hash_key("closest", check.closest),
    }


def _histogram(metrics: DataFrame, check_names: Sequence[str]) -> DataFrame:
    """Count trips per fine peer group and value bin; output size is independent of group size."""
    entries = [
        F.struct(
            F.col(f"{name}_closest").alias("closest"),
            F.col(f"{name}_peers").alias("peers"),
            F.xxhash64(F.lit(name)).alias("everyone"),
            F.rint(F.col(f"{name}_value") / _BIN_WIDTH).cast("int").alias("step"),
        )
        for name in check_names
    ]
    binned = metrics.select(F.inline(F.array(*entries))).filter(all_not_null("step"))
    return checkpoint(binned.groupBy(*binned.columns).count())


def _compute_peer_baselines(histogram: DataFrame, min_peers: int) -> DataFrame:
    """Return the median and the lower and upper spreads used to score each fine peer group."""
    levels = F.posexplode(F.array("closest", "peers", "everyone")).alias(
        "level", "group"
    )
    group_window = Window.partitionBy("group")
    cdf = F.sum("count").over(group_window.orderBy("step")) / F.sum("count").over(
        group_window
    )
    q1, median, q3 = (
        F.min(F.when(F.col("share") >= quantile, F.col("step") * _BIN_WIDTH))
        for quantile in (0.25, 0.5, 0.75)
    )

    def estimate_spread(quartile_distance: Column) -> Column:
        return F.greatest(quartile_distance / _QUARTILE_Z_SCORE, F.lit(_MIN_SPREAD))

    group_stats = (
        histogram.select(levels, "step", "count")
        .groupBy("group", "step")
        .agg(F.sum("count").alias("count"))
        .withColumn("share", cdf)
        .groupBy("group")
        .agg(
            F.sum("count").alias("trips"),
            median.alias("median"),
            estimate_spread(median - q1).alias("below"),
            estimate_spread(q3 - median).alias("above"),
        )
    )
    return (
        histogram.select("closest", "peers", "everyone")
        .distinct()
        .select("*", levels)
        .join(group_stats, "group")
        .filter((F.col("trips") >= min_peers) | (F.col("group") == F.col("everyone")))
        .groupBy("closest")
        .agg(F.min_by(F.struct("median", "below", "above"), "level").alias("norm"))
    )


def _robust_z_score(check_name: str) -> Column:
    baseline = F.col(f"{check_name}_norm")
    deviation = F.col(f"{check_name}_value") - baseline["median"]
    return deviation / F.when(deviation < 0, baseline["below"]).otherwise(
        baseline["above"]
    )
