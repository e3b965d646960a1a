"""Detect service areas by optimizing modularity, based on Louvain (Blondel et al., 2008).

Gains are integer multiples of 1 / (2 * trips**2), stored as doubles. No move depends on a sum of
fractional values, so the community assignment is deterministic.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.operators.joins import broadcast_if_few_rows
from cabstand.schemas import ROUTE
from cabstand.storage.scratch import checkpoint_iteration


def zone_communities(trips: DataFrame, min_gain: float = 1e-6) -> DataFrame:
    """Group locations into communities with more internal trips than their degrees predict.

    The search ends when neither moving one location nor merging two communities raises modularity
    by more than ``min_gain``. A community's id is its lowest location id.
    """
    both_directions = F.array(
        F.struct(
            F.col("pulocationid").alias("node"),
            F.col("dolocationid").alias("neighbour"),
        ),
        F.struct(
            F.col("dolocationid").alias("node"),
            F.col("pulocationid").alias("neighbour"),
        ),
    )
    edges = checkpoint_iteration(
        trips.filter(F.col("pulocationid") != F.col("dolocationid"))
        .groupBy(
            F.least(*ROUTE).alias("pulocationid"),
            F.greatest(*ROUTE).alias("dolocationid"),
        )
        .agg(F.count("*").alias("weight"))
        .select(F.inline(both_directions), "weight")
    )
    members = checkpoint_iteration(
        edges.groupBy("node").agg(
            F.sum("weight").alias("degree"), F.col("node").alias("community")
        )
    )
    node_count, total_degree = members.agg(F.count("*"), F.sum("degree")).first()
    if node_count:
        members = _CommunitySearch(edges, node_count, total_degree, min_gain).run(
            members
        )
    return members.select(
        F.col("node").alias("locationid"),
        F.col("degree").alias("trip_ends"),
        F.min("node").over(Window.partitionBy("community")).alias("community_id"),
    )


@dataclass(frozen=True)
class _CommunitySearch:
    """Local search that moves units (single nodes or whole communities) between communities.

    Moves to a new, empty community are skipped: any node that would gain from one gains more
    by joining its best neighbouring community.
    """

    edges: DataFrame
    node_count: int
    total_degree: int
    least_gain: float

    def run(self, members: DataFrame) -> DataFrame:
        """Alternate between moving nodes and merging communities until convergence."""
        unit, next_unit = "node", "community"
        unchanged_passes = 0
        while unchanged_passes < 2:
            moves = self._safe_together(self._best_moves(members, unit))
            with_moves = members.join(
                self._small(moves), F.col(unit) == F.col("unit"), "left"
            )
            community = F.coalesce("target", "community").alias("community")
            has_moved = F.col("target").isNotNull().alias("has_moved")
            members = checkpoint_iteration(
                with_moves.select("node", "degree", community, has_moved)
            )
            unchanged_passes = (
                unchanged_passes + 1 if members.filter("has_moved").isEmpty() else 0
            )
            unit, next_unit = next_unit, unit
        return members

    def _best_moves(self, members: DataFrame, unit: str) -> DataFrame:
        """Return each unit's best move from ``home`` to ``target``, if above the gain threshold."""
        volume = F.sum("degree").over(Window.partitionBy("community"))
        with_volume = members.withColumn("volume", volume.cast("double"))
        size = F.col("degree" if unit == "node" else "volume").cast("double")
        sources = with_volume.select("node", unit, size, "community", "volume")
        targets = with_volume.select("node", "community", "volume")
        unit_edges = (
            self.edges.join(
                self._small(
                    sources.toDF("node", "unit", "size", "home", "home_volume")
                ),
                "node",
            )
            .join(
                self._small(targets.toDF("neighbour", "target", "target_volume")),
                "neighbour",
            )
            .repartition("unit")
            .groupBy("unit", "size", "home", "home_volume", "target", "target_volume")
            .agg(F.sum("weight").alias("weight"))
        )

        unit_window = Window.partitionBy("unit")
        is_internal = F.col("target") == F.col("home")
        cut_weight = F.when(
            is_internal & F.lit(unit == "node"), F.col("weight")
        ).otherwise(0)
        scaled_weight_delta = (
            F.col("weight") - F.sum(cut_weight).over(unit_window)
        ) * float(self.total_degree)
        volume_delta = F.col("target_volume") - (F.col("home_volume") - F.col("size"))
        threshold = self.least_gain * self.total_degree**2 / 2
        return (
            unit_edges.withColumn(
                "gain", scaled_weight_delta - F.col("size") * volume_delta
            )
            .filter(~is_internal & (F.col("gain") > threshold))
            .withColumn(
                "choice",
                F.row_number().over(unit_window.orderBy(F.desc("gain"), "target")),
            )
            .filter(F.col("choice") == 1)
            .select("unit", "size", "home", "target", "gain")
        )

    @staticmethod
    def _safe_together(moves: DataFrame) -> DataFrame:
        """Filter to moves that are guaranteed to raise modularity when applied simultaneously.

        In each pass a community is either a source or a target, as set by its best move. Two units
        that leave, or join, the same community reduce each other's gain by at most the product of
        their sizes. This penalty applies to the lower-gain move, so the best move is always kept.
        """

        def build_endpoint(column: str, is_source: bool) -> Column:
            return F.struct(
                F.col(column).alias("community"), F.lit(is_source).alias("gives")
            )

        gain_window = Window.partitionBy("community").orderBy(
            F.desc("gain"), "size", "unit"
        )
        is_compatible = F.col("gives") == F.first("gives").over(gain_window)
        preceding_size = F.sum(F.when(F.col("fits"), F.col("size"))).over(
            gain_window
        ) - F.col("size")
        return (
            moves.select(
                "*",
                F.inline(
                    F.array(
                        build_endpoint("home", True), build_endpoint("target", False)
                    )
                ),
            )
            .withColumn("fits", is_compatible)
            .withColumn("loss", F.col("size") * preceding_size)
            .groupBy("unit", "target", "gain")
            .agg(F.bool_and("fits").alias("fits"), F.sum("loss").alias("loss"))
            .filter(F.col("fits") & (F.col("gain") > F.col("loss")))
            .select("unit", "target")
        )

    def _small(self, node_df: DataFrame) -> DataFrame:
        return broadcast_if_few_rows(node_df, self.node_count)
