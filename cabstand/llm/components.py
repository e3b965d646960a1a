"""Distributed and in-memory connected components."""

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.operators.joins import broadcast_if_few_rows
from cabstand.storage.scratch import checkpoint_iteration


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` linked to another by an edge from ``a`` to ``b``.

    Each iteration contracts every node into its lowest-ranked neighbour, itself included, until no
    edges remain (Lacki et al. 2018). Ranking by id collapses a star or a clique at once. Every
    third iteration ranks by hash instead, which halves a chain and keeps the number of iterations
    logarithmic.
    """
    edges = edges.filter(F.col("a") != F.col("b"))
    components = None
    for iteration in count():
        parents = checkpoint_iteration(
            _min_rank_neighbours(edges, iteration if iteration % 3 == 2 else None)
        )
        node_count = parents.count()
        lookup = broadcast_if_few_rows(parents, node_count)
        if not node_count:
            return parents if components is None else components
        components = (
            parents if components is None else _relabel(components, "component", lookup)
        )
        contracted = _relabel(_relabel(edges, "a", lookup), "b", lookup)
        pairs = contracted.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = checkpoint_iteration(pairs.filter(F.col("a") < F.col("b")).distinct())


def _min_rank_neighbours(edges: DataFrame, seed: int | None) -> DataFrame:
    def rank(col_name: str) -> Column:
        return F.col(col_name) if seed is None else F.xxhash64(col_name, F.lit(seed))

    min_endpoint = F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b"))
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("first")
        )
        .groupBy("node")
        .agg(F.min_by("first", rank("first")).alias("component"))
    )


def _relabel(df: DataFrame, col_name: str, parents: DataFrame) -> DataFrame:
    joined = df.join(
        parents.toDF("old", "new"), F.col(col_name) == F.col("old"), "left"
    )
    return joined.withColumn(col_name, F.coalesce("new", col_name)).drop("old", "new")


def merge_components(roots: np.ndarray, pairs: np.ndarray) -> None:
    """Merge the components linked by ``pairs``, of shape (2, n), updating ``roots`` in place.

    ``roots`` maps each node to the smallest node in its component.
    """
    while pairs.size:
        pair_roots = roots[pairs]
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
        pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
