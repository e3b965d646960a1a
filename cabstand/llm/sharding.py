"""Partition documents into equally sized shards, co-locating linked documents.

Implements balanced label propagation (Ugander and Backstrom 2013) with built-in Spark operators.
Linked documents start evenly distributed. Each round proposes moving them to the shard with the
highest neighbour weight, and approves moves subject to shard capacity. Unlinked documents are
assigned last to balance the shards.

Links are given as keys: all documents that share a key are neighbours. Groups are only aggregated
to per-shard counts, so even a very large one is never expanded into pairs or held by one task.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cabstand.functions.basics import array_literal
from cabstand.llm.columns import digest, unique_column_name
from cabstand.operators.joins import materialize_lookup
from cabstand.operators.running import (
    ROWS_PER_BUCKET,
    position_bucket,
    with_row_number,
    with_running_total,
)
from cabstand.storage.scratch import checkpoint_to_parquet

# Moves are approved in batches (lots), so the driver collects at most
# MAX_SHARDS ** 2 * _GAIN_LEVELS rows, or about _LOTS_PER_LEVEL * _GAIN_LEVELS with fewer shards.
MAX_SHARDS = 256
_GAIN_LEVELS, _LOTS_PER_LEVEL = 4, 2**13
_MOVE_BATCH_KEYS = ("shard", "target", "level", "lot")

_FULL_SHARD_THRESHOLD = 0.98
_ASSIGNMENT_COLUMNS = ("node", "ticket", "size", "shard")


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` plus 1 for a separator. A null text has size 1."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def duplicate_text_link_keys() -> Column:
    """Return link keys that connect identical texts. Null texts are not linked."""
    return F.array(digest(F.col("text")))


def assign_shards(
    docs: DataFrame,
    size: Column,
    link_keys: Column,
    shard_count: int = 16,
    max_rounds: int = 10,
    slack: float = 0.03,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index in the shard's shuffled order.

    ``size`` is clamped to at least 1. ``link_keys`` is an array whose nulls are ignored. Shard
    sizes are balanced to within about one document, or within ``slack`` if nearly all documents
    are linked. A group too large for one shard is split. Duplicate rows and null ids each get their
    own slot, ties are broken by hash, and the result is independent of input partitioning.

    The input is checkpointed and shuffled once, so pass only the columns that you need.
    """
    if not 0 < shard_count <= MAX_SHARDS:
        raise ValueError(f"shard_count must be between 1 and {MAX_SHARDS}")
    temp_col = unique_column_name(docs, "node")
    node_struct = F.struct(
        F.monotonically_increasing_id().alias("node"),
        F.xxhash64("doc_id", size, link_keys).alias("content"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
        F.array_distinct(F.array_compact(link_keys)).alias("keys"),
    )
    staged = checkpoint_to_parquet(
        docs.withColumn(temp_col, node_struct).drop("shard", "slot")
    )
    node_metadata = staged.select(f"{temp_col}.*")

    keys = node_metadata.select("node", F.explode("keys").alias("key"))
    shared_keys = keys.groupBy("key").count().filter(F.col("count") > 1).select("key")
    links = checkpoint_to_parquet(keys.join(materialize_lookup(shared_keys), "key"))
    nodes = checkpoint_to_parquet(_with_shuffle_keys(node_metadata, links))

    is_linked = F.col("is_linked")
    sums = F.sum("size"), F.sum(F.when(is_linked, F.col("size")))
    count, total, linked_total = (
        value or 0 for value in nodes.agg(F.count("*"), *sums).first()
    )
    bucket = F.floor(F.col("ticket") / 2.0**64 * (count / ROWS_PER_BUCKET + 256))

    state = checkpoint_to_parquet(
        _fill(nodes.filter(is_linked), [1.0] * shard_count, bucket)
    )
    capacity = max(total, (1 + slack) * linked_total) / shard_count
    state = _propagate_labels(links, state, shard_count, capacity, max_rounds)

    # Assign small documents last to correct the imbalance left by the large ones.
    is_large = F.col("size") > total / max(1, count)
    for tier in (is_large, ~is_large):
        headroom = [
            max(0.0, total / shard_count - load)
            for load in _get_shard_loads(state, shard_count)
        ]
        assigned = _fill(nodes.filter(~is_linked & tier), headroom, bucket)
        state = state.unionByName(checkpoint_to_parquet(assigned))

    numbered = with_row_number(state, "slot", ["shard"], ["ticket", "node"], bucket)
    slots = numbered.select(F.col("node").alias(temp_col), "shard", "slot")
    return (
        staged.withColumn(temp_col, F.col(temp_col)["node"])
        .join(slots, temp_col)
        .drop(temp_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new path, partitioned by shard, with files and rows ordered by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def approve_move_batches(
    batches: Sequence[Row], loads: Sequence[int], capacity: float
) -> list[Row]:
    """Approve all batches, then revert the lowest-gain moves into each overloaded shard.

    Approving everything first lets full shards swap documents. No shard ends above both the
    capacity and its initial load.
    """
    limits, loads = [max(capacity, load) for load in loads], list(loads)
    incoming = defaultdict(list)
    for batch in sorted(
        batches, key=lambda batch: (-batch.level, batch.lot, batch.shard)
    ):
        incoming[batch.target].append(batch)
        loads[batch.shard] -= batch.size
        loads[batch.target] += batch.size
    shards_to_check = list(range(len(loads)))
    while shards_to_check:
        shard = shards_to_check.pop()
        while loads[shard] > limits[shard]:
            batch = incoming[shard].pop()
            loads[shard] -= batch.size
            loads[batch.shard] += batch.size
            shards_to_check.append(batch.shard)
    return [batch for approved in incoming.values() for batch in approved]


def _propagate_labels(
    links: DataFrame,
    state: DataFrame,
    shard_count: int,
    capacity: float,
    max_rounds: int,
) -> DataFrame:
    """Run label propagation until no moves are proposed or ``max_rounds`` is reached.

    A shard that rejected moves is avoided while it stays full, so groups converge elsewhere.
    """
    loads, full_shards = _get_shard_loads(state, shard_count), set()
    for iteration in range(max_rounds):
        proposals = checkpoint_to_parquet(
            _propose_moves(links, state, shard_count, full_shards, iteration)
        )
        batches = (
            proposals.groupBy(*_MOVE_BATCH_KEYS)
            .agg(F.sum("size").alias("size"))
            .collect()
        )
        if not batches:
            break
        approved = approve_move_batches(batches, loads, capacity)
        state = checkpoint_to_parquet(_apply_moves(state, proposals, approved))
        loads = _get_shard_loads(state, shard_count)
        full_shards |= {batch.target for batch in set(batches) - set(approved)}
        full_shards = {
            shard
            for shard in full_shards
            if loads[shard] >= _FULL_SHARD_THRESHOLD * capacity
        }
    return state


def _with_shuffle_keys(node_metadata: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``is_linked`` and ``ticket``, a pseudo-random sort key that differs across duplicates."""
    nodes = node_metadata.drop("keys")
    numbered = with_row_number(
        nodes, "repeat", ["content"], ["node"], position_bucket("node")
    )
    linked = links.select("node", F.lit(True).alias("is_linked")).distinct()
    return numbered.join(linked, "node", "left").select(
        "node",
        F.xxhash64("content", "repeat").alias("ticket"),
        "size",
        F.isnotnull("is_linked").alias("is_linked"),
    )


def _fill(nodes: DataFrame, weights: Sequence[float], bucket: Column) -> DataFrame:
    """Assign nodes to shards by cumulative size in ``ticket`` order, in proportion to weights."""
    bounds = array_literal(
        [cumsum / (sum(weights) or 1) for cumsum in accumulate(weights[:-1])]
    )
    single_group = nodes.withColumn("line", F.lit(0))
    with_totals = with_running_total(
        single_group, "size", ["line"], ["ticket", "node"], bucket
    )
    midpoint = (F.col("running_total") - F.col("size") / 2) / F.col("group_total")
    shard = F.size(F.filter(bounds, lambda bound: bound <= midpoint))
    return with_totals.withColumn("shard", shard).select(*_ASSIGNMENT_COLUMNS)


def _get_shard_loads(state: DataFrame, shard_count: int) -> list[int]:
    sizes = dict(state.groupBy("shard").agg(F.sum("size")).collect())
    return [sizes.get(shard, 0) for shard in range(shard_count)]


def _propose_moves(
    links: DataFrame,
    state: DataFrame,
    shard_count: int,
    full_shards: set[int],
    seed: int,
) -> DataFrame:
    """Return the best ``target`` and move batch for each node that can reduce the edge cut.

    Each group has a total weight of 1, split among the node's neighbours in it. The target must be
    the leading shard of one of the node's groups; otherwise two neighbours would swap indefinitely.
    """
    members = links.join(state, "node")
    priority = F.struct(
        ~F.col("shard").isin(full_shards),
        "count",
        F.xxhash64("key", "shard", F.lit(seed)),
    )
    groups = (
        members.groupBy("key", "shard")
        .count()
        .groupBy("key")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("shard", "count"))).alias(
                "counts"
            ),
            F.max_by("shard", priority).alias("leader"),
            (F.sum("count") - 1).alias("neighbours"),
        )
    )
    is_current = F.col("target") == F.col("shard")
    is_leader = F.col("target") == F.col("leader")
    affinities = (
        members.join(materialize_lookup(groups), "key")
        .select("*", F.explode("counts").alias("target", "count"))
        .groupBy(*_ASSIGNMENT_COLUMNS, "target")
        .agg(
            F.sum(
                (F.col("count") - is_current.cast("int")) / F.col("neighbours")
            ).alias("pull"),
            F.min(F.when(is_leader, F.xxhash64("key", F.lit(seed)))).alias("sponsor"),
        )
    )
    candidate = F.struct(F.round("pull", 9).alias("pull"), "sponsor", "target")
    best_candidates = affinities.groupBy(*_ASSIGNMENT_COLUMNS).agg(
        F.max(F.when(is_current, F.round("pull", 9))).alias("home"),
        F.max(F.when(~is_current & F.isnotnull("sponsor"), candidate)).alias("best"),
    )
    gain = F.try_divide(F.col("best.pull") - F.col("home"), F.col("best.pull"))
    batch_count = max(1, _LOTS_PER_LEVEL // shard_count**2)
    return best_candidates.filter(gain > 0).select(
        *["node", "size", "shard", "best.target"],
        F.ceil(gain * _GAIN_LEVELS).cast("int").alias("level"),
        F.pmod(F.xxhash64("ticket", F.lit(seed)), F.lit(batch_count))
        .cast("int")
        .alias("lot"),
    )


def _apply_moves(
    state: DataFrame, proposals: DataFrame, approved: Sequence[Row]
) -> DataFrame:
    batch_keys = array_literal(
        [batch[: len(_MOVE_BATCH_KEYS)] for batch in approved], "array<int>"
    )
    batches = F.broadcast(
        state.sparkSession.range(1).select(F.explode(batch_keys).alias("granted"))
    )
    is_approved = F.array(*_MOVE_BATCH_KEYS) == F.col("granted")
    moves = proposals.join(batches, is_approved, "left_semi").select("node", "target")
    updated = state.join(moves, "node", "left").withColumn(
        "shard", F.coalesce("target", "shard")
    )
    return updated.select(*_ASSIGNMENT_COLUMNS)
