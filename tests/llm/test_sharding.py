import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import Row
from pyspark.sql import functions as F

from cabstand.llm import queries, sharding
from cabstand.operators.frames import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS

NODE_SCHEMA = "doc_id long, bytes long, links array<long>"


def collect_shard_assignments(nodes_df, shard_count, **kwargs):
    sharded_df = sharding.assign_shards(
        nodes_df, F.col("bytes"), F.col("links"), shard_count, **kwargs
    )
    rows = sharded_df.collect()
    assert_contiguous_slots(rows)
    return rows


def assert_contiguous_slots(rows):
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


def get_shard_sizes(rows, size_column="bytes"):
    totals = Counter()
    for row in rows:
        totals[row.shard] += row[size_column]
    return list(totals.values())


def test_shards_are_balanced_and_duplicates_are_colocated(spark, medium):
    rows = queries.shard_plan(spark, medium.folder).collect()
    assert_contiguous_slots(rows)
    sizes = get_shard_sizes(rows, "size")
    assert len(sizes) == 16 and max(sizes) < 1.02 * min(sizes)
    fingerprints = {(row.size, row.text_crc32) for row in rows}
    assert (
        len({(row.size, row.text_crc32, row.shard) for row in rows})
        == len(fingerprints)
        < len(rows)
    )


def test_label_propagation_reduces_edge_cut_on_community_graph(spark):
    rng, links = random.Random(1), defaultdict(list)
    edges = [
        (node, node // 20 * 20 + rng.randrange(20)) for node in list(range(1200)) * 5
    ]
    edges += [(rng.randrange(1200), rng.randrange(1200)) for _ in range(200)]
    for edge_id, edge in enumerate(edges):
        for node in edge:
            links[node].append(edge_id)
    nodes_df = create_local_df(
        spark, [(node, 10 + node % 7, links[node]) for node in range(1200)], NODE_SCHEMA
    )

    def edge_cut_ratio(rows):
        shard_by_id = {row.doc_id: row.shard for row in rows}
        return sum(shard_by_id[a] != shard_by_id[b] for a, b in edges) / len(edges)

    rows = collect_shard_assignments(nodes_df, 4, max_rounds=8)
    assert (
        edge_cut_ratio(rows)
        < 0.2
        < 0.65
        < edge_cut_ratio(collect_shard_assignments(nodes_df, 4, max_rounds=0))
    )
    assert max(get_shard_sizes(rows)) <= 1.03 * sum(get_shard_sizes(rows)) / 4


def test_oversized_group_splits_deterministically_across_few_shards(spark):
    hot_key_rows = [(7, 10, [1])] * 300 + [(None, 10, [1, None])] * 100
    nodes_df = create_local_df(
        spark, hot_key_rows + [(doc_id, 10, None) for doc_id in range(800)], NODE_SCHEMA
    )
    rows = collect_shard_assignments(nodes_df, 8)
    assert (
        len(rows) == 1200
        and max(get_shard_sizes(rows)) - min(get_shard_sizes(rows)) <= 20
    )
    assert len({row.shard for row in rows if row.links}) == 3
    assert sorted(rows, key=str) == sorted(
        collect_shard_assignments(nodes_df.repartition(3), 8), key=str
    )


def test_full_shards_exchange_batches_without_exceeding_capacity():
    MoveBatch = Row("shard", "target", "level", "lot", "size")
    batches = [
        MoveBatch(0, 1, 4, 0, 5),
        MoveBatch(0, 1, 1, 1, 5),
        MoveBatch(1, 2, 2, 0, 5),
        MoveBatch(2, 0, 2, 0, 5),
    ]
    assert sorted(sharding.approve_move_batches(batches, [50, 50, 50], 50)) == [
        batches[0],
        *batches[2:],
    ]


def test_assigns_slot_to_every_edge_case_row(spark, odd_corpus_dir):
    rows = queries.shard_plan(spark, odd_corpus_dir).collect()
    assert_contiguous_slots(rows)
    encoded = [(row[0], (row[1] or "").encode()) for row in EDGE_CASE_ROWS]
    expected = Counter(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert Counter(row[:3] for row in rows) == expected
    assert all(0 <= row.shard < 16 for row in rows)


def test_write_shards_stores_full_rows_in_slot_order(clashing, tmp_path):
    sharded_df = sharding.assign_shards(
        clashing, sharding.text_size(), sharding.duplicate_text_link_keys(), 1
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    written_rows = [row for path in files for row in pq.read_table(path).to_pylist()]
    assert [(row["slot"], row["node"], row["size"]) for row in written_rows] == [
        (slot, "mine", "mine") for slot in range(3)
    ]
