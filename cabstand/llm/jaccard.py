"""Self-join documents on the Jaccard similarity of their word shingles.

1. Documents are deduplicated by shingle set, so exact duplicates are never compared.
2. Texts that match on a band of their MinHash signatures share an LSH bucket. Buckets with the same
   minimum text id form a neighbourhood, so near-duplicates are compared once, not in every band.
3. Each neighbourhood is split into blocks of bounded size. Each pair of blocks is a tile, and tiles
   are distributed across the cluster, so no single task processes all of a large group.
4. Within a tile, pairs are pruned using only their signatures (:mod:`cabstand.llm.minhash`).
5. Shingles are fetched for exact comparison only for texts in a remaining candidate pair.

Candidate pairs are generated inside tasks, in bounded batches, and are never shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabstand.llm.batches import rebatch_by_group, with_arrow_columns
from cabstand.llm.columns import unique_column_name, row_key, text_or_empty
from cabstand.llm.components import connected_components, merge_components
from cabstand.llm.minhash import BANDS, BYTES_PER_HASH, Similarity
from cabstand.operators.joins import broadcast_if_small, materialize_lookup
from cabstand.storage.scratch import checkpoint_to_parquet

# Target number of shingles per block. Each text counts as at least a thousandth of a block.
BLOCK_SHINGLES = 2**20

_BAND_BITS = 6
_TILE_KEYS = ("leader", "tile")


class JaccardJoin(NamedTuple):
    """A pruned similarity join, ready for exact verification; see :func:`jaccard_join`."""

    similarity: Similarity
    rows: DataFrame
    texts: DataFrame
    tiles: DataFrame

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id`` and ``n_links`` for each document.

        A class is a connected component of the similarity graph, identified by its minimum
        ``doc_id``. ``n_links`` counts the other rows that meet the similarity threshold with this
        one, including exact duplicates.
        """
        return self._classified().select("doc_id", "class_id", "n_links")

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """Deduplicate the joined documents, keeping the full row with the minimum id per class.

        Null ids sort last. Ties between rows with the same id and text are broken arbitrarily.
        """
        join_key = unique_column_name(docs, "key")
        canonical_keys = (
            self._classified().where(F.col("key") == F.col("class_key")).select("key")
        )
        deduplicated = docs.withColumn(join_key, row_key()).dropDuplicates([join_key])
        return deduplicated.join(
            canonical_keys.toDF(join_key), join_key, "left_semi"
        ).drop(join_key)

    def members(self) -> DataFrame:
        """Map each ``doc_id`` to its ``representative``, the minimum id with the same shingles."""
        return self.rows.join(
            self.texts.select("digest", "first_id"), "digest", "left"
        ).select("doc_id", F.coalesce("first_id", "doc_id").alias("representative"))

    def pairs(self) -> DataFrame:
        """Return each pair of similar representatives once.

        The output columns are ``doc_id``, ``other_id`` and ``similarity``.
        """
        similarity = self.similarity

        def emit_pairs(table: pa.Table, tile_ids: np.ndarray) -> Iterator[Sequence]:
            for pairs, scores in similarity.links(table, tile_ids):
                yield *(
                    table["first_id"].take(indices).combine_chunks()
                    for indices in pairs
                ), scores

        links = _map_tiles(self.tiles, emit_pairs, "a long, b long, similarity double")
        sorted_ids = F.sort_array(F.array("a", "b"))
        return links.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "similarity"
        )

    def _classified(self) -> DataFrame:
        similarity = self.similarity

        def summarise_links(
            table: pa.Table, tile_ids: np.ndarray
        ) -> Iterator[Sequence]:
            """Yield each linked row's neighbour count and one edge that preserves connectivity."""
            text_ids = table["text_id"].to_numpy()
            doc_counts = table["copies"].to_numpy()
            neighbour_counts = np.zeros(len(table), np.int64)
            roots = np.arange(len(table))
            for pairs, _ in similarity.links(table, tile_ids):
                np.add.at(
                    neighbour_counts, pairs.ravel(), doc_counts[pairs[::-1]].ravel()
                )
                merge_components(roots, pairs)
            min_text_ids = text_ids.copy()
            np.minimum.at(min_text_ids, roots, text_ids)
            is_linked = neighbour_counts > 0
            yield text_ids[is_linked], min_text_ids[roots[is_linked]], neighbour_counts[
                is_linked
            ]

        edges = checkpoint_to_parquet(
            _map_tiles(self.tiles, summarise_links, "a long, b long, partners long")
        )
        neighbour_totals = edges.groupBy(F.col("a").alias("text_id")).agg(
            F.sum("partners").alias("others")
        )
        components = connected_components(edges.select("a", "b")).toDF(
            "text_id", "component"
        )
        linked = checkpoint_to_parquet(
            self.texts.select("text_id", "first_id", "key")
            .join(components, "text_id")
            .join(neighbour_totals, "text_id")
        )
        canonical_doc = F.min(F.struct(F.isnull("first_id"), "first_id", "key")).alias(
            "first"
        )
        labelled = linked.join(
            materialize_lookup(linked.groupBy("component").agg(canonical_doc)),
            "component",
        )
        class_lookup = (
            self.texts.join(
                labelled.select("text_id", "first", "others"), "text_id", "left"
            )
            .select(
                "digest",
                F.coalesce("first.first_id", "first_id").alias("class_id"),
                F.coalesce("first.key", "key").alias("class_key"),
                (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            )
            .where(F.col("n_links") > 0)
        )
        singleton_defaults = {
            "class_id": F.col("doc_id"),
            "class_key": F.col("key"),
            "n_links": F.lit(0),
        }
        return self.rows.join(
            materialize_lookup(class_lookup), "digest", "left"
        ).withColumns(
            {
                name: F.coalesce(name, value)
                for name, value in singleton_defaults.items()
            }
        )


def jaccard_join(
    docs: DataFrame,
    similarity: Similarity | None = None,
    block_shingles: int = BLOCK_SHINGLES,
) -> JaccardJoin:
    """Link similar documents, by default using five-word shingles and a Jaccard threshold of 0.8.

    Text is lower-cased and split on ASCII whitespace. A text shorter than the shingle size yields
    one shingle. Null texts and texts with no words match nothing, not even each other. Repeated
    rows are treated as ordinary duplicates, and rows with a null id are included under that id.
    """
    similarity = similarity or Similarity()
    keyed = docs.select(F.col("doc_id").cast("long"), row_key().alias("key"), "text")
    sketch_schema = "digest binary, size long, signature binary"
    sketched = with_arrow_columns(
        keyed, similarity.sketch, sketch_schema, text_or_empty()
    )
    sketches = checkpoint_to_parquet(sketched.drop("text"))
    texts = checkpoint_to_parquet(_distinct_texts(sketches))
    members = checkpoint_to_parquet(_neighbourhoods(texts, similarity))

    def select_candidates(table: pa.Table, tile_ids: np.ndarray) -> Iterator[Sequence]:
        is_candidate = np.zeros(len(table), bool)
        for pairs in similarity.promising_pairs(table, tile_ids):
            is_candidate[pairs] = True
        candidate_rows = table.select([*_TILE_KEYS, "side", "bands", "text_id"]).filter(
            is_candidate
        )
        yield [column.combine_chunks() for column in candidate_rows.columns]

    candidate_schema = "leader long, tile long, side int, bands long, text_id long"
    candidates = checkpoint_to_parquet(
        _map_tiles(
            _assign_tiles(members, block_shingles), select_candidates, candidate_schema
        )
    )

    def compute_shingles(texts: pa.Array) -> list[list[bytes]]:
        return [[hashes.tobytes() for hashes in similarity.shingle_sets(texts)]]

    candidate_texts = checkpoint_to_parquet(
        texts.join(candidates.select("text_id").distinct(), "text_id")
    )
    candidate_docs = keyed.join(
        broadcast_if_small(candidate_texts.select("key")), "key", "left_semi"
    )
    source_texts = (
        candidate_docs.select("key", "text")
        .distinct()
        .join(candidate_texts.drop("digest"), "key")
    )
    shingle_sets = with_arrow_columns(
        source_texts, compute_shingles, "shingles binary", text_or_empty()
    ).drop("key", "text")
    tiles = candidates.join(shingle_sets, "text_id")
    return JaccardJoin(
        similarity, sketches.select("doc_id", "key", "digest"), texts, tiles
    )


def _distinct_texts(sketches: DataFrame) -> DataFrame:
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "key", "size", "signature")
    return (
        sketches.where(F.col("size") > 0)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
        .select(
            F.monotonically_increasing_id().alias("text_id"),
            F.col("first.doc_id").alias("first_id"),
            *["digest", "copies", "first.key", "first.size", "first.signature"],
        )
    )


def _neighbourhoods(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each text with every ``leader`` of its buckets and a bitmask of the shared ``bands``."""
    band_width = similarity.hashes_per_band * BYTES_PER_HASH
    band_bytes = F.substring(
        "signature", F.col("band") * band_width + 1, F.lit(band_width)
    )
    bucket_entries = texts.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    ).select(
        "text_id",
        (F.shiftleft(F.xxhash64(band_bytes), _BAND_BITS) + F.col("band")).alias(
            "bucket"
        ),
    )
    leaders = (
        bucket_entries.groupBy("bucket")
        .agg(F.min("text_id").alias("leader"), F.count("*").alias("count"))
        .where(F.col("count") > 1)
        .drop("count")
    )
    band = F.pmod("bucket", F.lit(2**_BAND_BITS)).cast("int")
    return (
        bucket_entries.join(materialize_lookup(leaders), "bucket")
        .groupBy("leader", "text_id")
        .agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), band)).alias(
                "bands"
            )
        )
        .join(texts.select("text_id", "size", "signature"), "text_id")
    )


def _assign_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate each member to every tile of its block, with ``side`` 0 on the diagonal tile.

    Cost is quadratic in the size of a neighbourhood, so it is split even before it fills a block.
    """
    weight = F.greatest("size", F.lit(block_shingles // 1000))
    blocks_by_memory = F.ceil(F.sum(weight) / block_shingles)
    blocks_by_cost = F.floor(F.sqrt(F.count("*")) / 4)
    block_counts = members.groupBy("leader").agg(
        F.greatest(blocks_by_memory, blocks_by_cost).alias("blocks")
    )
    block = F.pmod(F.xxhash64("text_id"), "blocks")
    other_block = F.col("other")
    return (
        members.join(materialize_lookup(block_counts), "leader")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn(
            "tile",
            F.least(block, other_block) * F.col("blocks")
            + F.greatest(block, other_block),
        )
        .withColumn(
            "side",
            F.when(block == other_block, 0).when(block < other_block, 1).otherwise(2),
        )
        .drop("blocks", "other")
    )


def _map_tiles(
    df: DataFrame,
    func: Callable[[pa.Table, np.ndarray], Iterator[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, passing each row's tile index."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, tile_ids in rebatch_by_group(batches, _TILE_KEYS):
            for results in func(table, tile_ids):
                yield pa.record_batch(list(results), schema=arrow_schema)

    partitioned = df.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "side")
    return partitioned.mapInArrow(evaluate, schema)
