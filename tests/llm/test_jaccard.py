import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cabstand.llm import queries
from cabstand.llm.components import connected_components
from cabstand.llm.jaccard import jaccard_join
from cabstand.llm.minhash import Similarity, least_matches
from cabstand.operators.frames import create_local_df
from tests.llm.corpora import collect_by_id, make_documents_df, generate_words


def apply_random_edits(words, n_edits, seed):
    rng = random.Random(seed)
    edited_words = list(words)
    for i in rng.sample(range(len(edited_words)), n_edits):
        edited_words[i] = f"edit{rng.random()}"
    return " ".join(edited_words)


@pytest.fixture(scope="module")
def texts():
    """A dense near-threshold cluster, a chain, duplicates, a shared passage and unrelated texts."""
    base = generate_words(1, 150)
    chain = generate_words(2, 400)
    passage = " ".join(generate_words(3, 60))
    return [
        *[apply_random_edits(base, seed % 5, seed) for seed in range(120)],
        *[" ".join(chain[start : start + 100]) for start in range(0, 300, 8)],
        *[" ".join(base).upper()] * 30,
        *[f"{passage} {' '.join(generate_words(seed, 25))}" for seed in range(10, 60)],
        *[" ".join(generate_words(4, 104)[:count]) for count in (104, 84, 83)],
        *["two words", "Two  words", "two other words"],
    ]


@pytest.fixture(scope="module")
def links(texts):
    def extract_shingles(text):
        words = text.lower().split()
        return {
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        }

    shingle_sets = list(map(extract_shingles, texts))
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    }


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    "block_shingles", [2**20, 2000], ids=["one block", "many blocks"]
)
def test_join_matches_brute_force(spark, texts, links, block_shingles):
    join_result = jaccard_join(
        make_documents_df(spark, texts), block_shingles=block_shingles
    )
    degrees = Counter(node for pair in links for node in pair)
    component_ids = find_connected_components(range(len(texts)), links)
    expected_classes = [
        (doc_id, component_ids[doc_id], degrees[doc_id]) for doc_id in range(len(texts))
    ]
    assert sorted(join_result.classes().collect()) == expected_classes

    representatives = {row.representative for row in join_result.members().collect()}
    expected_pairs = [
        (*pair, similarity)
        for pair, similarity in links.items()
        if set(pair) <= representatives
    ]
    assert sorted(join_result.pairs().collect()) == expected_pairs
    assert 0.8 in links.values()

    max_tile_size = (
        join_result.tiles.groupBy("leader", "tile")
        .sum("size")
        .agg(F.max("sum(size)"))
        .first()[0]
    )
    assert max_tile_size < 4 * block_shingles


@pytest.mark.parametrize("compared", [40, 120, 200])
def test_pruning_bound_is_where_the_posterior_reaches_the_tolerance(compared):
    similarity = (np.arange(200_000) + 0.5) / 200_000

    def compute_posterior(matches):
        density = similarity**matches * (1 - similarity) ** (compared - matches)
        return density[similarity >= 0.8].sum() / density.sum()

    min_matches = least_matches(compared, 0.8, 1e-8)
    assert compute_posterior(min_matches - 1) < 1e-8 <= compute_posterior(min_matches)


def test_pairs_that_only_share_a_passage_are_pruned_before_verification():
    similarity = Similarity()
    passage = " ".join(generate_words(1, 60))
    texts = [f"{passage} {' '.join(generate_words(seed, 35))}" for seed in range(2, 42)]
    _, sizes, signatures = similarity.sketch(pa.array([*texts, f"{texts[0]} more"]))
    single_tile_columns = {"bands": [-1] * 41, "side": [0] * 41}
    sketches = pa.table({"size": sizes, "signature": signatures, **single_tile_columns})

    def get_candidate_pairs(similarity):
        return np.hstack(
            list(similarity.promising_pairs(sketches, np.zeros(41, int)))
        ).T.tolist()

    assert get_candidate_pairs(similarity) == [[0, 40]]
    assert len(get_candidate_pairs(Similarity(tolerance=1e-200))) > 100


def test_connected_components_on_long_chains_and_large_star_graphs(spark):
    edges = [(node, node + 1) for node in range(60)] + [
        (999, leaf) for leaf in range(100, 300)
    ]
    actual = collect_by_id(
        connected_components(
            create_local_df(spark, [*edges, (5000, 5000)], "a long, b long")
        )
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual.keys() == expected.keys()
    assert len({(expected[node], row.component) for node, row in actual.items()}) == 2
    assert actual[0].component != actual[999].component


def test_similarity_classes_handle_edge_case_rows(spark, odd_corpus_dir):
    actual = Counter(queries.similarity_classes(spark, odd_corpus_dir).collect())
    singletons = [
        (doc_id, doc_id, 0) for doc_id in (1, 2, 3, 4, 5, None, None, -7, 8, 9)
    ]
    assert actual == Counter([*singletons, (5, 5, 2), (5, 5, 2), (6, 5, 2)])


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(clashing):
    null_id_df = clashing.filter("doc_id = 0").withColumn(
        "doc_id", F.lit(None).cast("long")
    )
    docs_df = clashing.union(clashing).union(null_id_df)
    deduplicated_df = jaccard_join(docs_df).keep_one_per_class(docs_df)
    assert sorted(deduplicated_df.collect()) == sorted(
        clashing.filter("doc_id != 1").collect()
    )
