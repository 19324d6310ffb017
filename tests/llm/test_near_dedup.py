"""Tests for near-duplicate detection: min-max hash signatures, tiling and connected components."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tabflow.llm.components import connected_components
from tabflow.llm.near_dedup import MinHashDeduplicator
from tabflow.llm.shingles import ShingleSets, bands_needed
from tabflow.workspace import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    create_corpus_df,
    replace_random_words,
    generate_sentence,
)


def generate_near_duplicates(seed: int) -> list[tuple[int, str]]:
    """Generate variants of one text near the similarity threshold, a chain of small edits, and very short texts."""
    rng = random.Random(seed)
    original = generate_sentence(rng, 120)
    texts = [replace_random_words(rng, original, rng.randint(2, 5)) for _ in range(70)]
    texts += [
        replace_random_words(rng, text, rng.randint(0, 1))
        for text in rng.choices(texts, k=50)
    ]
    edit_chain = [generate_sentence(rng, 100)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    texts += [
        *edit_chain,
        "Two words",
        "two\tWORDS",
        "two",
        "É é",
        "é é",
        "",
        " \n",
        None,
    ]
    return list(zip(rng.sample(range(10**12), len(texts)), texts))


@pytest.mark.parametrize("width, percent, tile", [(3, 85, 128), (3, 85, 4), (5, 80, 6)])
def test_groups_match_brute_force_across_tile_sizes(spark, width, percent, tile):
    rows = generate_near_duplicates(tile)
    labelled_df = MinHashDeduplicator(width, percent / 100, tile_documents=tile).label(
        create_corpus_df(spark, rows)
    )
    assert collect_by_doc_id(
        labelled_df.drop("text")
    ) == brute_force.near_duplicate_groups(rows, width, percent)


def test_similarity_threshold_is_inclusive(spark):
    tokens = list(map(str, range(400)))
    rows = [
        (1, tokens[:100]),
        (2, tokens[:85]),
        (3, tokens[200:300]),
        (4, tokens[200:284]),
    ]
    labelled_df = MinHashDeduplicator(1, 0.85).label(
        create_corpus_df(
            spark, [(doc_id, " ".join(doc_tokens)) for doc_id, doc_tokens in rows]
        )
    )
    assert collect_by_doc_id(labelled_df, "component_id") == {
        1: (1,),
        2: (1,),
        3: (3,),
        4: (4,),
    }


@pytest.mark.parametrize("size", ["spark", "as_if_large"])
def test_keeps_one_row_per_group_with_duplicate_input_rows(spark, request, size):
    request.getfixturevalue(size)
    rng = random.Random(3)
    text_a, text_b, text_c = (generate_sentence(rng, 200) for _ in range(3))
    repeated_rows = [(1, text_a), (None, text_a), (5, None)]
    unique_rows = [(4, text_b), (4, text_c), (6, "")]
    rows_to_drop = [
        (2, text_a),
        (2, text_a),
        (3, replace_random_words(rng, text_a, 1)),
        (7, text_b),
    ]
    deduplicated_df = MinHashDeduplicator().keep_one(
        create_corpus_df(spark, repeated_rows * 3 + unique_rows + rows_to_drop)
    )
    assert Counter(
        map(tuple, deduplicated_df.select("doc_id", "text").collect())
    ) == Counter(repeated_rows + unique_rows)


def test_min_max_signatures_are_unbiased_with_lower_variance_than_minhash():
    shingle_sets = ShingleSets(pa.array(["a b c", "b c d"]), 1)
    signature_a, signature_b = shingle_sets.min_max_signatures(20_000, seed=0)
    min_matches, max_matches = np.split((signature_a == signature_b).astype(float), 2)
    assert min_matches.mean() == pytest.approx(
        0.5, abs=0.015
    ) and max_matches.mean() == pytest.approx(0.5, abs=0.015)
    assert np.var((min_matches + max_matches) / 2) < 0.8 * np.var(
        (min_matches[::2] + min_matches[1::2]) / 2
    )


def test_bands_needed_meets_false_negative_rate_without_excess_bands():
    num_bands = bands_needed(0.85, 6, 1e-6)
    assert (1 - 0.85**6) ** num_bands <= 1e-6 < (1 - 0.85**6) ** (num_bands - 2)


def test_incremental_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(1000), 200)
    edges = [
        *zip(nodes, nodes[1:]),
        *((n, n + 1) for n in range(2000, 2020)),
        *((9000, n) for n in range(3000, 3050)),
    ]
    initial_edges_df, new_edges_df = (
        create_local_dataframe(spark, edges[offset::2], "node long, other long")
        for offset in (0, 1)
    )
    assert dict(
        connected_components(
            new_edges_df, connected_components(initial_edges_df)
        ).collect()
    ) == brute_force.components(edges)
