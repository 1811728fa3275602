"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from revtide.llm.jaccard import candidates, profiles
from revtide.llm.jaccard.join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
)
from revtide.llm.jaccard.prefixes import signatures
from revtide.llm.plain_sql import NEAR_DUPLICATE_COMPONENTS
from revtide.llm.queries import near_duplicate_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    generate_text,
    run_sql,
    split_words,
)
from tests.support import assert_rows_equal, make_df, to_tuples


def shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def expected_similar_pairs(texts, width, threshold):
    shingle_sets = [shingles(text, width) for text in texts]
    min_similarity = Fraction(str(threshold))
    pairs = combinations(enumerate(shingle_sets), 2)
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and len(a & b) >= min_similarity * len(a | b)
    }


def apply_random_edits(words, num_edits, rng, replacements=range(10**6)):
    words = words.copy()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = str(rng.choice(replacements))
    return words


@pytest.fixture(scope="module")
def texts():
    rng = Random(0)
    original, mutated, template = (
        generate_text(n, seed).split() for seed, n in enumerate([90, 120, 40])
    )
    corpus = [
        apply_random_edits(original, rng.randint(0, 4), rng, "ab") for _ in range(150)
    ]
    corpus += [mutated := apply_random_edits(mutated, 1, rng) for _ in range(25)]
    corpus += [original[start : start + 12] for start in range(30)]
    corpus += [template[:length] for length in range(1, 41)]
    corpus += [[*original[:35], *(f"{n}.{k}" for k in range(4))] for n in range(9)]
    corpus += [
        generate_text(30_000, 5).split(),
        apply_random_edits(generate_text(30_000, 5).split(), 200, rng),
    ]
    corpus = [
        *map(" ".join, corpus),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        "Ä",
        "ä",
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.fixture
def tiny_parts(monkeypatch):
    monkeypatch.setattr(profiles, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(candidates, "CELL_SETS", 16)


@pytest.mark.parametrize("threshold", ["0.05", "0.5", "0.8", "0.85", "1"])
def test_sets_at_similarity_threshold_share_a_signature(threshold):
    rng, threshold = np.random.default_rng(0), Fraction(threshold)
    for _ in range(1_000):
        union_size = int(rng.choice([rng.integers(1, 20), rng.integers(20, 300)]))
        tokens = rng.integers(-(2**63), 2**63, union_size)
        bands = rng.choice(rng.choice([1, 4, 9, 10, 20], 2), union_size)
        diff_size = int(union_size * (1 - threshold))
        rarest_first = np.lexsort((tokens, bands))
        order = rarest_first if rng.random() < 0.5 else rng.permutation(union_size)
        split = rng.choice([0, rng.integers(diff_size + 1)])
        index_sets = np.delete(order, slice(split)), np.delete(
            order, slice(split, diff_size)
        )
        left, right = (
            signatures(tokens[idx], bands[idx], len(idx), threshold)
            for idx in index_sets
        )
        assert set(left) & set(right)


def test_frequent_tokens_are_indexed_only_in_combinations():
    tokens = np.random.default_rng(0).integers(2**62, size=100)
    rare, frequent = (
        signatures(tokens, np.full(100, n), 100, Fraction(4, 5)) for n in (1, 12)
    )
    assert set(rare) == set(np.sort(tokens)[:21])
    assert frequent and not set(frequent) & set(tokens)


def test_components_match_brute_force(skewed_spark, texts, tiny_parts):
    component_ids = list(range(len(texts)))
    pairs = expected_similar_pairs(texts, 4, 0.85)
    while any(component_ids[i] != component_ids[j] for i, j in pairs):
        for i, j in pairs:
            component_ids[i] = component_ids[j] = min(
                component_ids[i], component_ids[j]
            )
    expected = [
        (doc_id, len(shingles(text, 4)), component_ids[doc_id])
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        jaccard_components(documents(skewed_spark, texts), 4, 0.85), expected
    )


def test_class_edges_expand_to_all_similar_pairs(spark, texts, tiny_parts):
    members_df, edges_df = jaccard_join(
        documents(spark, texts), shingle_words=3, threshold=0.8
    )
    class_ids = collect_column_by_id(members_df, "class_id")
    edges = [row[:2] for row in to_tuples(edges_df)]
    unique_edges = set(edges)
    all_pairs = combinations(range(len(texts)), 2)
    actual = {
        (i, j)
        for i, j in all_pairs
        if tuple(sorted([class_ids[i], class_ids[j]])) in unique_edges
    }
    assert actual == expected_similar_pairs(texts, 3, 0.8) and len(unique_edges) == len(
        edges
    )


def test_large_near_duplicate_cluster_generates_no_candidate_pairs(spark, monkeypatch):
    rng = Random(0)
    original = generate_text(200).split()
    pair_counts = []
    cluster = [
        original,
        *(apply_random_edits(original, rng.randint(0, 3), rng) for _ in range(3_000)),
    ]
    original_cell_pairs = candidates._cell_pairs

    def spy_cell_pairs(members_df):
        pair_counts.append(original_cell_pairs(members_df).count())
        return original_cell_pairs(members_df)

    monkeypatch.setattr(candidates, "_cell_pairs", spy_cell_pairs)
    components_df = jaccard_components(documents(spark, map(" ".join, cluster)))
    assert set(collect_column_by_id(components_df, "component_id")) == {
        0
    } and pair_counts == [0]


def test_sample_components_match_reference_sql(spark, sample_source):
    expected = run_sql(NEAR_DUPLICATE_COMPONENTS, sample_source, "documents")
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert_rows_equal(near_duplicate_components(spark, sample_source), expected)


def test_deduplication_keeps_one_document_per_cluster_with_all_columns(spark):
    text = generate_text(100)
    schema = "row string, doc_id bigint, text string, fingerprint int"
    expected = [
        ("a", 2, text, 1),
        ("b", 5, None, None),
        (None, 6, None, 3),
        ("d", None, text, 4),
    ]
    duplicates = [
        expected[0],
        ("e", 3, text.upper(), 5),
        ("f", 2**62, f"{text} more", 6),
    ]
    assert_rows_equal(
        drop_near_duplicates(make_df(spark, schema, duplicates + expected)), expected
    )


def test_empty_input_returns_no_components(spark):
    components_df = jaccard_components(documents(spark, []))
    assert (
        components_df.columns == ["doc_id", "n_shingles", "component_id"]
        and components_df.isEmpty()
    )
