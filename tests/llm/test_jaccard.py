import random
from fractions import Fraction
from itertools import combinations, pairwise
from unittest import mock

import pytest

from cartsignal.llm import jaccard, queries
from cartsignal.llm.components import find_connected_components
from cartsignal.llm.jaccard import drop_near_duplicates, link_similar
from cartsignal.llm.queries_sql import SIMILAR_DOCUMENTS_SQL
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_corpus,
    generate_random_words,
    words_of,
)
from tests.support import assert_matches_sql, frame, collect_sorted_tuples


def compute_expected_links(texts, size, threshold):
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in words_of(text)]
        shingle_sets.append(
            {
                tuple(words[start : start + size])
                for start in range(max(len(words) - size + 1, bool(words)))
            }
        )
    component_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(set_a & set_b)
        if overlap and Fraction(overlap, len(set_a) + len(set_b) - overlap) >= Fraction(
            str(threshold)
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_id, max_id = sorted([component_ids[a], component_ids[b]])
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return list(
        zip(range(len(texts)), map(len, shingle_sets), component_ids, link_counts)
    )


def generate_near_duplicate_texts(rng):
    """Generate duplicates, near-threshold edits, sliding-window chains, shared boilerplate and tiny-vocabulary texts."""
    texts = []
    for size in (6, 12, 30, 80, 200):
        original = generate_random_words(rng, size)
        for _ in range(25):
            edited = original[: size - rng.randrange(size // 6 + 1)]
            for _ in range(rng.randrange(size // 40 + 2)):
                edited[rng.randrange(len(edited))] = generate_random_words(rng, 1)[0]
            texts.append(edited)
    chain_words, boilerplate, long_text = (
        generate_random_words(rng, size) for size in (200, 60, 30_000)
    )
    texts += [chain_words[start : start + 100] for start in range(0, 100, 4)]
    texts += [
        boilerplate + generate_random_words(rng, suffix_length)
        for suffix_length in range(30)
    ]
    texts += [generate_random_words(rng, rng.randrange(40), 2) for _ in range(40)]
    texts = [
        *map(" ".join, [*texts, long_text, long_text[500:]]),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A É",
        "a\nÉ",
        "a é",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("count_links", [False, True])
@pytest.mark.parametrize(
    ("size", "threshold", "cell_sets"), [(3, 0.9, 512), (5, 0.8, 4)]
)
def test_links_match_brute_force_pairwise_comparison(
    spark, size, threshold, count_links, cell_sets
):
    texts = generate_near_duplicate_texts(random.Random(size))
    linked = link_similar(
        create_corpus(spark, texts), size, threshold, count_links, cell_sets
    )
    assert collect_sorted_tuples(linked) == [
        row[: 3 + count_links] for row in compute_expected_links(texts, size, threshold)
    ]


def test_near_identical_documents_skip_pairwise_comparison(spark):
    original = generate_random_words(random.Random(9), 200)
    texts = [
        " ".join([*original[: n % 200], f"edit{n}", *original[n % 200 + 1 :]])
        for n in range(600)
    ]
    with mock.patch.object(jaccard, "_verify", wraps=jaccard._verify) as verify_spy:
        assert collect_sorted_tuples(
            link_similar(create_corpus(spark, texts), cell_sets=8), "component_id"
        ) == [(0,)] * len(texts)
    _, _, cell_pairs, _ = verify_spy.call_args.args
    assert cell_pairs.isEmpty()


def test_long_chain_forms_one_connected_component(spark):
    chain = list(range(-3, 30))
    random.Random(6).shuffle(chain)
    edges = frame(
        spark, "a long, b long", [*pairwise(chain), (41, 40), (40, 41), (50, 50)]
    )
    assert collect_sorted_tuples(find_connected_components(edges)) == [
        *((node, -3) for node in range(-2, 30)),
        (41, 40),
    ]


def test_deduplication_handles_duplicate_ids_and_column_name_collisions(spark):
    rows = [(2, "a b", 1)] * 2 + [
        (3, "A  b", 2),
        (4, None, 3),
        (5, None, 4),
        (None, "a b", 5),
    ]
    deduplicated = drop_near_duplicates(
        frame(spark, f"{DOCUMENTS_SCHEMA}, size int", rows)
    )
    assert collect_sorted_tuples(deduplicated) == [
        (2, "a b", 1),
        (4, None, 3),
        (5, None, 4),
    ]


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql(
        queries.similar_documents(spark, data_dir), data_dir, SIMILAR_DOCUMENTS_SQL
    )
