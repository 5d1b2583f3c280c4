import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartsignal.llm import queries
from cartsignal.llm.decontamination import find_benchmark_passages, flag_contamination
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_corpus,
    generate_random_words,
    read_table_rows,
)
from tests.support import assert_same_rows, collect_dicts, frame, collect_sorted_tuples

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles_of(text):
    words = tokenize_words(text)
    return list(zip(words, words[1:], words[2:]))


def find_expected_passages(spark, texts, items, threshold, radius):
    """Yield each item's best same-length window per document by brute force, using SimHash and weighted Jaccard."""
    item_frequency = Counter(
        shingle for item in items for shingle in set(shingles_of(item))
    )
    shingles_df = frame(
        spark,
        "a string, b string, c string",
        {s for text in texts + items for s in shingles_of(text)},
    )
    hashes = {
        row[:3]: row[3]
        for row in collect_sorted_tuples(
            shingles_df.withColumn("hash", F.xxhash64("a", "b", "c"))
        )
    }

    def idf_weight(shingle):
        return math.ceil(16 * math.log1p(len(items) / item_frequency.get(shingle, 1)))

    def simhash(shingles):
        return [
            sum(idf_weight(s) * (2 * (hashes[s] >> bit & 1) - 1) for s in shingles) > 0
            for bit in range(64)
        ]

    for doc_id, shingles in enumerate(map(shingles_of, texts)):
        for item_id, item in enumerate(map(shingles_of, items)):
            matches = []
            for start in (
                range(len(shingles) - len(item) + 1)
                if set(item) & set(shingles)
                else []
            ):
                window = shingles[start : start + len(item)]
                intersection = Counter(window) & Counter(item)
                union = Counter(window) | Counter(item)
                similarity = sum(map(idf_weight, intersection.elements())) / sum(
                    map(idf_weight, union.elements())
                )
                if (
                    similarity >= threshold
                    and sum(map(bool.__ne__, simhash(window), simhash(item))) <= radius
                ):
                    matches.append((similarity, -start))
            if matches:
                yield doc_id, item_id, max(matches)[0], -max(matches)[1], len(item) + 2


@pytest.mark.parametrize(("radius", "blocks"), [(14, 5), (7, 8)])
def test_finds_all_matches_within_hamming_radius_and_threshold(spark, radius, blocks):
    rng = random.Random(7)
    prefix = generate_random_words(rng, 6)
    items = [
        prefix + generate_random_words(rng, size) for size in (4, 14, 14, 30, 55)
    ] + [["ha", "ho"] * 8]
    texts = []
    for i in range(90):
        leaked_words = list(rng.choice(items))
        for _ in range(i % 3):
            leaked_words[rng.randrange(len(leaked_words))] = "edit"
        words = (
            generate_random_words(rng, rng.choice([0, 1, 57, 130]))
            + leaked_words
            + generate_random_words(rng, i % 4)
        )
        texts.append(rng.choice([" ", ",\n"]).join(words).upper())
    items = list(map(" ".join, items))
    texts += [
        *EDGE_CASE_TEXTS[:5],
        " ".join(generate_random_words(rng, 20_000)) + " " + items[0],
    ]

    benchmark = frame(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    actual = find_benchmark_passages(
        create_corpus(spark, texts), benchmark, 0.7, 3, radius, blocks
    )
    expected = list(find_expected_passages(spark, texts, items, 0.7, radius))
    assert_same_rows(collect_sorted_tuples(actual), expected)
    assert len(expected) > 30 and min(row[2] for row in expected) < 1


def test_handles_null_short_and_duplicate_items_and_documents(spark):
    item = "what is the made up answer"
    items = frame(
        spark,
        BENCHMARK_SCHEMA,
        [(1, item), (1, item), (2, item), (3, None), (4, "the"), (None, "a b c d e")],
    )
    rows = [(1, f"So, {item}?", 0)] * 2 + [
        (2, None, 0),
        (3, "a b c d e", 0),
        (4, "the", 0),
        (None, item, 0),
    ]
    docs = frame(spark, f"{DOCUMENTS_SCHEMA}, similarity int", rows)
    assert collect_sorted_tuples(flag_contamination(docs, items)) == [
        (1, True, [1, 2], 1.0),
        (2, False, [], None),
        (3, True, [], 1.0),
        (4, False, [], None),
    ]
    assert (
        collect_sorted_tuples(flag_contamination(docs, items.limit(0)), "contaminated")
        == [(False,)] * 4
    )


def test_contamination_query_matches_substring_search(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    items, docs = (
        {
            row[id_col]: f" {' '.join(tokenize_words(row['text']))} "
            for row in read_table_rows(data_dir, name)
        }
        for name, id_col in (("benchmark", "item_id"), ("documents", "doc_id"))
    )
    actual = {
        row["doc_id"]: row["item_ids"]
        for row in collect_dicts(queries.benchmark_contamination(spark, data_dir))
    }
    assert any(actual.values())
    assert actual == {
        doc_id: sorted(item_id for item_id in items if items[item_id] in text)
        for doc_id, text in docs.items()
    }
