import random

import pytest

from cartsignal.llm import queries
from cartsignal.llm.queries_sql import DEDUPLICATED_PASSAGES_SQL
from cartsignal.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LABELLED_DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_corpus,
    generate_random_words,
    words_of,
)
from tests.support import (
    assert_matches_sql,
    append_parquet_file,
    collect_dicts,
    frame,
    collect_shuffle_metrics,
    collect_sorted_tuples,
)


def compute_expected_removals(texts, window):
    seen_passages, removed_positions = set(), []
    for words in map(words_of, texts):
        removed_positions.append(set())
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen_passages:
                removed_positions[-1].update(range(start, start + window))
            seen_passages.add(passage)
    return removed_positions


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [3, 20, 50])
def test_removes_duplicate_passages_at_any_offset_unless_shorter_than_window(
    spark, window
):
    rng = random.Random(window)
    passages = [
        generate_random_words(rng, size)
        for size in (window - 1, window, window + 1, 4 * window)
    ]
    texts = [
        " ".join(
            generate_random_words(rng, prefix_length)
            + passage
            + generate_random_words(rng, rng.randrange(3))
        )
        for prefix_length in range(33)
        for passage in passages
    ]
    for prefix_length in range(40):
        duplicate_passage = generate_random_words(rng, window)
        texts += [
            " ".join(generate_random_words(rng, size) + duplicate_passage)
            for size in (prefix_length, rng.randrange(40))
        ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ha " * 200,
        "a b c " * 70,
        " ".join(generate_random_words(rng, 60_000, 2)),
    ]
    rng.shuffle(texts)

    expected = compute_expected_removals(texts, window)
    rows = collect_dicts(remove_repeated_passages(create_corpus(spark, texts), window))
    assert len(rows) == len(texts)
    for row in rows:
        words, removed_positions = (
            words_of(texts[row["doc_id"]]),
            expected[row["doc_id"]],
        )
        assert {
            position
            for span in row["removed_spans"]
            for position in range(span["start"], span["end"])
        } == removed_positions
        assert words_of(row["text"]) == [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(removed_positions),
        )
        assert removed_positions or row["text"] == texts[row["doc_id"]]


def test_handles_whitespace_duplicate_ids_and_column_collisions(spark):
    rows = [(1, "a b c", 5, "x")] * 2 + [
        (2, "keep\n\na\tb  c  this\n", 6, "x"),
        (2, None, 7, "x"),
        (None, "a", 8, "x"),
    ]
    docs_df = frame(spark, f"{DOCUMENTS_SCHEMA}, positions int, n_words string", rows)
    assert collect_sorted_tuples(
        remove_repeated_passages(docs_df, 3).drop("removed_spans")
    ) == [
        (1, 5, "a b c", 3, 0),
        (2, 6, "keep\n\nthis\n", 5, 3),
    ]
    assert collect_sorted_tuples(remove_repeated_passages(docs_df.limit(0))) == []


@pytest.mark.parametrize("columns", [["doc_id", "text"], ["lang", "text", "doc_id"]])
def test_text_column_is_shuffled_once(spark, work, configure, columns):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    docs_df = spark.read.parquet(
        append_parquet_file(
            work,
            LABELLED_DOCS_SCHEMA,
            [(1, "a b c d", "en"), (2, "x a b c", None), (3, None, "de")],
        )
    )
    deduplicated_df = remove_repeated_passages(docs_df.select(*columns), 3)
    shuffled_columns = [
        name for names, _ in collect_shuffle_metrics(deduplicated_df) for name in names
    ]
    # The windows must be grouped in this plan; otherwise an earlier job would have shuffled the text to compute them.
    assert (shuffled_columns.count("text"), shuffled_columns.count("position")) == (
        1,
        1,
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (1, "a b c d"),
        (2, "x "),
        (3, None),
    ]


def test_duplicates_within_chunk_do_not_shuffle_one_record_per_window(spark):
    passage = generate_random_words(random.Random(0), 50)
    deduplicated_df = remove_repeated_passages(
        create_corpus(spark, [" ".join(passage * 40)]), 20
    )
    (shuffled_window_count,) = [
        record_count
        for columns, record_count in collect_shuffle_metrics(deduplicated_df)
        if "low" in columns
    ]
    assert shuffled_window_count <= 50 + 1950 // 20 + 2
    assert collect_sorted_tuples(deduplicated_df, "n_words", "n_removed") == [
        (2000, 1950)
    ]


@pytest.mark.parametrize("window", [1, 2, 5, 20])
def test_removes_overlapping_duplicates_within_and_across_chunks(
    spark, configure, window
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(window)
    source_words = generate_random_words(rng, 1500)

    def sample_excerpt():
        start = rng.randrange(len(source_words))
        return " ".join(
            source_words[start : start + rng.randrange(4 * window)] * rng.randint(1, 3)
        )

    texts = [
        *(" ".join(sample_excerpt() for _ in range(4)) for _ in range(60)),
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_dicts(
        remove_repeated_passages(create_corpus(spark, texts, 8), window).orderBy(
            "doc_id"
        )
    )
    removed_positions = [
        {
            position
            for span in row["removed_spans"]
            for position in range(span["start"], span["end"])
        }
        for row in rows
    ]
    assert removed_positions == compute_expected_removals(texts, window)


@pytest.mark.parametrize(
    ("kind", "ids"), [("int", [9, 10, 11, 12]), ("string", ["09", "10", "11", "12"])]
)
def test_preserves_id_type_and_passthrough_columns_for_edge_case_rows(spark, kind, ids):
    rows = [*zip(ids, ["a b c", "a b c", None, ""], ["en", None, "de", "fr"])] * 2 + [
        (None, "a b c", "en")
    ]
    docs_df = frame(spark, f"doc_id {kind}, text string, lang string", rows)
    expected = [
        *zip(ids, ["a b c", "", None, ""], [0, 3, 0, 0], ["en", None, "de", "fr"])
    ]
    assert (
        collect_sorted_tuples(
            remove_repeated_passages(docs_df, 3), "doc_id", "text", "n_removed", "lang"
        )
        == expected
    )
    assert collect_sorted_tuples(
        remove_repeated_passages(docs_df.drop("lang"), 3), "doc_id", "text"
    ) == [row[:2] for row in expected]


def test_deduplicated_passages_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql(
        queries.deduplicated_passages(spark, data_dir),
        data_dir,
        DEDUPLICATED_PASSAGES_SQL,
    )
