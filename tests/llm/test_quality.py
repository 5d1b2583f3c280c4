import math
import random
from collections import Counter, defaultdict

import pytest

from cartsignal.llm import queries
from cartsignal.llm.perplexity import fit_ngram_model, score_perplexity
from cartsignal.llm.quality import STATISTICS, assess_quality
from tests.llm.support import (
    LABELLED_DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    read_table_rows,
    words_of,
)
from tests.support import collect_dicts, frame, collect_sorted_tuples

SYLLABLES = "th er on an re he in ed nd ha at en es of or nt ea ti to it st"


def compute_expected_statistics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if window_counts[window] > 1
        for offset in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


class ReferenceKneserNey:
    def __init__(self, texts, order, min_count):
        self.order = order
        self.share = {}
        self.backoff = defaultdict(lambda: 1.0)
        highest_order_counts = Counter(
            ngram for text in texts for ngram in self.grams(text)
        )
        for n in range(1, order + 1):
            raw_counts = Counter(
                ngram[-n:] for ngram in highest_order_counts.elements()
            )
            adjusted_counts = (
                raw_counts
                if n == order
                else Counter(
                    ngram[1:]
                    for ngram in {ngram[-n - 1 :] for ngram in highest_order_counts}
                )
            )
            count_of_counts, context_totals = Counter(
                adjusted_counts.values()
            ), Counter(ngram[:-1] for ngram in adjusted_counts.elements())
            discounts = [0.5, 1.0, 1.5]
            if all(count_of_counts[k] for k in (1, 2, 3, 4)):
                ratio = count_of_counts[1] / (
                    count_of_counts[1] + 2 * count_of_counts[2]
                )
                estimated_discounts = [
                    k - (k + 1) * ratio * count_of_counts[k + 1] / count_of_counts[k]
                    for k in (1, 2, 3)
                ]
                discounts = (
                    estimated_discounts if min(estimated_discounts) > 0 else discounts
                )
            for ngram, count in adjusted_counts.items():
                if raw_counts[ngram] >= min_count:
                    self.share[ngram] = (
                        count - discounts[min(count, 3) - 1]
                    ) / context_totals[ngram[:-1]]
                    self.backoff[ngram[:-1]] -= self.share[ngram]

    def grams(self, text):
        padded = b"\xff" * (self.order - 1) + text.encode() + b"\xff" * (self.order - 1)
        return [
            padded[start : start + self.order]
            for start in range(len(padded) - self.order + 1)
        ]

    def probability(self, ngram):
        return (
            self.share.get(ngram, 0)
            + self.backoff[ngram[:-1]] * self.probability(ngram[1:])
            if ngram
            else 1 / 256
        )

    def perplexity(self, text):
        surprisals = [-math.log2(self.probability(ngram)) for ngram in self.grams(text)]
        return 2 ** (sum(surprisals) / len(surprisals))


@pytest.mark.parametrize(
    ("order", "min_count", "head_entries"), [(5, 2, 10**6), (3, 1, 200)]
)
def test_perplexity_matches_reference_model_regardless_of_broadcast_size(
    spark, order, min_count, head_entries
):
    rng = random.Random(order)
    train_rows = [(generate_text(rng, SYLLABLES, 60), "aa") for _ in range(20)] + [
        (text, None) for text in EDGE_CASE_TEXTS
    ]
    unseen_rows = [("thing über qqq", "aa"), ("any text", "never seen")]
    docs_df = frame(
        spark, "text string, lang string", train_rows + unseen_rows
    ).repartition(3)
    model = fit_ngram_model(
        frame(spark, "text string, lang string", train_rows),
        order,
        min_count,
        head_entries,
    )
    assert (
        model.has_tail == (head_entries == 200)
        and len(model.head.value[0]) <= head_entries
    )

    reference_models = {
        lang: ReferenceKneserNey(
            [text for text, text_lang in train_rows if text and text_lang == lang],
            order,
            min_count,
        )
        for lang in ("aa", None, "never seen")
    }
    context = b"ther"[: order - 1]
    assert sum(
        reference_models["aa"].probability(context + bytes([byte]))
        for byte in range(256)
    ) == pytest.approx(1)
    rows = collect_dicts(
        score_perplexity(docs_df.withColumn("row", docs_df.text), model)
    )
    assert len(rows) == len(train_rows + unseen_rows)
    for row in rows:
        expected = (
            pytest.approx(reference_models[row["lang"]].perplexity(row["row"]))
            if row["row"]
            else None
        )
        assert row["perplexity"] == expected


def test_perplexity_bounds_reject_gibberish_and_boilerplate_and_edge_case_statistics_are_exact(
    spark,
):
    rng = random.Random(2)
    clean_texts = [generate_text(rng, SYLLABLES, 200) for _ in range(40)] + [
        generate_text(rng, SYLLABLES, 30_000)
    ]
    gibberish = " ".join(
        "".join(rng.choices("qwxzjkvy#$0123456789", k=7)) for _ in range(50)
    )
    boilerplate = " ".join(rng.choices(["Home", "Menu", "Login"], k=100))
    repetitive_texts = [
        "a b c d e f g h\n \n" * 3 + "a b c d e f g h \n",
        "z " * 8,
        "z " * 9,
    ]
    texts = [
        *clean_texts,
        clean_texts[0],
        gibberish,
        boilerplate,
        *repetitive_texts,
        *EDGE_CASE_TEXTS,
    ]
    rows = [(doc_id, text, "aa", "stale") for doc_id, text in enumerate(texts)] + [
        (None, clean_texts[1], None, None)
    ] * 2
    result = collect_dicts(
        assess_quality(
            frame(spark, f"{LABELLED_DOCS_SCHEMA}, kept string", rows).repartition(3)
        )
    )
    assert [(row["lang"], row["kept"]) for row in result if row["doc_id"] is None] == [
        ("und", True)
    ] * 2

    rows_by_id = {row["doc_id"]: row for row in result}
    for doc_id, text in enumerate(texts):
        assert tuple(
            rows_by_id[doc_id][name] for name in STATISTICS
        ) == compute_expected_statistics(text)
        assert rows_by_id[doc_id]["kept"] is (text in clean_texts)
    gibberish_row = rows_by_id[texts.index(gibberish)]
    boilerplate_row = rows_by_id[texts.index(boilerplate)]
    assert (
        gibberish_row["perplexity"] > gibberish_row["max_perplexity"]
        and not gibberish_row["base_failed"]
    )
    assert (
        boilerplate_row["perplexity"] < boilerplate_row["min_perplexity"]
        and not boilerplate_row["base_failed"]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(assess_quality(frame(spark, LABELLED_DOCS_SCHEMA, [])))
        == []
    )


def test_document_quality_query_applies_base_rules_and_filters_by_perplexity(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.01"
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.document_quality(spark, data_dir))
    }
    for document in read_table_rows(data_dir, "documents"):
        row = rows_by_id[document["doc_id"]]
        assert tuple(row[name] for name in STATISTICS) == compute_expected_statistics(
            document["text"]
        )
        assert row["base_failed"] == (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )
    labels = [
        label
        for label in read_table_rows(data_dir, "labels")
        if not rows_by_id[label["doc_id"]]["base_failed"]
    ]
    low_quality_kept, high_quality_kept = (
        [
            rows_by_id[label["doc_id"]]["kept"]
            for label in labels
            if label["quality"] == quality
        ]
        for quality in (0, 1)
    )
    assert sum(high_quality_kept) > 0.95 * len(high_quality_kept) and sum(
        low_quality_kept
    ) < 0.75 * len(low_quality_kept)
