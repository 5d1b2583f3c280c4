import math
import random
import re

import pytest

from cartsignal.llm import queries
from cartsignal.llm.language import (
    build_automata,
    fit_language_models,
    identify_languages,
)
from tests.llm.support import (
    LABELLED_DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_corpus,
    generate_text,
    read_table_rows,
)
from tests.support import collect_dicts, frame, collect_sorted_tuples

SYLLABLES = {
    "aa": "ka ki ku ra ri ru na",
    "bb": "sch ung ein ö ber ka",
    "cc": "ción ñ os ra que",
}


def normalize_text(text):
    return re.sub(
        " +", " ", "".join(char.lower()[0] if char.isalpha() else " " for char in text)
    ).lstrip()


def compute_expected_phrases(text, reference):
    phrase_count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


def test_automata_phrase_counts_match_brute_force_search(spark):
    rng = random.Random(1)
    references = {
        lang: generate_text(rng, syllables, 300)
        for lang, syllables in SYLLABLES.items()
    } | {"dd": "z" * 7}
    texts = [
        generate_text(rng, syllables, size)
        for syllables in SYLLABLES.values()
        for size in (1, 5, 60, 3000)
    ]
    texts += [
        references["aa"].upper(),
        "z" * 5000,
        *(text for text in EDGE_CASE_TEXTS[4:]),
    ]
    rows = collect_dicts(
        identify_languages(create_corpus(spark, texts), build_automata(references))
    )
    assert len(rows) == len(texts)
    for row in rows:
        text = normalize_text(row["text"])
        bits, lang = min(
            (compute_expected_phrases(text, ref) * math.log2(len(ref) + 256), lang)
            for lang, ref in references.items()
        )
        assert (row["lang_pred"], row["bits_per_char"]) == (
            lang,
            pytest.approx(bits / len(text)),
        )
        assert 0 <= row["score"] <= 1


def test_handles_non_alphabetic_text_ties_unknown_scripts_and_column_name_collisions(
    spark,
):
    models = build_automata({"second": "ka ki", "first": "ka ki", "letterless": "123"})
    rows = [(text, "stale", 7) for text in [*EDGE_CASE_TEXTS[:4], "ka", "ka", "漢字"]]
    result = identify_languages(
        frame(spark, "text string, SCORE string, `a.b` int", rows), models
    )
    assert result.columns == ["text", "a.b", "lang_pred", "score", "bits_per_char"]
    assert collect_sorted_tuples(result, "lang_pred", "score") == [
        ("first", 0),
        ("first", 0.5),
        ("first", 0.5),
        *[("und", 0)] * 4,
    ]


def test_language_is_undetermined_without_labelled_text(spark):
    docs = frame(spark, LABELLED_DOCS_SCHEMA, [(1, "ka ki", None), (None, None, "aa")])
    assert fit_language_models(docs) == fit_language_models(docs.limit(0)) == {}
    assert (
        collect_sorted_tuples(identify_languages(docs, {}), "lang_pred")
        == [("und",)] * 2
    )
    assert collect_sorted_tuples(identify_languages(docs.limit(0), {})) == []


def test_accuracy_on_held_out_documents(spark, data_root):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(f"{data_root}/sf0.01", "documents")
    }
    rows = collect_dicts(queries.document_languages(spark, f"{data_root}/sf0.01"))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert len(rows) == len(labels) and len(is_correct) > 200
    assert sum(is_correct) / len(is_correct) > 0.98
