import random

import corpus_pipeline
from cartsignal.llm.frames import stage
from tests.llm.support import generate_text
from tests.support import (
    append_parquet_file,
    collect_dicts,
    frame,
    collect_shuffle_metrics,
    collect_sorted_tuples,
)

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, row int, n_words int"


def test_each_stage_drops_only_expected_documents(spark, work):
    rng = random.Random(8)
    syllables = "ka ki ku ra ri ru na mo te"
    clean_text, passage, benchmark_item, *fillers = (
        generate_text(rng, syllables, size) for size in (200, 60, 15, *[40] * 3)
    )
    texts = {
        1: clean_text,
        2: None,
        3: "12 34",
        4: clean_text,
        5: f"{clean_text} kara",
        6: f"{fillers[0]} {passage}",
        7: f"{passage}\n{fillers[1]}",
        8: passage,
        9: f"{fillers[2]} {benchmark_item}",
        10: generate_text(rng, "sch ung ein ö ber", 20_000),
    }
    rows = [
        (doc_id, text, "bb" if doc_id == 10 else "aa", None, len(text or ""), 1, 2, 3)
        for doc_id, text in texts.items()
    ]
    docs = frame(
        spark,
        CORPUS_SCHEMA,
        [*rows, rows[0], (None, fillers[0], None, None, None, None, None, None)],
    )
    append_parquet_file(
        f"{work}/benchmark.parquet", "item_id long, text string", [(1, benchmark_item)]
    )

    expected = [
        [None, 1, 1, 4, 5, 6, 7, 8, 9, 10],
        [1, 6, 7, 8, 9, 10],
        [1, 6, 7, 9, 10],
        [1, 6, 7, 10],
    ]
    for (name, transform), expected_ids in zip(corpus_pipeline.STAGES, expected):
        input_docs, docs = docs, stage(transform(spark, docs, work), name)
        assert docs.dtypes == input_docs.dtypes
        assert [
            doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")
        ] == expected_ids, name
    assert collect_sorted_tuples(docs.filter("doc_id < 10")) == [
        rows[0],
        rows[5],
        (7, fillers[1], "aa", None, len(fillers[1]), 1, 2, 3),
    ]
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, work)
    assert collect_sorted_tuples(encoded, "doc_id", "round_trip") == [
        (doc_id, True) for doc_id in expected[-1]
    ]


def test_substring_dedup_shuffles_one_copy_of_each_text(spark, work, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [
        (1, "x" * 100_000, "aa", None, 100_000, 1, 2, 3),
        (2, None, None, "web", None, 1, 2, 3),
    ]
    deduplicated = corpus_pipeline.cut_repeated_passages(
        spark, spark.read.parquet(append_parquet_file(work, CORPUS_SCHEMA, rows)), work
    )
    assert (
        100_000
        < sum(size for _, size in collect_shuffle_metrics(deduplicated, "dataSize"))
        < 110_000
    )
    assert collect_sorted_tuples(deduplicated) == rows


def test_empty_tables_pass_through_every_stage(spark, work):
    append_parquet_file(f"{work}/documents.parquet", CORPUS_SCHEMA, [])
    append_parquet_file(f"{work}/benchmark.parquet", "item_id long, text string", [])
    assert collect_dicts(corpus_pipeline.run(spark, work)) == []
