"""Corpus pipeline: language filtering, near-duplicate removal, substring deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the data
directory containing ``documents.parquet`` and ``benchmark.parquet``. All stages but the last preserve their input
columns. Empty input produces empty output. From the second stage on, ``doc_id`` is a unique key: rows with a null
id are dropped, and duplicate ids are resolved by keeping the lexicographically greatest text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal.llm.decontamination import drop_contaminated
from cartsignal.llm.frames import configure_arrow_batch_size, columns_except, stage
from cartsignal.llm.jaccard import drop_near_duplicates
from cartsignal.llm.language import fit_language_models, identify_languages
from cartsignal.llm.queries import encode_and_check, load
from cartsignal.llm.substrings import remove_repeated_passages
from cartsignal.sources.frames import repartition_if_small

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not confidently match a language labelled in ``docs``."""
    packed = repartition_if_small(configure_arrow_batch_size(docs)).select(
        F.struct(*columns_except(docs)).alias("row"), "text"
    )
    return (
        identify_languages(packed, fit_language_models(docs))
        .filter(F.col("score") >= MIN_LANGUAGE_SCORE)
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingle Jaccard >= 0.8). Texts without words are kept."""
    return drop_near_duplicates(
        configure_arrow_batch_size(docs), shingle_words=5, threshold=0.8
    ).select(*columns_except(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of 20-word passages and recompute ``n_chars``. Drop documents that lose every word."""
    packed = configure_arrow_batch_size(docs).select(
        "doc_id", "text", F.struct(*columns_except(docs)).alias("document")
    )
    # The text inside ``document`` is replaced below, so clear it to avoid shuffling a second copy.
    packed = packed.withColumn(
        "document", F.col("document").withField("text", F.lit(""))
    )
    deduplicated = remove_repeated_passages(packed, window=20).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        document = document.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return deduplicated.select(document.alias("document")).select("document.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark")).select(
        *columns_except(docs)
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and check that decoding round-trips. A null text produces null ids."""
    return encode_and_check(configure_arrow_batch_size(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared Parquet and reading it back."""
    docs = load(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
