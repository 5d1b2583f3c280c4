"""Queries that run the text operators on full tables in a data directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal.llm.decontamination import flag_contamination
from cartsignal.llm.encoding import encode
from cartsignal.llm.frames import configure_arrow_batch_size
from cartsignal.llm.jaccard import link_similar
from cartsignal.llm.language import fit_language_models, identify_languages
from cartsignal.llm.licenses import scan_licenses
from cartsignal.llm.pieces import load_vocabulary
from cartsignal.llm.quality import STATISTICS, assess_quality
from cartsignal.llm.substrings import remove_repeated_passages
from cartsignal.llm.token_counts import count_tokens
from cartsignal.sources.frames import repartition_if_small


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Flag the deterministic 25% of documents held out from language model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, flagging held-out documents so that accuracy can be measured."""
    language_models = fit_language_models(
        load(spark, data_dir, "documents").filter(~is_held_out())
    )
    predictions_df = identify_languages(
        _load_documents(spark, data_dir), language_models
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_char"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text statistics, perplexity and the quality filter result for each document."""
    return assess_quality(_load_documents(spark, data_dir, "lang")).select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        "kept",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document and check that its token ids decode to the original text."""
    return encode_and_check(
        configure_arrow_batch_size(_load_documents(spark, data_dir)), model_path
    )


def encode_and_check(docs_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids``, ``decoded_sha256`` and a ``round_trip`` success flag per row."""
    hashed_df = docs_df.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return encode(hashed_df, load_vocabulary(model_path), decoded=True).select(
        "doc_id",
        F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("text", 256).alias("decoded_sha256"),
        (F.xxhash64("text") == F.col("text_hash")).alias("round_trip"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word passages and return each document's word counts and a hash of the remaining words."""
    normalised_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    deduplicated_df = remove_repeated_passages(
        _load_documents(spark, data_dir), window=20
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the matched sentence ids."""
    return scan_licenses(_load_documents(spark, data_dir)).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report which items matched."""
    return flag_contamination(
        _load_documents(spark, data_dir), load(spark, data_dir, "benchmark")
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document, keeping ``lang`` and ``source`` as grouping columns."""
    return count_tokens(
        _load_documents(spark, data_dir, "lang", "source"), load_vocabulary(model_path)
    ).drop("text")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.9 on 3-word shingles."""
    return link_similar(
        _load_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


def _load_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    docs_df = load(spark, data_dir, "documents")
    return repartition_if_small(
        docs_df.select("doc_id", "text", *extra_cols), sized_like=docs_df
    )
