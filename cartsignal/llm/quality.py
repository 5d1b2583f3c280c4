"""Quality filtering: length and repetition rules, followed by per-language perplexity bounds."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.llm.batches import (
    Words,
    range_coverage_mask,
    group_sums,
    splitmix64_mix,
    count_occurrences,
)
from cartsignal.llm.frames import broadcast_if_small, measure_chunks, stage
from cartsignal.llm.perplexity import (
    NgramModel,
    fit_ngram_model,
    language_key,
    score_perplexity,
)

MIN_WORDS = 20
REPEAT_WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Bits per word are rounded and capped to keep perplexities finite and bound the percentile aggregation state.
_BITS_DECIMAL_PLACES = 2
_MAX_BITS = 512.0


def assess_quality(
    docs_df: DataFrame,
    model: NgramModel | None = None,
    iqr_multiplier: float = 2.0,
    min_margin_bits: float = 1.0,
) -> DataFrame:
    """Assess the quality of each row from its ``doc_id``, ``text`` and ``lang``. Other columns are ignored.

    Returns ``doc_id``, ``lang``, the ``STATISTICS``, ``base_failed``, ``perplexity``, ``min_perplexity``,
    ``max_perplexity`` and ``kept``. A text fails the base rules if it has fewer than 20 words, or over 30% of its words
    are in 8-word windows repeated within it. Otherwise it is kept if its per-word perplexity is within its language's
    bounds: gibberish scores above them and boilerplate below. If ``model`` is omitted, one is fitted on ``docs_df``.

    The bounds are Tukey fences on a log scale: ``iqr_multiplier`` interquartile ranges beyond the quartiles, but at
    least ``min_margin_bits``, so that a language dominated by duplicates does not reject all other texts. Below the
    language's median length, the margin scales by sqrt(median_words / n_words), as means over fewer words vary more.

    Null texts and texts without words get zero counts and null perplexity, and fail. A null ``lang`` becomes
    ``und``, with its own model and bounds. Duplicate rows are counted individually and preserved, and a null
    ``doc_id`` is passed through.
    """
    result_type = pa.struct([(name, pa.int64()) for name in STATISTICS])

    @F.arrow_udf(", ".join(f"{name} long" for name in STATISTICS))
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return measure_chunks(_compute_text_statistics, texts, result_type)

    docs_df = docs_df.select("doc_id", language_key().alias("lang"), "text")
    scored_df = score_perplexity(
        docs_df.withColumn("statistics", compute_statistics("text")),
        model or fit_ngram_model(docs_df),
    )
    bits_per_word = F.when(
        F.col("n_words") > 0,
        F.least(F.col("bits") / F.col("n_words"), F.lit(_MAX_BITS)),
    )
    scored_df = scored_df.select("doc_id", "lang", "statistics.*", "bits").withColumn(
        "bits", F.round(bits_per_word, _BITS_DECIMAL_PLACES)
    )

    q1 = F.col("lower_quartile")
    q3 = F.col("upper_quartile")
    length_factor = F.sqrt(
        F.greatest(F.try_divide("median_words", "n_words"), F.lit(1.0))
    )
    margin = F.least(
        F.greatest(iqr_multiplier * (q3 - q1), F.lit(min_margin_bits)) * length_factor,
        F.lit(_MAX_BITS / 2),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    return scored_df.join(_compute_language_baselines(scored_df), "lang").select(
        "doc_id",
        "lang",
        *STATISTICS,
        base_failed.alias("base_failed"),
        F.pow(2.0, "bits").alias("perplexity"),
        F.pow(2.0, q1 - margin).alias("min_perplexity"),
        F.pow(2.0, q3 + margin).alias("max_perplexity"),
        (~base_failed & F.col("bits").between(q1 - margin, q3 + margin)).alias("kept"),
    )


def _compute_language_baselines(scored_df: DataFrame) -> DataFrame:
    """Compute each language's bits-per-word quartiles and median word count over all its rows."""
    baselines_df = scored_df.groupBy("lang").agg(
        F.percentile("bits", 0.25).alias("lower_quartile"),
        F.percentile("bits", 0.75).alias("upper_quartile"),
        F.median("n_words").alias("median_words"),
    )
    baselines_df = stage(baselines_df, "perplexity-norms")
    return broadcast_if_small(baselines_df, baselines_df.count())


def _compute_text_statistics(texts: pa.Array) -> dict:
    words = Words(texts)

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(byte_mask, words.text_bounds[:-1], dtype=np.int64)

    return {
        "n_words": words.counts,
        "word_chars": count_per_text(words.inside & (words.data & 0xC0 != 0x80)),
        "n_symbols": count_per_text(
            np.any([words.data == symbol for symbol in SYMBOLS], axis=0)
        ),
        "n_dup_lines": [
            _count_duplicate_lines(text)
            for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
        ],
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    text_indices, positions = words.windows(REPEAT_WINDOW_WORDS)
    text_salts = splitmix64_mix(text_indices.astype(np.uint64)).view(np.int64)
    _, counts = count_occurrences(
        words.hash_windows(text_indices, positions, REPEAT_WINDOW_WORDS) ^ text_salts
    )
    starts = (words.offsets[text_indices] + positions)[counts > 1]
    return group_sums(
        range_coverage_mask(len(words.starts), starts, starts + REPEAT_WINDOW_WORDS),
        words.offsets,
    )
