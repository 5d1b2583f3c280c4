"""Detect benchmark contamination in documents using only DataFrame operations.

Every document window with the same length as a benchmark item gets a 64-bit SimHash of its weighted shingles
(Charikar, 2002). A multi-index over blocks of the item fingerprints (Norouzi, Punjani and Fleet, 2012) retrieves
every item of that length within a Hamming radius. Candidates are then verified by exact weighted Jaccard similarity.

Shingles absent from the benchmark get the maximum weight, so a window's similarity is at most its fraction of
benchmark shingles. Windows whose bound is below the threshold are pruned before fingerprinting with no loss of recall.
"""

import math
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal.llm.frames import broadcast_if_small, deduplicate_by_doc_id, stage
from cartsignal.sources.frames import array_literal

_SIMHASH_BITS = 64
_WEIGHT_SCALE = 16


def find_benchmark_passages(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    radius: int = 14,
    blocks: int = 5,
) -> DataFrame:
    """Return each document's best matching window for each ``benchmark_df`` item (``item_id``, ``text``) it contains.

    Returns ``doc_id``, ``item_id``, ``similarity``, and the window's ``start`` and ``n_words``; ties go to the
    earliest window. A window matches if its fingerprint is within ``radius`` bits of the item's and its similarity
    is at least ``threshold``. Exact copies have equal fingerprints, and at similarity 0.8 they differ in about 10
    bits. ``blocks`` trades index size against selectivity and does not change the result.

    Words are lowercased sequences of letters and digits. Shingles are IDF-weighted over the items and counted once
    per occurrence. Null texts and items shorter than a shingle never match. Benchmark items are deduplicated.
    Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``, keeping the maximum text.
    Other columns are ignored.
    """
    if not 0 < threshold <= 1 or not 2 <= blocks <= _SIMHASH_BITS:
        raise ValueError(
            f"threshold must be above 0 and at most 1, and blocks from 2 to {_SIMHASH_BITS}"
        )
    texts_df = deduplicate_by_doc_id(docs_df).select("doc_id", "text")
    items_df, weights_df, unseen_weight = _compute_item_weights(
        benchmark_df, shingle_words
    )
    n_items, n_shingles, lengths = items_df.agg(
        F.count("*"), F.sum("length"), F.collect_set("length")
    ).first()
    weights_df = broadcast_if_small(weights_df, n_shingles or 0)
    lengths = sorted(lengths) or [1]

    spans_df = _find_candidate_spans(
        texts_df, weights_df, unseen_weight, shingle_words, lengths, threshold
    )
    windows_df = _fingerprint_windows(spans_df, lengths, threshold)
    candidates_df = _join_within_hamming_radius(
        windows_df, items_df, n_items, radius, blocks
    )

    candidate_items_df = candidates_df.join(
        broadcast_if_small(items_df.drop("fingerprint"), n_shingles or 0), "item"
    )
    window_terms = F.slice("terms", F.col("offset") + 1, F.col("length"))
    scored_df = candidate_items_df.join(spans_df, ["doc_id", "origin"]).select(
        "doc_id",
        "item_id",
        _weighted_jaccard(window_terms, F.col("item_terms")).alias("similarity"),
        (F.col("origin") + F.col("offset")).cast("long").alias("start"),
        (F.col("length") + shingle_words - 1).cast("long").alias("n_words"),
    )
    best_window = F.min(
        F.struct(-F.col("similarity"), "start", "n_words", "similarity")
    ).alias("best")
    matches_df = (
        scored_df.groupBy("doc_id", "item_id")
        .agg(best_window)
        .filter(F.col("best.similarity") >= threshold)
    )
    return stage(
        matches_df.select(
            "doc_id", "item_id", "best.similarity", "best.start", "best.n_words"
        ),
        "leaks",
    )


def flag_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, **kwargs
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag, sorted matching ``item_ids`` and best ``similarity``.

    ``kwargs`` are passed to :func:`find_benchmark_passages`. Clean documents have no item IDs and a null similarity.
    """
    matches_df = (
        find_benchmark_passages(docs_df, benchmark_df, **kwargs)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("item_id")).alias("item_ids"),
            F.max("similarity").alias("similarity"),
        )
    )
    return (
        docs_df.select("doc_id")
        .dropna()
        .distinct()
        .join(matches_df, "doc_id", "left")
        .select(
            "doc_id",
            F.col("similarity").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.lit([])).alias("item_ids"),
            "similarity",
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **kwargs
) -> DataFrame:
    """Return the documents with no match from :func:`find_benchmark_passages`, keeping all columns."""
    contaminated_df = find_benchmark_passages(docs_df, benchmark_df, **kwargs).select(
        "doc_id"
    )
    return deduplicate_by_doc_id(docs_df).join(
        broadcast_if_small(contaminated_df, contaminated_df.count()),
        "doc_id",
        "left_anti",
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0).alias(
        "words"
    )


def _explode_shingles(
    df: DataFrame, key_columns: list[str], shingle_words: int
) -> DataFrame:
    """Explode ``words`` into one row per shingle, with the key columns, ``position`` and the ``shingle`` hash."""
    n_shingles = F.greatest(F.size("words") - shingle_words + 1, F.lit(0))
    shingles = F.arrays_zip(
        *(
            F.slice("words", i + 1, n_shingles).alias(f"w{i}")
            for i in range(shingle_words)
        )
    )
    exploded_df = df.select(
        *key_columns, F.posexplode(shingles).alias("position", "run")
    )
    return exploded_df.select(
        *key_columns, "position", F.xxhash64("run").alias("shingle")
    )


def _collect_ordered_terms(*fields: str | Column) -> Column:
    return F.sort_array(
        F.collect_list(F.struct("position", F.struct(*fields).alias("term")))
    ).term


def _compute_item_weights(
    benchmark_df: DataFrame, shingle_words: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the items with their terms and fingerprints, the shingle IDF weights, and the unseen shingle weight."""
    words_df = (
        benchmark_df.select("item_id", _extract_words())
        .filter(F.size("words") >= shingle_words)
        .distinct()
    )
    words_df = stage(
        words_df.withColumn("item", F.monotonically_increasing_id()), "benchmark-words"
    )
    n_items = words_df.count()
    shingles_df = _explode_shingles(words_df, ["item", "item_id"], shingle_words)
    # Integer weights keep the sums, and therefore the fingerprints, exact.
    unseen_weight = math.ceil(_WEIGHT_SCALE * math.log1p(n_items))
    idf = F.least(
        F.ceil(_WEIGHT_SCALE * F.log1p(n_items / F.count_distinct("item"))),
        F.lit(unseen_weight),
    )
    weights_df = stage(
        shingles_df.groupBy("shingle").agg(idf.cast("int").alias("weight")),
        "shingle-weights",
    )

    items_df = shingles_df.join(weights_df, "shingle").groupBy("item", "item_id")
    items_df = items_df.agg(
        _collect_ordered_terms("shingle", "weight").alias("item_terms")
    )
    votes = F.aggregate(
        "item_terms", _init_simhash_counters(), _update_simhash_counters
    )
    items_df = items_df.withColumns(
        {
            "length": F.size("item_terms"),
            "fingerprint": _compute_simhash(_init_simhash_counters(), votes),
        }
    )
    return stage(items_df, "benchmark-items"), weights_df, unseen_weight


def _find_candidate_spans(
    texts_df: DataFrame,
    weights_df: DataFrame,
    unseen_weight: int,
    shingle_words: int,
    lengths: list[int],
    threshold: float,
) -> DataFrame:
    """Return the ``terms`` of the document spans that have enough benchmark shingles to match the shortest item.

    Spans are twice as long as the longest item and overlap by half. Each is assigned the windows that start in its
    first half, so a long document is distributed across many rows.
    """
    stride = lengths[-1]
    span_start = F.col("position") - F.col("position") % stride
    candidates_df = (
        _explode_shingles(
            texts_df.select("doc_id", _extract_words()), ["doc_id"], shingle_words
        )
        .join(weights_df, "shingle", "left_semi")
        .select(
            "doc_id",
            F.explode(F.array(span_start, span_start - stride)).alias("origin"),
        )
        .groupBy("doc_id", "origin")
        .count()
        .filter((F.col("origin") >= 0) & (F.col("count") / lengths[0] >= threshold))
        .groupBy("doc_id")
        .agg(F.collect_list("origin").alias("origins"))
    )
    candidates_df = stage(candidates_df, "suspect-documents")

    def extract_span(origin: Column) -> Column:
        words = F.slice("words", origin + 1, 2 * stride + shingle_words - 1)
        return F.struct(origin.alias("origin"), words.alias("words"))

    words_df = texts_df.join(
        broadcast_if_small(
            candidates_df, candidates_df.agg(F.sum(F.size("origins"))).first()[0] or 0
        ),
        "doc_id",
    )
    words_df = words_df.select("doc_id", "origins", _extract_words()).select(
        "doc_id", F.inline(F.transform("origins", extract_span))
    )
    term_fields = (
        "shingle",
        F.coalesce("weight", F.lit(unseen_weight)).alias("weight"),
        F.isnotnull("weight").alias("known"),
    )
    terms_df = _explode_shingles(words_df, ["doc_id", "origin"], shingle_words).join(
        weights_df, "shingle", "left"
    )
    return stage(
        terms_df.groupBy("doc_id", "origin").agg(
            _collect_ordered_terms(*term_fields).alias("terms")
        ),
        "suspect-stretches",
    )


def _init_simhash_counters() -> Column:
    return F.array_repeat(F.lit(0), _SIMHASH_BITS)


def _update_simhash_counters(votes: Column, term: Column) -> Column:
    """Add a shingle's weight to the counter of each bit set in its hash, and subtract it from the others."""
    return F.transform(
        votes,
        lambda counter, bit: counter
        + (2 * F.getbit(term.shingle, bit) - 1) * term.weight,
    )


def _compute_simhash(start_counters: Column, end_counters: Column) -> Column:
    """Compute the SimHash of a range of shingles from the cumulative counters at its start and end."""
    bits = F.zip_with(
        start_counters, end_counters, lambda start, end: (end > start).cast("long")
    )
    return F.aggregate(
        bits, F.lit(0).cast("long"), lambda acc, bit: F.shiftleft(acc, 1).bitwiseOR(bit)
    )


def _fingerprint_windows(
    spans_df: DataFrame, lengths: list[int], threshold: float
) -> DataFrame:
    """Return ``offset``, ``length`` and ``fingerprint`` for every item-sized window that could reach the threshold."""

    def compute_prefix_sums(initial: Column, merge) -> Column:
        def append_sum(acc: Column, term: Column) -> Column:
            return F.concat(acc, F.array(merge(F.element_at(acc, -1), term)))

        return F.aggregate("terms", F.array(initial), append_sum)

    hits, votes = F.col("hits"), F.col("votes")

    def build_windows_at(offset: Column) -> Column:
        def build_window(length: Column) -> Column:
            fingerprint = _compute_simhash(votes[offset], votes[offset + length])
            return F.struct(
                offset.alias("offset"),
                length.alias("length"),
                fingerprint.alias("fingerprint"),
            )

        def can_reach_threshold(length: Column) -> Column:
            return (
                F.get(hits, offset + length) - F.get(hits, offset)
            ) / length >= threshold

        return F.transform(
            F.filter(array_literal(lengths, "array<int>"), can_reach_threshold),
            build_window,
        )

    # Span rows are small but CPU-intensive, so set the partition count rather than let Spark size tasks by input.
    n_partitions = int(spans_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prefix_sums_df = spans_df.repartition(n_partitions, "doc_id", "origin").withColumns(
        {
            "hits": compute_prefix_sums(
                F.lit(0), lambda acc, term: acc + term.known.cast("int")
            ),
            "votes": compute_prefix_sums(
                _init_simhash_counters(), _update_simhash_counters
            ),
        }
    )
    offsets = F.sequence(F.lit(0), F.lit(lengths[-1] - 1))
    return prefix_sums_df.select(
        "doc_id", "origin", F.inline(F.flatten(F.transform(offsets, build_windows_at)))
    )


def _join_within_hamming_radius(
    windows_df: DataFrame, items_df: DataFrame, n_items: int, radius: int, blocks: int
) -> DataFrame:
    """Join each window to every ``item`` of the same length whose fingerprint differs in at most ``radius`` bits.

    Two such fingerprints differ in at most ``radius // blocks`` bits of at least one block, so each item is indexed
    under all block values within that Hamming distance of its own.
    """
    block_ranges = list(
        pairwise(_SIMHASH_BITS * block // blocks for block in range(blocks + 1))
    )
    flip_masks = [
        {"block": block, "flip": sum(1 << bit for bit in bits)}
        for block, (low, high) in enumerate(block_ranges)
        for distance in range(radius // blocks + 1)
        for bits in combinations(range(high - low), distance)
    ]
    block_values = F.array(
        *(
            F.shiftright("fingerprint", low).bitwiseAND((1 << high - low) - 1)
            for low, high in block_ranges
        )
    )
    index_df = items_df.select(
        "*",
        F.inline(array_literal(flip_masks, "array<struct<block: int, flip: long>>")),
    ).select(
        "item",
        "length",
        "block",
        block_values[F.col("block")].bitwiseXOR(F.col("flip")).alias("value"),
        F.col("fingerprint").alias("item_fingerprint"),
    )
    return (
        windows_df.select("*", F.posexplode(block_values).alias("block", "value"))
        .join(
            broadcast_if_small(index_df, n_items * len(flip_masks)),
            ["length", "block", "value"],
        )
        .filter(
            F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
            <= radius
        )
        .select("doc_id", "origin", "offset", "item")
        .distinct()
    )


def _weighted_jaccard(window_terms: Column, item_terms: Column) -> Column:
    """Compute the weighted Jaccard similarity of two term multisets: intersection weight over union weight."""

    def accumulate_weights(acc: Column, term: Column) -> Column:
        # Item terms sort after window terms with the same shingle, and each consumes one unmatched window term, if any.
        n_unmatched = F.when(term.shingle == acc.shingle, acc.waiting).otherwise(0)
        is_matched = term.of_item & (n_unmatched > 0)
        return F.struct(
            term.shingle.alias("shingle"),
            F.when(term.of_item, n_unmatched - 1)
            .otherwise(n_unmatched + 1)
            .alias("waiting"),
            (acc.shared + F.when(is_matched, term.weight).otherwise(0)).alias("shared"),
            (acc.either + F.when(is_matched, 0).otherwise(term.weight)).alias("either"),
        )

    def tag_source(terms: Column, is_item: bool) -> Column:
        def tag_term(term: Column) -> Column:
            return F.struct(
                term.shingle.alias("shingle"),
                F.lit(is_item).alias("of_item"),
                term.weight.alias("weight"),
            )

        return F.transform(terms, tag_term)

    initial = F.struct(F.lit(None), F.lit(0), F.lit(0), F.lit(0))
    initial = initial.cast(
        "struct<shingle: long, waiting: int, shared: long, either: long>"
    )
    sorted_terms = F.sort_array(
        F.concat(tag_source(window_terms, False), tag_source(item_terms, True))
    )
    return F.aggregate(
        sorted_terms, initial, accumulate_weights, lambda acc: acc.shared / acc.either
    )
