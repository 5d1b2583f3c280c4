"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, 2012).

If at most ``slack`` of a set's shingles can be missing from a similar set, any ``slack + k`` of them must include
``k`` matches. Each set uses its rarest shingles as its prefix, and chooses the ``k`` that best balances reading more
posting lists against verifying fewer candidates. Only pairs with at least ``k`` matches are verified.

Duplicates are never expanded into row pairs, and identical sets are deduplicated before the join. Likely
near-duplicates are first compared with one central set. Those linked to it form a *core*, whose remaining internal
links cannot change the connected components. The rest of the join runs on *cells*, which are groups of sets of
bounded size: Spark generates candidate cell pairs, and tasks verify each pair by matrix multiplication.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal.llm.batches import (
    Words,
    group_sums,
    group_member_indices,
    splitmix64_mix,
    sizes_to_offsets,
    to_lists,
)
from cartsignal.llm.components import find_connected_components
from cartsignal.llm.frames import (
    broadcast_if_small,
    deduplicate_by_doc_id,
    stage,
    with_measures,
)
from cartsignal.operators.salting import (
    salted_join_totals,
    aggregate_with_salt_mask,
    with_totals,
)
from cartsignal.sources.scratch import materialize_and_clean_up

_CELL_SHINGLES = 1 << 18
_POSTINGS_PER_TASK = 2000
_MATRIX_COLUMNS = 8192


@dataclass(frozen=True)
class _Similarity:
    shingle_words: int
    numerator: int
    denominator: int

    def reached(self, part, total):
        """Check whether part / total meets the threshold using exact integer arithmetic. Accepts arrays or columns."""
        return self.denominator * part >= self.numerator * total

    def slack(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum number of a set's shingles that can be missing from a similar set."""
        return size * (self.denominator - self.numerator) // self.denominator

    def slack_upwards(self, size: np.ndarray) -> np.ndarray:
        """Return the slack against a set of equal or larger size. Only the smaller set of a pair probes the index."""
        return (
            size
            * (self.denominator - self.numerator)
            // (self.denominator + self.numerator)
        )


def link_similar(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    cell_sets: int = 512,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its
    connected component. ``count_links`` adds ``n_links``, the number of other documents it is directly linked to.
    This also requires finding the links within cores, which is quadratic in core size. ``cell_sets`` is the target
    number of sets per cell and does not affect the result. Other columns are ignored.

    Words are split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A text shorter
    than a shingle counts as one shingle. A null text or one without words has no shingles and no links. Rows with a
    null ``doc_id`` are dropped, and duplicate ids keep the row with the lexicographically greatest text.
    """
    components = _build_similarity_components(
        deduplicate_by_doc_id(docs), shingle_words, threshold, count_links, cell_sets
    )
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    cell_sets: int = 512,
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`link_similar` component, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)

    def find_duplicate_ids() -> DataFrame:
        return (
            _build_similarity_components(
                docs, shingle_words, threshold, False, cell_sets
            )
            .filter("component_id != doc_id")
            .select("doc_id")
        )

    duplicate_ids = materialize_and_clean_up(find_duplicate_ids, "near-duplicates")
    return docs.join(
        broadcast_if_small(duplicate_ids, duplicate_ids.count()), "doc_id", "left_anti"
    )


def _build_similarity_components(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    count_links: bool,
    cell_sets: int,
) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words must be positive"
        )
    similarity = _Similarity(
        shingle_words, *Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "size long, fingerprint binary, slack long, sample long, fewest_shared long, indexed array<long>"
    signatures = with_measures(
        texts, lambda: lambda chunk: _compute_set_signatures(chunk, similarity), schema
    )
    signatures = stage(signatures.drop("text"), "shingle-sets")

    agg_exprs = F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
    distinct_sets = stage(
        aggregate_with_salt_mask(signatures, "fingerprint", "doc_id", *agg_exprs),
        "distinct-sets",
    )
    representatives = broadcast_if_small(
        distinct_sets.select("set_id", "copies"), distinct_sets.count()
    )
    sets = signatures.withColumnRenamed("doc_id", "set_id").join(
        representatives, "set_id"
    )
    prefixes = _choose_prefixes(sets)
    cores = (
        prefixes.select("set_id").limit(0)
        if count_links
        else _find_core_members(texts, prefixes, similarity)
    )
    prefixes = _assign_cells(prefixes, cores, cell_sets)
    links = _verify(
        texts, prefixes, _find_candidate_cell_pairs(prefixes, similarity), similarity
    )

    degrees = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    edges = links.select("set_id", "root").union(
        prefixes.filter("in_core").select("set_id", "smallest_id")
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "set_id")
    set_results = distinct_sets.join(degrees, "set_id", "left").join(
        roots, "set_id", "left"
    )
    has_words = F.col("size") > 0
    return salted_join_totals(
        signatures.select("doc_id", "size", "fingerprint"),
        set_results,
        "fingerprint",
        "doc_id",
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(has_words, F.coalesce("root", "set_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        F.when(has_words, F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .otherwise(0)
        .alias("n_links"),
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the offsets that delimit the texts."""
    words = Words(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_idx, position = group_member_indices(shingle_counts)
    hashes = words.hash_windows(text_idx, position, shingle_words)
    offsets = sizes_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = (position == 0) | (hashes != np.roll(hashes, 1))
    return hashes[is_first_occurrence], sizes_to_offsets(
        group_sums(is_first_occurrence, offsets)
    )


def _extra_prefix_length(size: np.ndarray) -> np.ndarray:
    """Return how many hashes to index beyond the slack, so prefix selection has rare ones to choose from."""
    return size // 10 + 8


def _compute_set_signatures(texts: pa.Array, similarity: _Similarity) -> dict:
    """Compute each set's size, fingerprint and smallest hashes. Only these hashes are indexed.

    The ``extra_length`` smallest hashes common to two similar sets fall within the larger set's indexed hashes and
    the smaller set's first ``sample`` hashes, so at most ``slack`` of that sample are missing from that index.
    A set that is similar to another therefore shares at least ``fewest_shared`` of its indexed hashes.
    """
    hashes, offsets = _shingle_sets(texts, similarity.shingle_words)
    size = np.diff(offsets)
    extra_length = _extra_prefix_length(size)
    min_overlap = size - similarity.slack(size)
    indexed_counts = np.minimum(similarity.slack(size) + extra_length, size)
    set_idx, rank = group_member_indices(indexed_counts)
    unsigned = hashes.view(np.uint64)
    fingerprints = np.column_stack(
        [group_sums(unsigned, offsets), group_sums(splitmix64_mix(unsigned), offsets)]
    )
    return {
        "size": size,
        "fingerprint": [row.tobytes() for row in fingerprints],
        "slack": similarity.slack_upwards(size),
        "sample": np.minimum(similarity.slack_upwards(size) + extra_length, size),
        "fewest_shared": np.minimum(_extra_prefix_length(min_overlap), min_overlap),
        "indexed": to_lists(
            hashes[offsets[set_idx] + rank], sizes_to_offsets(indexed_counts)
        ),
    }


def _choose_prefixes(sets: DataFrame) -> DataFrame:
    """Return the ``shared`` shingles, ``prefix`` and required match count (``needed``) for each candidate set."""
    postings = sets.select(
        "set_id", "sample", F.posexplode("indexed").alias("rank", "shingle")
    )
    postings = postings.select(
        "set_id", "shingle", (F.col("rank") < F.col("sample")).alias("sampled")
    )
    shingle_stats = aggregate_with_salt_mask(
        postings,
        "shingle",
        "set_id",
        F.count("*").alias("holders"),
        F.min("set_id").alias("first"),
    )
    shared = salted_join_totals(
        postings,
        stage(shingle_stats.filter("holders > 1"), "shared-shingles"),
        "shingle",
        "set_id",
    )
    shared = stage(shared, "shared-postings")
    candidates = (
        shared.groupBy("set_id")
        .count()
        .join(sets.drop("indexed", "fingerprint"), "set_id")
    )
    candidates = candidates.filter("count >= fewest_shared")
    shared_by_set = (
        shared.join(candidates, "set_id")
        .groupBy("set_id", "size", "slack", "sample", "copies")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("holders", "shingle", "sampled", "first"))
            ).alias("shared"),
            F.mode("first", deterministic=True).alias("leader"),
        )
    )

    # Unshared shingles implicitly start the prefix. They need no lookup, and each consumes one unit of slack.
    rarest_first = F.filter("shared", lambda entry: entry.sampled)
    remaining_slack = F.col("slack") - (F.col("sample") - F.size("rarest_first"))
    # A set's leader is the most frequent minimum set id across its shared shingles. The set is grouped under that
    # leader only if the leader's shingle count is at least a third of the sample size.
    resemblance = F.size(
        F.filter("shared", lambda entry: entry.first == F.col("leader"))
    ) / F.col("sample")
    prefixes = (
        shared_by_set.withColumn("rarest_first", rarest_first)
        .withColumns({"slack": remaining_slack, "resemblance": resemblance})
        .withColumn(
            "length", F.when(F.col("slack") >= 0, _optimal_prefix_length()).otherwise(0)
        )
        .select(
            "set_id",
            "size",
            "copies",
            "shared",
            F.slice("rarest_first", 1, F.col("length")).alias("prefix"),
            F.greatest(F.col("length") - F.col("slack"), F.lit(1)).alias("needed"),
            "resemblance",
            F.when(3 * F.col("resemblance") >= 1, F.col("leader"))
            .otherwise(F.col("set_id"))
            .alias("leader"),
        )
    )
    return stage(prefixes, "prefixes")


def _optimal_prefix_length() -> Column:
    """Return the prefix length with the lowest estimated cost: postings read, plus the set size per candidate.

    A candidate must match ``length - slack`` postings, so there are at most ``postings / (length - slack)`` candidates.
    """

    def extend_prefix(acc: Column, entry: Column) -> Column:
        length = acc.length + 1
        postings = acc.postings + entry.holders - 1
        min_matches = length - F.col("slack")
        estimate = F.struct(
            (postings * (1 + F.col("size") / min_matches)).alias("cost"),
            length.alias("length"),
        )
        best = F.least(acc.best, F.when(min_matches > 0, estimate))
        return F.struct(
            length.alias("length"), postings.alias("postings"), best.alias("best")
        )

    initial = F.struct(F.lit(0), F.lit(0), F.lit(None))
    initial = initial.cast(
        "struct<length: int, postings: long, best: struct<cost: double, length: int>>"
    )
    return F.aggregate(
        "rarest_first", initial, extend_prefix, lambda acc: acc.best.length
    )


def _with_shingles(
    sets: DataFrame, texts: DataFrame, similarity: _Similarity
) -> DataFrame:
    """Add each set's full ``shingles`` array. If the set ids fit in a broadcast, only their texts are shuffled."""

    def compute_shingles(chunk: pa.Array) -> dict:
        return {"shingles": to_lists(*_shingle_sets(chunk, similarity.shingle_words))}

    sets = stage(sets, "sets-to-verify")
    set_ids = broadcast_if_small(sets.select("set_id"), sets.count())
    with_text = (
        texts.withColumnRenamed("doc_id", "set_id")
        .join(set_ids, "set_id", "left_semi")
        .join(sets, "set_id")
    )
    return with_measures(
        with_text, lambda: compute_shingles, "shingles array<long>"
    ).drop("text")


def _find_core_members(
    texts: DataFrame, prefixes: DataFrame, similarity: _Similarity
) -> DataFrame:
    """Return each leader group's centre (the set with the highest ``resemblance``) and the members linked to it."""

    @F.arrow_udf("boolean")
    def is_similar_udf(sets: pa.Array, centres: pa.Array) -> pa.Array:
        return pa.array(
            [
                _is_similar_pair(member, centre, similarity)
                for member, centre in zip(sets, centres)
            ],
            pa.bool_(),
        )

    agg_exprs = F.count("*").alias("followers"), F.max(
        F.struct("resemblance", "set_id")
    ).set_id.alias("centre")
    members = with_totals(prefixes, "leader", "set_id", *agg_exprs).filter(
        "followers > 1"
    )
    members = members.select(
        "set_id", "centre", "needed", F.col("prefix.shingle").alias("prefix")
    )
    sets = _with_shingles(members, texts, similarity)
    sets = stage(
        sets.select(
            "set_id", "centre", F.struct("needed", "prefix", "shingles").alias("own")
        ),
        "families",
    )
    centre_set = F.first(
        F.when(F.col("set_id") == F.col("centre"), F.col("own")), ignorenulls=True
    )
    paired = with_totals(sets, "centre", "set_id", centre_set.alias("of_centre"))
    return stage(
        paired.select("set_id", is_similar_udf("own", "of_centre").alias("linked")),
        "cores",
    ).filter("linked")


def _is_similar_pair(
    left: pa.StructScalar, right: pa.StructScalar, similarity: _Similarity
) -> bool:
    """Check whether two sets are identical, or pass both the smaller set's prefix filter and the Jaccard threshold."""
    probe, indexed = sorted([left, right], key=lambda side: len(side["shingles"]))
    smaller = probe["shingles"].values
    larger = indexed["shingles"].values
    if pc.is_in(larger, probe["prefix"].values).true_count < probe["needed"].as_py():
        return smaller.equals(larger)
    overlap = pc.is_in(larger, smaller).true_count
    return similarity.reached(overlap, len(smaller) + len(larger) - overlap)


def _assign_cells(prefixes: DataFrame, cores: DataFrame, cell_sets: int) -> DataFrame:
    """Hash-partition each leader group's core and non-core sets into cells. The layout does not affect the result.

    Candidates are generated between *units*: either a whole core of ``parts`` cells, or a single non-core cell. A
    unit is ``settled`` if it needs no internal comparisons. Cells with more shingles get higher ids.
    """
    flagged = prefixes.join(
        cores.select("set_id", F.lit(True).alias("in_core")), "set_id", "left"
    )
    flagged = flagged.fillna({"in_core": False})
    agg_exprs = (
        F.count("*").alias("sets"),
        F.sum("size").alias("shingles"),
        F.min("set_id").alias("smallest_id"),
    )
    num_cells = F.ceil(
        F.greatest(F.col("sets") / cell_sets, F.col("shingles") / _CELL_SHINGLES)
    )
    in_core = F.col("in_core")
    cell_idx = F.pmod(F.hash("set_id"), num_cells)
    size_bits = F.shiftleft(F.ceil(F.log2(F.col("shingles") / num_cells)), 56)
    unit_id = size_bits + F.shiftrightunsigned(
        F.xxhash64("leader", F.when(~in_core, cell_idx)), 8
    )
    assigned = with_totals(
        flagged, ["leader", "in_core"], "set_id", *agg_exprs
    ).withColumns(
        {
            "unit": unit_id,
            "cell": unit_id + F.when(in_core, cell_idx).otherwise(0),
            "parts": F.when(in_core, num_cells).otherwise(1),
            "settled": in_core | (F.col("sets") == 1),
        }
    )
    return stage(assigned.drop("leader", "resemblance", "sets", "shingles"), "cells")


def _find_candidate_cell_pairs(
    prefixes: DataFrame, similarity: _Similarity
) -> DataFrame:
    """Return the distinct cell pairs that pass the size and prefix filters, ordered so that ``cell >= other``."""

    def aggregate_by_unit(entries_col: str, *extra_aggs: Column) -> DataFrame:
        postings = prefixes.select(
            "unit", "parts", "settled", "size", "needed", F.inline(entries_col)
        )
        return postings.groupBy("unit", "parts", "settled", "shingle", "holders").agg(
            F.min("size").alias("smallest"), F.max("size").alias("largest"), *extra_aggs
        )

    def explode_cell_ids(side: str) -> Column:
        return F.explode(
            F.sequence(
                f"{side}.unit", F.col(f"{side}.unit") + F.col(f"{side}.parts") - 1
            )
        )

    # Salt long posting lists to spread them across tasks, and replicate each probe for every salt value.
    num_salts = F.ceil(F.col("holders") / _POSTINGS_PER_TASK)
    probes = aggregate_by_unit("prefix", F.min("needed").alias("needed"))
    probes = probes.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).alias("probe")
    index = (
        aggregate_by_unit("shared")
        .withColumn("salt", F.pmod(F.xxhash64("unit"), num_salts))
        .alias("index")
    )
    return (
        probes.join(index, ["shingle", "salt"])
        .filter(
            "probe.smallest <= index.largest AND NOT (probe.settled AND probe.unit = index.unit)"
        )
        .filter(similarity.reached(F.col("probe.largest"), F.col("index.smallest")))
        .groupBy("probe.unit", "probe.parts", "index.unit", "index.parts")
        .agg((F.count("*") >= F.min("needed")).alias("enough"))
        .filter("enough")
        .select(explode_cell_ids("probe").alias("cell"), "index.unit", "index.parts")
        .select("cell", explode_cell_ids("index").alias("other"))
        .select(
            F.greatest("cell", "other").alias("cell"),
            F.least("cell", "other").alias("other"),
        )
        .distinct()
    )


def _verify(
    texts: DataFrame, prefixes: DataFrame, pairs: DataFrame, similarity: _Similarity
) -> DataFrame:
    """Verify each cell pair, returning ``set_id``, local ``root`` and document count (``links``) per linked set."""
    pairs = stage(pairs, "cell-pairs")
    cell_ids = pairs.select(
        F.explode(F.array("cell", "other")).alias("cell")
    ).distinct()
    candidates = prefixes.join(cell_ids, "cell").withColumn(
        "prefix", F.col("prefix.shingle")
    )
    sets = _with_shingles(
        candidates.select("cell", "set_id", "copies", "needed", "prefix"),
        texts,
        similarity,
    )
    sets_agg = F.collect_list(
        F.struct("set_id", "copies", "needed", "prefix", "shingles")
    ).alias("sets")
    cells = stage(sets.groupBy("cell").agg(sets_agg), "cell-contents")

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            comparisons = [
                [(a, b), (b, a)] if b.is_valid else [(a, a)]
                for a, b in zip(*batch.columns)
            ]
            yield pa.concat_batches(
                [
                    _find_cell_links(a.values, b.values, similarity)
                    for a, b in chain(*comparisons)
                ]
            )

    # Only the smaller cell of a pair is replicated in the shuffle. Self-pairs get a join key that matches nothing.
    paired_cells = (
        pairs.withColumn(
            "other",
            F.when(F.col("other") == F.col("cell"), -1 - F.col("cell")).otherwise(
                F.col("other")
            ),
        )
        .join(cells.toDF("other", "other_sets"), "other", "left")
        .join(cells, "cell")
        .select("sets", "other_sets")
    )
    return stage(
        paired_cells.mapInArrow(verify_batches, "set_id long, root long, links long"),
        "links",
    )


def _find_cell_links(
    probes: pa.StructArray, targets: pa.StructArray, similarity: _Similarity
) -> pa.RecordBatch:
    """Find links from probe sets to target sets that sort later by (size, id), so each link is found once."""
    probe_ids, target_ids = (
        cell.field("set_id").to_numpy() for cell in (probes, targets)
    )
    probe_sets = probes.field("shingles")
    target_sets = targets.field("shingles")
    probe_size, target_size = (
        cell.value_lengths().to_numpy().astype(np.int64)
        for cell in (probe_sets, target_sets)
    )
    probe_size = probe_size[:, None]

    candidates = (probe_size < target_size) | (
        (probe_size == target_size) & (probe_ids[:, None] < target_ids)
    )
    candidates &= similarity.reached(probe_size, target_size)
    candidates &= (
        _intersection_sizes(probes.field("prefix"), target_sets)
        >= probes.field("needed").to_numpy()[:, None]
    )
    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    overlaps = np.zeros(candidates.shape, np.int64)
    overlaps[np.ix_(rows, columns)] = _intersection_sizes(
        probe_sets.take(rows), target_sets.take(columns)
    )
    is_linked = candidates & similarity.reached(
        overlaps, probe_size + target_size - overlaps
    )

    nodes, node_idx = np.unique(
        np.concatenate([probe_ids, target_ids]), return_inverse=True
    )
    doc_counts = [
        is_linked @ targets.field("copies").to_numpy(),
        probes.field("copies").to_numpy() @ is_linked,
    ]
    link_counts = np.bincount(node_idx, np.concatenate(doc_counts)).astype(np.int64)
    row_idx, col_idx = np.nonzero(is_linked)
    roots = _find_local_roots(
        len(nodes), node_idx[row_idx], node_idx[len(probe_ids) + col_idx]
    )
    return pa.record_batch(
        {"set_id": nodes, "root": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    vocabulary = left.flatten().unique()
    vocabulary = vocabulary.filter(pc.is_in(vocabulary, right.flatten()))
    coordinates = []
    for sets in (left, right):
        col_idx = pc.index_in(sets.flatten(), vocabulary).fill_null(-1).to_numpy()
        coordinates.append(
            (
                len(sets),
                np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy()),
                col_idx,
            )
        )

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(vocabulary), _MATRIX_COLUMNS):
        width = min(_MATRIX_COLUMNS, len(vocabulary) - start)
        matrices = []
        for height, row_idx, col_idx in coordinates:
            in_range = (col_idx >= start) & (col_idx < start + width)
            matrices.append(np.zeros((height, width), np.float32))
            matrices[-1][row_idx[in_range], col_idx[in_range] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def _find_local_roots(nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges between ``left`` and ``right``."""
    roots = np.arange(nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
