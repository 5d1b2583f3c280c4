"""Segment words into SentencePiece ids in Spark SQL, using joins and an array aggregate.

Spark evaluates ``aggregate`` in interpreted mode, so as much as possible is precomputed per edge, where codegen
applies. A path is a single array: its score, followed by a negative *token* value per piece that encodes the piece's
end offset and id. The greater of two such arrays is the better path, and no backpointers are needed.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal.llm.pieces import MERGE_BASE, Vocabulary
from cartsignal.sources.frames import array_literal, create_small_df

_ID_BITS = 24

# Most edges are at most this long, so their arrays are built at the exact size rather than sliced from a full one.
_SHORT_PIECE_LENGTH = 3

# Token values are below this offset, so they sort below any merge or score sum. They fit exactly in a double.
_TOKEN_TERM_OFFSET = -(1 << 52)


def id_type(vocabulary: Vocabulary) -> np.dtype:
    """Return the dtype used to pack token ids into a word's binary ``ids`` column."""
    return np.dtype(">u2" if len(vocabulary.surfaces) <= 1 << 16 else ">u4")


def segment_words(
    words_df: DataFrame, vocabulary: Vocabulary, key_cols: list[str], payload_col: str
) -> DataFrame:
    """Segment each ``word`` and return its packed token ``ids``.

    ``key_cols`` uniquely identify a row and include ``word``. Input already partitioned by them is not shuffled.
    ``payload_col`` is a pass-through column, stored only on the word's first edge.
    """
    rows = [
        {"piece": piece, "id": vocabulary.ids[piece], "score": score}
        for piece, score in vocabulary.scores.items()
    ]
    score_type = "array<long>" if vocabulary.is_bpe else "double"
    # Safe to broadcast: the piece table scales with the model file, not the corpus.
    pieces_df = F.broadcast(
        create_small_df(
            words_df.sparkSession, rows, f"piece string, id long, score {score_type}"
        )
    )

    start = F.col("start")
    end = F.col("end")
    max_piece_length = max(map(len, vocabulary.scores))
    edges_df = (
        words_df.withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.greatest(end - max_piece_length, F.lit(0)), end - 1)
            ),
        )
        .withColumn("piece", F.substring("word", start + 1, end - start))
        .join(pieces_df, "piece", "left")
        .filter(F.col("id").isNotNull() | (end == start + 1))
        .withColumn(
            "edge",
            F.struct(
                end, start, _edge_terms(vocabulary, max_piece_length).alias("terms")
            ),
        )
        .withColumn(payload_col, F.when(end == 1, F.col(payload_col)))
    )
    lattices_df = edges_df.groupBy(*key_cols).agg(
        F.sort_array(F.collect_list("edge")).alias("edges"),
        F.first(payload_col, ignorenulls=True).alias(payload_col),
    )
    tokens = F.filter(_viterbi(vocabulary), lambda term: term <= _TOKEN_TERM_OFFSET)
    hex_ids = F.transform(
        tokens,
        lambda token: _hex_ids(_TOKEN_TERM_OFFSET - token.cast("long"), vocabulary),
    )
    return lattices_df.select(
        *key_cols, payload_col, F.unhex(F.array_join(hex_ids, "")).alias("ids")
    )


def _edge_terms(vocabulary: Vocabulary, max_piece_length: int) -> Column:
    """Build an edge's path terms: its token, plus its unigram score or its BPE merges shifted to its word offset."""
    token = (
        _TOKEN_TERM_OFFSET
        - F.shiftleft(F.col("end").cast("long"), _ID_BITS)
        - F.coalesce("id", F.lit(vocabulary.unknown_id))
    )
    if not vocabulary.is_bpe:
        return F.array(F.coalesce("score", F.lit(vocabulary.unknown_score)), token)
    merges = [
        F.get("score", i) - F.col("start") * MERGE_BASE
        for i in range(max_piece_length - 1)
    ]
    length = F.col("end") - F.col("start")
    terms = F.when(length == 1, F.array(token))
    for n_merges in range(1, min(_SHORT_PIECE_LENGTH, max_piece_length)):
        terms = terms.when(length == n_merges + 1, F.array(token, *merges[:n_merges]))
    return terms.otherwise(F.slice(F.array(token, *merges), 1, length))


def _viterbi(vocabulary: Vocabulary) -> Column:
    """Find the best path through a word by aggregating its edges, sorted by end and start.

    In the state, ``settled`` holds the best path to each earlier position and ``leader`` the best path so far to the
    current one. The single-character edge is always the last edge to a position, so it finalises that position.
    """
    empty_path = (
        F.lit([]).cast("array<long>") if vocabulary.is_bpe else F.lit([0.0, 0.0])
    )
    null_path = F.lit(None).cast(
        "array<long>" if vocabulary.is_bpe else "array<double>"
    )

    def build_state(best_paths: Column, current_best: Column) -> Column:
        return F.struct(best_paths.alias("settled"), current_best.alias("leader"))

    def extend_path(path: Column, edge: Column, has_merges: bool) -> Column:
        if vocabulary.is_bpe:
            # In interpreted mode, flatten is much faster than concat. A new token is the smallest term, so needs no sort.
            terms = F.flatten(F.array(path, edge.terms))
            return F.sort_array(terms, asc=False) if has_merges else terms
        score = F.array(path[0] + edge.terms[0], edge.end - edge.start)
        return F.concat(score, F.slice(path, 3, F.size(path)), F.array(edge.terms[1]))

    def relax_edge(state: Column, edge: Column) -> Column:
        def select_best_path(has_merges: bool) -> Column:
            return F.greatest(
                state.leader, extend_path(state.settled[edge.start], edge, has_merges)
            )

        pending_state = build_state(state.settled, select_best_path(has_merges=True))
        finalised_state = build_state(
            F.array_append(state.settled, select_best_path(has_merges=False)), null_path
        )
        return F.when(edge.end - edge.start > 1, pending_state).otherwise(
            finalised_state
        )

    return F.element_at(
        F.aggregate(
            "edges", build_state(F.array(empty_path), null_path), relax_edge
        ).settled,
        -1,
    )


def _hex_ids(end_and_id: Column, vocabulary: Vocabulary) -> Column:
    """Hex-encode a token's id, using byte fallback for an unknown character if the model supports it."""
    hex_width = 2 * id_type(vocabulary).itemsize
    token_id = end_and_id.bitwiseAND((1 << _ID_BITS) - 1)
    token_hex = F.lpad(F.hex(token_id), hex_width, "0")
    if not vocabulary.byte_ids:
        return token_hex
    byte_id_lookup = array_literal(
        [f"{byte_id:0{hex_width}x}" for byte_id in vocabulary.byte_ids], "array<string>"
    )
    character = F.substring("word", F.shiftright(end_and_id, _ID_BITS).cast("int"), 1)
    hex_bytes = F.regexp_extract_all(F.hex(character), F.lit(".."), 0)
    fallback_hex = F.array_join(
        F.transform(
            hex_bytes, lambda byte: byte_id_lookup[F.conv(byte, 16, 10).cast("int")]
        ),
        "",
    )
    return F.when(token_id == vocabulary.unknown_id, fallback_hex).otherwise(token_hex)
