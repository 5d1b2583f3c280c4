"""Load SentencePiece models as scored pieces, so that tokenization becomes a best-path search over a lattice.

In a unigram model, a path's score is the sum of its pieces' log probabilities.

A BPE model repeatedly merges the best-ranked adjacent pair, taking the leftmost on ties. Summing ranks would not
reproduce its output. However, each piece is always built by the same merges, so a path corresponds to a set of
merges, and BPE produces the path whose merge list, sorted best first, is lexicographically greatest. That list is the
score. Like a sum, it preserves the order of two paths extended by the same piece, which is all Viterbi requires.

Ties are broken in favour of the path with the longer last piece.
"""

import os
import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from cartsignal.llm.batches import to_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"

# Longer spans with no safe split point are segmented in chunks of this size. No text is lost,
# but the pieces next to a forced split may differ from the tokenizer's output.
MAX_WORD_BYTES = 1024

# A merge is encoded as the digits (rank, end, length) in this base, then negated so that greater is better.
MERGE_BASE = 1 << 12

_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0

# Bit flags for where a byte trigram occurs within any piece.
_ANYWHERE, _AT_START, _AT_END = 1, 2, 4

Score = float | list[int]


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary, with whitespace markers replaced by plain spaces.

    ``surfaces`` maps each id to its decoded bytes. ``byte_ids`` maps each byte to its fallback id, and is empty if the
    model encodes unknown characters as ``unknown_id`` instead. Unless ``rewrites`` is set, the only normalisation
    is prepending a space when ``adds_space`` is set.
    """

    model: bytes
    is_bpe: bool
    ids: dict[str, int]
    scores: dict[str, Score]
    unknown_id: int
    unknown_score: Score
    byte_ids: list[int]
    surfaces: list[bytes]
    adds_space: bool
    rewrites: bool


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a unigram or BPE model file. Defaults to ``DEFAULT_MODEL`` in the ``$TOKENIZER_DIR`` directory."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
    ) as file:
        model_bytes = file.read()
    model = ModelProto.FromString(model_bytes)
    piece_types = ModelProto.SentencePiece
    if model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("only unigram and BPE models are supported")
    if model.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError("models that put the space after a word are not supported")
    if any(
        piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for piece in model.pieces
    ):
        raise ValueError("models with user-defined or unused pieces are not supported")

    ids, scores, byte_ids, surfaces = {}, {}, {}, []
    for piece_id, piece in enumerate(model.pieces):
        surface = b""
        if piece.type == piece_types.NORMAL:
            text = piece.piece.replace(_SPACE_MARK, " ")
            ids[text], scores[text], surface = piece_id, piece.score, text.encode()
        elif piece.type == piece_types.BYTE:
            surface = bytes.fromhex(piece.piece[3:5])
            byte_ids[surface] = piece_id
        elif piece.type == piece_types.UNKNOWN:
            unknown_id = piece_id
            surface = model.trainer_spec.unk_surface.encode()
        surfaces.append(surface)
    if not byte_ids and not scores.keys() >= set("".join(scores)):
        raise ValueError(
            "a model without byte pieces needs a piece for each character that its pieces hold"
        )

    is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
    return Vocabulary(
        model=model_bytes,
        is_bpe=is_bpe,
        ids=ids,
        scores=_build_merge_lists(scores) if is_bpe else scores,
        unknown_id=unknown_id,
        unknown_score=[] if is_bpe else min(scores.values()) - _UNKNOWN_PENALTY,
        byte_ids=[byte_ids[byte] for byte in sorted(byte_ids)],
        surfaces=surfaces,
        adds_space=model.normalizer_spec.add_dummy_prefix,
        rewrites=bool(model.normalizer_spec.precompiled_charsmap)
        or model.normalizer_spec.remove_extra_whitespaces,
    )


def _build_merge_lists(scores: dict[str, float]) -> dict[str, list[int]]:
    """Return the merges that build each piece, best first. Pieces unreachable by merging are omitted."""
    rank_by_score = {
        score: index
        for index, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    merges_by_piece = {}
    for piece in scores:
        boundaries, merges = list(range(len(piece) + 1)), []
        while candidates := [
            (rank_by_score[scores[piece[start:end]]], end, end - start, middle)
            for start, middle, end in zip(boundaries, boundaries[1:], boundaries[2:])
            if piece[start:end] in scores
        ]:
            rank, end, length, middle = min(candidates)
            boundaries.remove(middle)
            merges.append(-((rank * MERGE_BASE + end) * MERGE_BASE + length))
        if any(earlier < later for earlier, later in pairwise(merges)):
            raise ValueError(
                f"the BPE piece {piece!r} holds a merge that outranks one of its own parts"
            )
        if len(boundaries) == 2:
            merges_by_piece[piece] = merges
    return merges_by_piece


class WordSplitter:
    """Applies the model's normalisation and splits texts at boundaries that no piece can span.

    Segmenting the resulting "words" independently gives the same result as segmenting the whole text.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._processor = (
            SentencePieceProcessor(model_proto=vocabulary.model)
            if vocabulary.rewrites
            else None
        )
        self._lead = " " if vocabulary.adds_space else ""
        trigram_flags = np.zeros((256, 256, 256), np.uint8)
        for piece in (tuple(piece.encode()) for piece in vocabulary.scores):
            for trigram in zip(piece, piece[1:], piece[2:]):
                trigram_flags[trigram] |= _ANYWHERE
            if len(piece) >= 2:
                trigram_flags[piece[:3]] |= _AT_START
            if len(piece) >= 3:
                trigram_flags[piece[-3:]] |= _AT_END
        self._places = trigram_flags.ravel()
        # Without byte fallback, consecutive unknown characters become a single token.
        unknown_pattern = f"[^{re.escape(''.join(set(''.join(vocabulary.scores))))}]"
        self._unknown_run = (
            None
            if vocabulary.byte_ids
            else re.compile(f"({unknown_pattern}){unknown_pattern}+")
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all words and each text's offsets into it. Null texts have no words."""
        data, text_offsets = to_bytes(
            pa.array(
                [self._normalise(text or "") for text in texts.to_pylist()], pa.string()
            )
        )
        padded = np.pad(data, 1).astype(np.int32)
        trigram_flags = self._places.take(
            padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
        )
        # A piece spanning a boundary ends one byte after it, starts one byte before it, or contains both trigrams around it.
        left_flags = trigram_flags[:-1]
        right_flags = trigram_flags[1:]
        span_flags = (
            (left_flags & _AT_END)
            | (right_flags & _AT_START)
            | (left_flags & right_flags & _ANYWHERE)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (span_flags == 0) & (data[1:] & 0xC0 != 0x80)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        long_word_indices = np.flatnonzero(np.diff(boundaries) > MAX_WORD_BYTES)
        if len(long_word_indices):
            for i in long_word_indices:
                char_offsets = np.flatnonzero(
                    data[boundaries[i] : boundaries[i + 1]] & 0xC0 != 0x80
                )
                is_boundary[
                    boundaries[i]
                    + char_offsets[1:][np.diff(char_offsets // MAX_WORD_BYTES) > 0]
                ] = True
            boundaries = np.flatnonzero(is_boundary)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1,
            pa.py_buffer(boundaries.astype(np.int32)),
            pa.py_buffer(data),
        )
        return words, np.searchsorted(boundaries, text_offsets)

    def _normalise(self, text: str) -> str:
        text = (
            self._processor.normalize(text)
            if self._processor
            else text and self._lead + text
        )
        text = text.replace(_SPACE_MARK, " ")
        return self._unknown_run.sub(r"\1", text) if self._unknown_run else text
