"""SentencePiece token counting without materialising the tokens.

An Aho-Corasick automaton finds the pieces that occur in a word. A Viterbi pass over these matches tracks only the
best score and its token count at each position. No backpointers or token ids are stored.
"""

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartsignal.llm.batches import group_sums
from cartsignal.llm.frames import with_measures
from cartsignal.llm.pieces import MERGE_BASE, Vocabulary, WordSplitter

# Each task clears its token count cache once the cached words exceed this many characters in total.
_MAX_CACHED_CHARS = 6_000_000


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the number of tokens the model's tokenizer produces for the full ``text``, without a shuffle.

    Null and empty texts have 0 tokens. Duplicate rows are preserved, and an existing ``n_tokens`` column is replaced.
    See ``pieces.MAX_WORD_BYTES`` for how very long words are handled.
    """
    return with_measures(
        docs, lambda: _TokenCounter(vocabulary).measure, "n_tokens long"
    )


class _TokenCounter:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.splitter = WordSplitter(vocabulary)
        self.characters = {piece for piece in vocabulary.scores if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), score, 1))
        self.automaton.make_automaton()
        self.counts, self.remembered_chars = {}, 0

    def measure(self, texts: pa.Array) -> dict:
        if self.remembered_chars > _MAX_CACHED_CHARS:
            self.counts, self.remembered_chars = {}, 0
        words, offsets = self.splitter.split(texts)
        words = words.dictionary_encode()
        counts = [
            self.counts.get(word) or self._count(word)
            for word in words.dictionary.to_numpy(False).tolist()
        ]
        return {
            "n_tokens": group_sums(np.array(counts, np.int64)[words.indices], offsets)
        }

    def _matches(self, word: str):
        """Return lattice edges as ``(last_index, (length, score, n_tokens))``, ordered by index, then longest first."""
        matches = self.automaton.iter(word)
        if self.characters.issuperset(word):
            return matches
        unknown_matches = [
            (
                index,
                (
                    1,
                    self.vocabulary.unknown_score,
                    len(character.encode()) if self.vocabulary.byte_ids else 1,
                ),
            )
            for index, character in enumerate(word)
            if character not in self.characters
        ]
        return sorted([*matches, *unknown_matches], key=lambda match: match[0])

    def _count(self, word: str) -> int:
        is_bpe = self.vocabulary.is_bpe
        scores = [[] if is_bpe else 0.0]
        counts = [0]
        max_index = -1
        for last_index, (length, piece_score, n_tokens) in self._matches(word):
            start = last_index + 1 - length
            score = scores[start]
            if not is_bpe:
                score += piece_score
            elif piece_score:
                shift = start * MERGE_BASE
                score = score + [merge - shift for merge in piece_score]
                score.sort(reverse=True)
            if last_index > max_index:
                max_index = last_index
                scores.append(score)
                counts.append(counts[start] + n_tokens)
            elif score > scores[-1]:
                scores[-1], counts[-1] = score, counts[start] + n_tokens
        self.counts[word] = counts[-1]
        self.remembered_chars += len(word)
        return counts[-1]
