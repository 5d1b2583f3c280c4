"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's reference text. Encoding a phrase costs
about log2(reference length) bits, so the phrase count times that cost estimates the text's cross-entropy under the
language. A suffix automaton built from the reference finds the phrases in a single pass.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.llm.frames import Measure, with_measures

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_PASSAGE_CHARS = 128
_MAX_SYMBOLS = 64
_LANE_CHARS = 256
_CODE_POINTS = 0x110000
_END, _SPACE = 0, 0x20


@dataclass(frozen=True)
class Automaton:
    """Suffix automaton for one reference text. ``moves`` holds one (state, symbol, next state) row per transition."""

    alphabet: np.ndarray
    moves: np.ndarray
    bits_per_phrase: float


def fit_language_models(
    labelled_docs: DataFrame, sample_rows: int = 1000, reference_chars: int = 32768
) -> dict[str, Automaton]:
    """Build an automaton per non-null ``lang`` from a bounded sample of its ``text``.

    About ``sample_rows`` rows per language are sampled by hashing ``doc_id``. Distinct passages from across those
    texts form a reference of at most ``reference_chars`` characters. Languages whose sample has no letters are
    skipped. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled_docs = labelled_docs.filter(F.col("lang").isNotNull())
    row_counts = dict(
        labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    if not row_counts:
        return {}

    lang_row_count = F.map_from_arrays(
        F.lit(list(row_counts)), F.lit(list(row_counts.values()))
    )[F.col("lang")]
    passages = F.regexp_extract_all(
        "text", F.lit(rf"(?s)\p{{L}}.{{0,{_PASSAGE_CHARS - 2}}}"), 0
    )
    sample_window = Window.partitionBy("lang").orderBy(F.xxhash64("passage"), "passage")
    sample = (
        labelled_docs.filter(F.pmod(F.xxhash64("doc_id"), lang_row_count) < sample_rows)
        .select("lang", F.explode(passages).alias("passage"))
        .distinct()
        .withColumn("rank", F.row_number().over(sample_window))
        .filter(F.col("rank") <= max(reference_chars // _PASSAGE_CHARS, 1))
    )
    references = sample.groupBy("lang").agg(
        F.array_join(F.sort_array(F.collect_list("passage")), " ")
    )
    return build_automata(dict(references.collect()))


def build_automata(references: Mapping[str, str]) -> dict[str, Automaton]:
    """Build a suffix automaton from each reference text, keyed by language."""
    folding_table = _build_case_folding_table()
    codes_by_lang = {
        lang: _normalise([text], folding_table)[:-1]
        for lang, text in references.items()
    }
    return {
        lang: _build_suffix_automaton(codes)
        for lang, codes in codes_by_lang.items()
        if len(codes)
    }


def identify_languages(docs: DataFrame, models: Mapping[str, Automaton]) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_char`` to each row, based only on its full ``text``.

    Letters are lowercased, and each run of other characters collapses to one space. The prediction is the language
    that needs the fewest bits, with ties broken by name. ``score``, from 0 to 1, is its posterior probability times
    the fraction of characters found in its reference, so text in an unknown script scores low.

    If the text is null or has no letters, or ``models`` is empty, the row gets ``und``, a score of 0 and null
    ``bits_per_char``. Duplicate rows are preserved, and existing columns with the output names are replaced.
    """
    schema = "lang_pred string, score double, bits_per_char double"
    return with_measures(docs, lambda: _build_classifier(models), schema)


def _build_classifier(models: Mapping[str, Automaton]) -> Measure:
    labels = sorted(models)
    parsers = [_Parser(models[lang]) for lang in labels]
    phrase_bits = np.array([models[lang].bits_per_phrase for lang in labels])
    folding_table = _build_case_folding_table()

    def classify(texts: pa.Array) -> dict:
        num_rows = len(texts)
        if not labels:
            return {
                "lang_pred": [UNDETERMINED] * num_rows,
                "score": np.zeros(num_rows),
                "bits_per_char": [None] * num_rows,
            }
        codes = _normalise(texts.fill_null("").to_pylist(), folding_table)
        ends = np.flatnonzero(codes == _END)
        starts = np.concatenate([[0], ends[:-1] + 1])
        lanes = (
            np.pad(codes, (0, -len(codes) % _LANE_CHARS))
            .reshape(-1, _LANE_CHARS)
            .T.astype(np.intp, order="C")
        )

        def count_per_text(mask: np.ndarray) -> np.ndarray:
            # Subtract 1 for the end-of-text marker, which is unknown to every language and always starts a phrase.
            return (
                np.add.reduceat(mask.T.ravel()[: len(codes)], starts, dtype=np.int32)
                - 1
            )

        counts = np.array(
            [
                [count_per_text(mask) for mask in parser.parse(lanes)]
                for parser in parsers
            ]
        )
        bits = counts[:, 0] * phrase_bits[:, None]
        best_idx = bits.argmin(axis=0)
        min_bits = bits.min(axis=0)
        is_blank = ends == starts
        char_counts = np.maximum(ends - starts, 1)
        known_fraction = 1 - counts[best_idx, 1, np.arange(num_rows)] / char_counts
        return {
            "lang_pred": np.where(
                is_blank, UNDETERMINED, np.array(labels, object)[best_idx]
            ),
            "score": np.where(
                is_blank, 0, known_fraction / np.exp2(min_bits - bits).sum(axis=0)
            ),
            "bits_per_char": pa.array(min_bits / char_counts, mask=is_blank),
        }

    return classify


class _Parser:
    """Greedy parser backed by a dense transition table. A symbol that cannot extend a phrase starts the next one.

    The first rows, one per symbol, are the states in which that symbol has just started a phrase. States are stored
    as row offsets into the flattened table. Symbol 0 represents all characters missing from the reference.
    """

    def __init__(self, automaton: Automaton):
        self.symbols = _build_symbol_table(automaton.alphabet)
        self.width = width = int(self.symbols.max()) + 1
        state, symbol, target = automaton.moves.T
        table = np.tile(np.arange(width, dtype=np.int32), (width + target.max() + 1, 1))
        table[width + state, symbol] = width + target
        table[symbol[state == 0]] = table[width + target[state == 0]]
        self.table = (table * width).ravel()

    def parse(self, lanes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of phrase starts and unknown characters. Columns of ``lanes`` are consecutive input segments."""
        symbols = self.symbols[lanes]
        states = np.empty(symbols.shape, np.int32)
        state = np.zeros(symbols.shape[1], np.int32)
        for step, row in enumerate(symbols):
            state = states[step] = self.table.take(state + row)

        # Lanes were parsed independently. Re-parse each from the previous lane's final state until the parses converge.
        lane, step = np.arange(len(state)), len(symbols)
        while len(lane):
            if step == len(symbols):
                has_next_lane = lane + 1 < symbols.shape[1]
                lane = lane[has_next_lane] + 1
                state = state[has_next_lane]
                step = 0
            state = self.table[state + symbols[step, lane]]
            changed = state != states[step, lane]
            lane, state = lane[changed], state[changed]
            states[step, lane] = state
            step += 1
        return states < self.width**2, symbols == 0


def _build_suffix_automaton(codes: np.ndarray) -> Automaton:
    """Build a suffix automaton using the online algorithm of Blumer et al. (1985)."""
    unique_codes, counts = np.unique(codes, return_counts=True)
    alphabet = unique_codes[np.argsort(-counts, kind="stable")]
    transitions = [{}]
    suffix_link = [-1]
    depth = [0]
    last = 0
    for symbol in _build_symbol_table(alphabet)[codes].tolist():
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        depth.append(depth[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = transitions[state][symbol]
        if depth[target] > depth[state] + 1:
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            depth.append(depth[state] + 1)
            suffix_link[last] = suffix_link[target] = clone = len(transitions) - 1
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_link[state]
    rows = [
        (state, symbol, target)
        for state, edges in enumerate(transitions)
        for symbol, target in edges.items()
    ]
    # A phrase is encoded as a reference position or a literal byte, so it costs at least 8 bits for any reference.
    return Automaton(alphabet, np.array(rows, np.int32), math.log2(len(codes) + 256))


def _build_symbol_table(alphabet: np.ndarray) -> np.ndarray:
    """Map each code point to a symbol. Characters in large alphabets share symbols to bound the table width."""
    symbols = np.zeros(_CODE_POINTS, np.uint8)
    symbols[alphabet] = 1 + np.arange(len(alphabet)) % (_MAX_SYMBOLS - 1)
    return symbols


def _build_case_folding_table() -> np.ndarray:
    """Build a lookup table that maps letters to lowercase and all other code points to a space."""
    characters = np.arange(_CODE_POINTS, dtype=np.uint32).view("U1")
    is_letter = np.strings.isalpha(characters)
    folding_table = np.where(is_letter, characters.view(np.uint32), _SPACE)
    is_capital = is_letter & (
        np.strings.isupper(characters) | np.strings.istitle(characters)
    )
    folding_table[is_capital] = [
        ord(character.lower()[0]) for character in characters[is_capital].tolist()
    ]
    return folding_table


def _normalise(texts: list[str], folding_table: np.ndarray) -> np.ndarray:
    """Return case-folded code points with an end marker after each text, dropping leading and repeated spaces."""
    codes = folding_table[
        np.frombuffer((" ".join(texts) + " ").encode("utf-32-le"), np.uint32)
    ]
    codes[np.cumsum([len(text) + 1 for text in texts]) - 1] = _END
    return codes[(codes != _SPACE) | (np.roll(codes, 1) > _SPACE)]
