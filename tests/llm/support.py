"""Helpers for building small corpora to test the text operators. All texts in these tests are synthetic."""

import random
import re

import pyarrow.parquet as pq

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string"
LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "12 345 !?",
    "x",
    "nul\x00inside",
    "no\u00a0break \u2028 😀 𝒳 é́ İß 漢字",
]


def create_corpus(spark, texts, num_partitions=3):
    """Create a documents DataFrame with ids in input order and rows distributed arbitrarily across partitions."""
    return frame(spark, DOCUMENTS_SCHEMA, list(enumerate(texts))).repartition(
        num_partitions
    )


def words_of(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_words(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def generate_text(rng: random.Random, syllables: str, num_words: int) -> str:
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
