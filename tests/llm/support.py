"""Synthetic text generators and pure-Python reference implementations for operator tests."""

import os
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ka lo mi ren tu sa vé on ba di für go ne pa ri su".split()


def generate_words(seed: int, length: int) -> list[str]:
    """Generate synthetic words. Different seeds rarely share a word and never share a phrase."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=4)) for _ in range(length)]


def generate_text(seed: int, length: int) -> str:
    """Generate a single line of synthetic words."""
    return " ".join(generate_words(seed, length))


def generate_sentences(seed: int, *lengths: int) -> str:
    """Generate synthetic sentences with the given word counts."""
    return " ".join(
        f"{generate_text(1000 * seed + i, length)}." for i, length in enumerate(lengths)
    )


def mutate_words(words: list[str], num_changes: int, seed: int) -> list[str]:
    """Return a copy of `words` with `num_changes` randomly chosen words replaced."""
    result = list(words)
    indices = random.Random(seed).sample(range(len(words)), num_changes)
    for index, word in zip(indices, generate_words(10**6 + seed, num_changes)):
        result[index] = word
    return result


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame with `doc_id` and `text` columns."""
    return make_dataframe(spark, rows, "doc_id long, text string").repartition(3)


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """Return the path to a public tokenizer file in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def build_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    """Return distinct lowercase word n-grams. Text shorter than `width` words forms one shingle."""
    words = split(lower(text))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def meets_jaccard_threshold(left: set, right: set, percent: int) -> bool:
    """Return whether both sets are non-empty and their Jaccard similarity is at least `percent`."""
    return bool(left and right) and 100 * len(left & right) >= percent * len(
        left | right
    )
