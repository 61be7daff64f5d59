"""Word shingles (n-grams) as Spark expressions.

A word is a lowercased run of letters, marks and digits, so punctuation and whitespace are ignored.
In scripts written without spaces, each character counts as a word. A text shorter than the shingle
size yields a single shingle of all its words, and a text with no words yields none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
# Unicode blocks for Thai, Lao, Myanmar, Khmer, kana and CJK ideographs.
UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{FF66}-\x{FF9F}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)
_WORD_PATTERN = rf"(?! )(?:[a-z[\pL\pM\pN&&[^{UNSPACED_SCRIPT_RANGES}]]]+|[\pL\pM\pN])"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def tokenize_words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )


def shingle_hashes(text: Column, *sizes: int) -> Column:
    """Hash every shingle of each size into [0, 2^63), preserving text order and duplicates."""

    def hash_shingle(words: list[Column]) -> Column:
        return F.shiftrightunsigned(F.xxhash64(*words), 1)

    def hash_all_sizes(words: Column) -> Column:
        return F.concat(
            *[
                _map_shingles(words, size, hash_shingle)
                for size in sizes or [SHINGLE_WORDS]
            ]
        )

    return bind_once(tokenize_words(text), hash_all_sizes)


def shingle_texts(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Return every shingle as a space-joined string, preserving text order and duplicates."""
    return bind_once(tokenize_words(text), lambda words: join_shingles(words, size))


def join_shingles(words: Column, size: int) -> Column:
    return _map_shingles(
        words, size, lambda shingle_words: F.concat_ws(" ", *shingle_words)
    )


def _map_shingles(
    words: Column, size: int, combine: Callable[[list[Column]], Column]
) -> Column:
    if size < 1:
        raise ValueError("a shingle needs at least one word")

    def build_shingle(first_word: Column, index: Column) -> Column:
        return combine([first_word, *[F.get(words, index + n) for n in range(1, size)]])

    num_shingles = F.greatest(F.size(words) - (size - 1), F.lit(1))
    return F.transform(F.slice(words, 1, num_shingles), build_shingle)
