"""URL allow and block rules, written as globs and matched at once by a bit-parallel automaton.

Rules are matched against a canonical URL: a leading dot, the lower-cased host and the path, without
scheme, query or fragment. The dot lets ``*.example.org`` match that host as well as its subdomains.
A glob must match the entire canonical URL. ``*`` matches any characters except ``/``, ``**`` any
characters and ``?`` one character other than ``/``; a backslash escapes the next character.

A URL is first matched as written. If no rule matches, it is deobfuscated and matched again: the
user name, port and trailing dot are removed, percent escapes decoded, and ``.`` and ``..`` resolved.

Each position of each glob is one bit in an array of 64-bit words (Shift-And: Baeza-Yates and Gonnet
1992). Each URL byte advances all rules with one shift and two masks, without backtracking.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motortally.llm.batches import to_flat_bytes, build_time_major_layout, slice_by_size
from motortally.llm.corpus import nest_input_columns, text_or_empty

ALLOW, BLOCK = "allow", "block"
# Host keywords that indicate gambling, pornography, drug sales, spam or advertising.
BLOCKED_HOST_WORDS = (
    "ads",
    "adserver",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_OBFUSCATION_PATTERN = r"^[^/]*([@:]|\.(/|$))|%|/\.\.?(/|$)|//"
_GLOB_TOKEN_PATTERN = re.compile(rb"\\.|\*\*|.", re.DOTALL)
_BYTES = np.arange(256)
_NOT_SLASH = _BYTES != ord("/")
_UTF8_CONTINUATION = (_BYTES & 0xC0) == 0x80
# Chunk size for running the automaton, measured in state words plus URL bytes.
_WORKING_SET_SIZE = 1 << 20


@dataclass(frozen=True)
class UrlRule:
    """A glob and its verdict. The optional ``name`` identifies the rule in results."""

    glob: str
    verdict: str
    name: str | None = None


def build_site_rules(sites: Sequence[tuple[str, str, str]]) -> list[UrlRule]:
    """Build rules from (verdict, host, path prefix), longest first. Subdomains also match."""
    rules = [
        UrlRule(
            "*." + re.sub(r"([*?\\])", r"\\\1", host.lower() + path) + "**",
            verdict,
            host + path,
        )
        for verdict, host, path in sites
    ]
    if not all(path.startswith("/") for _, _, path in sites):
        raise ValueError("a path prefix must begin with /")
    return sorted(rules, key=lambda rule: -len(rule.name))


def build_host_word_rules(words: Sequence[str] = BLOCKED_HOST_WORDS) -> list[UrlRule]:
    """Build unnamed rules that block hosts with any of ``words`` as a dot- or hyphen-delimited token."""
    suffixes = (".**", "-**", "/**", "")
    return [
        UrlRule("*" + "".join(parts), BLOCK) for parts in product(".-", words, suffixes)
    ]


def url_host(url: Column) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing only A-Z."""
    return F.translate(
        F.regexp_extract(url, _URL_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``verdict``, ``glob`` and ``disguised``.

    The first rule that matches ``url`` determines the verdict. If none matches, ``rule`` and
    ``glob`` are null and the verdict is ``default``. ``disguised`` is true if the rule matches only
    the deobfuscated URL. A URL that is null or lacks ``://`` has an empty host and path. All rows
    are kept, including duplicates. Matching is linear in URL length and requires no shuffle.
    """
    if not {default, *(rule.verdict for rule in rules)} <= {ALLOW, BLOCK}:
        raise ValueError(f"a verdict is either {ALLOW} or {BLOCK}")
    output_cols = ("host", "path", "rule", "verdict", "glob", "disguised")
    automaton = GlobAutomaton([rule.glob for rule in rules])
    outcomes = pa.array(
        [
            *((rule.name, rule.verdict, rule.glob) for rule in rules),
            (None, default, None),
        ],
        pa.struct([(name, pa.string()) for name in ("rule", "verdict", "glob")]),
    )

    @F.arrow_udf("rule STRING, verdict STRING, glob STRING, disguised BOOLEAN")
    def match_rules(canonical: pa.Array) -> pa.Array:
        rule_indices = automaton.first_match(canonical)
        needs_retry = (rule_indices == len(rules)) & np.asarray(
            pc.match_substring_regex(canonical, _OBFUSCATION_PATTERN)
        )
        deobfuscated = map(_deobfuscate_url, canonical.filter(needs_retry).to_pylist())
        rule_indices[needs_retry] = automaton.first_match(
            pa.array(deobfuscated, pa.string())
        )
        columns = [
            *outcomes.take(rule_indices).flatten(),
            needs_retry & (rule_indices < len(rules)),
        ]
        return pa.StructArray.from_arrays(columns, output_cols[2:])

    url = text_or_empty("url")
    parsed_df = nest_input_columns(
        pages,
        *output_cols,
        host=url_host(url),
        path=F.regexp_extract(url, _URL_PATTERN, 2),
    )
    classified_df = parsed_df.withColumn(
        "outcome", match_rules(F.concat(F.lit("."), "host", "path"))
    )
    return classified_df.select("row.*", "host", "path", "outcome.*")


def _deobfuscate_url(canonical: str) -> str:
    authority, slash, path = canonical[1:].partition("/")
    host = (
        unquote(re.sub(":[0-9]*$", "", authority.rpartition("@")[2]))
        .lower()
        .rstrip(".")
    )
    path = slash + unquote(path).lstrip("/")
    trailing_slash = "/" if re.search(r"/\.{0,2}\Z", path) else ""
    return f".{host}{slash and posixpath.normpath(path).rstrip('/')}{trailing_slash}"


class GlobAutomaton:
    """A Shift-And automaton that packs all globs into shared masks, at 64 bytes per glob character.

    Each glob has a start bit and one bit per byte to match. ``enters[byte]`` masks the states that
    the byte can transition into, and ``stays[byte]`` the states with a wildcard self-loop on it.
    No byte transitions into a start bit, so state never carries from one glob into the next.
    """

    def __init__(self, globs: Sequence[str]):
        tokenized_globs = [_GLOB_TOKEN_PATTERN.findall(glob.encode()) for glob in globs]
        n_words = sum(len(tokens) + 1 for tokens in tokenized_globs) // 64 + 1
        self.enters = np.zeros((256, n_words), np.uint64)
        self.stays = np.zeros((256, n_words), np.uint64)
        self.start = np.zeros(n_words, np.uint64)
        self.accepting = np.zeros(n_words, np.uint64)
        last_bits, bit = [], -1
        for tokens in tokenized_globs:
            bit += 1
            self.start[bit // 64] |= _bit_mask(bit)
            for token in tokens:
                bit = self._append(token, bit)
            self.accepting[bit // 64] |= _bit_mask(bit)
            last_bits.append(bit)
        self.last_bits = np.array(last_bits, np.int64)

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return each text's first matching glob index, or the number of globs if none matches."""
        data, offsets = to_flat_bytes(texts)
        starts, lengths = offsets[:-1], np.diff(offsets)
        glob_indices = np.empty(len(lengths), np.int64)
        for chunk in slice_by_size(lengths + len(self.start), _WORKING_SET_SIZE):
            layout = build_time_major_layout(starts[chunk], lengths[chunk])
            states = self._run(data[layout.positions], layout.steps, len(layout.order))
            glob_indices[chunk][layout.order] = self._first_accepted(
                states & self.accepting
            )
        return glob_indices

    def _append(self, token: bytes, bit: int) -> int:
        """Append one glob token after ``bit`` and return the glob's new last bit."""
        if token in (b"*", b"**"):
            self.stays[_NOT_SLASH if token == b"*" else _BYTES, bit // 64] |= _bit_mask(
                bit
            )
            return bit
        bit += 1
        if token == b"?":
            self.enters[_NOT_SLASH & ~_UTF8_CONTINUATION, bit // 64] |= _bit_mask(bit)
            self.stays[_UTF8_CONTINUATION, bit // 64] |= _bit_mask(bit)
        else:
            self.enters[token[-1], bit // 64] |= _bit_mask(bit)
        return bit

    def _run(self, data: np.ndarray, steps: list[slice], n_texts: int) -> np.ndarray:
        states = np.tile(self.start, (n_texts, 1))
        for step in steps:
            step_bytes = data[step]
            active = states[: len(step_bytes)]
            shifted = active << np.uint64(1)
            shifted[:, 1:] |= active[:, :-1] >> np.uint64(63)
            active[:] = (shifted & self.enters[step_bytes]) | (
                active & self.stays[step_bytes]
            )
        return states

    def _first_accepted(self, accepted: np.ndarray) -> np.ndarray:
        word_indices = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(word_indices)), word_indices]
        lowest_set_bit = 64 * word_indices + np.bitwise_count(
            ~bits & (bits - np.uint64(1))
        )
        return np.where(
            bits != 0,
            np.searchsorted(self.last_bits, lowest_set_bit),
            len(self.last_bits),
        )


def _bit_mask(bit: int) -> np.uint64:
    return np.uint64(1 << bit % 64)
