from __future__ import annotations

import pytest
import xxhash
from pyspark.sql import functions as F

from motortally.llm.fingerprints import (
    sketch_to_hex,
    compare_sketches,
    containment,
    downsample_sketch,
    fingerprint_documents,
    merge_sketches,
    similarity,
)
from motortally.llm.shingles import shingle_hashes, shingle_texts
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.texts import documents, make_df, generate_text


def compute_sketches(spark, **texts):
    df = make_df(spark, [texts.values()], ", ".join(f"{name} STRING" for name in texts))
    for name in texts:
        df = fingerprint_documents(df, text=name, into=name)
    return df


def test_shingles_ignore_case_and_punctuation(spark):
    docs_df = documents(spark, ["One, two;THREE  4 fünf-six", "Too short.", "?!", None])
    assert [
        row[1]
        for row in collect_sorted_rows(
            docs_df.withColumn("text", shingle_texts(F.col("text")))
        )
    ] == [
        ["one two three 4 fünf", "two three 4 fünf six"],
        ["too short"],
        [],
        [],
    ]


def test_sketch_keeps_hashes_below_threshold_or_falls_back_to_min_hash(
    awkward, nothing
):
    df = fingerprint_documents(awkward)
    assert df.columns == awkward.columns
    assert not {"Exchange", "ArrowEvalPython"} & set(get_physical_plan(df).split())
    actual = df.select(
        shingle_hashes(F.col("text")), "sketch", sketch_to_hex(F.col("sketch"))
    ).collect()
    assert (
        len(actual) == awkward.count() and fingerprint_documents(nothing).count() == 0
    )
    for hashes, sketch, sketch_hex in actual:
        assert sketch == (
            sorted({h for h in hashes if h < 2**60}) or sorted(hashes)[:1]
        )
        assert sketch_hex == "".join(f"{value:016x}" for value in sketch)


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    shared_text = generate_text(1, 400)
    short_text = f"{shared_text} {generate_text(2, 400)}"
    long_text = f"{generate_text(3, 60_000)} {shared_text}"
    df = compute_sketches(spark, half=shared_text, short=short_text, long=long_text)
    full_containment, partial_containment, jaccard = df.select(
        containment(df.half, df.long),
        containment(df.short, df.long),
        similarity(df.short, df.long),
    ).first()
    assert (
        full_containment == 1
        and partial_containment == pytest.approx(0.5, abs=0.15)
        and jaccard < 0.02
    )


def test_merged_and_downsampled_sketches_match_recomputed_sketches(spark):
    words = generate_text(1, 2000).split()
    full_text = " ".join(words)
    df = compute_sketches(
        spark, a=" ".join(words[:1004]), b=" ".join(words[1000:]), whole=full_text
    )
    sketch_cols = (
        merge_sketches(df.a, df.b),
        df.whole,
        downsample_sketch(df.whole, 0.01),
    )
    merged, full_sketch, downsampled = df.select(*sketch_cols).first()
    assert merged == full_sketch
    assert (
        downsampled
        == fingerprint_documents(documents(spark, [full_text]), fraction=0.01)
        .first()
        .sketch
    )


def test_empty_sketches_are_identical_and_have_null_containment(spark):
    df = compute_sketches(spark, a=None, b="...", c="some words")
    metrics = similarity(df.a, df.b), similarity(df.a, df.c), containment(df.a, df.c)
    assert tuple(df.select(*metrics).first()) == (1.0, 0.0, None)


def test_sketches_and_metrics_without_fallback_match_python_sets(spark):
    def reference_sketch(text):
        words, sketch = text.split(), set()
        for i in range(max(len(words) - 4, 1) if words else 0):
            hash_value = 42
            for word in words[i : i + 5]:
                hash_value = xxhash.xxh64_intdigest(word.encode(), hash_value)
            sketch |= {hash_value >> 1} if hash_value < 2**61 else set()
        return sketch

    pairs = [
        (
            generate_text(n, n * n),
            f"{generate_text(n, n * n // 2)} {generate_text(n + 50, n)}",
        )
        for n in range(25)
    ]
    df = make_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n INT, a STRING, b STRING"
    )
    for name in "ab":
        df = fingerprint_documents(df, text=name, into=name, never_empty=False)
    expected = [
        (n, sorted(a), sorted(b), len(a & b) / len(a | b) if a | b else 1.0)
        + (len(a & b) / len(a) if a else None,)
        for n, (a, b) in enumerate(map(reference_sketch, pair) for pair in pairs)
    ]
    assert collect_sorted_rows(compare_sketches(df, "a", other="b")) == expected
