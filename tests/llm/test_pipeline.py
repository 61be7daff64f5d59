from __future__ import annotations

from itertools import groupby

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from motortally.llm.tokens import load_tokenizer
from tests.compare import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_SCHEMA,
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    make_df,
    generate_text,
)


def store(spark, data_dir, documents, labels, items):
    make_df(spark, documents, EDGE_CASE_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, labels, "doc_id LONG, toxic INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, items, "item_id LONG, text STRING").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return data_dir


def test_pipeline_applies_every_stage_and_preserves_clean_texts(spark, output):
    clean_texts = {n: generate_text(n, 40) for n in range(100, 250)}
    # Two made-up words serve as placeholders for toxic terms.
    toxic_texts = {
        n: f"{generate_text(n, 8)} blargle {generate_text(-n - 999, 8)} snarf {n}"
        for n in range(300, 330)
    }
    benchmark_item = generate_text(900, 15)
    injected_texts = {
        400: clean_texts[100].replace(" ", "\t"),
        401: f"Own start|{clean_texts[101]}|own end",
        402: f"{generate_text(402, 200)} {benchmark_item}",
    }
    texts = {**clean_texts, **toxic_texts, **injected_texts}
    rows = [
        (n, text, "xx", len(text), *CONFLICTING_COLUMNS) for n, text in texts.items()
    ]
    labels = [(n, int(n in toxic_texts)) for n in [*clean_texts, *toxic_texts]]
    data_dir = store(
        spark, output, rows + make_edge_case_rows(), labels, [(0, benchmark_item)]
    )
    pieces_df = corpus_pipeline.run_pipeline(spark, data_dir)

    tokenizer = Tokenizer.from_str(load_tokenizer())
    actual = {}
    for doc_id, doc_pieces in groupby(
        collect_sorted_rows(pieces_df, "doc_id", "piece", "ids"), lambda row: row[0]
    ):
        ids = np.frombuffer(b"".join(row[2] for row in doc_pieces), "<u4")
        actual[doc_id] = tokenizer.decode(ids[:-1].tolist())
    assert set(actual) == {*clean_texts, 401, None, -3, 1, 4, 5, 6, 7, 9, 2**62}
    expected = {
        **clean_texts,
        401: "Own start||own end",
        1: "",
        5: generate_text(3, 80),
        2**62: generate_text(7, 30_000),
    }
    assert {doc_id: actual[doc_id] for doc_id in expected} == expected


def test_empty_tables(spark, output):
    assert (
        corpus_pipeline.run_pipeline(spark, store(spark, output, [], [], [])).count()
        == 0
    )
