"""End-to-end CLI tests. All web pages and toxic terms are synthetic."""

from __future__ import annotations

import pytest

from motortally.llm.cli import main
from tests.compare import collect_sorted_rows
from tests.llm.texts import documents, make_df, generate_text


@pytest.fixture
def run(spark, output):
    """Run a CLI command on the named tables and read its output, named after the command."""

    def run_command(name, *tables, options=""):
        main(
            [
                name,
                *(f"{output}/{table}" for table in (*tables, name)),
                *options.split(),
            ]
        )
        is_model = name.startswith(("train", "index"))
        return None if is_model else spark.read.parquet(f"{output}/{name}")

    return run_command


def test_pipeline_converts_pages_to_sequences_and_shards(spark, output, run):
    texts = [
        generate_text(1, 40),
        generate_text(2, 40),
        generate_text(1, 40),
        f"Own|{generate_text(2, 20)}",
        generate_text(3, 40),
    ]
    pages = [
        (n, f"http://{n}.example/a", f"<nav>Menu</nav><p>{t}")
        for n, t in enumerate(texts)
    ]
    make_df(spark, pages, "page_id LONG, url STRING, html STRING").write.parquet(
        f"{output}/pages"
    )
    make_df(
        spark, [(0, generate_text(3, 15))], "item_id LONG, text STRING"
    ).write.parquet(f"{output}/items")

    verdicts_df = run(
        "judge-urls", "pages", options="--rule allow *.1.example/** --default block"
    )
    assert collect_sorted_rows(verdicts_df.where("verdict = 'allow'"), "page_id") == [
        (1,)
    ]
    assert collect_sorted_rows(
        run("extract-text", "judge-urls"), "doc_id", "text"
    ) == list(enumerate(texts))
    fingerprints = dict(
        run("fingerprint", "extract-text", options="--fraction 1").collect()
    )
    assert fingerprints[0] == fingerprints[2] and len(fingerprints[0]) == 36
    assert run("drop-duplicates", "extract-text").count() == 4
    run("cut-repeats", "drop-duplicates")
    clean_rows = collect_sorted_rows(
        run("decontaminate", "cut-repeats", "items"), "doc_id", "text"
    )
    assert clean_rows == [(0, texts[0]), (1, texts[1]), (3, "Own|")]
    assert (
        collect_sorted_rows(
            run("shard", "decontaminate", options="--shards 2"), "doc_id", "text"
        )
        == clean_rows
    )
    sequences = run("pack", "decontaminate", options="--capacity 32").collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {0, 1, 3}
    assert all(len(row.ids) == 4 * sum(row.lengths) <= 4 * 32 for row in sequences)


def test_trained_models_score_unseen_corpus(spark, output, run):
    clean_texts = [generate_text(n, 30) for n in range(100)]
    toxic_texts = [
        f"{generate_text(n, 9)} blargle {generate_text(n + 500, 9)} snarf {n}"
        for n in range(200, 230)
    ]
    labels = [
        (n, int(n >= len(clean_texts))) for n in range(len(clean_texts + toxic_texts))
    ]
    documents(spark, clean_texts + toxic_texts).write.parquet(f"{output}/old")
    make_df(spark, labels, "doc_id LONG, toxic INT").write.parquet(f"{output}/labels")
    documents(spark, [generate_text(900, 20), "qq blargle ww snarf zz"]).write.parquet(
        f"{output}/new"
    )

    run("train-toxicity", "old", "labels")
    assert collect_sorted_rows(
        run("score-toxicity", "new", "train-toxicity"), "n_hits"
    ) == [(0,), (2,)]
    assert collect_sorted_rows(
        run("drop-toxic", "new", "train-toxicity"), "doc_id"
    ) == [(0,)]
    run("train-language", "old", options="--states 2 --iterations 1")
    vocabulary = set(" ".join(clean_texts + toxic_texts).split())
    n_known = sum(word in vocabulary for word in generate_text(900, 20).split())
    scores_df = run("score-language", "new", "train-language")
    assert collect_sorted_rows(scores_df, "doc_id", "n_tokens", "n_known") == [
        (0, 21, n_known + 1),
        (1, 6, 3),
    ]


def test_infill_filter_audit_and_vector_search_commands(spark, output, run):
    documents(spark, ["one\ntwo\n"]).write.parquet(f"{output}/texts")
    make_df(spark, [], "doc_id LONG, quality INT, toxic INT").write.parquet(
        f"{output}/labels"
    )
    vectors = [(1, [1.0, 0.0]), (2, [4.0, 4.0])]
    make_df(spark, vectors, "vec_id LONG, embedding ARRAY<FLOAT>").write.parquet(
        f"{output}/vectors"
    )

    infill_df = run(
        "infill", "texts", options="--unit line --percent 100 --spm-percent 0"
    )
    assert collect_sorted_rows(infill_df, "n_units", "form") == [(2, "psm")]
    assert (
        run("audit-filters", "texts", "labels", options="--part doc_id").count() == 600
    )
    cheapest_order_df = run("order-filters", "audit-filters", options="--cost A 2")
    assert collect_sorted_rows(cheapest_order_df) == [("0", "ABCDE", 2.0, 6.0)]
    assert run("compare-filters", "audit-filters").count() == 20
    run("index-vectors", "vectors")
    neighbours_df = run(
        "search-vectors", "vectors", "index-vectors", options="--recall 0.95"
    )
    assert collect_sorted_rows(neighbours_df) == [(1, 1, 2, 5.0), (2, 1, 1, 5.0)]
