"""CLI for the corpus operators. Each command reads Parquet and writes a new Parquet directory.

Commands that filter or transform documents preserve the input columns, so they can be chained into
a pipeline.
"""

from __future__ import annotations

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from motortally.llm import (
    decontamination,
    fingerprints,
    model_files,
    packing,
    repeats,
    simhash,
)
from motortally.llm.filter_audit import (
    audit_documents,
    find_cheapest_orders,
    compute_filter_overlaps,
)
from motortally.llm.infilling import UNITS, FimConfig, apply_fim
from motortally.llm.language_model import (
    ITERATIONS,
    STATES,
    score_documents,
    train_language_model,
)
from motortally.llm.neighbours import (
    CONFIDENCE,
    DEFAULT_K,
    tune_search_depth,
    find_nearest_neighbours,
)
from motortally.llm.sharding import build_uniform_topology, write_shards
from motortally.llm.style_tree import extract_main_text
from motortally.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from motortally.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from motortally.llm.vector_index import build_index, load_index, save_index
from motortally.session import build_session

# A job returns the DataFrame to write, or None if it writes its own output.
Job = Callable[[DataFrame, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    result = options.job(build_session().read.parquet(options.input), options)
    if result is not None:
        result.write.parquet(options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="motortally.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Job, *path_args: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for path_arg in ("input", *path_args, "output"):
            subparser.add_argument(path_arg)
        subparser.set_defaults(job=job)
        return subparser

    url_parser = add_command("judge-urls", _classify_urls)
    url_parser.add_argument(
        "--rule", nargs=2, action="append", default=[], metavar=("VERDICT", "GLOB")
    )
    url_parser.add_argument("--default", choices=(ALLOW, BLOCK), default=ALLOW)
    add_command("extract-text", _extract_text)
    add_command("train-toxicity", _train_toxicity, "labels")
    add_command("score-toxicity", _score_toxicity, "model")
    add_command("drop-toxic", _drop_toxic, "model").add_argument(
        "--threshold", type=float, default=0.5
    )
    language_parser = add_command("train-language", _train_language)
    language_parser.add_argument("--states", type=int, default=STATES)
    language_parser.add_argument("--iterations", type=int, default=ITERATIONS)
    add_command("score-language", _score_language, "model")
    fingerprint_parser = add_command("fingerprint", _fingerprint)
    fingerprint_parser.add_argument(
        "--fraction", type=float, default=fingerprints.DEFAULT_SAMPLE_FRACTION
    )
    dedup_parser = add_command("drop-duplicates", _drop_duplicates)
    dedup_parser.add_argument("--max-distance", type=int, default=simhash.MAX_DISTANCE)
    repeats_parser = add_command("cut-repeats", _remove_repeats)
    repeats_parser.add_argument(
        "--min-length", type=int, default=repeats.MIN_REPEAT_LENGTH
    )
    decontaminate_parser = add_command("decontaminate", _decontaminate, "benchmark")
    decontaminate_parser.add_argument(
        "--threshold", type=float, default=decontamination.THRESHOLD
    )
    pack_parser = add_command("pack", _pack)
    pack_parser.add_argument(
        "--tokenizer", help="a tokenizers JSON file of byte-level BPE"
    )
    pack_parser.add_argument(
        "--capacity", type=int, default=packing.DEFAULT_SEQUENCE_LENGTH
    )
    pack_parser.add_argument("--end-id", type=int, default=packing.EOS_TOKEN_ID)
    add_command("shard", _shard).add_argument("--shards", type=int, required=True)
    infill_parser = add_command("infill", _infill)
    infill_parser.add_argument("--unit", choices=list(UNITS), default=FimConfig.unit)
    infill_parser.add_argument("--percent", type=int, default=FimConfig.percent)
    infill_parser.add_argument("--spm-percent", type=int, default=FimConfig.spm_percent)
    infill_parser.add_argument("--seed", type=int, default=FimConfig.seed)
    add_command("index-vectors", _index_vectors)
    search_parser = add_command("search-vectors", _search_vectors, "index")
    search_parser.add_argument("-k", type=int, default=DEFAULT_K)
    search_parser.add_argument(
        "--confidence", type=float, default=CONFIDENCE, help="inf is exact"
    )
    search_parser.add_argument("--keep-own-id", action="store_true")
    search_parser.add_argument(
        "--recall", type=float, help="skip the cells that this recall can spare"
    )
    add_command("audit-filters", _audit_filters, "labels").add_argument(
        "--part", default="source"
    )
    order_parser = add_command("order-filters", _order_filters)
    order_parser.add_argument(
        "--cost", nargs=2, action="append", default=[], metavar=("FILTER", "COST")
    )
    add_command("compare-filters", _compare_filters)
    return parser


def _classify_urls(pages: DataFrame, options: Namespace) -> DataFrame:
    """Allow or block each page's URL using the first matching rule."""
    rules = [UrlRule(glob, verdict) for verdict, glob in options.rule]
    return classify_urls(pages, rules, options.default)


def _extract_text(pages: DataFrame, options: Namespace) -> DataFrame:
    """Extract the main text of each page and rename page_id to doc_id."""
    return extract_main_text(pages).withColumnRenamed("page_id", "doc_id")


def _train_toxicity(documents: DataFrame, options: Namespace) -> None:
    """Train a toxicity model on the labelled documents."""
    spark = documents.sparkSession
    model = train_toxicity_model(documents, spark.read.parquet(options.labels))
    model_files.save_toxicity_model(spark, model, options.output)


def _score_toxicity(documents: DataFrame, options: Namespace) -> DataFrame:
    """Score each document with a saved toxicity model."""
    model = model_files.load_toxicity_model(documents.sparkSession, options.model)
    return score_toxicity(documents, model)


def _drop_toxic(documents: DataFrame, options: Namespace) -> DataFrame:
    """Drop documents that a saved toxicity model classifies as toxic."""
    model = model_files.load_toxicity_model(documents.sparkSession, options.model)
    return drop_toxic(documents, model, options.threshold)


def _train_language(documents: DataFrame, options: Namespace) -> None:
    """Train a hidden Markov language model on all documents."""
    model = train_language_model(documents, options.states, options.iterations)
    model_files.save_language_model(documents.sparkSession, model, options.output)


def _score_language(documents: DataFrame, options: Namespace) -> DataFrame:
    """Compute each document's probability and perplexity under a saved language model."""
    model = model_files.load_language_model(documents.sparkSession, options.model)
    return score_documents(documents, model)


def _fingerprint(documents: DataFrame, options: Namespace) -> DataFrame:
    """Compute a mergeable sketch of each document's shingles."""
    fingerprinted = fingerprints.fingerprint_documents(
        documents, fraction=options.fraction
    )
    return fingerprinted.select("doc_id", "sketch")


def _drop_duplicates(documents: DataFrame, options: Namespace) -> DataFrame:
    """Deduplicate documents, keeping one per cluster of near duplicates."""
    return simhash.drop_near_duplicates(documents, max_distance=options.max_distance)


def _remove_repeats(documents: DataFrame, options: Namespace) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id."""
    return repeats.remove_repeats(documents, options.min_length)


def _decontaminate(documents: DataFrame, options: Namespace) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = documents.sparkSession.read.parquet(options.benchmark)
    return decontamination.drop_contaminated(documents, benchmark, options.threshold)


def _pack(documents: DataFrame, options: Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    pieces = packing.tokenize_into_pieces(
        documents, options.tokenizer, options.capacity, options.end_id
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces, options.capacity))


def _shard(documents: DataFrame, options: Namespace) -> None:
    """Write the documents partitioned by region, rack and shard."""
    write_shards(documents, build_uniform_topology(options.shards), options.output)


def _infill(documents: DataFrame, options: Namespace) -> DataFrame:
    """Apply the fill-in-the-middle (FIM) transformation to a fraction of the documents."""
    config = FimConfig(options.unit, options.percent, options.spm_percent, options.seed)
    return apply_fim(documents, config)


def _index_vectors(embeddings: DataFrame, options: Namespace) -> None:
    """Build and save a binary-quantized index of the embeddings."""
    save_index(build_index(embeddings), options.output)


def _search_vectors(queries: DataFrame, options: Namespace) -> DataFrame:
    """Find each embedding's nearest neighbours in a saved index."""
    index = load_index(queries.sparkSession, options.index)
    skip_own_id = not options.keep_own_id
    search_kwargs = {"k": options.k, "skip_own_id": skip_own_id}
    depth = (
        1.0
        if options.recall is None
        else tune_search_depth(index, queries, options.recall, **search_kwargs)
    )
    return find_nearest_neighbours(
        index, queries, confidence=options.confidence, depth=depth, **search_kwargs
    )


def _audit_filters(documents: DataFrame, options: Namespace) -> DataFrame:
    """Count the documents each quality filter removes, for every filter order."""
    labels = documents.sparkSession.read.parquet(options.labels)
    return audit_documents(documents, labels, options.part)


def _order_filters(audit: DataFrame, options: Namespace) -> DataFrame:
    """Find the lowest-cost filter order for each part in a saved audit."""
    return find_cheapest_orders(
        audit, {name: float(cost) for name, cost in options.cost}
    )


def _compare_filters(audit: DataFrame, options: Namespace) -> DataFrame:
    """Compute the pairwise overlap between filters from a saved audit."""
    return compute_filter_overlaps(audit)
