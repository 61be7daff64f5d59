"""Predefined corpus queries, each a function of ``(spark, data_dir)`` that reads full tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motortally.llm.corpus import select_id_and_text, is_in_fold, read_table
from motortally.llm.decontamination import flag_contaminated
from motortally.llm.filter_audit import audit_documents
from motortally.llm.infilling import apply_fim, invert_fim
from motortally.llm.language_model import score_documents, train_language_model
from motortally.llm.neighbours import knn_self_join
from motortally.llm.packing import tokenize_into_pieces, pack_pieces
from motortally.llm.repeats import annotate_repeats
from motortally.llm.sharding import (
    add_shard,
    assign_shards,
    locate_shard,
    build_uniform_topology,
)
from motortally.llm.simhash import find_near_duplicate_groups
from motortally.llm.style_tree import extract_main_text
from motortally.llm.toxicity import score_toxicity, train_toxicity_model
from motortally.llm.url_filter import (
    ALLOW,
    BLOCK,
    build_host_word_rules,
    classify_urls,
    build_site_rules,
)

SHARD_COUNT = 40
# Vectors whose id is a multiple of this value are used as nearest-neighbour queries.
QUERY_STRIDE = 100
# The fold (one of five) that each model holds out from training for evaluation.
LANGUAGE_TEST_FOLD, TOXICITY_TEST_FOLD = 1, 0
# The crawl policy, as (verdict, host, path prefix).
SITE_POLICY = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an HMM and a unigram baseline."""
    documents = read_table(spark, data_dir, "documents")
    held_out = is_in_fold(LANGUAGE_TEST_FOLD)
    model = train_language_model(documents.where(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained on the labelled documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = is_in_fold(TOXICITY_TEST_FOLD)
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "n_hits",
        "n_misspelt",
        "n_quoted",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1024-token sequences and return their positions and checksums."""
    pieces = tokenize_into_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of bytes duplicated from earlier ones and a hash of the rest."""
    annotated_df = annotate_repeats(
        select_id_and_text(read_table(spark, data_dir, "documents"))
    )
    return annotated_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, dropping the site template and other boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard after scaling to 41."""
    shards = build_uniform_topology(SHARD_COUNT)
    new_shard = build_uniform_topology(SHARD_COUNT + 1)[-1]
    expanded_shards = add_shard(shards, new_shard.region, new_shard.rack)
    entries = select_id_and_text(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.octet_length("text").cast("long") + 16).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    return assign_shards(entries, shards).select(
        *entries.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        locate_shard(F.col("doc_id"), expanded_shards)["shard"].alias("grown_shard"),
        "region",
        "rack",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item and report the item with highest containment."""
    documents = read_table(spark, data_dir, "documents")
    return flag_contaminated(documents, read_table(spark, data_dir, "benchmark"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by the site policy, falling back to host keyword rules."""
    urls = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified_df = classify_urls(
        urls, [*build_site_rules(SITE_POLICY), *build_host_word_rules()]
    ).drop("url")
    # ``rule`` refers to the literal host and path; ``glob`` shows what an obfuscated URL matched.
    return classified_df.withColumn("rule", F.when(~F.col("disguised"), F.col("rule")))


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's fill-in-the-middle split, with hashes of the output and restored text."""
    fim_df = apply_fim(select_id_and_text(read_table(spark, data_dir, "documents")))
    return fim_df.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(invert_fim(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth embedding id, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return knn_self_join(embeddings, F.col("vec_id") % QUERY_STRIDE == 0)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-source removal counts for each step of every permutation of the five filters."""
    documents = read_table(spark, data_dir, "documents")
    return audit_documents(documents, read_table(spark, data_dir, "labels"))
