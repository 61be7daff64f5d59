"""Pipeline that turns raw documents into packed training sequences.

The stages filter out toxic documents, keep one document per near-duplicate group, remove passages
repeated from an earlier document, drop documents that contain a benchmark item, then tokenize and
pack the rest. Each stage is materialized as Parquet in the shared directory and read back by the
next, so losing an executor recomputes at most the current stage. Each intermediate output is
deleted once the next one is complete.

Every stage handles empty input, null and very long texts, and duplicate rows. All stages except
the last preserve their input columns, regardless of column names.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motortally.llm.corpus import is_in_fold, read_table
from motortally.llm.decontamination import drop_contaminated
from motortally.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from motortally.llm.queries import TOXICITY_TEST_FOLD
from motortally.llm.repeats import remove_repeats
from motortally.llm.simhash import drop_near_duplicates
from motortally.llm.toxicity import drop_toxic, train_toxicity_model
from motortally.session import build_session, run_materialized_stages


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on labelled ``documents``. Keeps null/empty texts."""
    train_labels = read_table(spark, sf_dir, "labels").where(
        ~is_in_fold(TOXICITY_TEST_FOLD)
    )
    return drop_toxic(
        docs, train_toxicity_model(read_table(spark, sf_dir, "documents"), train_labels)
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per SimHash group. Texts without words form one group."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that already appear in an earlier document.

    Rows whose entire text is removed are dropped. Null and empty texts are left unchanged.
    """
    return remove_repeats(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ids, checksum and position.

    A null or empty text becomes a single end token.
    """
    return pack_pieces(tokenize_into_pieces(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("benchmark_decontamination", without_benchmark_items),
    ("best_fit_packing", packed),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    *upstream_stages, final_stage = [
        partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES
    ]
    return final_stage(
        run_materialized_stages(read_table(spark, sf_dir, "documents"), upstream_stages)
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    assemble_sequences(run_pipeline(build_session(), args.data_dir)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
