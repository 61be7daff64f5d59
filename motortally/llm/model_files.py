"""Save and load trained models as Parquet so they can be reused across runs.

The output path can be any location Spark can write to, but it must not already exist.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Row, SparkSession

from motortally.llm.language_model import LanguageModel, build_symbol_table
from motortally.llm.markov import HmmParams
from motortally.llm.toxicity import ToxicityModel

_TOXICITY_MODEL_SCHEMA = """
    terms ARRAY<STRUCT<term: STRING, weight: DOUBLE>>, innocent ARRAY<STRING>, curve ARRAY<DOUBLE>,
    max_edits INT
"""
_LANGUAGE_MODEL_SCHEMA = """
    start ARRAY<DOUBLE>, transitions ARRAY<ARRAY<DOUBLE>>, emissions ARRAY<ARRAY<DOUBLE>>,
    class_weights ARRAY<DOUBLE>, carried_words INT, symbol_words INT, documents LONG, tokens LONG,
    types LONG, history ARRAY<DOUBLE>
"""


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    terms = [(term, float(weight)) for term, weight in model.terms.items()]
    row = terms, sorted(model.innocent), list(map(float, model.curve)), model.max_edits
    _write_row(spark, row, _TOXICITY_MODEL_SCHEMA, path)


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    row = _read_row(spark, path)
    return ToxicityModel(
        dict(row.terms), frozenset(row.innocent), tuple(row.curve), row.max_edits
    )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save the model, writing the parameters last so that a partial save cannot be loaded."""
    model.vocabulary.write.parquet(f"{path}/vocabulary")
    arrays = [array.tolist() for array in (*model.chain, model.class_weights)]
    symbol_words = None if model.alphabet.own == model.types - 1 else model.alphabet.own
    sizes = (
        len(model.alphabet.words),
        symbol_words,
        model.documents,
        model.tokens,
        model.types,
    )
    _write_row(
        spark,
        (*arrays, *sizes, list(model.history)),
        _LANGUAGE_MODEL_SCHEMA,
        f"{path}/parameters",
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load the model. The vocabulary is read lazily from ``path`` each time texts are scored."""
    row = _read_row(spark, f"{path}/parameters")
    vocabulary = spark.read.parquet(f"{path}/vocabulary")
    return LanguageModel(
        HmmParams(
            np.array(row.start), np.array(row.transitions), np.array(row.emissions)
        ),
        build_symbol_table(vocabulary, row.carried_words, row.symbol_words),
        np.array(row.class_weights),
        vocabulary,
        row.documents,
        row.tokens,
        row.types,
        tuple(row.history),
    )


def _write_row(spark: SparkSession, row: tuple, schema: str, path: str) -> None:
    spark.createDataFrame([row], schema).coalesce(1).write.parquet(path)


def _read_row(spark: SparkSession, path: str) -> Row:
    (row,) = spark.read.parquet(path).take(2)
    return row
