from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from motortally.llm import model_files
from motortally.llm.language_model import score_documents, train_language_model
from motortally.llm.toxicity import ToxicityModel
from tests.compare import assert_same_rows, collect_sorted_rows


# The terms are made up for the test.
@pytest.mark.parametrize("terms", [{}, {"snarf": 1, "blärgle": 0.25}])
def test_toxicity_model_round_trips_and_is_not_overwritten(spark, output, terms):
    model = ToxicityModel(terms, frozenset({"scarf"}), (-2, 1.5, 0.1, 0.0), max_edits=2)
    model_files.save_toxicity_model(spark, model, output)
    with pytest.raises(AnalysisException, match="already exists"):
        model_files.save_toxicity_model(spark, ToxicityModel({}), output)
    loaded = model_files.load_toxicity_model(spark, output)
    assert loaded == model and list(loaded.terms) == list(terms)


def test_language_model_round_trip_preserves_scores(spark, awkward, output):
    model = train_language_model(awkward, states=2, iterations=1, carried_words=300)
    model_files.save_language_model(spark, model, output)
    loaded = model_files.load_language_model(spark, output)
    assert (
        loaded.alphabet.words == model.alphabet.words
        and loaded.history == model.history
    )
    assert_same_rows(
        *(collect_sorted_rows(score_documents(awkward, m)) for m in (loaded, model))
    )
