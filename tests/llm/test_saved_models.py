"""Tests that models produce identical predictions after a save/load round trip."""

import pytest

from shelfscope.llm.boosted_trees import Forest
from shelfscope.llm.language_id import identify_language, train_language_model
from shelfscope.llm.quality_classifier import score_quality, train_quality_classifier
from shelfscope.llm.quality_rules import judge_quality, train_quality_trees
from shelfscope.llm.saved_models import load_model, save_model
from shelfscope.sources.results import ResultStore
from tests.llm.made_up import make_documents_df, make_corrupted_text, make_prose


def test_latest_model_of_each_type_round_trips_even_with_empty_training_data(
    spark, tmp_path
):
    store = ResultStore(spark, tmp_path)
    texts = [
        make_corrupted_text(n) if n % 2 else make_prose(n, lang="south")
        for n in range(60)
    ]
    docs = make_documents_df(spark, [*texts, None, ""]).selectExpr(
        "*", "if(doc_id % 2 = 0, 'south', 'north') AS lang", "1 - doc_id % 2 AS quality"
    )
    for train_df in (docs.limit(0), docs):
        models = {
            identify_language: train_language_model(train_df, steps=20),
            judge_quality: train_quality_trees(train_df, train_df),
            score_quality: train_quality_classifier(train_df, train_df),
        }
        for model in models.values():
            save_model(store, model)
        for predict_fn, model in models.items():
            loaded_model = load_model(store, type(model))
            assert (
                predict_fn(docs, loaded_model).collect()
                == predict_fn(docs, model).collect()
            )


def test_load_raises_if_model_type_was_never_saved(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no Forest"):
        load_model(ResultStore(spark, tmp_path), Forest)
