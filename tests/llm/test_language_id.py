import random

import numpy as np
import pytest

from callweave.llm.characters import CharacterBatch
from callweave.llm.jobs import identify_languages, read_table
from callweave.llm.kneser_ney import ALPHABET_SIZE, CharacterModel
from callweave.llm.language_id import LanguageIdentifier
from tests.llm.made_up import SYLLABLES, prose, table

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(0)
    rows = [
        (n, prose(rng, 40, language), language)
        for n in range(80)
        for language in SYLLABLES
    ]
    rows += [
        (None, None, "north"),
        (1, "12", "digits"),
        (2, "unlabelled words", None),
        rows[0],
    ]
    return LanguageIdentifier.fit(table(spark, rows, LABELLED_SCHEMA))


def build_character_model(text, order):
    ngrams, codes = CharacterBatch.of([text]).letters_only().grams(order)
    return CharacterModel(ngrams, np.bincount(codes))


@pytest.mark.parametrize("context", ["ka", " r", "ak", "zz"])
def test_conditional_probabilities_sum_to_one(context):
    model = build_character_model(prose(random.Random(1), 300), 3)
    ngrams = np.array(
        [[*map(ord, context), code] for code in range(ALPHABET_SIZE)], np.uint32
    )
    assert np.exp2(-model.surprise(ngrams)).sum() == pytest.approx(1)


def test_lower_orders_use_continuation_counts():
    model = build_character_model("qx qx qx qx qx qx ay by cy", 2)
    x_surprisal, y_surprisal = model.surprise(
        np.array([[ord("z"), ord(char)] for char in "xy"], "u4")
    )
    assert y_surprisal < x_surprisal


def test_unseen_texts_are_classified_correctly_and_accepted(spark, identifier):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 20
    rows = [
        (n, prose(rng, 3 + n, language).upper()) for n, language in enumerate(languages)
    ]
    predictions = sorted(identifier.predict(table(spark, rows)).collect())
    assert [row.lang_pred for row in predictions] == languages
    assert all(0.5 < row.score <= 1 and not row.rejected for row in predictions)


def test_long_document_is_classified_on_full_text(spark, identifier):
    rng = random.Random(3)
    text = f"{prose(rng, 5_000, 'north')} {prose(rng, 400_000, 'south')}"
    assert identifier.predict(table(spark, [(1, text)])).first().lang_pred == "south"


def test_texts_without_letters_are_undetermined(spark, identifier):
    rows = [(1, None), (1, None), (None, ""), (2, "12 ?! 😀"), (3, "́")]
    predictions = identifier.predict(table(spark, rows)).collect()
    assert [row[1:] for row in predictions] == [("und", 0.0, None, True)] * 5


def test_unknown_languages_are_rejected(spark, identifier):
    known = prose(random.Random(4), 30)
    unknown = "The quick brown fox jumps over the lazy dog and runs far into the woods."
    docs_df = table(spark, [(1, known), (1, known), (2, unknown), (3, None)])
    accepted_df = identifier.drop_rejected(docs_df)
    assert accepted_df.columns == docs_df.columns
    assert [row.doc_id for row in accepted_df.collect()] == [1, 1]


def test_empty_training_and_prediction_inputs(spark, identifier):
    empty_model = LanguageIdentifier.fit(table(spark, [], LABELLED_SCHEMA))
    assert empty_model.predict(table(spark, [(1, "words")])).first().lang_pred == "und"
    assert identifier.predict(table(spark, [])).collect() == []


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = identify_languages(spark, sample_dir).join(
        read_table(spark, sample_dir), "doc_id"
    )
    metric_exprs = "avg(int(lang_pred = lang))", "avg(int(rejected))"
    accuracy, rejection_rate = (
        predictions_df.filter("held_out").selectExpr(*metric_exprs).first()
    )
    assert accuracy > 0.97 and rejection_rate < 0.02
