"""Test language identification accuracy on held-out data and filter behaviour on synthetic languages."""

import zlib

import numpy as np
import pytest

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents,
    random_text,
    read_snapshot_rows,
    with_conflicting_columns,
)
from tests.support.comparison import collect_rows
from tests.support.inputs import table
from tierhouse.llm.jobs import document_languages
from tierhouse.llm.language_id import NUM_SLOTS, LanguageFilters

# Ten synthetic languages with disjoint five-letter alphabets.
ALPHABETS = {
    f"l{lang_index}": "".join(
        chr(0x4E00 + 5 * lang_index + offset) for offset in range(5)
    )
    for lang_index in range(9)
}
ALPHABETS["latin"] = "abcdé"


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (None, random_text(2000, 0, alphabet), language)
        for language, alphabet in ALPHABETS.items()
    ]
    invalid_rows = [
        (1, None, "empty"),
        (2, "123", "digits"),
        (3, "unlabelled text", None),
    ]
    return LanguageFilters.learn(
        with_conflicting_columns(
            table(spark, DOCUMENTS_SCHEMA, *rows, *rows, *invalid_rows)
        )
    )


def test_predicts_language_of_held_out_documents(spark, medium_snapshot):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_snapshot_rows(medium_snapshot, "documents")
    }
    predictions = document_languages(spark, medium_snapshot).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_scores_edge_case_texts_without_truncation(spark, filters):
    mixed_text = (
        random_text(60_000, 1, ALPHABETS["l0"])
        + " "
        + random_text(180_000, 1, ALPHABETS["l8"])
    )
    texts = [None, "", "12 !? ́", random_text(20, 1, "ABCDÉ"), mixed_text, "xyz wvu"]
    predictions_df = filters.identify(
        with_conflicting_columns(make_documents(spark, texts))
    ).select("doc_id", "lang_pred", "score")
    _, languages, scores = zip(*collect_rows(predictions_df), strict=True)
    assert filters.languages == tuple(ALPHABETS)
    assert (
        languages[:5] == ("und", "und", "und", "latin", "l8")
        and languages[5] in ALPHABETS
    )
    assert scores == pytest.approx((0, 0, 0, 1, 0.75, 0), abs=0.02)


def test_false_positives_from_saturated_filter_do_not_change_prediction(spark, filters):
    saturated_masks = filters.masks.copy()
    saturated_masks[0] |= np.random.default_rng(0).random(NUM_SLOTS) < 0.9
    half_latin_df = make_documents(
        spark,
        [
            random_text(300, 1, ALPHABETS["latin"])
            + " "
            + random_text(300, 1, "ghijklmnopqrstuvwxyz")
        ],
    )
    noisy_filters = LanguageFilters(filters.languages, saturated_masks)
    assert noisy_filters.false_positive_rates()[0] == pytest.approx(0.81, abs=0.01)
    assert noisy_filters.identify(half_latin_df).first().lang_pred == "latin"


def test_ties_resolve_to_first_language(spark):
    df = table(spark, DOCUMENTS_SCHEMA, (1, "same words", "b"), (2, "same words", "a"))
    assert (
        collect_rows(
            LanguageFilters.learn(df).identify(df).select("lang_pred", "score")
        )
        == [("a", 1.0)] * 2
    )


def test_predicts_undetermined_without_training_data(spark):
    empty_filters = LanguageFilters.learn(make_documents(spark, []))
    assert empty_filters.identify(make_documents(spark, [])).collect() == []
    assert collect_rows(
        empty_filters.identify(make_documents(spark, ["text"])).select(
            "lang_pred", "score"
        )
    ) == [("und", 0.0)]
