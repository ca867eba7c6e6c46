"""Test the corpus pipeline with each stage consuming the previous stage's output."""

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents,
    random_text,
    read_snapshot_rows,
    with_conflicting_columns,
)
from tests.support.comparison import collect_values
from tests.support.inputs import table
from tierhouse.llm.tables import DOCUMENT_COLUMNS
from tierhouse.runtime.lineage import materialize


def test_drops_injected_rows_at_expected_stage_and_keeps_clean_documents(
    spark, medium_snapshot
):
    corpus = read_snapshot_rows(medium_snapshot, "documents")[:300]
    english_words = [
        word
        for row in corpus
        if row["lang"] == "en"
        for word in row["text"].split()
        if word.isalpha()
    ]
    article = " ".join(english_words[:4000:10])
    banner = " ".join(english_words[5:500:50])
    # Synthetic documents created for this test.
    injected_rows = [
        (1000, None),
        (1001, ""),
        (1002, "1234 !!", "en"),
        (1003, random_text(50, 1, "абвгде")),
        *[(1010 + i, banner, "en", f"site {i}") for i in range(6)],
        (1020, f"{article}\n{banner}", None, None, 0),
        (1021, f"The {article}", "en", "other"),
        (1021, f"The {article}", "en", "other"),
        (None, article[::-1].join([article, article]), "en"),
    ]
    docs, stage_outputs = (
        with_conflicting_columns(
            table(spark, DOCUMENTS_SCHEMA, *corpus, *injected_rows)
        ),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, medium_snapshot))
        stage_outputs[name] = {row.doc_id: row for row in docs.collect()}
        assert name == "bpe_encoding" or tuple(docs.columns) == DOCUMENT_COLUMNS

    assert set(stage_outputs["language_id"]) == {
        *range(300),
        *range(1010, 1016),
        1020,
        1021,
        None,
    }
    assert set(stage_outputs["line_dedup"]) - set(range(300)) == {
        1010,
        1020,
        1021,
        None,
    }
    assert stage_outputs["line_dedup"][1020] == (
        1020,
        article,
        "en",
        None,
        len(article),
    )
    assert set(stage_outputs["near_dedup"]) - set(range(300)) == {1010, 1020}
    assert len({row.text for row in stage_outputs["near_dedup"].values()}) == len(
        stage_outputs["near_dedup"]
    )

    labels = [
        row
        for row in read_snapshot_rows(medium_snapshot, "labels")
        if row["doc_id"] in stage_outputs["near_dedup"]
    ]
    clean_retained = [
        row["doc_id"] in stage_outputs["mixing"]
        for row in labels
        if row["quality"] and not row["toxic"]
    ]
    toxic_retained = [
        row["doc_id"] in stage_outputs["mixing"] for row in labels if row["toxic"]
    ]
    assert sum(clean_retained) >= 0.97 * len(clean_retained) and sum(
        toxic_retained
    ) <= 0.6 * len(toxic_retained)
    assert set(stage_outputs["bpe_encoding"]) == set(stage_outputs["mixing"])
    assert all(
        row.round_trips and row.n_tokens == len(row.ids) > 0
        for row in stage_outputs["bpe_encoding"].values()
    )


def test_keeps_all_texts_with_letters_when_language_labels_are_missing(
    spark, small_snapshot
):
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, make_documents(spark, [None, "42", "é"]), small_snapshot
    )
    assert collect_values(filtered_df) == [2]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, "doc_id bigint, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
