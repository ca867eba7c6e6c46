"""Test boilerplate line removal by distinct site count, which must be exact near the threshold."""

from pyspark.sql import functions as F

from tests.llm.corpora import DOCUMENTS_SCHEMA, make_documents, with_conflicting_columns
from tests.support.comparison import assert_matches_sql, collect_rows, collect_values
from tests.support.inputs import table
from tierhouse.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from tierhouse.llm.jobs import texts_without_boilerplate
from tierhouse.llm.jobs_sql import TEXTS_WITHOUT_BOILERPLATE


def test_job_matches_reference_sql(spark, medium_snapshot, no_broadcast):
    assert_matches_sql(
        texts_without_boilerplate(spark, medium_snapshot),
        TEXTS_WITHOUT_BOILERPLATE,
        medium_snapshot,
    )


def test_threshold_is_exact_despite_sketch_error(spark):
    site_counts = [10, 500, *range(985, 1015), 5000]
    doc_id_col = F.explode(F.sequence(F.lit(1), "line")).alias("doc_id")
    lines_df = table(spark, "line int", *zip(site_counts)).select("line", doc_id_col)
    lines_df = lines_df.withColumn("site", F.xxhash64("line", "doc_id"))
    assert collect_values(find_boilerplate_lines(lines_df.union(lines_df), 1000)) == [
        count for count in site_counts if count >= 1000
    ]


def test_removes_only_lines_meeting_site_threshold_from_edge_case_rows(spark):
    rows = [
        (1, "menu\n\nown\r\n menu\t", None, "a"),
        (2, "own\nown\n\nmenu", None, "a"),
        (2, "menu\nsame id", None, "b"),
        (None, "\nmenu\r\nown", None, None),
        (4, "menu", None, "b"),
        (4, "menu", None, "b"),
        (5, None, None, "c"),
        (6, "", None, "c"),
        (7, "menu\nlong\n" * 50_000, None, "a"),
    ]
    input_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, *rows))
    cleaned_df = remove_boilerplate(input_df, fewest_sites=3)
    assert cleaned_df.columns == [*input_df.columns, "n_removed_lines"]
    assert cleaned_df.filter("length(text) > 1000").count() == 1
    assert collect_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "n_removed_lines")
    ) == [
        (None, "\nown", 3, 1),
        (1, "\nown\r", 4, 2),
        (2, "own\nown\n", 4, 1),
        (2, "same id", 2, 1),
        (4, "", 1, 1),
        (4, "", 1, 1),
        (5, None, 0, 0),
        (6, "", 1, 0),
        (7, "long\n" * 50_000, 100_001, 50_000),
    ]


def test_spare_first_keeps_first_occurrence(spark):
    df = table(
        spark,
        DOCUMENTS_SCHEMA,
        *[(doc_id, "article", None, f"site {doc_id}") for doc_id in (3, 1, 2)],
    )
    cleaned_df = remove_boilerplate(df, fewest_sites=3, spare_first=True)
    assert collect_rows(cleaned_df.select("doc_id", "text")) == [
        (1, "article"),
        (2, ""),
        (3, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(make_documents(spark, [])).collect() == []
