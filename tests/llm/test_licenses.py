"""Test the pruned license scan against a brute-force comparison of every passage with every template."""

import random
import re
from fractions import Fraction

import pytest

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents,
    random_text,
    read_snapshot_rows,
    with_conflicting_columns,
)
from tests.support.comparison import get_physical_plan, collect_rows
from tests.support.inputs import table
from tierhouse.llm.jobs import document_licenses
from tierhouse.llm.license_templates import BSD_2_TEXT, BSD_3_TEXT, MIT_TEXT, TEMPLATES
from tierhouse.llm.licenses import scan_licenses


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))
    return set(zip(words, words[1:], strict=False))


TEMPLATE_BIGRAMS = [(name, bigrams(template_text)) for name, template_text in TEMPLATES]


def reference_license_scan(text, threshold):
    passages = {
        text,
        *re.split(r"\n[ \t\r]*\n", text),
        *text.split("\n"),
        *re.split(r"\n|[.!?][ \t]", text),
    }
    candidates = [
        min(
            (
                -Fraction(
                    2 * len(passage_bigrams & template_bigrams),
                    len(passage_bigrams) + len(template_bigrams),
                ),
                name,
            )
            for name, template_bigrams in TEMPLATE_BIGRAMS
        )
        for passage_bigrams in map(bigrams, passages)
    ]
    matches = sorted(
        candidate
        for candidate in candidates
        if -candidate[0] >= Fraction(str(threshold))
    )
    best_match = (matches[0][1], float(-matches[0][0])) if matches else (None, None)
    return *best_match, sorted({name for _, name in matches})


def test_job_matches_reference_without_python_udfs(spark, small_snapshot):
    result_df = document_licenses(spark, small_snapshot)
    expected = [
        (row["doc_id"], *reference_license_scan(row["text"], 0.8)[:2])
        for row in read_snapshot_rows(small_snapshot, "documents")
    ]
    assert [row[:3] for row in collect_rows(result_df)] == sorted(expected) and any(
        row[1] for row in expected
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_preserves_matches_for_perturbed_templates(spark, threshold):
    # Perturb the templates so that many similarity scores fall near the threshold.
    rng = random.Random(0)
    texts = [
        " ".join(
            rng.choice([word] * 20 + ["", "other", f"{word} more"])
            for word in template_text.split(" ")
        )
        for _, template_text in TEMPLATES * 2
    ]
    expected = [
        (doc_id, *reference_license_scan(text, threshold))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_rows(scan_licenses(make_documents(spark, texts), threshold=threshold))
        == expected
    )


def test_handles_edge_case_rows_and_notices_in_long_texts(spark):
    rows = [
        (None, "ALL RIGHTS RESERVED"),
        (1, None),
        (2, ""),
        (3, "Copyright (c) 2020 Made Up\n\n" + MIT_TEXT),
        (
            4,
            f"{random_text(50_000, 1)}. Licensed under CC BY-NC 4.0. {random_text(5, 2)}",
        ),
        (5, "Released under the MIT Licence!\nReleased under the ISC License."),
        (5, "Released under the ISC License."),
        (6, "The driving license was released under the table."),
    ]
    assert collect_rows(
        scan_licenses(with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, *rows)))
    ) == [
        (
            None,
            "LicenseRef-All-Rights-Reserved",
            1.0,
            ["LicenseRef-All-Rights-Reserved"],
        ),
        (1, None, None, []),
        (2, None, None, []),
        (3, "MIT", 1.0, ["MIT"]),
        (4, "CC-BY-NC-4.0", 1.0, ["CC-BY-NC-4.0"]),
        (5, "ISC", 1.0, ["ISC", "MIT"]),
        (6, None, None, []),
    ]


def test_distinguishes_bsd_variants_despite_text_overlap(spark):
    texts = [
        f"(c) 2020 Made Up\n\n{text}".replace("copyright holder", "firm")
        for text in (BSD_2_TEXT, BSD_3_TEXT)
    ]
    result_df = scan_licenses(
        make_documents(spark, [*texts, f"{random_text(2000, 1)}\n\n{BSD_3_TEXT}"])
    ).select("doc_id", "licenses")
    assert collect_rows(result_df) == [
        (0, ["BSD-2-Clause"]),
        (1, ["BSD-3-Clause"]),
        (2, ["BSD-3-Clause"]),
    ]


def test_empty_input_or_unusable_templates_return_no_matches(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []
    assert collect_rows(
        scan_licenses(make_documents(spark, ["word"]), [("One", "word")])
    ) == [(0, None, None, [])]
