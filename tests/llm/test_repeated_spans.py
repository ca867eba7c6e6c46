"""Test that repeated span removal matches a sliding-window reference implementation, regardless of shard size."""

import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents,
    random_text,
    read_snapshot_rows,
    with_conflicting_columns,
)
from tests.support.comparison import collect_rows
from tests.support.inputs import table
from tierhouse.llm.jobs import repeated_span_digests
from tierhouse.llm.repeated_spans import remove_repeated_spans
from tierhouse.llm.suffix_array import permuted_lcp_array, suffix_array


def reference_span_removal(texts, window_size):
    seen_windows, results = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - window_size + 1):
            if data[offset : offset + window_size] in seen_windows:
                duplicate_mask[offset : offset + window_size] = b"\1" * window_size
            seen_windows.add(data[offset : offset + window_size])
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
                retained_bytes,
            )
        )
    return results


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"ab", b"abaab", b"\0", b"\xff"]), max_size=80
    ).map(b"".join)
)
@example(bytes(random.Random(0).choices(range(3), k=2000)) * 2 + bytes(300))
def test_suffix_and_lcp_arrays_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    expected_order = sorted(range(len(text)), key=lambda offset: text[offset:])
    suffix_order = suffix_array(data)
    assert suffix_order.tolist() == expected_order
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *expected_order], expected_order, strict=False)
    ]
    assert permuted_lcp_array(data, suffix_order)[suffix_order].tolist() == expected_lcp


def test_job_matches_reference_digests(spark, small_snapshot):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_snapshot_rows(small_snapshot, "documents")
    }
    assert collect_rows(repeated_span_digests(spark, small_snapshot)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in reference_span_removal(texts, 100)
    ]


@pytest.mark.parametrize(("length", "shard_bytes"), [(12, 300), (100, 4000)])
def test_frequent_passages_and_periodic_texts_do_not_overflow_shards(
    spark, length, shard_bytes
):
    rng = random.Random(0)
    passage = random_text(30, 1)
    texts = [
        f"{random_text(rng.randint(0, 30), seed)} {passage} {random_text(10, -seed % 7)}"
        for seed in range(300)
    ]
    texts += [random_text(40, 1000)] * 50 + [
        "a" * 5000,
        "é" * 200,
        "abc" * 70,
        "x" * length,
        "y" * (length + 1),
    ]
    texts += [
        passage[: length - 1],
        passage[:length],
        random_text(400, 2, "ab"),
        "y" * (length // 2),
        "y" * (length // 2),
    ]
    rng.shuffle(texts)
    result_df = remove_repeated_spans(
        make_documents(spark, texts).repartition(7), length, shard_bytes=shard_bytes
    )
    assert collect_rows(result_df) == reference_span_removal(
        dict(enumerate(texts)), length
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(60_000, 1)
    texts = {
        7: long_text,
        -2: long_text[200_000:250_000],
        3: None,
        4: "",
        2**62: long_text[:150] + "😀" + long_text[-99:],
    }
    df = with_conflicting_columns(
        table(
            spark, DOCUMENTS_SCHEMA, *texts.items(), (7, long_text), (None, long_text)
        )
    )
    assert collect_rows(remove_repeated_spans(df)) == reference_span_removal(texts, 100)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents(spark, [])).collect() == []
