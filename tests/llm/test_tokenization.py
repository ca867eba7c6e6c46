"""Test that token ids and decoded text match the tokenizers library, regardless of lexicon contents."""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents,
    random_text,
    read_snapshot_rows,
    with_conflicting_columns,
)
from tests.support.comparison import get_physical_plan, collect_rows
from tests.support.inputs import table
from tierhouse.llm.byte_bpe import Vocabulary
from tierhouse.llm.jobs import default_tokenizer, token_digests
from tierhouse.llm.tokenization import Tokenizer
from tierhouse.llm.transducer import Transducer, compile_transducer

TOKENIZER_FILE = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
REFERENCE_TOKENIZER = tokenizers.Tokenizer.from_file(str(TOKENIZER_FILE))
VOCABULARY = Vocabulary(TOKENIZER_FILE.read_bytes())
TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0　'stmd1½!é😀\0́",
    "  ",
    "re",
    "ve",
    "ll",
    "the",
    "<|endoftext|>",
    "<|",
    "aaaa",
]


def make_word_array(*words):
    return pa.array(words, pa.binary())


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
        max_size=8,
    )
)
def test_split_and_merge_match_reference_tokenizer(texts):
    words, offsets = VOCABULARY.split(pa.array(texts, pa.string()))
    ids = VOCABULARY.merge(words)
    actual_ids = [
        ids[start:stop].flatten().to_pylist()
        for start, stop in zip(offsets[:-1], offsets[1:], strict=True)
    ]
    assert actual_ids == [
        REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_transducer_accepts_only_lexicon_words_and_shares_suffix_states(tmp_path):
    def build_transducer(entries):
        (path := tmp_path / str(len(entries))).write_bytes(compile_transducer(entries))
        return Transducer(str(path))

    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"": [], b"ed": [7], b"ing": [8, 9]}
    entries = {
        stem + suffix: [stem_id, *suffix_ids]
        for stem, stem_id in stems.items()
        for suffix, suffix_ids in suffixes.items()
    }
    lexicon = build_transducer(entries)
    assert lexicon.look_up(make_word_array(*entries)).to_pylist() == list(
        entries.values()
    )
    assert (
        lexicon.look_up(
            make_word_array(b"", b"wal", b"walke", b"walkeds", b"\xff")
        ).to_pylist()
        == [[]] * 5
    )
    # The initial state, four shared stem states, one each after 'e', 'i' and 'in', a pre-final state and the final state.
    assert lexicon.n_states == 10
    assert build_transducer({}).look_up(make_word_array(b"walk")).to_pylist() == [[]]


def test_job_digests_match_reference_tokenizer(spark, small_snapshot):
    def compute_expected_digests(row):
        ids = REFERENCE_TOKENIZER.encode(row["text"], add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(
            ids, skip_special_tokens=False
        )
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    result_df = token_digests(spark, small_snapshot)
    assert collect_rows(result_df) == sorted(
        map(compute_expected_digests, read_snapshot_rows(small_snapshot, "documents"))
    )
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("lexicon_words", [0, 1000])
def test_edge_case_rows_round_trip_without_truncation(spark, lexicon_words):
    texts = [
        None,
        "",
        " ",
        "a<|endoftext|> b <|endoftext|>",
        "ab" * 20_000,
        random_text(100_000, 1),
        "it's 語 😀",
    ]
    df = with_conflicting_columns(
        table(
            spark, DOCUMENTS_SCHEMA, *enumerate(texts), (6, texts[6]), (None, "no id")
        )
    )
    tokenizer = default_tokenizer(spark).with_lexicon(df, words=lexicon_words)
    result_rows = tokenizer.decode(tokenizer.encode(df)).collect()
    assert len(result_rows) == 9 and sorted(result_rows[0].asDict()) == sorted(
        df.columns
    )
    for row in result_rows:
        assert (
            row.ids
            == REFERENCE_TOKENIZER.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference_tokenizer(spark):
    id_lists = [
        [],
        [47249],
        [50256, 64, 60_000],
        REFERENCE_TOKENIZER.encode("語😀").ids[1:],
    ]
    df = table(
        spark,
        "doc_id bigint, ids array<int>",
        *enumerate([*id_lists, None, [None, -1, 64]]),
    )
    expected = [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", "a"]
    assert collect_rows(default_tokenizer(spark).decode(df).drop("ids")) == list(
        enumerate(expected)
    )


def test_empty_input_returns_no_rows(spark):
    df = make_documents(spark, [])
    assert default_tokenizer(spark).with_lexicon(df).round_trip(df).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer.from_file(spark, str(TOKENIZER_FILE.with_name("word_bpe_49k.json")))
