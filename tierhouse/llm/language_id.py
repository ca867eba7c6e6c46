"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. All filters share the same slots, with one bit per language, so ANDing
an n-gram's slots yields a bitmask of the languages that contain it. Counting set bits per language over a text's masks
gives each language's n-gram hit rate. Fuller filters produce more false positives, so hit rates are corrected for the
false positive rate before the highest-scoring language is selected.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.llm.arrays import (
    code_points,
    mix64,
    lengths_to_offsets,
    parent_indices,
    decode_strings,
)
from tierhouse.llm.tasks import (
    Batches,
    map_batches,
    slice_batches,
    preaggregate_counts,
    with_computed_columns,
)
from tierhouse.operators.constants import constant_rows
from tierhouse.runtime.lineage import intermediate_tables, materialize

UNDETERMINED = "und"
# The filters take 4 MB per eight languages, regardless of corpus size.
NUM_SLOTS = 1 << 22
MAX_LANGUAGES = 512
# Bit offsets of the two slot indices within an n-gram's hash.
_SLOT_SHIFTS = (0, 32)
_NGRAM_ORDERS = (2, 4)
_CHARS_PER_BATCH = 1 << 18
# An n-gram is added to a language's filter only if it meets this minimum frequency, which bounds the filter's load,
# and is at most four times as frequent in any other language. This stops quotations and mislabelled documents from
# polluting every filter as the data grows.
_LEAST_FREQUENCY = 1e-6
_LEAST_SHARE_OF_HIGHEST = 0.25

_SPACE = ord(" ")
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_char_fold_cache = np.zeros(sys.maxunicode + 1, np.uint32)


def _fold(chars: np.ndarray) -> np.ndarray:
    """Lowercase letters and combining marks, and replace all other code points with a space."""
    for code in np.unique(chars[_char_fold_cache[chars] == 0]).tolist():
        _char_fold_cache[code] = (
            ord(chr(code).lower()[0])
            if unicodedata.category(chr(code))[0] in "LM"
            else _SPACE
        )
    return _char_fold_cache[chars]


def _iter_ngram_hashes(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all n-gram hashes and their document indices in batches of bounded size."""
    chars = _fold(code_points("".join(f" {text} " for text in texts)))
    offsets = lengths_to_offsets([len(text) + 2 for text in texts])
    keep_mask = (chars != _SPACE) | (np.roll(chars, 1) != _SPACE)
    keep_mask[offsets[:-1]] = True
    chars = chars[keep_mask]
    doc_idx = parent_indices(offsets)[keep_mask]
    for start in range(0, len(chars), _CHARS_PER_BATCH):
        hashes = chars[start : start + _CHARS_PER_BATCH].astype(np.uint64)
        for order in range(2, max(_NGRAM_ORDERS) + 1):
            ngram_ends = slice(start + order - 1, start + order - 1 + len(hashes))
            hashes = mix64((hashes[: len(chars[ngram_ends])] << 21) + chars[ngram_ends])
            if order in _NGRAM_ORDERS:
                is_same_doc = (
                    doc_idx[start : start + len(hashes)] == doc_idx[ngram_ends]
                )
                yield hashes[is_same_doc].view(np.int64), doc_idx[ngram_ends][
                    is_same_doc
                ]


def _count_ngrams(labelled: DataFrame) -> DataFrame:
    def count_batches(batches: Batches) -> Iterator[pa.Table]:
        for batch in slice_batches(batches, "text", 4 << 20):
            for language in batch["lang"].unique():
                texts = decode_strings(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                for hashes, _ in _iter_ngram_hashes(texts):
                    ngrams, counts = pa.array(hashes).value_counts().flatten()
                    yield pa.table(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "ngram": ngrams,
                            "n": counts,
                        }
                    )

    partial_counts = map_batches(
        labelled,
        lambda batches: preaggregate_counts(count_batches(batches)),
        "lang string, ngram bigint, n bigint",
    )
    return partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for ``languages``. Language ``i`` uses bit ``i % 8`` of the slots in ``masks[i // 8]``."""

    languages: tuple[str, ...]
    masks: np.ndarray

    @classmethod
    def learn(
        cls, documents: DataFrame, *, text: str = "text", language: str = "lang"
    ) -> LanguageFilters:
        """Count the n-grams of all texts with a language label, and build the filters on the executors."""
        labelled = documents.select(
            F.col(text).cast("string"), F.col(language).cast("string")
        ).toDF("text", "lang")
        with intermediate_tables():
            return cls._of_counts(materialize(_count_ngrams(labelled.dropna())))

    @classmethod
    def _of_counts(cls, counts: DataFrame) -> LanguageFilters:
        totals = sorted(
            counts.groupBy("lang").sum("n").limit(MAX_LANGUAGES + 1).collect()
        )
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(
                f"The documents are labelled with more than {MAX_LANGUAGES} languages"
            )

        indexed_totals = [(i, *total) for i, total in enumerate(totals)]
        totals_df = constant_rows(
            counts.sparkSession,
            indexed_totals,
            number="bigint",
            lang="string",
            total="bigint",
        )
        frequency = F.col("n") / F.col("total")
        selected_ngrams = (
            counts.join(F.broadcast(totals_df), "lang")
            .filter(frequency >= _LEAST_FREQUENCY)
            .withColumn("highest", F.max(frequency).over(Window.partitionBy("ngram")))
            .filter(frequency >= _LEAST_SHARE_OF_HIGHEST * F.col("highest"))
        )
        slots = F.array(
            *[
                F.shiftright("ngram", shift).bitwiseAND(NUM_SLOTS - 1)
                for shift in _SLOT_SHIFTS
            ]
        )
        bit_idx = (F.shiftright("number", 3) * NUM_SLOTS + F.col("slot")) * 8 + F.col(
            "number"
        ) % 8
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), (bit_idx % 64).cast("int")
        )
        grouped = selected_ngrams.withColumn("slot", F.explode(slots)).groupBy(
            F.shiftright(bit_idx, 6)
        )
        word_idx, bits = grouped.agg(F.bit_or(bit_mask)).toArrow().columns

        masks = np.zeros(((len(totals) + 7) // 8, NUM_SLOTS), np.uint8)
        masks.ravel().view("<i8")[word_idx.to_numpy()] = bits.to_numpy()
        return cls(tuple(row.lang for row in totals), masks)

    def false_positive_rates(self) -> np.ndarray:
        """Return the false positive rate of each language's Bloom filter."""
        set_bit_counts = [
            np.bincount(row, minlength=256) @ _BYTE_TO_BITS for row in self.masks
        ]
        return (np.ravel(set_bit_counts)[: len(self.languages)] / NUM_SLOTS) ** len(
            _SLOT_SHIFTS
        )

    def identify(self, documents: DataFrame, *, text: str = "text") -> DataFrame:
        """Add ``lang_pred`` and its ``score``, the corrected n-gram hit rate for that language, from 0 to 1.

        Every row is kept and scored on its full text, regardless of length. Ties are broken alphabetically by
        language. Texts that are null or contain no letters get ``und`` with score 0, as do all texts if no language
        was trained. Existing ``lang_pred`` and ``score`` columns are overwritten.
        """
        languages = np.array([*self.languages, UNDETERMINED], object)
        fp_rates = self.false_positive_rates()
        masks = documents.sparkSession.sparkContext.broadcast(self.masks)

        def predict(column: pa.Array) -> list:
            texts = decode_strings(column)
            hits = np.zeros((len(texts), len(masks.value), 8))
            ngram_counts = np.zeros((len(texts), 1))
            for hashes, doc_idx in _iter_ngram_hashes(texts):
                slot_a, slot_b = (
                    hashes >> shift & NUM_SLOTS - 1 for shift in _SLOT_SHIFTS
                )
                ngram_counts[:, 0] += np.bincount(doc_idx, minlength=len(texts))
                for i, row in enumerate(masks.value):
                    mask_counts = np.bincount(
                        doc_idx << 8 | row[slot_a] & row[slot_b],
                        minlength=len(texts) << 8,
                    )
                    hits[:, i] += mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS

            hit_rates = hits.reshape(len(texts), -1)[
                :, : len(fp_rates)
            ] / ngram_counts.clip(1)
            scores = np.column_stack(
                [(hit_rates - fp_rates) / (1 - fp_rates), np.full(len(texts), -np.inf)]
            )
            has_letter = [any(map(str.isalpha, content)) for content in texts]
            best_idx = np.where(has_letter, scores.argmax(axis=1), -1)
            return [
                pa.array(languages[best_idx], pa.string()),
                scores[np.arange(len(texts)), best_idx].clip(0, 1),
            ]

        return with_computed_columns(
            documents,
            F.col(text).cast("string"),
            predict,
            "lang_pred string, score double",
        )
