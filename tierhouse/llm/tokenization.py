"""Byte-level BPE encoding and decoding of a corpus, using a precomputed lexicon of its frequent words.

The first pass counts words. The most frequent are BPE-encoded once and compiled into a transducer, which executors
memory-map. The second pass looks words up in it and falls back to exact BPE merging on a miss. Texts are never
shuffled, and the lexicon affects only performance, never the token ids.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.arrays import list_array
from tierhouse.llm.byte_bpe import Vocabulary
from tierhouse.llm.tasks import (
    Batches,
    map_batches,
    distribute_file,
    slice_batches,
    preaggregate_counts,
    with_computed_columns,
)
from tierhouse.llm.transducer import Transducer, compile_transducer
from tierhouse.runtime.lineage import intermediate_tables, materialize

LEXICON_SIZE = 100_000
_MAX_LEXICON_WORD_LENGTH = 48
# Each distinct word is encoded once per slice, so larger slices avoid more repeated work.
_ENCODE_BATCH_SIZE = 2 << 20


@lru_cache(maxsize=2)
def _load_vocabulary(name: str) -> Vocabulary:
    return Vocabulary(Path(SparkFiles.get(name)).read_bytes())


@lru_cache(maxsize=2)
def _load_lexicon(name: str) -> Transducer:
    return Transducer(SparkFiles.get(name))


def _select_frequent_words(counts: DataFrame, max_words: int) -> pa.Array:
    """Select words above a count threshold taken from a small histogram, to avoid collecting a top-k per partition."""
    bucket = F.floor(F.log2("n") * 16)
    with intermediate_tables():
        counts = materialize(counts)
        histogram = sorted(counts.groupBy(bucket).count().collect(), reverse=True)
        running_totals = accumulate(size for _, size in histogram)
        buckets = [
            index
            for (index, _), total in zip(histogram, running_totals, strict=True)
            if total <= max_words
        ]
        return (
            counts.filter(bucket >= min(buckets, default=math.inf))
            .select("word")
            .toArrow()["word"]
            .combine_chunks()
        )


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer that references its vocabulary and lexicon by the names of files distributed to executors."""

    vocabulary_file: str
    lexicon_file: str

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Tokenizer:
        """Load a tokenizer with an empty lexicon from a local JSON file in the ``tokenizers`` library's format."""
        vocabulary_file = distribute_file(spark, ".json", Path(path).read_bytes())
        # Fail fast on the driver if the file is unsupported, rather than in a task.
        _load_vocabulary(vocabulary_file)
        return cls(
            vocabulary_file, distribute_file(spark, ".arrow", compile_transducer({}))
        )

    def word_counts(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Count word occurrences across all texts. Returns the columns ``word`` (binary) and ``n``."""

        def count_words(texts: pa.Array) -> pa.Table:
            words, counts = (
                _load_vocabulary(self.vocabulary_file)
                .split(texts)[0]
                .value_counts()
                .flatten()
            )
            return pa.table({"word": words.cast(pa.binary()), "n": counts})

        def count_partition(batches: Batches) -> Batches:
            return preaggregate_counts(
                count_words(batch.column(0)) for batch in slice_batches(batches, 0)
            )

        partial_counts = map_batches(
            documents.select(F.col(text).cast("string")),
            count_partition,
            "word binary, n bigint",
        )
        return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))

    def with_lexicon(
        self, documents: DataFrame, text: str = "text", words: int = LEXICON_SIZE
    ) -> Tokenizer:
        """Return a copy whose lexicon holds up to ``words`` of the most frequent short words seen more than once."""
        counts = self.word_counts(documents, text)
        top_words = _select_frequent_words(
            counts.filter(
                (F.col("n") > 1) & (F.length("word") <= _MAX_LEXICON_WORD_LENGTH)
            ),
            words,
        )
        token_ids = _load_vocabulary(self.vocabulary_file).merge(top_words)
        content = compile_transducer(
            dict(zip(top_words.to_pylist(), token_ids.to_pylist(), strict=True))
        )
        return replace(
            self,
            lexicon_file=distribute_file(documents.sparkSession, ".arrow", content),
        )

    def _ids_of(self, texts: pa.Array) -> pa.Array:
        vocabulary = _load_vocabulary(self.vocabulary_file)
        words, text_offsets = vocabulary.split(texts)
        words = words.dictionary_encode()
        lexicon_ids = _load_lexicon(self.lexicon_file).look_up(words.dictionary)
        misses = np.flatnonzero(lexicon_ids.value_lengths().to_numpy() == 0)
        fallback_ids = vocabulary.merge(words.dictionary.take(misses))

        positions = np.arange(len(lexicon_ids))
        positions[misses] = len(lexicon_ids) + np.arange(len(misses))
        ids_by_word = pa.concat_arrays([lexicon_ids, fallback_ids]).take(
            positions[words.indices.to_numpy()]
        )
        return list_array(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[text_offsets]
        )

    def _texts_of(self, id_lists: pa.Array) -> pa.Array:
        return _load_vocabulary(self.vocabulary_file).decode(id_lists)

    def encode(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add ``ids``, matching the ``tokenizers`` library's output with no special tokens, truncation or padding.

        Every row is kept and encoded independently, regardless of length. Null or empty text produces no ids, and a
        literal special token in the text is encoded as that token. An existing ``ids`` column is replaced.
        """
        texts = F.col(text).cast("string")
        return with_computed_columns(
            documents,
            texts,
            lambda batch: [self._ids_of(batch)],
            "ids array<int>",
            _ENCODE_BATCH_SIZE,
        )

    def decode(self, df: DataFrame, ids: str = "ids") -> DataFrame:
        """Add or replace ``decoded``: the decoded text, including special tokens. Null or unknown ids are skipped."""
        return with_computed_columns(
            df,
            F.col(ids),
            lambda id_lists: [self._texts_of(id_lists)],
            "decoded string",
        )

    def round_trip(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Apply :meth:`encode` and then :meth:`decode`, in one Python worker rather than two."""

        def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
            ids = self._ids_of(texts)
            return [ids, self._texts_of(ids)]

        schema = "ids array<int>, decoded string"
        return with_computed_columns(
            documents,
            F.col(text).cast("string"),
            encode_and_decode,
            schema,
            _ENCODE_BATCH_SIZE,
        )
