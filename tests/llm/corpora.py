"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.inputs import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that the operators use for their own columns.
_CONFLICTING_COLUMNS = (
    *(
        "ids",
        "decoded",
        "score",
        "lang_pred",
        "kept",
        "component_id",
        "n_shingles",
        "n_lines",
        "n_tokens",
        "rank",
    ),
    *(
        "posteriors",
        "rate",
        "copies",
        "license",
        "size",
        "line",
        "row",
        "shard",
        "start",
        "id",
        "vector",
        "whole",
    ),
    *("payload", "original", "site", "lost", "domain", "_0", "odd.name"),
)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return table(spark, DOCUMENTS_SCHEMA, *enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, F.lit("in the way")))


def random_text(
    n_words: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate ``n_words`` space-separated random words from ``alphabet``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def read_snapshot_rows(snapshot_dir: str, table_name: str) -> list[dict]:
    """Read a snapshot's Parquet table as a list of dicts."""
    return pq.read_table(Path(snapshot_dir, f"{table_name}.parquet")).to_pylist()
