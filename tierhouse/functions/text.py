"""Text cleaning: missing-value tokens, case folding and grouping labels."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Placeholders the source systems use for missing values.
MISSING_TOKENS = ("", "-", "NA")
MISSING_TOKEN_VARIANTS = (*MISSING_TOKENS, "Na", "nA", "na")
UNKNOWN = "unknown"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_missing(text: ColumnOrName, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Check whether the text is null or equals one of ``tokens`` after trimming."""
    return F.isnull(text) | F.trim(text).isin(*tokens)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    # ``lower`` is several times faster than ``translate`` and is equivalent for ASCII-only text.
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def folded(text: ColumnOrName) -> Column:
    """Normalize text by trimming spaces and lowercasing ASCII letters."""
    return F.trim(ascii_lower(text))


def label(text: ColumnOrName) -> Column:
    """Normalize text for grouping, mapping missing values to ``'unknown'``."""
    return F.when(is_missing(text, MISSING_TOKEN_VARIANTS), UNKNOWN).otherwise(
        folded(text)
    )


def composite_key(*columns: ColumnOrName) -> Column:
    """Build a null-safe string key that is equal for two rows if and only if all ``columns`` are equal."""
    return F.to_json(F.array(*columns))
