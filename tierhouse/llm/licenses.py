"""License detection using the Dice coefficient of word bigrams, implemented with native Spark expressions.

A license can span a whole file or a single sentence, so every *passage* is compared: the full text and each paragraph,
line and sentence. Two exact bounds prune most comparisons. For a Dice coefficient of at least t:

- Size filter: a passage must have between t / (2 - t) and (2 - t) / t times as many bigrams as the template, so it is
  joined only to templates of a compatible size.
- Word prefilter: a passage must contain at least t / (2 - t) of the template's bigrams. The prefilter words cover more
  than the remaining fraction, so documents and passages that contain none of them are skipped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.evaluation import constant_array
from tierhouse.llm.license_templates import TEMPLATES
from tierhouse.operators.constants import constant_rows

# Templates are broadcast, so their total length is limited.
MAX_TEMPLATE_CHARS = 8_000_000
# Listing a-z first avoids a Unicode table lookup for most characters.
_WORD_SEPARATOR = r"[^a-z\p{L}\p{N}]+"
_PASSAGE_SEPARATORS = (r"\n[ \t\r]*\n", r"\n", r"\n|[.!?][ \t]")


def _split_words(text: Column) -> Column:
    """Split into lowercase alphanumeric tokens, normalizing 'licence' to 'license'. The first and last may be empty."""
    return F.split(
        F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")), _WORD_SEPARATOR
    )


def _with_bigrams(df: DataFrame, text_col: str) -> DataFrame:
    """Replace ``text_col`` with its distinct ``bigrams`` and their count, ``size``."""
    words = F.col("words")
    n_pairs = F.greatest(F.size("words") - 1, F.lit(0))
    bigrams = F.zip_with(
        F.slice(words, 1, n_pairs),
        F.slice(words, 2, n_pairs),
        lambda a, b: F.concat_ws(" ", a, b),
    )
    return (
        df.withColumn("words", F.array_remove(_split_words(F.col(text_col)), ""))
        .withColumn("bigrams", F.array_distinct(bigrams))
        .withColumn("size", F.size("bigrams"))
        .drop(text_col, "words")
    )


def _select_prefilter_words(bigrams: Sequence[str], min_overlap: Fraction) -> set[str]:
    """Select template words such that any match contains at least one, preferring long (and so rare) words."""
    uncovered, selected = [bigram.split(" ") for bigram in bigrams], set()
    while uncovered and len(uncovered) >= math.ceil(min_overlap * len(bigrams)):
        word_counts = Counter(word for pair in uncovered for word in pair)
        selected.add(
            word := max(word_counts, key=lambda word: (len(word), word_counts[word]))
        )
        uncovered = [pair for pair in uncovered if word not in pair]
    return selected


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each doc_id with its best ``license``, that match's ``dice`` score, and all ``licenses`` found, sorted.

    ``templates`` holds (license name, text) pairs. A passage matches its most similar template if the score is at least
    ``threshold``; ties are broken alphabetically by name. With no match, including for null or empty text, ``license``
    and ``dice`` are null and ``licenses`` is empty. Texts are never truncated. Rows with the same id, including null,
    are treated as one document. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold is above 0 and at most 1")
    if (
        sum(len(name) + len(template_text) for name, template_text in templates)
        > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"The templates may hold {MAX_TEMPLATE_CHARS} characters together"
        )
    min_dice = Fraction(str(threshold)).limit_denominator(10**6)
    min_overlap = min_dice / (2 - min_dice)

    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    template_df = constant_rows(
        documents.sparkSession, rows, template="int", license="string", wording="string"
    )
    template_df = _with_bigrams(template_df, "wording").toDF(
        "template", "license", "template_bigrams", "template_size"
    )
    min_size = F.floor(F.col("template_size") * float(min_overlap)).cast("int")
    max_size = F.ceil(F.col("template_size") / float(min_overlap)).cast("int")
    sizes = F.explode(F.sequence(min_size, max_size))
    size_lookup = template_df.filter(F.col("template_size") > 0).select(
        "template", sizes.alias("size")
    )
    keywords = {
        w
        for row in template_df.collect()
        for w in _select_prefilter_words(row.template_bigrams, min_overlap)
    }

    def has_keyword(passage: Column) -> Column:
        return F.arrays_overlap(
            _split_words(passage), constant_array(sorted(keywords), "string")
        )

    content = F.make_valid_utf8(F.col(text).cast("string"))
    all_passages = F.concat(
        F.array(content),
        *[F.split(content, pattern) for pattern in _PASSAGE_SEPARATORS],
    )
    candidates = F.when(
        has_keyword(content), F.filter(F.array_distinct(all_passages), has_keyword)
    )
    passages = documents.select(
        F.col(key).alias("doc_id"), F.explode_outer(candidates).alias("passage")
    )

    twice_common = 2 * F.size(F.array_intersect("bigrams", "template_bigrams")).cast(
        "bigint"
    )
    total_size = (F.col("size") + F.col("template_size")).cast("bigint")
    meets_threshold = (
        F.col("twice_common") * min_dice.denominator >= total_size * min_dice.numerator
    )
    license_match = F.struct(
        (-F.col("twice_common") / total_size).alias("negated_dice"), "license"
    )
    return (
        _with_bigrams(
            passages.withColumn("passage_id", F.xxhash64("passage")), "passage"
        )
        .join(F.broadcast(size_lookup), "size", "left")
        .join(F.broadcast(template_df), "template", "left")
        .withColumn("twice_common", twice_common)
        .withColumn("finding", F.when(meets_threshold, license_match))
        .groupBy("doc_id", F.when(F.col("finding").isNotNull(), F.col("passage_id")))
        .agg(F.min("finding").alias("finding"))
        .groupBy("doc_id")
        .agg(
            F.min("finding")["license"].alias("license"),
            (-F.min("finding.negated_dice")).alias("dice"),
            F.sort_array(F.collect_set("finding.license")).alias("licenses"),
        )
    )
