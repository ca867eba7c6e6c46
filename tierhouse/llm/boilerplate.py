"""Remove boilerplate lines shared by many sites, such as cookie notices and menus.

A line is classified by its distinct site count, not its total frequency. Each task builds a HyperLogLog sketch of the
sites per line, and the aggregation merges them, so a line on every page costs no more than a rare one. Estimates too
close to the threshold to be reliable fall back to an exact distinct count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.joins import Dimension, star_join
from tierhouse.runtime.lineage import intermediate_tables, materialize

MIN_SITES = 5
_SKETCH_BITS = 10
# Six relative standard errors for a HyperLogLog sketch of this size.
_SKETCH_ERROR_MARGIN = 6 * 1.04 / math.sqrt(2**_SKETCH_BITS)


def _split_lines(text: str) -> Column:
    return F.split(F.col(text).cast("string"), "\n")


def _explode_lines(documents: DataFrame, key: str, text: str, site: str) -> DataFrame:
    """Return one row per non-blank line: doc_id, ``document`` and ``site`` hashes, line ``number`` and line digest."""
    lines = documents.select(
        F.col(key).cast("bigint"),
        F.xxhash64(text),
        F.xxhash64(site),
        F.posexplode(_split_lines(text)),
    )
    lines = lines.toDF("doc_id", "document", "site", "number", "line")
    trimmed = F.btrim("line", F.lit(" \t\r"))
    return lines.filter(trimmed != "").withColumn("line", F.unhex(F.md5(trimmed)))


def find_boilerplate_lines(lines: DataFrame, fewest_sites: int) -> DataFrame:
    """Return each ``line`` found on at least ``fewest_sites`` sites, with its minimum doc_id as ``first``.

    ``lines`` must be a materialized DataFrame with line, site and doc_id columns.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", _SKETCH_BITS))
    approx_counts = lines.groupBy("line").agg(
        estimate.alias("sites"), F.min("doc_id").alias("first")
    )
    margin = max(1.0, _SKETCH_ERROR_MARGIN * fewest_sites)
    candidates = materialize(
        approx_counts.filter(F.col("sites") >= fewest_sites - margin)
    )
    is_confident = F.col("sites") > fewest_sites + margin

    borderline = star_join(
        lines, [Dimension(candidates.filter(~is_confident), "line", "line", ["first"])]
    )
    exact_counts = borderline.groupBy("line", "first").agg(
        F.count_distinct("site").alias("sites")
    )
    return (
        candidates.filter(is_confident)
        .unionByName(exact_counts.filter(F.col("sites") >= fewest_sites))
        .drop("sites")
    )


def remove_boilerplate(
    documents: DataFrame,
    fewest_sites: int = MIN_SITES,
    *,
    spare_first: bool = False,
    key: str = "doc_id",
    text: str = "text",
    site: str = "source",
) -> DataFrame:
    """Remove lines found on at least ``fewest_sites`` sites from every text, and add n_lines and n_removed_lines.

    Lines are split on line feeds and trimmed for comparison; blank lines are always kept. With ``spare_first``, a
    line is kept in the document with the smallest id that contains it, so one copy of an article syndicated across
    many sites is retained.

    All rows and their other columns are preserved, including rows with null or duplicate ids; existing n_lines and
    n_removed_lines columns are overwritten. Null sites count as one site. A null text stays null and has zero lines,
    and long texts are never truncated.
    """
    if fewest_sites < 2:
        raise ValueError("It takes at least two sites to share a line")
    with intermediate_tables() as keep:
        lines = materialize(_explode_lines(documents, key, text, site))
        boilerplate = materialize(find_boilerplate_lines(lines, fewest_sites))
        matches = star_join(lines, [Dimension(boilerplate, "line", "line", ["first"])])
        if spare_first:
            matches = matches.filter(~F.col("doc_id").eqNullSafe(F.col("first")))
        # Only documents with lines to remove appear here, and each set is bounded by the document's line count.
        removals = keep(
            matches.groupBy("doc_id", "document").agg(
                F.collect_set("number").alias("lost")
            )
        )

    keyed_docs = documents.select(
        F.struct("*").alias("row"),
        F.col(key).cast("bigint").alias("own_id"),
        F.xxhash64(text).alias("own_text"),
    )
    join_condition = F.col("own_id").eqNullSafe(F.col("doc_id")) & (
        F.col("own_text") == F.col("document")
    )
    joined = keyed_docs.join(removals, join_condition, "left").withColumn(
        "lines", _split_lines(f"row.{text}")
    )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "lost"
        )
        return F.array_join(
            F.transform(retained_indices, lambda i: F.get(lines, i)), "\n"
        )

    # Binding the array to a lambda argument splits the text once, not per line, even if Spark inlines the expression.
    cleaned_text = F.transform(F.array("lines"), rebuild_text)[0]
    cleaned_row = (
        F.col("row")
        .withField(
            text,
            F.when(F.col("lost").isNull(), F.col(f"row.{text}")).otherwise(
                cleaned_text
            ),
        )
        .withField(
            "n_lines", F.coalesce(F.array_size("lines"), F.lit(0)).cast("bigint")
        )
        .withField(
            "n_removed_lines", F.coalesce(F.array_size("lost"), F.lit(0)).cast("bigint")
        )
    )
    return joined.select(cleaned_row.alias("row")).select("row.*")
