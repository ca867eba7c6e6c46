"""A domain classifier that trains on a labelled table and predicts per-domain probabilities for each document.

The model is naive Bayes over a text's distinct words, hashed into a fixed number of features. Training is therefore a
single aggregation over the labelled documents, and the model size is independent of the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.evaluation import constant_array
from tierhouse.llm.arrays import parent_indices, matrix_to_list_array
from tierhouse.llm.tasks import (
    Batches,
    map_batches,
    slice_batches,
    preaggregate_counts,
    with_computed_columns,
)
from tierhouse.llm.words import Terms, split_words

# The model takes 2 MB per domain.
NUM_FEATURES = 1 << 18
MAX_DOMAINS = 32
# The document count is stored as an extra feature.
_DOCUMENT_COUNT_INDEX = NUM_FEATURES
# Smoothing strength, in word occurrences, of the prior that a word is equally common in all domains.
_PRIOR_PSEUDOCOUNT = 5
# A word is significant only if its distribution over domains is this many standard deviations from chance.
_SIGNIFICANCE_THRESHOLD = 8


def _extract_features(words: Terms) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hashed feature index for each distinct word in each document."""
    distinct = words.distinct()
    return (
        parent_indices(distinct.offsets),
        (distinct.hashes % NUM_FEATURES).astype(np.int64)[distinct.codes],
    )


def _count_features(labelled: DataFrame, num_domains: int) -> np.ndarray:
    """Return the domain-by-feature count matrix."""

    def count_batches(batches: Batches) -> Iterator[pa.Table]:
        for batch in slice_batches(batches, "text"):
            doc_idx, feature_idx = _extract_features(split_words(batch["text"]))
            domain_offsets = batch["domain"].to_numpy() * (NUM_FEATURES + 1)
            cell_idx = np.concatenate(
                [
                    domain_offsets[doc_idx] + feature_idx,
                    domain_offsets + _DOCUMENT_COUNT_INDEX,
                ]
            )
            yield pa.table(list(np.unique(cell_idx, return_counts=True)), ["cell", "n"])

    partial_counts = map_batches(
        labelled,
        lambda batches: preaggregate_counts(count_batches(batches)),
        "cell bigint, n bigint",
    )
    cells, totals = partial_counts.groupBy("cell").sum("n").toArrow().columns
    return np.bincount(
        cells.to_numpy(), totals.to_numpy(), num_domains * (NUM_FEATURES + 1)
    ).reshape(num_domains, -1)


def _compute_feature_weights(counts: np.ndarray) -> np.ndarray:
    """Return the smoothed log ratio of observed to expected counts for each domain and feature.

    Non-significant features are pooled into one, because a long text without informative words is also evidence.
    """
    shares = (counts.sum(axis=1, keepdims=True) / max(counts.sum(), 1)).clip(1e-12)
    expected = shares * counts.sum(axis=0).clip(1)
    # Under the null hypothesis, the likelihood ratio statistic has mean dof (degrees of freedom) and variance 2 * dof.
    statistic = 2 * (counts * np.log(counts.clip(1) / expected)).sum(axis=0)
    dof = len(counts) - 1
    is_significant = statistic > dof + _SIGNIFICANCE_THRESHOLD * np.sqrt(2 * dof)
    pooled = np.where(
        is_significant, counts, counts[:, ~is_significant].sum(axis=1, keepdims=True)
    )
    return np.log(
        (pooled / shares + _PRIOR_PSEUDOCOUNT)
        / (pooled.sum(axis=0) + _PRIOR_PSEUDOCOUNT)
    )


@dataclass(frozen=True)
class DomainClassifier:
    """A naive Bayes model with a log prior and a row of feature weights for each of ``domains``."""

    domains: tuple[str, ...]
    log_priors: np.ndarray
    weights: np.ndarray

    @classmethod
    def learn(
        cls,
        labelled: DataFrame,
        domains: Sequence[str],
        *,
        text: str = "text",
        domain: str = "domain",
    ) -> DomainClassifier:
        """Train on all rows whose label is in ``domains``.

        A domain with no training examples is never predicted. With no examples at all, the first domain is always
        predicted.
        """
        if not 0 < len(set(domains)) == len(domains) <= MAX_DOMAINS:
            raise ValueError(
                f"There are between 1 and {MAX_DOMAINS} domains, each named once"
            )
        domain_idx = (
            F.array_position(
                constant_array(domains, "string"), F.col(domain).cast("string")
            )
            - 1
        )
        indexed = labelled.select(
            F.col(text).cast("string").alias("text"), domain_idx.alias("domain")
        )
        counts = _count_features(indexed.filter(F.col("domain") >= 0), len(domains))
        doc_counts = (
            counts[:, _DOCUMENT_COUNT_INDEX]
            if counts.any()
            else np.eye(len(domains))[0]
        )
        log_priors = np.where(doc_counts > 0, np.log(doc_counts.clip(1)), -np.inf)
        return cls(
            tuple(domains),
            log_priors,
            _compute_feature_weights(counts[:, :NUM_FEATURES]),
        )

    def classify(self, documents: DataFrame, *, text: str = "text") -> DataFrame:
        """Add or overwrite ``n_tokens`` (word count) and ``posteriors`` (one per domain, summing to 1).

        Every row is kept and scored on its full text. A null or blank text has zero tokens, and its posteriors equal
        the priors.
        """
        log_priors = self.log_priors
        weights = documents.sparkSession.sparkContext.broadcast(self.weights)

        def predict(texts: pa.Array) -> list:
            words = split_words(texts)
            doc_idx, feature_idx = _extract_features(words)
            log_likelihoods = [
                np.bincount(doc_idx, row[feature_idx], len(texts))
                for row in weights.value
            ]
            logits = log_priors + np.column_stack(log_likelihoods)
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            return [
                words.sizes,
                matrix_to_list_array(odds / odds.sum(axis=1, keepdims=True)),
            ]

        output_schema = "n_tokens bigint, posteriors array<double>"
        return with_computed_columns(
            documents, F.col(text).cast("string"), predict, output_schema
        )
