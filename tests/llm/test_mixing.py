"""Test the domain classifier on held-out labels and the fitted sampling rates against their token targets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import make_documents, random_text, with_conflicting_columns
from tests.support.comparison import collect_rows
from tests.support.inputs import table
from tierhouse.llm.domains import DomainClassifier
from tierhouse.llm.jobs import DOMAIN_WEIGHTS, mixing_rates
from tierhouse.llm.mixing import fit_mixture
from tierhouse.llm.tables import read_table

CLASSIFIED_SCHEMA = "doc_id bigint, n_tokens bigint, posteriors array<double>"


def test_classifier_detects_held_out_toxic_documents(spark, large_snapshot):
    labels_df = read_table(spark, large_snapshot, "labels")
    labelled_df = read_table(spark, large_snapshot, "documents").join(
        labels_df, "doc_id"
    )
    classifier = DomainClassifier.learn(
        labelled_df.where("doc_id % 3 > 0"), ["0", "1"], domain="toxic"
    )
    predictions_df = classifier.classify(labelled_df.where("doc_id % 3 = 0"))
    positive_rates = dict(
        predictions_df.groupBy("toxic")
        .agg(F.avg((F.col("posteriors")[1] > 0.5).cast("int")))
        .collect()
    )
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.75


def test_classifier_handles_edge_case_rows(spark):
    examples = [("red " + random_text(5, seed), "a") for seed in range(60)] + [
        ("blue", "b")
    ] * 19
    labelled_df = table(
        spark,
        "text string, domain string",
        *examples,
        (None, "b"),
        ("blue", None),
        ("blue", "other"),
    )
    df = with_conflicting_columns(
        make_documents(spark, [None, " ", "the " * 300_000 + "BLUE"])
    )
    predictions = (
        DomainClassifier.learn(labelled_df, ["a", "b", "unseen"])
        .classify(df)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_tokens for row in predictions] == [0, 0, 300_001]
    assert (
        predictions[0].posteriors
        == predictions[1].posteriors
        == pytest.approx([0.75, 0.25, 0])
    )
    assert predictions[2].posteriors != predictions[0].posteriors and sum(
        predictions[2].posteriors
    ) == pytest.approx(1)
    assert DomainClassifier.learn(labelled_df.limit(0), ["a", "b"]).classify(
        df
    ).first().posteriors == [1, 0]


def test_job_matches_target_domain_weights(spark, medium_snapshot):
    rates_pdf = mixing_rates(spark, medium_snapshot).toPandas()
    shares = [
        (rates_pdf.rate * rates_pdf.n_tokens * rates_pdf[f"p_{domain}"]).sum()
        / rates_pdf.n_tokens.sum()
        for domain in DOMAIN_WEIGHTS
    ]
    assert shares == pytest.approx(list(DOMAIN_WEIGHTS.values()), abs=1e-4)
    assert (
        rates_pdf.rate.between(0, 4).all()
        and ((rates_pdf.copies - rates_pdf.rate).abs() < 1).all()
    )


def test_rates_are_closest_to_uniform_when_bounds_are_inactive(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 100, 500)
    posteriors = rng.dirichlet([0.3] * 3, 500)
    df = table(
        spark,
        CLASSIFIED_SCHEMA,
        *zip(range(500), token_counts.tolist(), posteriors.tolist(), strict=True),
    )
    mixture = fit_mixture(df, [4, 3, 3])
    residuals = (
        token_counts.sum() * np.array([0.4, 0.3, 0.3]) - token_counts @ posteriors
    )
    rate_deltas = np.linalg.lstsq(posteriors.T * np.sqrt(token_counts), residuals)[
        0
    ] / np.sqrt(token_counts)
    assert mixture.rates(posteriors) == pytest.approx(1 + rate_deltas)


def test_rates_respect_bounds_and_sample_matches_targets(spark):
    posteriors = np.random.default_rng(0).dirichlet([0.6, 0.2, 0.2], 4000)
    df = table(
        spark,
        CLASSIFIED_SCHEMA,
        *[(doc_id, 10, probs) for doc_id, probs in enumerate(posteriors.tolist())],
    )
    mixture = fit_mixture(df, [0.3, 0.65, 0.05], total_tokens=20_000, highest_rate=3)
    rates = mixture.rates(posteriors)
    assert len(mixture.steps) > 1 and rates.min() == 0 and rates.max() <= 3
    assert 10 * rates @ posteriors == pytest.approx([6000, 13_000, 1000], abs=2)
    sampled_posteriors = [row.posteriors for row in mixture.sample(df).collect()]
    assert 10 * np.sum(sampled_posteriors, axis=0) == pytest.approx(
        [6000, 13_000, 1000], rel=0.05
    )


def test_fit_converges_quickly_when_corpus_is_far_from_target_weights(spark):
    posteriors = np.random.default_rng(0).dirichlet([0.2, 0.05, 0.25], 2000)
    df = table(
        spark,
        CLASSIFIED_SCHEMA,
        *[(doc_id, 10, probs) for doc_id, probs in enumerate(posteriors.tolist())],
    )
    rates = fit_mixture(df, [0.92, 0.05, 0.03], most_steps=20).rates(posteriors)
    assert rates.min() == pytest.approx(0.00019882, abs=1e-8) and rates.max() <= 4
    assert 10 * rates @ posteriors == pytest.approx([18_400, 1000, 600], abs=2)


def test_infeasible_targets_warn_and_return_closest_rates(spark):
    df = table(spark, CLASSIFIED_SCHEMA, (1, 10, [0.6, 0.4]), (2, 10, [0.4, 0.6]))
    with pytest.warns(UserWarning, match="off its target"):
        mixture = fit_mixture(df, [1, 0], total_tokens=10, highest_rate=1)
    assert collect_rows(mixture.with_rates(df).select("doc_id", "rate", "copies")) == [
        (1, 1.0, 1),
        (2, 0.0, 0),
    ]


def test_fit_handles_edge_case_rows_and_empty_domains(spark):
    edge_case_rows = [
        (2, None, [1.0, 0.0]),
        (3, 0, [0.0, 1.0]),
        (4, 5, None),
        (None, 5, [None, float("nan")]),
    ]
    df = table(
        spark, CLASSIFIED_SCHEMA, (1, 10, [1.0, 0.0]), (1, 10, [1.0]), *edge_case_rows
    ).withColumn("rate", F.lit("in the way"))
    mixture = fit_mixture(df, [1, 1])
    assert mixture.expected.tolist() == [20, 0]
    assert (
        collect_rows(mixture.with_rates(df).select("rate", "copies")) == [(1.0, 1)] * 6
    )
    assert fit_mixture(df.limit(0), [1, 1]).sample(df.limit(0)).collect() == []
