"""Resample a corpus to target domain weights when domain membership is probabilistic.

A document with ``n_tokens`` sampled at ``rate`` contributes an expected ``rate * n_tokens * posterior`` tokens to each
domain. Sampling rates are fitted by projected gradient descent on the squared error between those totals and the
targets. They are initialized uniformly and clipped between 0 and a maximum rate.

A document's gradient is the dot product of its posteriors with a shared vector. Rates are therefore recomputed from the
list of those vectors instead of being stored, and each descent step is a single aggregation over a narrow table.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.tasks import Batches, map_batches, with_computed_columns

# A step size of 1 always reduces the loss. Larger sizes, evaluated in the same pass, help when many rates are clipped.
_STEP_SIZES = 2.0 ** np.arange(0, 12, 0.5)
_MIN_IMPROVEMENT = 1e-3
# Most fits converge within this many steps. Later passes also search a second direction, which doubles the computation.
_PLAIN_GRADIENT_STEPS = 8


def _to_posterior_matrix(posteriors: pa.Array, n_domains: int) -> np.ndarray:
    """Convert posteriors to a dense matrix, replacing values that are missing or outside [0, 1] with 0."""
    lengths = posteriors.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(posteriors), lengths.max(initial=n_domains)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        posteriors.flatten().fill_null(0).to_numpy()
    )
    return np.where((matrix >= 0) & (matrix <= 1), matrix, 0)[:, :n_domains]


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the per-domain token ``targets`` and ``expected`` token counts."""

    targets: np.ndarray
    expected: np.ndarray
    first_rate: float
    highest_rate: float
    steps: tuple[np.ndarray, ...] = ()

    @property
    def error(self) -> float:
        """The maximum absolute error in any domain's expected tokens, as a fraction of the total target."""
        return float(
            np.abs(self.expected - self.targets).max() / max(self.targets.sum(), 1)
        )

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Return the sampling rate for each row of the posterior matrix."""
        rates = np.full(len(posteriors), self.first_rate)
        for step in self.steps:
            rates = (rates + posteriors @ step).clip(0, self.highest_rate)
        return rates

    def with_rates(
        self, classified: DataFrame, *, key: str = "doc_id", seed: int = 0
    ) -> DataFrame:
        """Add or replace ``rate`` and ``copies``, the rate stochastically rounded using a hash of the id.

        All rows are kept. Rows with the same id, including null, use the same rounding offset.
        """

        def compute_rates(posteriors: pa.Array) -> list[np.ndarray]:
            return [self.rates(_to_posterior_matrix(posteriors, len(self.targets)))]

        rounding_offset = (
            F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 24) / 2**40
        )
        rates_df = with_computed_columns(
            classified, F.col("posteriors"), compute_rates, "rate double"
        )
        return rates_df.withColumn(
            "copies", F.floor(F.col("rate") + rounding_offset).cast("int")
        )

    def sample(
        self, classified: DataFrame, *, key: str = "doc_id", seed: int = 0
    ) -> DataFrame:
        """Resample the corpus by repeating each row of :meth:`with_rates` ``copies`` times, numbered by ``copy``."""
        sampled = self.with_rates(classified, key=key, seed=seed).filter(
            F.col("copies") > 0
        )
        return sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def _domain_totals(
    classified: DataFrame,
    n_domains: int,
    n_cols: int,
    rate_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum expected tokens per domain for each of the ``n_cols`` rate columns ``rate_fn`` computes from posteriors."""

    def sum_partition(batches: Batches) -> Batches:
        sums = np.zeros((n_domains, n_cols))
        for batch in batches:
            posteriors = _to_posterior_matrix(batch["posteriors"], n_domains)
            sums += (posteriors.T * batch["n_tokens"].to_numpy()) @ rate_fn(posteriors)
        yield pa.record_batch({"cell": np.arange(sums.size), "tokens": sums.ravel()})

    projected = classified.select("n_tokens", "posteriors").filter(
        F.col("n_tokens") > 0
    )
    partial_sums = map_batches(projected, sum_partition, "cell bigint, tokens double")
    cells, tokens = partial_sums.groupBy("cell").sum("tokens").toArrow().columns
    return (
        np.bincount(cells.to_numpy(), tokens.to_numpy(), n_domains * n_cols)
        .reshape(n_domains, n_cols)
        .astype(float)
    )


def domain_tokens(classified: DataFrame, n_domains: int) -> np.ndarray:
    """Return the expected token count per domain when every document is sampled once."""
    return _domain_totals(
        classified, n_domains, 1, lambda posteriors: np.ones((len(posteriors), 1))
    ).ravel()


def _build_candidate_steps(mixture: Mixture, preconditioner: np.ndarray) -> np.ndarray:
    """Build the candidate steps for the line search, one per row.

    When most rates are clipped, gradient descent oscillates across a narrow valley, and each iteration costs a table
    scan. The sum of the last two steps points along that valley (the method of parallel tangents).
    """
    directions = [preconditioner @ (mixture.targets - mixture.expected)]
    if len(mixture.steps) >= _PLAIN_GRADIENT_STEPS:
        # Scale down because step sizes start at 1 and a fraction of the combined step may be enough.
        directions.append((mixture.steps[-2] + mixture.steps[-1]) / 4)
    return np.concatenate(
        [np.outer(_STEP_SIZES, direction) for direction in directions]
    )


def _take_descent_step(
    classified: DataFrame, mixture: Mixture, preconditioner: np.ndarray
) -> Mixture | None:
    """Return the mixture after the best candidate step, or None if no step reduces the loss enough."""

    def loss(expected: np.ndarray) -> float:
        return (
            (mixture.targets - expected) @ preconditioner @ (mixture.targets - expected)
        )

    def compute_candidate_rates(posteriors: np.ndarray) -> np.ndarray:
        updated_rates = (
            mixture.rates(posteriors)[:, None] + posteriors @ candidate_steps.T
        )
        return updated_rates.clip(0, mixture.highest_rate)

    candidate_steps = _build_candidate_steps(mixture, preconditioner)
    candidate_totals = _domain_totals(
        classified, len(mixture.targets), len(candidate_steps), compute_candidate_rates
    ).T
    best = np.argmin([loss(totals) for totals in candidate_totals])
    if loss(candidate_totals[best]) >= (1 - _MIN_IMPROVEMENT) * loss(mixture.expected):
        return None
    return replace(
        mixture,
        expected=candidate_totals[best],
        steps=(*mixture.steps, candidate_steps[best]),
    )


def fit_mixture(
    classified: DataFrame,
    weights: Sequence[float],
    total_tokens: float | None = None,
    highest_rate: float = 4.0,
    *,
    tolerance: float = 1e-4,
    most_steps: int = 200,
) -> Mixture:
    """Fit sampling rates so that each domain's expected share of ``total_tokens`` matches ``weights``.

    ``classified`` must have ``n_tokens`` and ``posteriors``. It is scanned once per step, so it should be materialized.
    ``total_tokens`` defaults to the corpus size, reduced if a domain can't reach its share at ``highest_rate``. Fitting
    stops once :attr:`Mixture.error` is within ``tolerance``. If the targets can't be met, a warning is issued and the
    closest fit is returned. The weight of a domain with no tokens is redistributed to the others.

    Rows are not deduplicated, and rows without tokens are ignored. Null posteriors are treated as 0. Empty input or
    all-zero weights produce a mixture with no tokens.
    """
    shares = np.array(weights, float)
    if not (np.isfinite(shares).all() and (shares >= 0).all()):
        raise ValueError("Weights are finite and not negative")
    if highest_rate <= 0 or (total_tokens or 0) < 0:
        raise ValueError("The highest rate is positive, and the total isn't negative")

    totals = _domain_totals(
        classified,
        len(shares),
        len(shares) + 1,
        lambda rows: np.insert(rows, 0, 1, axis=1),
    )
    available_tokens = totals[:, 0]
    overlap = totals[:, 1:]
    shares *= available_tokens > 0
    if not shares.any():
        return Mixture(shares, shares, 0.0, highest_rate)
    shares /= shares.sum()
    if total_tokens is None:
        total_tokens = min(
            available_tokens.sum(),
            *(highest_rate * available_tokens[shares > 0] / shares[shares > 0]),
        )

    initial_rate = min(total_tokens / available_tokens.sum(), highest_rate)
    mixture = Mixture(
        total_tokens * shares,
        initial_rate * available_tokens,
        float(initial_rate),
        highest_rate,
    )
    # Precondition with the inverse domain overlap so that small and large domains converge at similar speeds.
    preconditioner = np.linalg.pinv(overlap, rcond=1e-10, hermitian=True)
    while mixture.error > tolerance:
        if len(mixture.steps) == most_steps or not (
            updated := _take_descent_step(classified, mixture, preconditioner)
        ):
            message = f"After {len(mixture.steps)} steps, a domain is off its target by {mixture.error:.2%}"
            warnings.warn(message, stacklevel=2)
            break
        mixture = updated
    return mixture
