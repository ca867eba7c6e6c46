"""K-means whose result doesn't depend on how the input is ordered or partitioned.

A segment number is stored as a dimension attribute, so it has to be the same on a rerun with another cluster
size. MLlib's k-means draws its starting points per partition, and can't promise that. Here k-means++ draws them from
all points by the hashes of their keys, sums are exact, and Lloyd's iterations run until no point moves. Each step is
one pass over the points for several sets of centres, and only the centres leave the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STARTS = 16
# All starts make this many iterations, and then only the best goes on.
_TRIAL_ITERATIONS = 4
# Beside Lloyd's own step, a pass tries going on by these shares of the last one, which shortens long crawls.
_MOMENTA = (0.5, 0.9, 1.5, 3)
# Coordinates are added as whole multiples of this share of the largest, so that the order of adding doesn't matter.
_RESOLUTION = 2.0**-46
_POINTS_AT_ONCE = 1 << 14


class NotConverged(RuntimeError):
    """Points were still changing their segments when the iterations ran out."""


@dataclass(frozen=True)
class _Grouping:
    """The ``centres`` that some points are nearest to, those points' ``means``, and how much variance they explain."""

    centres: np.ndarray
    means: np.ndarray
    explained: float


def _scan(
    points: DataFrame,
    tries: Sequence[np.ndarray],
    summarize: Callable[..., dict],
    columns: str,
) -> DataFrame:
    """What ``summarize`` makes of each batch, its points, and their squared distances to each set of centres."""

    # Nested, so that it travels with the task, and executors needn't have this package.
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), _POINTS_AT_ONCE):
                batch = whole.slice(start, _POINTS_AT_ONCE)
                matrix = batch["point"].flatten().to_numpy().reshape(len(batch), -1)
                for number, centres in enumerate(tries):
                    gaps = sum(
                        np.subtract.outer(*axis) ** 2
                        for axis in zip(matrix.T, centres.T, strict=True)
                    )
                    yield pa.record_batch(summarize(number, batch, matrix, gaps))

    return points.mapInArrow(work, columns)


def _with_next_centre(
    points: DataFrame, tries: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Add a point to each set of centres, drawn by its squared distance from them. None is, if all are centres.

    Every point waits an exponentially distributed time, divided by its weight, and the first to finish is taken.
    """

    def first(
        number: int, batch: pa.RecordBatch, matrix: np.ndarray, gaps: np.ndarray
    ) -> dict:
        chance = (
            batch["chances"].flatten().to_numpy().reshape(len(batch), -1)[:, number]
        )
        speed = (gaps.min(axis=1) if gaps.size else 1) / -np.log(chance)
        return {
            "number": [number],
            "speed": [speed.max()],
            "point": [matrix[speed.argmax()]],
        }

    drawn = max(map(len, tries))
    chances = F.transform(
        F.sequence(F.lit(0), F.lit(len(tries) - 1)),
        lambda number: (
            F.shiftrightunsigned(F.xxhash64("key", number, F.lit(drawn)), 12) + 0.5
        )
        / 2**52,
    )
    found = _scan(
        points.withColumn("chances", chances),
        tries,
        first,
        "number long, speed double, point array<double>",
    )
    winners = dict(
        found.filter("speed > 0")
        .groupBy("number")
        .agg(F.max_by("point", "speed"))
        .collect()
    )
    return [
        np.vstack([centres, winners[at]]) if at in winners else centres
        for at, centres in enumerate(tries)
    ]


def _group(
    points: DataFrame, tries: Sequence[np.ndarray], unit: float
) -> list[_Grouping]:
    """Give every point to its nearest centre, in each set of centres."""

    def add_up(
        number: int, _batch: pa.RecordBatch, matrix: np.ndarray, gaps: np.ndarray
    ) -> dict:
        members = np.arange(gaps.shape[1])[:, None] == gaps.argmin(axis=1)
        sums = members @ np.insert(
            np.rint(matrix / unit).astype(np.int64), 0, 1, axis=1
        )
        return {
            "number": np.full(sums.size, number),
            "cell": np.arange(sums.size),
            "total": sums.ravel(),
        }

    found = _scan(
        points.select("point"), tries, add_up, "number long, cell long, total long"
    )
    totals = sorted(
        found.groupBy("number", "cell")
        .agg(F.sum(F.col("total").cast("decimal(28)")))
        .collect()
    )
    groupings = []
    for at, centres in enumerate(tries):
        sums = np.array(
            [total for number, _, total in totals if number == at], float
        ).reshape(len(centres), -1)
        is_used = sums[:, 0] > 0
        sizes = sums[is_used, :1]
        means = unit * sums[is_used, 1:] / sums[is_used, :1]
        groupings.append(
            _Grouping(centres[is_used], means, float((sizes * means**2).sum()))
        )
    return groupings


def _best(groupings: Sequence[_Grouping]) -> _Grouping:
    return max(groupings, key=lambda grouping: grouping.explained)


def _settle(
    points: DataFrame, dimensions: int, segments: int, unit: float, most_iterations: int
) -> _Grouping:
    tries = [np.empty((0, dimensions))] * _STARTS
    for _ in range(segments):
        tries = _with_next_centre(points, tries)
    segments = max(map(len, tries))
    for _ in range(_TRIAL_ITERATIONS):
        groupings = _group(points, tries, unit)
        tries = [grouping.means for grouping in groupings]

    earlier = current = _best(groupings)
    for _ in range(most_iterations):
        means = current.means
        tries = (
            [means] if len(means) == segments else _with_next_centre(points, [means])
        )
        if len(means) == len(earlier.means) == segments:
            tries += [
                means + momentum * (means - earlier.means) for momentum in _MOMENTA
            ]
        groupings = _group(points, tries, unit)
        # Points that are grouped around their own means and give the same means again haven't moved.
        if np.array_equal(groupings[0].means, means):
            return groupings[0]
        earlier, current = current, _best(groupings)
    raise NotConverged(
        f"Points were still changing their segments after {most_iterations} iterations."
    )


def _squared_distances(axes: Sequence[str], means: np.ndarray) -> Column:
    def to_mean(mean: np.ndarray) -> str:
        return " + ".join(
            f"pow(`{axis}` - ({at:.17e}), 2)"
            for axis, at in zip(axes, mean, strict=True)
        )

    return F.expr(f"array({', '.join(map(to_mean, means))})")


def assign_segments(
    rows: DataFrame,
    key: str,
    axes: Sequence[str],
    segments: int,
    most_iterations: int = 2000,
) -> DataFrame:
    """Add ``segment``, from 0, and ``distance`` to the segment's mean point. Rows with a null axis get nulls.

    Every row is nearest to the mean of its own segment, or else :class:`NotConverged` is raised. ``key`` must be
    unique. The rows are read many times, so pass a stored table rather than a costly plan.
    """
    point = F.array(*axes).cast("array<double>")
    points = rows.dropna(subset=list(axes)).select(
        F.col(key).alias("key"), point.alias("point")
    )
    largest = points.agg(
        F.max(F.greatest(F.array_max("point"), -F.array_min("point")))
    ).first()[0]
    if largest is None:
        return rows.withColumns(
            {"segment": F.lit(None).cast("int"), "distance": F.lit(None).cast("double")}
        )

    means = _settle(
        points, len(axes), segments, (largest or 1) * _RESOLUTION, most_iterations
    ).means
    nearest = {
        "segment": (F.array_position("_gaps", F.array_min("_gaps")) - 1).cast("int"),
        "distance": F.sqrt(F.array_min("_gaps")),
    }
    return (
        rows.withColumn("_gaps", _squared_distances(axes, means))
        .withColumns(nearest)
        .drop("_gaps")
    )
