"""Euclidean k-means over tables of any size.

The points are laid out once in blocks of plain numbers. One pass over the blocks
then does a round of all starts together; only sums per block and centre leave
the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.session import saved
from tillcraft.shipping import ship_module_by_value

ship_module_by_value(__name__)

POINTS_PER_BLOCK = 100_000
# So many points at a time stay in the processor's cache.
_AT_ONCE = 8192
# A start has settled roughly when no centre moves farther than this.
_ROUGHLY = 1e-4


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coordinates of many points in one row, column after column."""
    number, held, size = TaskContext.get().partitionId() << 32, [], 0

    def block() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"block": [number], "points": [np.concatenate(held, axis=1).tobytes()]})

    for batch in batches:
        if batch.num_rows:
            held.append(np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
            size += batch.num_rows
        if size >= 2 * POINTS_PER_BLOCK:
            yield block()
            number, held, size = number + 1, [], 0
    if held:
        yield block()


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Squared distances, summed in the order of the coordinates."""
    total = np.zeros(points.shape[1])
    for x, c in zip(points, centre):
        apart = x - c
        apart *= apart
        total += apart
    return total


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest centre, ties to the lower number."""
    best, which = _distances(points, centres[0]), np.zeros(points.shape[1], np.int64)
    for i in range(1, len(centres)):
        other = _distances(points, centres[i])
        which[other < best] = i
        np.minimum(best, other, out=best)
    return which, best


def _member_sums(starts: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
    """Per start and centre: its members' number, squared distances and coordinates, summed."""
    def work(_block: int, points: np.ndarray) -> np.ndarray:
        k = starts.shape[1]
        out = np.zeros((len(starts), k, 2 + len(points)))
        for at in range(0, points.shape[1], _AT_ONCE):
            part = points[:, at:at + _AT_ONCE]
            for found, centres in zip(out, starts):
                which, distance = _nearest(part, centres)
                found[:, 0] += np.bincount(which, minlength=k)
                for j, values in enumerate([distance, *part], 1):
                    found[:, j] += np.bincount(which, values, k)
        return out
    return work


def _drawn_points(starts: np.ndarray, seeds: Sequence[int]) -> Callable[[int, np.ndarray], np.ndarray]:
    """Per start: a point drawn in proportion to its squared distance from the centres so far.

    Each point waits for a random time, the shorter the farther it is; the first one
    of all blocks is taken. Returns that time and the point.
    """
    def work(block: int, points: np.ndarray) -> np.ndarray:
        out = np.empty((len(starts), 1 + len(points)))
        for found, centres, seed in zip(out, starts, seeds):
            wait = np.random.default_rng([seed, len(centres), block]).standard_exponential(points.shape[1])
            if len(centres):
                distance = _nearest(points, centres)[1]
                wait = np.divide(wait, distance, out=np.full(len(wait), np.inf), where=distance > 0)
            first = wait.argmin()
            found[0], found[1:] = wait[first], points[:, first]
        return out
    return work


def _per_block(blocks: DataFrame, dimensions: int, work: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """What ``work`` makes of every block, in the order of their numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, points in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = work(block, np.frombuffer(points.as_buffer()).reshape(dimensions, -1))
                yield pa.RecordBatch.from_pydict({"block": [block], "shape": [list(found.shape)], "found": [found.tobytes()]})

    rows = blocks.mapInArrow(run, "block long, shape array<long>, found binary").collect()
    return np.stack([np.frombuffer(r.found).reshape(r.shape) for r in sorted(rows, key=lambda r: r.block)])


def _seeded(blocks: DataFrame, dimensions: int, k: int, seeds: Sequence[int]) -> np.ndarray:
    """First centres of every start by k-means++. Where fewer than ``k`` points
    differ, the others lie at infinity, where no point is near them."""
    starts = np.zeros((len(seeds), 0, dimensions))
    for _ in range(k):
        drawn = _per_block(blocks, dimensions, _drawn_points(starts, seeds))
        first = drawn[drawn[:, :, 0].argmin(axis=0), np.arange(len(seeds))]
        point = np.where(np.isfinite(first[:, :1]), first[:, 1:], np.inf)
        starts = np.concatenate([starts, point[:, None]], axis=1)
    return starts


def _round(blocks: DataFrame, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The means of each centre's members (a centre without any stays), and the sum
    of squared distances per start before."""
    sums = _per_block(blocks, starts.shape[2], _member_sums(starts)).sum(axis=0)
    members = sums[:, :, :1]
    return np.where(members > 0, sums[:, :, 2:] / np.maximum(members, 1), starts), sums[:, :, 1].sum(axis=1)


def _moved(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """How far each coordinate moved; what stays at infinity did not."""
    return np.abs(np.subtract(after, before, out=np.zeros_like(after), where=np.isfinite(before)))


def kmeans_fit(points: DataFrame, cols: Sequence[str], k: int = 4, seed: int = 42,
               n_init: int = 10, max_rounds: int = 500, key: str = "customer_id",
               tol: float = 1e-12) -> list[list[float]]:
    """Euclidean k-means centres, best of ``n_init`` seeded starts over all points.

    Each start is seeded by k-means++ and goes on until its centres hardly move;
    the one with the lowest sum of squared distances is then carried on to its exact
    fixed point, where each centre is the mean of its members and each point is no
    farther from its own centre than from any other. An error tells if that is not
    reached in ``max_rounds``.

    Points are laid out and drawn by ``key`` alone: the same points give the same
    centres however they arrive. Centres are returned sorted; there are fewer than
    ``k`` if fewer points differ.
    """
    tasks = -(-points.count() // POINTS_PER_BLOCK) or 1
    laid_out = points.select(key, *(F.col(c).cast("double").alias(c) for c in cols)).repartition(tasks, key)
    blocks = saved(laid_out.sortWithinPartitions(key, *cols).select(*cols)
                   .mapInArrow(_to_blocks, "block long, points binary"), "kmeans-points")
    starts = _seeded(blocks, len(cols), k, [seed + r for r in range(n_init)])
    cost, going = np.zeros(n_init), np.arange(n_init)
    for _ in range(max_rounds):
        after, cost[going] = _round(blocks, starts[going])
        far = np.sqrt((_moved(starts[going], after) ** 2).sum(axis=2)).max(axis=1) > _ROUGHLY
        starts[going] = after
        going = going[far]
        if not len(going):
            break
    best = starts[[cost.argmin()]]
    for _ in range(max_rounds):
        after = _round(blocks, best)[0]
        if not (_moved(best, after) > tol * np.maximum(1.0, np.abs(best))).any():
            return sorted(c.tolist() for c in after[0] if np.isfinite(c).all())
        best = after
    raise RuntimeError(f"k-means had not settled after {max_rounds} rounds")
