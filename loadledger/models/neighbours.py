"""Each meter's nearest neighbours by load shape, without comparing all pairs.

Meters are sorted by which of some random pivots lie nearest to them, so that similar meters tend to
be adjacent, and cut into blocks of bounded size that are searched exactly. A neighbour across a
block's border is missed. So the search is repeated with other pivots until a sample of meters,
whose true neighbours are known, shows that nearly all have been found.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    dense_rank,
    floor,
    get,
    lit,
    pmod,
    size,
    xxhash64,
)

from loadledger.operators.ordering import with_row_number
from loadledger.operators.skew import get_shuffle_partitions
from loadledger.workspace import RollingCheckpoint, materialize

_PAIRS_SCHEMA = "device_id string, neighbour_id string, distance double"
_RECALL_SAMPLE_SIZE = 1000
_MAX_PIVOTS = 2048
_PIVOTS_PER_METER = 4
_BLOCK_ROWS_PER_NEIGHBOUR = 20
_PATIENCE = 5
# Distances are computed for so many meters at a time, which bounds a task's memory.
_METER_BATCH_SIZE = 256


def nearest_neighbours(
    shapes: DataFrame,
    count: int = 5,
    block_size: int = 8192,
    recall: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """For each meter, ``count`` others by ``position``, with their true ``distance``.

    In about ``recall`` of the rows or more, the neighbour is one of the ``count`` truly nearest.
    The search fails, rather than return less, if several attempts in a row find nothing new.
    """
    if block_size < 2 * (count + 1):
        raise ValueError("half a block must hold a meter and all its neighbours")
    shapes = materialize(shapes)
    meters = shapes.count()
    if meters < 2:
        return _top_k_neighbours(
            shapes.sparkSession.createDataFrame([], _PAIRS_SCHEMA), count
        )
    # Every task gets a block, as long as blocks stay large enough to hold most neighbours.
    tasks = min(
        get_shuffle_partitions(shapes.sparkSession),
        meters // (_BLOCK_ROWS_PER_NEIGHBOUR * count),
    )
    blocks = max(math.ceil(meters / block_size), tasks)

    truth = materialize(_exact_kth_distance(shapes, count, seed))
    within_reach = (col("distance") <= col("reach")).cast("int")
    state = RollingCheckpoint()
    best = None
    recalls = []
    while len(recalls) <= _PATIENCE or recalls[-1] > recalls[-1 - _PATIENCE]:
        found = _search_blocks(
            _assign_blocks(shapes, meters, blocks, seed + len(recalls) + 1), count
        )
        if best is not None:
            found = found.unionByName(best.drop("position"))
        best = state.replace(_top_k_neighbours(found, count))
        recalls.append(best.join(truth, "device_id").agg(avg(within_reach)).first()[0])
        if recalls[-1] >= recall:
            return best
    raise RuntimeError(
        f"the search is stuck at a recall of {recalls[-1]:.3f}; use larger blocks"
    )


def _sample_meters(shapes: DataFrame, count: int, seed: int) -> pd.DataFrame:
    """A sample of fixed size, small enough to send to every task."""
    return (
        shapes.orderBy(xxhash64(lit(seed), "device_id"))
        .limit(count)
        .toArrow()
        .to_pandas()
    )


def _make_top_k_selector(count: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives, for each point, the indexes of its nearest candidates in order."""

    def closest(points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        take, found = min(count, len(candidates)), []
        points = points - candidates[0]
        candidates = candidates - candidates[0]
        lengths = (candidates**2).sum(axis=1)
        for start in range(0, len(points), _METER_BATCH_SIZE):
            # Squared distances, less each point's own squared length, which can't change the order.
            distances = (
                lengths - 2 * points[start : start + _METER_BATCH_SIZE] @ candidates.T
            )
            nearest = np.argpartition(distances, take - 1)[:, :take]
            order = np.take_along_axis(distances, nearest, axis=1).argsort()
            found.append(np.take_along_axis(nearest, order, axis=1))
        return np.concatenate(found)

    return closest


def _make_exact_search(
    count: int,
) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A function that pairs some meters with their ``count`` nearest among some candidates."""
    # One more than asked for, because a meter may find itself.
    closest = _make_top_k_selector(count + 1)

    def search(meters: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        candidates = candidates.sort_values("device_id")
        own = np.stack(meters["shape"])
        others = np.stack(candidates["shape"])
        nearest = closest(own, others)
        pairs = pd.DataFrame(
            {
                "device_id": meters["device_id"].to_numpy().repeat(nearest.shape[1]),
                "neighbour_id": candidates["device_id"].to_numpy()[nearest].ravel(),
                "distance": np.linalg.norm(
                    own[:, None] - others[nearest], axis=2
                ).ravel(),
            }
        )
        return pairs[pairs["device_id"] != pairs["neighbour_id"]]

    return search


def _search_blocks(blocked: DataFrame, count: int) -> DataFrame:
    search = _make_exact_search(count)
    return blocked.groupBy("block").applyInPandas(
        lambda block: search(block, block), _PAIRS_SCHEMA
    )


def _top_k_neighbours(pairs: DataFrame, count: int) -> DataFrame:
    """Each meter's ``count`` nearest among the pairs found, which may repeat."""
    by_distance = Window.partitionBy("device_id").orderBy("distance", "neighbour_id")
    return (
        pairs.withColumn("position", dense_rank().over(by_distance))
        .where(col("position") <= count)
        .select("device_id", "position", "neighbour_id", "distance")
        .distinct()
    )


def _exact_kth_distance(shapes: DataFrame, count: int, seed: int) -> DataFrame:
    """For a sample of meters, the distance to the farthest of their truly nearest neighbours."""
    sample = _sample_meters(shapes, _RECALL_SAMPLE_SIZE, seed)
    search = _make_exact_search(count)
    pairs = shapes.mapInPandas(
        lambda batches: (search(sample, each) for each in batches), _PAIRS_SCHEMA
    )
    return (
        _top_k_neighbours(pairs, count)
        .groupBy("device_id")
        .agg(F.max("distance").alias("reach"))
    )


def _assign_blocks(shapes: DataFrame, meters: int, blocks: int, seed: int) -> DataFrame:
    """Give each meter a ``block``. Blocks are cut by position, so equal shapes can't crowd one."""
    pivots = np.stack(_sample_meters(shapes, min(blocks, _MAX_PIVOTS), seed)["shape"])
    closest = _make_top_k_selector(_PIVOTS_PER_METER)

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(pivots=list(closest(np.stack(batch["shape"]), pivots)))

    located = shapes.mapInPandas(
        locate, f"{shapes.schema.toDDL()}, pivots array<bigint>"
    )
    # Where a block ends among meters with the same pivots, the load at one hour draws the border.
    border = get("shape", pmod(lit(seed), size("shape")))
    numbered = with_row_number(located.orderBy("pivots", border, "device_id"), "number")
    block = floor((col("number") - 1) * blocks / meters).alias("block")
    # A block is little data but much work, so there are as many tasks as blocks.
    return numbered.select(*shapes.columns, block).repartitionByRange(blocks, "block")
