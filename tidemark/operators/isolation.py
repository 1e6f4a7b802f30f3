"""Isolation forest: how easily random cuts set a row apart from the others.

Trees are grown on a bounded random sample of rows; every row is scored in its own task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

TREES = 400
ROWS_PER_TREE = 256
#: Trees draw their rows from so many rows at most, a random choice from all.
POOL = 50_000


def mean_depth(rows: int) -> float:
    """Mean depth at which a search for one of ``rows`` values ends in a random binary tree."""
    return 0.0 if rows < 2 else 2 * float(np.sum(1 / np.arange(1, rows))) - 2 * (rows - 1) / rows


def _grow(rows: np.ndarray, limit: int, random: np.random.Generator) -> np.ndarray:
    """One tree as rows (column, cut, left child, right child, depth); a leaf is its own child.

    The depth of a leaf with several rows includes what further cuts would add.
    """
    nodes: list[list[float]] = []
    waiting = [(rows, 0, -1, 0)]
    while waiting:
        part, depth, parent, side = waiting.pop()
        here = len(nodes)
        if parent >= 0:
            nodes[parent][side] = here
        low, high = part.min(axis=0), part.max(axis=0)
        varied = np.flatnonzero(high > low)
        if depth == limit or not len(varied):
            nodes.append([0, np.inf, here, here, depth + mean_depth(len(part))])
            continue
        column = random.choice(varied)
        cut = high[column] - random.random() * (high[column] - low[column])  # above the least value
        left = part[:, column] < cut
        nodes.append([column, cut, here, here, depth])
        waiting += [(part[left], depth + 1, here, 2), (part[~left], depth + 1, here, 3)]
    return np.array(nodes)


def isolation_scores(rows: DataFrame, columns: Sequence[str], name: str, trees: int = TREES, seed: int = 1) -> DataFrame:
    """``rows`` with their score ``name``: near 1 for rows that few cuts set apart, below 0.5 for ordinary ones.

    ``columns`` are numbers without nulls. A table of one row has no score. The same rows give the same scores.
    """
    values = F.array(*(F.col(c).cast("double") for c in columns)).alias("values")
    order = F.xxhash64(F.lit(seed), *sorted(rows.columns))
    sample = rows.select(values, order.alias("place")).orderBy("place", "values").limit(POOL).collect()
    if len(sample) < 2:
        return rows.withColumn(name, F.lit(None).cast("double"))
    pool = np.array([row["values"] for row in sample])
    size = min(ROWS_PER_TREE, len(pool))
    random = np.random.default_rng(seed)
    limit = int(np.ceil(np.log2(size)))
    forest = [_grow(pool[random.choice(len(pool), size, replace=False)], limit, random) for _ in range(trees)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.column_stack([batch.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False) for c in columns])
            depth, every = np.zeros(len(points)), np.arange(len(points))
            for tree in forest:
                at = np.zeros(len(points), np.int64)
                for _ in range(limit):
                    below = points[every, tree[at, 0].astype(np.int64)] < tree[at, 1]
                    at = np.where(below, tree[at, 2], tree[at, 3]).astype(np.int64)
                depth += tree[at, 4]
            scores = 2.0 ** (-depth / trees / mean_depth(size))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, name])

    return rows.mapInArrow(score, StructType([*rows.schema.fields, StructField(name, DoubleType())]))
