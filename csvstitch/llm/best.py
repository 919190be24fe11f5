"""The best entries of many lists, kept while their candidates stream through a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


class Best:
    """For each of ``n`` lists the ``k`` entries of the highest score, equal scores by the smaller id."""

    def __init__(self, n: int, k: int, dtype: type):
        self.n, self.k = n, k
        self.entries = (np.empty(0, np.int64), np.empty(0, dtype), np.empty(0, np.int64), np.empty(0, np.int64))
        # The score that an entry needs to enter a list.
        self.needed = np.full(n, -np.inf if dtype is np.float64 else np.iinfo(dtype).min, dtype)

    def add(self, which: np.ndarray, score: np.ndarray, ids: np.ndarray, more: np.ndarray | None = None) -> None:
        """Offer entries: the number of the list, score and id of each, and a number that goes along with it."""
        if not len(which):
            return
        new = (which, score, ids, np.zeros(len(which), np.int64) if more is None else more)
        which, score, ids, more = (np.concatenate(pair) for pair in zip(self.entries, new))
        order = np.lexsort((ids, -score, which))
        which = which[order]
        rank = np.arange(len(which)) - np.searchsorted(which, which)
        kept = rank < self.k
        order = order[kept]
        self.entries = (which[kept], score[order], ids[order], more[order])
        last = rank[kept] == self.k - 1
        self.needed[self.entries[0][last]] = self.entries[1][last]


def top(rows: DataFrame, k: int, of: str, score: str, then: str) -> DataFrame:
    """The ``k`` rows of the highest score for each ``of``, ties by ``then``, with their ``rank``.

    Each task drops the rows that cannot be among them before they are shuffled.
    """
    order = Window.partitionBy(of).orderBy(F.desc(score), then)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
