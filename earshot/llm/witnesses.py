"""Resolve occurrences of very frequent spans map-side, so that hot keys do not skew a single task.

A corpus sample provides a *witness* for each frequent span: the lowest id of any sampled document containing
it. An occurrence in a document with a higher id cannot be the first. Occurrences up to the witness still need
to be compared, but at a sampling rate of 1/n there are only about n of them, however frequent the span is.

The sample affects only where an occurrence is resolved, never the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

MAX_WITNESSES = 200_000


@dataclass(frozen=True)
class Witnesses:
    """A lookup of up to `MAX_WITNESSES` hashes (`high` and `low` halves) to `doc_id`, sorted by `high`."""

    high: np.ndarray
    low: np.ndarray
    doc_id: np.ndarray

    @classmethod
    def among(cls, occurrences: DataFrame) -> Witnesses:
        """Build from (`high`, `low`, `doc_id`) rows, keeping the most frequent hashes shared across documents."""
        agg_exprs = ("min(doc_id) AS doc_id", "max(doc_id) AS last", "count(*) AS size")
        shared_hashes = (
            occurrences.groupBy("high", "low")
            .agg(*map(expr, agg_exprs))
            .where("doc_id < last")
        )
        top_hashes = (
            shared_hashes.orderBy(desc("size"))
            .limit(MAX_WITNESSES)
            .select("high", "low", "doc_id")
        )
        return cls(
            *(
                column.to_numpy()
                for column in top_hashes.toArrow().sort_by("high").columns
            )
        )

    def precede(
        self, high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the occurrences whose hash is known to appear in a document with a lower id."""
        if not len(self.high):
            return np.zeros(len(high), bool)
        indices = np.searchsorted(self.high, high).clip(max=len(self.high) - 1)
        return (
            (self.high[indices] == high)
            & (self.low[indices] == low)
            & (self.doc_id[indices] < doc_ids)
        )
