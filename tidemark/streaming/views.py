"""Views with one row per key, kept up to date as micro-batches arrive.

A view holds, for every key, the row that is greatest (or least) by an ordering
column. Each batch writes only the best rows of its own keys, as its own
partition of the table; reading the view takes the best of all batches. So the
result does not depend on arrival order, a replayed batch replaces its own rows
alone, and a crash never touches what earlier batches wrote. Write ``read()`` to a
new folder from time to time to merge the batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.streaming.sinks import replace_batch


def _best(rows: DataFrame, key: str, order: str, keep: str) -> DataFrame:
    agg = F.max if keep == "max" else F.min
    cols = [c for c in rows.columns if c != key]
    best = rows.groupBy(key).agg(agg(F.struct(F.col(order), *[F.col(c) for c in cols if c != order])).alias("_b"))
    return best.select(key, F.col(f"_b.{order}").alias(order), *[F.col(f"_b.{c}").alias(c)
                                                                  for c in cols if c != order])


@dataclass
class KeyedView:
    """``foreachBatch`` callable maintaining a keep-greatest/least view at ``path``.

    ``candidates(batch)`` returns the batch's rows with columns ``key``,
    ``order`` and payload columns; ``order`` must be orderable (a struct of
    tie-breakers works). ``stream_id`` names the stream that writes.
    """

    path: str
    key: str
    order: str
    candidates: object
    keep: str = "max"
    stream_id: str = "view"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        replace_batch(_best(self.candidates(batch), self.key, self.order, self.keep), self.path, self.stream_id, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The view: one row per key over all batches."""
        return _best(spark.read.parquet(self.path).drop("stream_id", "batch_id"), self.key, self.order, self.keep)
