"""An exactly-once change-log sink for ``foreachBatch``.

Every micro-batch's output is written as a new attempt under its batch id
and committed through the store manifest.  A batch that is replayed after a
restart finds its id already committed and writes nothing, so the change
log never holds a batch twice.  The current state of the aggregate is the
newest row per key across committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.sources.store import TableStore


def batch_key(batch_id: int) -> str:
    return f"{batch_id:012d}"


class ChangeLog:
    def __init__(self, store: TableStore, table: str):
        self.store = store
        self.table = table

    def write(self, batch: DataFrame, batch_id: int) -> None:
        if not self.has(batch_id):
            self.append(batch, batch_id)

    def has(self, batch_id: int) -> bool:
        return self.store.is_committed(self.table, batch_key(batch_id))

    def append(self, batch: DataFrame, batch_id: int, covers: list[int] | None = None,
               written: list[tuple[str, str, str]] | None = None) -> None:
        """Publish a batch that the log does not have yet, with attempts ``written`` before."""
        self.store.publish({self.table: batch.withColumn("_batch", F.lit(batch_id).cast("long"))}, batch_key(batch_id),
                           "stream batch", covers, written)

    def current(self, keys: list[str], columns: list[str]) -> DataFrame | None:
        """The newest committed row per key."""
        changes = self.store.read(self.table)
        if changes is None:
            return None
        newest = F.max_by(F.struct(*columns), F.col("_batch"))
        return changes.groupBy(*keys).agg(newest.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in columns])

    def all_rows(self) -> DataFrame | None:
        return self.store.read(self.table)
