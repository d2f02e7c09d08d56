"""Keyed tables written by micro-batches: upserts without a MERGE-capable table format.

Each micro-batch writes its rows under ``<path>/<partition cols>/batch_id=<n>`` with dynamic
partition overwrite, so replaying a batch id rewrites exactly its own files and never adds copies.
Reading resolves each key to one row: the row with the least (``pick="min"``) or greatest
(``pick="max"``) value of the ``order_by`` columns, and rows flagged ``_deleted`` remove their key.
A filter on a partition column that is also a key column (as in day-keyed tables) passes the
resolution and prunes folders; for tables keyed without their partition column, filter the raw
rows (``raw``) before ``resolve``. ``compact`` rewrites the
resolved rows once a partition is closed.

Limits: a key must not move between partition values; a new checkpoint restarts batch ids and so
needs a new table path.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

BATCH_COL = "batch_id"
DELETED_COL = "_deleted"


@dataclass
class KeyedTable:
    path: str
    keys: list[str]
    order_by: list[str]
    pick: str = "min"
    partition_by: list[str] = field(default_factory=list)
    schema: StructType | str | None = None

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch (usable directly as a ``foreachBatch`` function)."""
        cols = batch.columns
        if DELETED_COL not in cols:
            batch = batch.withColumn(DELETED_COL, F.lit(False))
        (batch.withColumn(BATCH_COL, F.lit(int(batch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partition_by, BATCH_COL).parquet(self.path))

    def raw(self, spark: SparkSession) -> DataFrame | None:
        try:
            raw = spark.read.parquet(self.path)
        except AnalysisException:
            if self.schema is None:
                return None
            empty = spark.createDataFrame([], self.schema)
            return empty.withColumns({DELETED_COL: F.lit(False), BATCH_COL: F.lit(0)})
        # partition discovery reads yyyy-MM-dd folder names back as dates; the columns are text
        for c in self.partition_by:
            raw = raw.withColumn(c, F.col(c).cast("string"))
        return raw

    def read(self, spark: SparkSession, columns: list[str] | None = None) -> DataFrame | None:
        """The resolved table: one row per key. Before the first row is written it is an empty table
        of ``schema``, or None without one."""
        raw = self.raw(spark)
        if raw is None:
            return None
        return self.resolve(raw, columns)

    def resolve(self, raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
        rest = [c for c in raw.columns if c not in self.keys and c not in self.order_by and c != BATCH_COL]
        best = F.struct(*self.order_by, BATCH_COL, *rest)
        agg = F.min(best) if self.pick == "min" else F.max(best)
        out = (raw.groupBy(*self.keys).agg(agg.alias("_r"))
               .select(*self.keys, *[F.col(f"_r.{c}").alias(c) for c in self.order_by + rest]))
        out = out.where(~F.coalesce(F.col(DELETED_COL), F.lit(False))).drop(DELETED_COL)
        return out.select(*columns) if columns else out.drop(BATCH_COL)

    def compact(self, spark: SparkSession, target: str) -> None:
        """Write the resolved rows to ``target`` (a new path) as one batch."""
        resolved = self.read(spark)
        if resolved is not None:
            KeyedTable(target, self.keys, self.order_by, self.pick, self.partition_by).write_batch(resolved, 0)
