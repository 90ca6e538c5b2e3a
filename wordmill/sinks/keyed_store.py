"""A keyed store on Parquet: upserts by key, latest row wins.

Each write appends one batch of rows tagged with its batch number; reading keeps, per key,
the row of the highest (order, batch). This gives a wide-column store's "append overwrites
by primary key" on plain files. Writes are idempotent: rows whose (key, order) the store
already holds from the same or a later batch are skipped, so a replayed micro-batch or a
repeated merge adds nothing. ``compact`` rewrites the store as one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "__batch"


class KeyedStore:
    def __init__(self, spark: SparkSession, path: str, key: list[str], order: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order = order or []

    def _stored(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def latest_per_key(self, rows: DataFrame) -> DataFrame:
        """One row per key: the one with the highest order columns (any one without them)."""
        if not self.order:
            return rows.dropDuplicates(self.key)
        values = [c for c in rows.columns if c not in self.key]
        ranked = F.struct(*[F.col(c) for c in self.order], F.struct(*values).alias("__v"))
        best = rows.groupBy(*self.key).agg(F.max(ranked).alias("__b"))
        return best.select(*self.key, *[F.col(f"__b.__v.{c}").alias(c) for c in values])

    def upsert(self, rows: DataFrame, batch: int) -> None:
        """Write ``rows`` as batch ``batch``; per key the batch's highest-ordered row is kept."""
        fresh = self.latest_per_key(rows).withColumn(BATCH, F.lit(int(batch)).cast("long"))
        stored = self._stored()
        if stored is not None:
            # Batches come in order, so this reads hardly anything but the statistics of the files.
            seen = stored.where(F.col(BATCH) >= int(batch)).select(*self.key, *self.order)
            cond = [fresh[k].eqNullSafe(seen[k]) for k in self.key + self.order]
            fresh = fresh.join(seen, cond, "left_anti")
        fresh.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """The store's content: per key, the row of the highest (order..., batch)."""
        stored = self._stored()
        if stored is None:
            raise FileNotFoundError(self.path)
        value_cols = [c for c in stored.columns if c not in self.key]
        ranked = F.struct(*[F.col(c) for c in self.order], F.col(BATCH), F.struct(*value_cols).alias("__v"))
        best = stored.groupBy(*self.key).agg(F.max(ranked).alias("__b"))
        return best.select(*self.key, *[F.col(f"__b.__v.{c}").alias(c) for c in value_cols if c != BATCH])

    def compact(self, target: str) -> "KeyedStore":
        """Write the current content, one row per key, as a new store at ``target``."""
        self.read().withColumn(BATCH, F.lit(0).cast("long")).write.mode("error").parquet(target)
        return KeyedStore(self.spark, target, self.key, self.order)
