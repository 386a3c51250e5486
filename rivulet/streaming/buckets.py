"""A keyed table in hash buckets, of which a micro-batch rewrites only those that it touches.

Each batch writes the buckets of its changed keys below its own batch id, and a
small list that says which batch holds each bucket's current rows. A batch that
runs again after a failure starts from the list of the batch before it and
replaces its own files, so repeating it changes nothing. Buckets that neither the
last list nor the one before it names are removed if this object wrote them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.streaming.batches import _carried, _write_batch


class BucketTable:
    """One row per different ``keys``; null keys are equal.

    Buckets go by the hash of the keys, or by ``bucket``, an integer expression on
    them, for example a stretch of time, where batches mostly touch the latest one.
    """

    def __init__(self, folder: str, keys: list[str], schema: StructType | str, buckets: int = 16, bucket: Column | None = None):
        self.folder, self.keys = folder, keys
        self.bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)) if bucket is None else bucket
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.written: set[tuple[int, int]] = set()

    def versions(self, spark: SparkSession, batch_id: int) -> dict[int, int]:
        """Bucket -> batch that wrote it, as of the last batch before ``batch_id``."""
        listed = _carried(spark, f"{self.folder}/versions", batch_id)
        return {} if listed is None else {r.bucket: r.version for r in listed.collect()}

    def _rows(self, spark: SparkSession, versions: dict[int, int]) -> DataFrame:
        paths = [f"{self.folder}/rows/batch={version}/bucket={bucket}" for bucket, version in sorted(versions.items())]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def read(self, spark: SparkSession, batch_id: int, buckets: Callable[[int], bool] = lambda bucket: True) -> DataFrame:
        """What the batches before ``batch_id`` left, in all buckets or some."""
        return self._rows(spark, {b: v for b, v in self.versions(spark, batch_id).items() if buckets(b)})

    def latest(self, spark: SparkSession) -> DataFrame:
        """The contents after the last batch."""
        last = spark.read.parquet(f"{self.folder}/versions").agg(F.max("batch")).first()[0]
        return self.read(spark, last + 1)

    def write(self, changed: DataFrame, batch_id: int, whole: set[int] | None = None) -> None:
        """Put rows in the place of those with the same keys; ``changed`` has at most one row per key.

        With ``whole``, ``changed`` holds all rows of these buckets and no others, so nothing is read to complete them.
        """
        spark = changed.sparkSession
        changed = changed.select(*self.schema.names).withColumn("bucket", self.bucket.cast("long"))
        before = self.versions(spark, batch_id)
        rows, touched = changed, whole
        if whole is None:
            changed.persist()
            touched = {r.bucket for r in changed.select("bucket").distinct().collect()}
            old = self._rows(spark, {b: v for b, v in before.items() if b in touched})
            kept = old.join(changed, [old[k].eqNullSafe(changed[k]) for k in self.keys], "left_anti")
            rows = kept.withColumn("bucket", self.bucket.cast("long")).unionByName(changed)
        if touched:
            rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.folder}/rows/batch={batch_id}")
        changed.unpersist()
        now = before | dict.fromkeys(touched, batch_id)
        _write_batch(spark.createDataFrame(list(now.items()), "bucket long, version long").coalesce(1), f"{self.folder}/versions", batch_id)
        self.written |= {(b, batch_id) for b in touched}
        self._remove(spark, self.written - before.items() - now.items())

    def _remove(self, spark: SparkSession, outdated: set[tuple[int, int]]) -> None:
        """Delete buckets that this object wrote and that no batch reads any more."""
        for bucket, version in outdated:
            path = spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/rows/batch={version}/bucket={bucket}")
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        self.written -= outdated
