"""Publishing records to a message topic.

With ``servers`` the frame goes to the broker through Spark's Kafka sink
(at least once). Without, it is appended to a topic archive in Parquet with
the same columns, which is how the jobs are run and checked off-cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def outgoing(df: DataFrame, topic: str, value: str = "value", key: str | None = None,
             headers: dict[str, str] | None = None) -> DataFrame:
    """The frame a Kafka writer takes: ``topic, key, value[, headers]``."""
    cols = [F.lit(topic).alias("topic"),
            (F.col(key).cast("binary") if key else F.lit(None).cast("binary")).alias("key"),
            F.col(value).cast("binary").alias("value")]
    if headers:
        cols.append(F.array(*[
            F.struct(F.lit(h).alias("key"), F.col(c).cast("string").cast("binary").alias("value"))
            for h, c in headers.items()
        ]).alias("headers"))
    return df.select(*cols)


def publish(frame: DataFrame, servers: str | None = None, archive: str | None = None) -> None:
    """Send an outgoing frame to the broker, or append it to a Parquet archive."""
    if servers:
        frame.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    elif archive:
        frame.write.mode("append").parquet(archive)
    else:
        raise ValueError("give either servers or an archive folder")
