"""Keyed targets fed by a stream: upserted tables, last-write hashes, topics.

Tables and hashes lie in hash buckets, and a micro-batch writes anew only the
buckets that hold one of its keys. A batch that is run again after a failure starts
from what the batch before it left, so replaying a batch leaves the target
unchanged. With a database connection or a Redis client the batch's changes go to
the database or the hash as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from rivulet.operators import upsert
from rivulet.sinks import keyed
from rivulet.sinks import topics as topic_sink
from rivulet.streaming.buckets import BucketTable


def people_table(folder: str) -> BucketTable:
    """The keyed people table below ``folder``."""
    return BucketTable(folder, ["id"], "id long, name string, score double")


def hash_table(folder: str) -> BucketTable:
    """The key-value hash below ``folder``."""
    return BucketTable(folder, ["hash", "field"], "hash string, field string, value string")


def upsert_batches(folder: str, initial: DataFrame, connect: Callable[[], object] | None = None,
                   table: str = "people"):
    """foreachBatch step: upsert people events into the keyed table (name-only updates).

    The table starts as ``initial``. Events without an id are skipped. ``connect`` returns a connection to a database whose table takes the same changes.
    """

    target = people_table(folder)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark, events = batch.sparkSession, batch.where("id is not null")
        stored = initial
        if target.versions(spark, batch_id):
            stored = target.read(spark, batch_id).join(events.select("id").distinct(), "id", "left_semi")
        target.write(upsert.upsert_name(stored, events), batch_id)
        if connect is not None:
            keyed.upsert_table(upsert.changes(batch), connect, table)

    return process


def hash_batches(folder: str, to_hash: Callable[[DataFrame], DataFrame], client_factory=None):
    """foreachBatch step: apply a batch's writes to a hash, the last write per field winning."""

    target = hash_table(folder)

    def process(batch: DataFrame, batch_id: int) -> None:
        target.write(to_hash(batch), batch_id)
        if client_factory is not None:
            keyed.write_hash(to_hash(batch), client_factory=client_factory)

    return process


def fanout_batches(table_folder: str, hash_folder: str, initial: DataFrame,
                   to_hash: Callable[[DataFrame], DataFrame], connect=None, client_factory=None):
    """foreachBatch step writing one batch to the keyed table and to a hash.

    The batch is read once and kept for both writes; the two targets share
    no transaction, and each is versioned by batch id on its own.
    """
    table_step = upsert_batches(table_folder, initial, connect)
    hash_step = hash_batches(hash_folder, to_hash, client_factory)

    def process(batch: DataFrame, batch_id: int) -> None:
        shared = batch.persist()
        table_step(shared, batch_id)
        hash_step(shared, batch_id)
        shared.unpersist()

    return process


def publish_batches(folder: str, topic: str, servers: str | None = None):
    """foreachBatch step publishing a batch's ``value`` rows to a topic, at least once."""

    def process(batch: DataFrame, batch_id: int) -> None:
        frame = topic_sink.outgoing(batch, topic)
        if servers:
            topic_sink.publish(frame, servers=servers)
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    return process
