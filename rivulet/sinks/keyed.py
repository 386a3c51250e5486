"""Keyed targets: a table keyed by id and a key-value hash.

Each has a Parquet form, written whole from its final contents (see
``rivulet.operators.upsert``), and a live form: statements to a database or
writes through a Redis client that touch only the given keys. Writing the same
batch twice leaves every target as it was.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextlib import closing
from itertools import islice

from pyspark.sql import DataFrame


def write_table(final: DataFrame, path: str) -> None:
    """Replace the keyed table below ``path`` with its final contents."""
    final.write.mode("overwrite").parquet(path)


def upsert_table(changes: DataFrame, connect: Callable[[], object], table: str = "people", mark: str = "?", batch: int = 500) -> None:
    """Apply ``id, name, score`` rows, one per id, to a database table; its other rows stay.

    An id that the table lacks is inserted; one that it has gets its ``name``
    replaced and keeps its ``score``. ``connect`` is called on the executors,
    once per partition, and returns a DB-API connection; URL, user and password
    are its business. ``mark`` is the driver's parameter mark. Every ``batch``
    rows are a transaction. Rows without an id can't be found again and are
    left out.
    """
    insert = (f"INSERT INTO {table} (id, name, score) SELECT {mark}, {mark}, {mark} "
              f"WHERE NOT EXISTS (SELECT 1 FROM {table} WHERE id = {mark})")
    update = f"UPDATE {table} SET name = {mark} WHERE id = {mark}"

    def write_partition(rows: Iterable) -> None:
        rows = iter(rows)
        with closing(connect()) as connection:
            while some := list(islice(rows, batch)):
                cursor = connection.cursor()
                cursor.executemany(insert, [(r["id"], r["name"], r["score"], r["id"]) for r in some])
                cursor.executemany(update, [(r["name"], r["id"]) for r in some])
                connection.commit()

    changes.where("id is not null").select("id", "name", "score").foreachPartition(write_partition)


def write_hash(final: DataFrame, path: str | None = None,
               client_factory: Callable[[], object] | None = None, batch: int = 500) -> None:
    """Write ``hash, field, value`` rows: to Redis through ``client_factory`` or to Parquet.

    The client is made once per partition and writes go through a pipeline
    in batches; a field written twice with the same value is unchanged.
    """
    if client_factory is not None:
        def write_partition(rows: Iterable) -> None:
            client = client_factory()
            pipe = client.pipeline(transaction=False)
            n = 0
            for r in rows:
                pipe.hset(r["hash"], r["field"], r["value"])
                n += 1
                if n % batch == 0:
                    pipe.execute()
            pipe.execute()

        final.foreachPartition(write_partition)
    elif path:
        final.write.mode("overwrite").parquet(path)
    else:
        raise ValueError("give either a path or a client factory")
