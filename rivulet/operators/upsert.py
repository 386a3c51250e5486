"""Keyed writes: the final contents of an upserted table or a key-value hash.

A stream of records applied one by one to a keyed store leaves, per key, a
value that depends only on the key's first and last records. So the final
store is an aggregate per key (``min_by``/``max_by`` on the arrival order,
combinable on every task) merged with the store's previous contents by one
join on the key. Applying the same records again gives the same store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def changes(events: DataFrame, key: str = "id", order: str = "seq", name: str = "name", score: str = "score") -> DataFrame:
    """What events leave to write, one row per key: the last ``name``, and the first ``score`` for a new key."""
    return events.groupBy(key).agg(
        F.max_by(F.col(name), F.col(order)).alias(name), F.min_by(F.col(score), F.col(order)).alias(score))


def upsert_name(
    store: DataFrame,
    events: DataFrame,
    key: str = "id",
    order: str = "seq",
    name: str = "name",
    score: str = "score",
) -> DataFrame:
    """Apply events in ``order``: a known key gets its ``name`` replaced (the
    score is never updated); an unknown key is inserted with the event's name
    and score. Output: the final table, one row per key of either input."""
    per_key = changes(events, key, order, name, score).select(
        key, F.col(name).alias("_last_name"), F.col(score).alias("_first_score"), F.lit(True).alias("_has_events"))
    before = store.select(key, name, score, F.lit(True).alias("_stored"))
    joined = before.join(per_key, on=key, how="full_outer")
    return joined.select(
        key,
        F.when(F.col("_has_events"), F.col("_last_name")).otherwise(F.col(name)).alias(name),
        F.when(F.col("_stored"), F.col(score)).otherwise(F.col("_first_score")).alias(score),
    )


def last_write_hash(
    df: DataFrame, hash_name: str, field: Column, value: Column, order: str = "seq"
) -> DataFrame:
    """Final contents of a hash written with ``field -> value`` per row in ``order``.

    The last write per field wins. Output: ``hash, field, value``.
    """
    rows = df.select(field.alias("field"), value.alias("value"), F.col(order))
    last = rows.groupBy("field").agg(F.max_by(F.col("value"), F.col(order)).alias("value"))
    return last.select(F.lit(hash_name).alias("hash"), "field", "value")
