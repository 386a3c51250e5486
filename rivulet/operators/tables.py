"""Table views of a record stream: filtered projections, SQL counts and changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.scan import DEFAULT_BLOCK_SPAN, keyed_scan

# The count of rows per id, as the table's SQL query states it.
GROUP_COUNT_SQL = "SELECT id, count(id) AS cnt FROM {t} GROUP BY id"


def select_filter(
    df: DataFrame,
    columns: str = "seq, id, name, score",
    predicate: str = "score > 80 AND NOT isnan(score)",
) -> DataFrame:
    """Project and filter with expression strings, as a table API does.

    The default keeps scores above 80; a null score is not above 80 and NaN,
    which Spark orders above every number, is excluded explicitly.
    """
    return df.selectExpr(*[c.strip() for c in columns.split(",")]).where(predicate)


def sql_group_count(spark: SparkSession, table: DataFrame, query: str = GROUP_COUNT_SQL) -> DataFrame:
    """Run an aggregate SQL statement over ``table`` (bound as ``{t}``)."""
    return spark.sql(query, t=table)


def retract_changelog(
    kept: DataFrame,
    key: str = "id",
    order: str = "seq",
    block_span: int = DEFAULT_BLOCK_SPAN,
) -> DataFrame:
    """The per-key row count as a retract changelog.

    In ``order``, a key's first row adds ``(true, key, 1)``; each later row
    withdraws the old count ``(false, key, c)`` and adds ``(true, key, c+1)``.
    A key with n rows gives 2n - 1 changes. Output: ``order, is_add, key, cnt``.
    """
    counted = keyed_scan(
        kept.select(order, key),
        [key],
        [order],
        running={"_c": ("count", F.lit(1))},
        block_span=block_span,
    )
    return count_changes(counted, key, order)


def count_changes(counted: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """The changes of ``retract_changelog`` from rows with their key's running count ``_c``."""
    changes = F.when(
        F.col("_c") > 1,
        F.array(
            F.struct(F.lit(False).alias("is_add"), (F.col("_c") - 1).alias("cnt")),
            F.struct(F.lit(True).alias("is_add"), F.col("_c").alias("cnt")),
        ),
    ).otherwise(F.array(F.struct(F.lit(True).alias("is_add"), F.col("_c").alias("cnt"))))
    out = counted.select(order, key, F.explode(changes).alias("_ch"))
    return out.select(order, F.col("_ch.is_add").alias("is_add"), key, F.col("_ch.cnt").alias("cnt"))


def retract_final_counts(changelog: DataFrame, key: str = "id") -> DataFrame:
    """Fold a retract changelog back to one count per key."""
    signed = F.when(F.col("is_add"), F.col("cnt")).otherwise(-F.col("cnt"))
    return changelog.groupBy(key).agg(F.sum(signed).alias("cnt"))
