"""A seeded people generator that runs on every executor.

Rounds of ``people_1`` .. ``people_<names>``: each name keeps one score for
the whole run, drawn once from a normal distribution (mean 60, sd 20 by
default) by Box-Muller on hashes of (seed, name); each record's id is drawn
from 0..9 by a hash of (seed, row). ``spark.range`` spreads the rows over
tasks, and the same seed gives the same rows on every retry.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SCALE = float(1 << 53)


def _uniform(seed: int, *parts: Column) -> Column:
    """A uniform number in (0, 1) from a 64-bit hash of ``seed`` and ``parts``."""
    h = F.pmod(F.xxhash64(F.lit(seed), *parts), F.lit(1 << 53))
    return (h.cast("double") + F.lit(1.0)) / F.lit(_SCALE + 2.0)


def people_rounds(
    spark: SparkSession,
    rounds: int,
    seed: int = 0,
    names: int = 10,
    mean: float = 60.0,
    sd: float = 20.0,
    ids: int = 10,
) -> DataFrame:
    """``rounds * names`` people records: ``seq, id, name, score``."""
    rows = spark.range(rounds * names).withColumnRenamed("id", "seq")
    name = F.concat(F.lit("people_"), (F.pmod(F.col("seq"), F.lit(names)) + 1).cast("string"))
    u1 = _uniform(seed, name, F.lit("radius"))
    u2 = _uniform(seed, name, F.lit("angle"))
    gauss = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    person = F.pmod(F.xxhash64(F.lit(seed), F.col("seq"), F.lit("id")), F.lit(ids)).cast("int")
    return rows.select("seq", person.alias("id"), name.alias("name"), (F.lit(mean) + F.lit(sd) * gauss).alias("score"))
