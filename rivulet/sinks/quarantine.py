"""What a parser could not read is kept beside its result, to be inspected and replayed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rivulet.functions.parsing import Parsed
from rivulet.session import run_folder


def quarantined(parsed: Parsed, job: str, folder: str | None = None) -> DataFrame:
    """Write the bad rows to ``quarantine`` below ``folder``, by default a new one for this run, and return the good ones."""
    folder = folder or run_folder(parsed.bad.sparkSession, job)
    parsed.bad.write.parquet(f"{folder}/quarantine")
    return parsed.good


def stored(parsed: Parsed, job: str, folder: str | None = None) -> DataFrame:
    """As ``quarantined``, and write the good rows to ``typed``; returns that table."""
    folder = folder or run_folder(parsed.bad.sparkSession, job)
    good = quarantined(parsed, job, folder)
    good.write.parquet(f"{folder}/typed")
    return good.sparkSession.read.schema(good.schema).parquet(f"{folder}/typed")
