import os
import subprocess
import sys
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in [str(REPO), os.environ.get("PYTHONPATH", "")] if p
)


def data_dir(sf: str) -> str:
    """The folder of one scale of the test tables, below $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = subprocess.run(
        ["mktemp", "-d", "/tmp/run-XXXXXX"], capture_output=True, text=True, check=True
    ).stdout.strip()
    session = (
        SparkSession.builder.master("local[4]")
        .appName("rivulet-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    from rivulet.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(session, f"{scratch}/checkpoints")
    session.conf.set("rivulet.test.scratch", scratch)
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark):
    """A fresh scratch folder for one test."""
    base = spark.conf.get("rivulet.test.scratch")
    return subprocess.run(
        ["mktemp", "-d", f"{base}/t-XXXXXX"], capture_output=True, text=True, check=True
    ).stdout.strip()
