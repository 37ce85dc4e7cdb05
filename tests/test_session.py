"""Sessions without settings, intermediate results, and change logs that can't be read."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from kestrel.operators.materialize import drop_intermediates, materialize
from kestrel.session import path_exists

PROFILE_TWICE = """
import sys
from kestrel.jobs import retail
from kestrel.session import build_session
spark = build_session("local[2]", shuffle_partitions=2)
print("ROWS", *(retail.customer_profile(spark, sys.argv[1]).count() for _ in range(2)))
"""


def test_jobs_run_without_any_spark_configuration(tmp_path, small_dir):
    (tmp_path / "conf").mkdir()
    (tmp_path / "work").mkdir()
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path / "conf"), "PYTHONPATH": root}
    done = subprocess.run([sys.executable, "-c", PROFILE_TWICE, small_dir], cwd=tmp_path / "work", env=env,
                          capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    first, second = done.stdout.split("ROWS")[1].split()
    assert first == second != "0"
    assert os.listdir(tmp_path / "work") == []


def test_intermediates_are_dropped(spark):
    drop_intermediates(spark)
    frames = [materialize(spark.range(5), "drop_test") for _ in range(3)]
    paths = [f.inputFiles()[0].rpartition("/")[0] for f in frames]
    assert all(path_exists(spark, p) for p in paths)
    assert drop_intermediates(spark) == 3
    assert not any(path_exists(spark, p) for p in paths)
