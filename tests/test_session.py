"""Jobs that keep state run in a plain local session, without any Spark settings."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
from ledgerlens import jobs
from ledgerlens.session import build_session, work_root
spark = build_session("local[2]", 2)
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert work_root(spark) == work_root(spark)
print("reports", jobs.publish_reports(spark, sys.argv[1]).count())
"""


def test_state_without_a_checkpoint_setting(data_root, tmp_path):
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": str(Path(__file__).resolve().parent.parent)}
    done = subprocess.run([sys.executable, "-c", SCRIPT, f"{data_root}/sf0.001"], env=env, capture_output=True, text=True, timeout=600)
    assert "reports 7" in done.stdout, done.stderr[-2000:]
