"""Stage two of the staged births job resumes in a new process after the source is gone."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

STAGE = textwrap.dedent(
    """
    import json, sys
    from pyspark.sql import SparkSession
    from bucketwise.plans.jobs import births_staged_recovery_job

    source, folder, version = sys.argv[1], sys.argv[2], sys.argv[3]
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false").getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    out = births_staged_recovery_job(spark, lambda: spark.read.parquet(source), folder, version)
    print("RESULT " + json.dumps({"rows": out.count(), "ids": sorted(r.id for r in out.select("id").collect())}))
    spark.stop()
    """
)


def _run_stage(source: str, folder: str, version: str) -> dict:
    env = dict(os.environ, PYTHONPATH=REPO + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run(
        [sys.executable, "-c", STAGE, source, folder, version],
        capture_output=True, text=True, env=env, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    line = [x for x in done.stdout.splitlines() if x.startswith("RESULT ")][-1]
    return json.loads(line[len("RESULT "):])


def test_stage_two_in_a_new_process_without_source(spark, small, scratch):
    births = spark.read.parquet(f"{small}/births.parquet")
    source = f"{scratch}/source"
    births.write.parquet(source)
    folder = f"{scratch}/snapshots"
    first = _run_stage(source, folder, "2024-01")
    missing = f"{scratch}/no-such-source"
    second = _run_stage(missing, folder, "2024-01")
    assert first == second
    assert first["ids"] == sorted(r.id for r in births.select("id").collect())
