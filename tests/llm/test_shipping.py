"""Test that task code is shipped with the job, so executors do not need loanflow installed."""

import os
import subprocess
import sys
from pathlib import Path

import loanflow

DRIVER_SCRIPT = """
import inspect, sys
package_dir, tables = sys.argv[1:]
sys.path.insert(0, package_dir)
import corpus_pipeline
from loanflow.llm import queries
from loanflow.session import build_session

spark = build_session({"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"})
for query in vars(queries).values():
    if inspect.isfunction(query) and query is not queries.read:
        if "folder" in inspect.signature(query).parameters:
            assert query(spark, tables).collect()
assert queries.conversation_digests(queries.read(spark, tables, "conversations")).collect()
assert corpus_pipeline.run(spark, tables).collect()
"""


def test_all_queries_run_without_package_installed_on_executors(sample_book, tmp_path):
    package_dir = str(Path(loanflow.__file__).parents[1])
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [sys.executable, "-c", DRIVER_SCRIPT, package_dir, sample_book]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=600)
