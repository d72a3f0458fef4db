"""Working folders when the cluster names no checkpoint folder."""

import os
import subprocess
import sys
from types import SimpleNamespace

import pytest

from nearfield.session import checkpoint_root

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from nearfield.session import checkpoint_root, local_session
spark = local_session(cores=2)
first, second = checkpoint_root(spark), checkpoint_root(spark)
assert first == second, (first, second)
assert spark.range(5).checkpoint(eager=True).count() == 5
print("ok")
"""


def test_checkpoint_folder_chosen_when_unset(tmp_path):
    env = dict(os.environ, SPARK_CONF_DIR=str(tmp_path))
    out = subprocess.run([sys.executable, "-c", SCRIPT.format(root=ROOT)], env=env,
                         capture_output=True, text=True, timeout=300)
    assert out.stdout.strip().endswith("ok"), out.stderr[-2000:]


def test_command_line_runs_a_job(spark, sf001, tmp_path):
    from nearfield.__main__ import batch_jobs, main
    assert "nearest_site" in batch_jobs() and "duplicate_file_drops" in batch_jobs()
    main(["nearest_site_one_per_user", sf001, str(tmp_path / "out")])
    got = spark.read.parquet(str(tmp_path / "out"))
    assert got.columns == ["user_id", "site_id", "distance_km"] and got.count() > 0


def test_cluster_without_shared_folder_is_an_error():
    context = SimpleNamespace(getConf=dict, getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context))
