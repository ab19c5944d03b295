import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_checkpoint_folder_is_registered_when_none_is_configured(tmp_path):
    empty_conf = tmp_path / "conf"
    empty_conf.mkdir()
    code = (
        "from pyspark.sql import SparkSession\n"
        "from postlake.session import checkpoint_root, lake_root\n"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "assert s.conf.get('spark.checkpoint.dir', None) is None\n"
        "root = checkpoint_root(s)\n"
        "assert checkpoint_root(s) == root and lake_root(s).startswith(root)\n"
        "assert s.sparkContext.getCheckpointDir() is not None\n"
        "print('ROOT', root)\n"
        "s.stop()\n"
    )
    env = dict(os.environ, SPARK_CONF_DIR=str(empty_conf), PYTHONPATH=REPO)
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True,
                          timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "ROOT " in done.stdout
