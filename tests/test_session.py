"""Session settings every job relies on, and where intermediates are written."""

from __future__ import annotations

import os
import subprocess
import sys
import time

from orderwell.session import RECOMMENDED_CONF, checkpoint_root, local_session, scratch_path


def test_recommended_settings_are_applied(spark):
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql."):
            assert spark.conf.get(key) == value, key
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass").endswith("RocksDBStateStoreProvider")


def test_existing_checkpoint_folder_is_kept(spark, tmp_path):
    before = checkpoint_root(spark)
    same = local_session(4, 4, checkpoint_dir=str(tmp_path / "elsewhere"))
    assert same is spark
    assert checkpoint_root(spark) == before


def test_scratch_paths_are_fresh_and_below_the_checkpoint_folder(spark):
    root = checkpoint_root(spark).rstrip("/")
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b
    assert a.startswith(root + "/") and b.startswith(root + "/")


def test_intermediates_are_deleted_when_the_application_ends(tmp_path):
    script = ("from orderwell.operators.materialize import materialize\n"
              "from orderwell.session import local_session\n"
              f"spark = local_session(1, 1, checkpoint_dir='{tmp_path}/ck', warehouse_dir='{tmp_path}/wh')\n"
              "file = materialize(spark.range(3), 'numbers').inputFiles()[0].removeprefix('file://')\n"
              "print(len(open(file, 'rb').read()), file)\n")
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, check=True,
                          env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    size, file = done.stdout.split()[-2:]
    assert int(size) > 0
    # Spark's own process ends a moment after Python's.
    for _ in range(100):
        if not os.path.exists(file):
            return
        time.sleep(0.2)
    raise AssertionError(f"{file} is still there")
