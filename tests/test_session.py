"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

import os
import sys

import pytest

from rowsmith.session import RECOMMENDED_CONF, new_work_dir, shared_dir, tidy


def test_shared_dir_is_the_configured_checkpoint_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(configured.rstrip("/") + "/job-")


def test_recommended_settings_keep_the_ui_off_and_adaptive_execution_on():
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.session.timeZone"] == "UTC"


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_a_finished_task_keeps_no_freed_memory():
    def resident() -> int:
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

    last = []

    def run(batches):
        for batch in batches:
            held = [bytes(50_000) for _ in range(6000)]
            last.append(held[-1])  # lies behind the others, so they are not returned by themselves
            held.clear()
            yield batch

    before = resident()
    batches = tidy(run)(iter([1]))
    assert next(batches) == 1 and resident() > before + 200
    assert list(batches) == [] and resident() < before + 100
