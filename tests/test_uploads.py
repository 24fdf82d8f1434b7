"""Workbooks are ingested as they land, again when they change, and damaged ones are recorded."""

from __future__ import annotations

import os
from roadtally.sources.files import LISTING_TASKS, list_files, load_files


def test_many_files_are_looked_up_in_few_tasks(spark, tmp_path):
    paths = [tmp_path / f"{i}.xlsx" for i in range(40)]
    for path in paths:
        path.write_bytes(b"x")
    usual = spark.conf.get(LISTING_TASKS)
    spark.sparkContext.setJobGroup("look-up", "")
    assert load_files(spark, [str(p) for p in paths]).count() == 40
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("look-up") for s in tracker.getJobInfo(job).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert max(s.numTasks for s in stages if s) <= spark.sparkContext.defaultParallelism
    assert spark.conf.get(LISTING_TASKS) == usual


def test_a_folder_is_listed_in_few_tasks(spark, tmp_path):
    for i in range(40):
        (tmp_path / f"TRK-{i}").mkdir()
        (tmp_path / f"TRK-{i}" / "a.xlsx").write_bytes(b"x")
    spark.sparkContext.setJobGroup("listing", "")
    assert list_files(spark, str(tmp_path), "*.xlsx").count() == 40
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages and max(s.numTasks for s in stages if s) <= spark.sparkContext.defaultParallelism
