"""Finding and reading landed files in tasks (all files made up for the test)."""

from __future__ import annotations

import os

from fleetwatch.sources.sensors import find_sensor_files, read_sensor_files, require_accepted_files


def land(root):
    files = {
        "a-QA-AAA.csv": b"date;series;value\r\n2024-03-01 08:00:00;s1;1\r\n\r\n2024-03-02;s2\r\n",
        "b-QA-AAB.csv": b'\n  \ndate;series;value\n2024-03-01;"s;1";2;3\n;;\n2024-03-01;s\xc3\xa4\xff; 4 ',
        "c é%20-QA-AAC.csv": b"date;series;value\r2024-03-01;\"\";5\r",
        "d-QA-AAD.csv": b"",
        "e-QA-AAE.csv.tmp": b"date;series;value\n2024-03-01;s1;1\n",
        "_f-QA-AAF.csv": b"date;series;value\n2024-03-01;s1;1\n",
    }
    for name, data in files.items():
        with open(os.path.join(root, name), "wb") as out:
            out.write(data)


def test_tasks_find_the_files(spark, scratch_dir):
    deep = os.path.join(scratch_dir, "x", "y")
    os.makedirs(deep)
    land(scratch_dir)
    land(deep)
    found = find_sensor_files(spark, scratch_dir)
    names = sorted(os.path.relpath(r.file_path.removeprefix("file:"), scratch_dir) for r in found.where("size >= 0 and landed_at > '2020-01-01'").collect())
    here = ["a-QA-AAA.csv", "b-QA-AAB.csv", "c é%20-QA-AAC.csv", "d-QA-AAD.csv"]
    assert names == sorted(here + [f"x/y/{name}" for name in here])
    assert found.inputFiles() == []  # the driver keeps no list of them
    assert find_sensor_files(spark, scratch_dir, "{a,b}-*").count() == 4


def test_tasks_read_the_files_as_a_scan_does(spark, scratch_dir):
    land(scratch_dir)
    columns = ["landed_at", "date", "series", "value"]
    read = read_sensor_files(spark, scratch_dir, recursive=True)
    scanned = read_sensor_files(spark, scratch_dir)
    assert read.columns == scanned.columns
    assert sorted(map(repr, read.select(columns).collect())) == sorted(map(repr, scanned.select(columns).collect()))
    assert read.count() == 6 and read.inputFiles() == []


def test_small_files_are_read_by_many_tasks(spark, scratch_dir):
    land(scratch_dir)
    tasks = read_sensor_files(spark, scratch_dir, recursive=True).rdd.getNumPartitions()
    assert tasks >= 2 * spark.sparkContext.defaultParallelism


def test_looking_for_an_accepted_file_opens_one_split(spark):
    group = "looking-for-files"
    spark.sparkContext.setJobGroup(group, group)
    require_accepted_files(spark.range(0, 1000, 1, 50).selectExpr("concat('made-up-', id, '.csv') AS file_path"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup(group) for s in status.getJobInfo(job).stageIds]
    assert sum(stage.numTasks for stage in stages) == 1
