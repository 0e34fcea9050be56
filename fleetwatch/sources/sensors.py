"""Sensor lines: from landed CSV files or from a table of landed lines.

Both forms give the same *line* frame, one row per line of a landed file:

    file_path string, landed_at timestamp, date string, series string, value string

``date`` and ``value`` stay raw text; :func:`parse_sensor_lines` applies the
parsing rules. Everything downstream works on this frame, so a job can run
on files straight from the landing area or on a table they were loaded into.

A landing area may hold millions of small files. The functions that look for files at
any depth therefore leave it to the tasks to list the folders and to read the files,
and the driver only holds the names of the folders.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.functions.parsing import (
    PARSED_LINES_SQL,
    ACCEPTED_SUFFIX,
    aircraft_from_path,
    is_accepted_file,
    parse_day,
    parse_value,
)
from fleetwatch.schemas import SENSOR_FILE_SCHEMA

LINE_COLUMNS = ("file_path", "landed_at", "date", "series", "value")


class NoSensorFilesError(RuntimeError):
    """Raised when no landed file matches the accepted name pattern."""


def _store(path: str) -> tuple[pafs.FileSystem, str, str]:
    """The file system of a path, the path in it, and what comes before that in the full name."""
    path = re.sub("^file:/+", "/", path)
    store, inner = pafs.FileSystem.from_uri(path)
    return store, inner, path.removesuffix(inner) or "file:"


def _is_hidden(name: str) -> bool:
    """Whether Spark's file sources pass over a file or folder of this name."""
    return name.startswith(".") or name.endswith("._COPYING_") or (name.startswith("_") and "=" not in name)


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for folder in (f for batch in batches for f in batch.column(0).to_pylist()):
        store, inner, prefix = _store(folder)
        found = [f for f in store.get_file_info(pafs.FileSelector(inner)) if not _is_hidden(f.base_name)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([prefix + f.path for f in found], pa.string()),
                pa.array([f.type == pafs.FileType.Directory for f in found], pa.bool_()),
                pa.array([f.mtime_ns and f.mtime_ns // 1_000_000 for f in found], pa.int64()),
                pa.array([f.size for f in found], pa.int64()),
            ],
            names=["file_path", "is_folder", "landed", "size"],
        )


def _entries(spark: SparkSession, folders: list[str]) -> DataFrame:
    """What lies directly in these folders."""
    listed = spark.createDataFrame([(f,) for f in folders], "folder string")
    return listed.mapInArrow(_list_folders, "file_path string, is_folder boolean, landed bigint, size bigint")


def find_sensor_files(spark: SparkSession, root: str, pattern: str = "*" + ACCEPTED_SUFFIX) -> DataFrame:
    """The accepted files at any depth under ``root``, whatever they contain: ``file_path``, ``landed_at``, ``size``.

    Only the listing is used; no file is opened.
    """
    folders, level = [], [root]
    while level:
        folders += level
        level = [r.file_path for r in _entries(spark, level).where("is_folder").collect()]
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.GlobPattern(pattern).compiled().pattern()
    accepted = ~F.col("is_folder") & F.substring_index("file_path", "/", -1).rlike(rf"\A(?:{name})\z")
    landed_at = F.timestamp_millis("landed").cast("timestamp_ntz").alias("landed_at")
    return _entries(spark, folders).where(accepted).select("file_path", landed_at, "size")


# Lines that a task hands on at once, and characters that it takes from a file at once, both about.
_LINES_AT_ONCE = 20_000
_CHARACTERS_AT_ONCE = 1 << 20


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each file but blank ones and the first, which is the header."""
    files, counts, lines = [], [], []

    def batch() -> pa.RecordBatch:
        paths, times = zip(*files) if files else ((), ())
        file_of_line = np.repeat(np.arange(len(files)), counts)
        columns = [
            pa.array(paths, pa.string()).take(pa.array(file_of_line)),
            pa.array(times, pa.timestamp("us")).take(pa.array(file_of_line)),
            pa.array(lines, pa.string()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["file_path", "landed_at", "line"])

    for file in (f for b in batches for f in zip(b.column(0).to_pylist(), b.column(1).to_pylist())):
        store, inner, _ = _store(file[0])
        with io.TextIOWrapper(store.open_input_stream(inner), "utf-8", errors="replace") as text:
            headers = 1
            while some := text.readlines(_CHARACTERS_AT_ONCE):
                filled = [line.removesuffix("\n") for line in some if line.strip(_BLANK)]
                if headers and filled:
                    del filled[0]
                    headers = 0
                files.append(file)
                counts.append(len(filled))
                lines += filled
                if len(lines) >= _LINES_AT_ONCE:
                    yield batch()
                    files, counts, lines = [], [], []
    yield batch()


# Characters that a blank line may hold.
_BLANK = "".join(map(chr, range(33)))


def read_sensor_files(
    spark: SparkSession,
    root: str,
    pattern: str = "*" + ACCEPTED_SUFFIX,
    recursive: bool = False,
    landed_after: datetime | None = None,
    landed_before: datetime | None = None,
) -> DataFrame:
    """Read every ``;``-separated sensor CSV under ``root`` as one scan.

    The header is skipped and the three-column schema applies by position,
    whatever the header says. ``pattern`` filters file names (default
    ``*csv``: no dot, case-sensitive), so ``.CSV`` and ``.csv.tmp`` files are
    never read. The landing time is the file's modification time;
    ``landed_after`` and ``landed_before`` keep files landed in that interval
    (both ends excluded) and are applied while listing, so an incremental
    run never opens older files. A single multi-path scan keeps the plan the
    same size whatever the file count and lets Spark pack small files into
    tasks. With ``recursive``, files at any depth are read, and tasks find and
    open them.
    """
    if recursive:
        files = find_sensor_files(spark, root, pattern)
        if landed_after is not None:
            files = files.where(F.col("landed_at") > F.lit(landed_after).cast("timestamp_ntz"))
        if landed_before is not None:
            files = files.where(F.col("landed_at") < F.lit(landed_before).cast("timestamp_ntz"))
        dealt = files.select("file_path", "landed_at").repartition(8 * spark.sparkContext.defaultParallelism, "file_path")
        lines = dealt.mapInArrow(_read_lines, "file_path string, landed_at timestamp_ntz, line string")
        fields = F.from_csv("line", SENSOR_FILE_SCHEMA.simpleString()[len("struct<") : -1].replace(":", " "), {"sep": ";"})
        return lines.select("file_path", "landed_at", fields.alias("_f")).select("file_path", "landed_at", "_f.*")
    reader = (
        spark.read.schema(SENSOR_FILE_SCHEMA)
        .option("sep", ";")
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("pathGlobFilter", pattern)
    )
    if landed_after is not None:
        reader = reader.option("modifiedAfter", landed_after.strftime("%Y-%m-%dT%H:%M:%S"))
    if landed_before is not None:
        reader = reader.option("modifiedBefore", landed_before.strftime("%Y-%m-%dT%H:%M:%S"))
    df = reader.csv(root)
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        "date",
        "series",
        "value",
    )


def accepted_lines(lines: DataFrame, suffix: str = ACCEPTED_SUFFIX) -> DataFrame:
    """Keep lines of files whose path ends in ``suffix`` (case-sensitive)."""
    return lines.where(is_accepted_file("file_path", suffix))


def require_accepted_files(lines: DataFrame, suffix: str = ACCEPTED_SUFFIX) -> None:
    """Fail when no line comes from an accepted file.

    ``first`` tries one split before it asks for more (``isEmpty`` opens all of
    them), so on a healthy feed this does not read the table.
    """
    if accepted_lines(lines.select("file_path"), suffix).first() is None:
        raise NoSensorFilesError(f"no sensor file whose name ends in '{suffix}' was found")


def parse_sensor_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_path",)) -> DataFrame:
    """Tag lines with their aircraft and parse day and value.

    Returns ``keep`` columns plus ``aircraftid``, ``timeid`` (date, null when
    unreadable), ``series`` and ``value`` (double, null when unreadable).
    Lines with unreadable fields stay, so counts over lines remain whole.
    """
    return lines.select(
        *keep,
        aircraft_from_path("file_path").alias("aircraftid"),
        parse_day("date").alias("timeid"),
        "series",
        parse_value("value").alias("value"),
    )


def read_sensor_lines_for_aircraft(lines: DataFrame, aircraftid: str) -> DataFrame:
    """Lines of the accepted files whose name gives ``aircraftid``.

    The test is on the file path only, so with a file source Spark prunes
    the files of every other aircraft before opening them; with a table of
    landed lines it is a filter applied right at the scan.
    """
    return accepted_lines(lines).where(aircraft_from_path("file_path") == F.lit(aircraftid))


# DuckDB statements of the scans; see functions.parsing.
SENSOR_FILE_SCAN_SQL = f"""
SELECT file_path, aircraftid, timeid, series, value FROM ({PARSED_LINES_SQL})
"""

SENSOR_SCAN_FOR_AIRCRAFT_SQL = f"""
SELECT file_path, aircraftid, timeid, series, value FROM ({PARSED_LINES_SQL}) WHERE aircraftid = 'QH-TST'
"""
