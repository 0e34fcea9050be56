"""Helpers for jobs that keep tables and markers in a shared folder."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

COMPLETE = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly in ``path``; none if it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a finished folder its final place; readers see all of its files or none."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"cannot move {source} to {target}")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """The text of a small marker file."""
    row = spark.read.text(path, wholetext=True).first()
    return row[0] if row else ""


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet, replacing ``path``, and return a frame reading it back.

    Reading the written table cuts the lineage: later steps start from the
    files, and a lost executor costs a re-read, not a recomputation.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table or model at ``path`` was fully written.

    Spark marks a table once all its files are there; a model is marked after
    its last stage is saved (see :func:`mark_complete`).
    """
    return path_exists(spark, f"{path}/_SUCCESS") or path_exists(spark, f"{path}/{COMPLETE}")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Record that everything below ``path`` is written."""
    write_marker(spark, f"{path}/{COMPLETE}")


def month_of(day: str) -> Column:
    """Year and month of a date as one number, such as 202406."""
    return (F.year(day) * 100 + F.month(day)).alias("month")


# Stands for rows whose arrival time is not known.
NO_DAY = dt.date(1000, 1, 1)

# Rows and their digest for each day on which rows of a table arrived.
Arrivals = dict[dt.date, tuple[int, int]]


def arrival_day(column: str) -> Column:
    """The day a row arrived, also for rows without an arrival time."""
    return F.coalesce(F.to_date(column), F.lit(NO_DAY)).alias("arrived")


def arrivals(df: DataFrame, column: str, digest_of: Sequence[str]) -> Arrivals:
    """How many rows arrived on each day, with a digest of some of their columns (one row per day is collected)."""
    digest = F.sum(F.pmod(F.xxhash64(*digest_of), F.lit(1 << 28)))
    found = df.groupBy(arrival_day(column)).agg(F.count(F.lit(1)).alias("rows"), digest.alias("digest")).collect()
    return {r.arrived: (r.rows, r.digest) for r in found}


def arrived_on(df: DataFrame, column: str, days: Collection[dt.date], present: Collection[dt.date]) -> DataFrame:
    """Rows that arrived on the given days.

    Days in a row, as far as rows are ``present``, become one interval of the
    column, which reaches the scan.
    """
    wanted, spans = F.lit(False), []
    if NO_DAY in days:
        wanted = F.col(column).isNull()
    previous = None
    for day in sorted(set(present) - {NO_DAY}):
        if day in days and previous in days:
            spans[-1][1] = day
        elif day in days:
            spans.append([day, day])
        previous = day
    for first, last in spans:
        end = F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz")
        wanted = wanted | ((F.col(column) >= F.lit(first).cast("timestamp_ntz")) & (F.col(column) < end))
    return df.where(wanted)


class ArrivalLog:
    """Tables fed by increments, with a record of the arrival days that each source gave.

    An increment gets the next number and writes its rows, partitioned by the month
    of ``timeid``, to ``<root>/<table>/inc=<n>``, replacing that folder, so one redone
    after a stop writes the same place again. A table named after a source holds what
    came from it, with the day of arrival as ``arrived``. When a day is taken again,
    because more rows arrived on it or its rows were replaced, its new rows stand in
    for the older ones.

    Once its tables are written, an increment is recorded by a new state file
    ``<root>/state/<n>.json``. Readers take the highest-numbered one, so nothing
    is ever deleted and a stop between steps leaves the last complete state in force.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._state: dict | None = None
        self._schemas: dict[str, str] = {}

    @property
    def _state_dir(self) -> str:
        return f"{self.root}/state"

    def state(self) -> dict:
        """The recorded state: increments, days taken from each source, and replaced ones."""
        if self._state is None:
            self._state = self._read_state()
        return self._state

    def _read_state(self) -> dict:
        empty = {"increments": [], "taken": {}, "replaced": {}, "schemas": {}}
        if not path_exists(self.spark, self._state_dir):
            return empty
        fs, folder = _fs(self.spark, self._state_dir)
        names = [str(s.getPath().getName()) for s in fs.listStatus(folder)]
        numbers = [int(n[: -len(".json")]) for n in names if n.endswith(".json") and n[: -len(".json")].isdigit()]
        return json.loads(read_marker(self.spark, f"{self._state_dir}/{max(numbers)}.json")) if numbers else empty

    def next_number(self) -> int:
        return max(self.state()["increments"], default=0) + 1

    def changed(self, source: str, now: Arrivals) -> set[dt.date]:
        """The days whose rows are not those taken before, also days whose rows are gone."""
        taken = {dt.date.fromisoformat(day): tuple(seen[:2]) for day, seen in self.state()["taken"].get(source, {}).items()}
        return {day for day in {*taken, *now} if taken.get(day) != now.get(day)}

    def after(self, number: int, days: dict[str, set[dt.date]], now: dict[str, Arrivals]) -> dict:
        """The state once increment ``number`` has taken these days as they are now."""
        state = self.state()
        taken = {source: dict(seen) for source, seen in state["taken"].items()}
        replaced = {source: list(old) for source, old in state["replaced"].items()}
        for source, changed in days.items():
            seen, old = taken.setdefault(source, {}), replaced.setdefault(source, [])
            for day in sorted(changed):
                before = seen.pop(day.isoformat(), None)
                if before:
                    old.append(f"{before[2]} {day.isoformat()}")
                if day in now[source]:
                    seen[day.isoformat()] = [*now[source][day], number]
        return {"increments": [*state["increments"], number], "taken": taken, "replaced": replaced, "schemas": state["schemas"]}

    def write(self, name: str, number: int, df: DataFrame) -> DataFrame:
        """Write one increment's rows of table ``name`` and return them as stored."""
        path = f"{self.root}/{name}/inc={number}"
        self._schemas[name] = df.schema.json()
        df.withColumn("month", month_of("timeid")).write.mode("overwrite").partitionBy("month").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str, state: dict | None = None, months: list[int | None] | None = None) -> DataFrame | None:
        """Rows of table ``name`` as of a state, by default the recorded one, with columns ``inc`` and ``month``.

        With ``months``, only files of these months are read, and of rows without a day.
        """
        state = state or self.state()
        paths = [p for p in (f"{self.root}/{name}/inc={n}" for n in state["increments"]) if path_exists(self.spark, p)]
        if not paths:
            return None
        schema = StructType.fromJson(json.loads({**state["schemas"], **self._schemas}[name]))
        schema = schema.add("inc", IntegerType()).add("month", IntegerType())
        rows = self.spark.read.option("basePath", f"{self.root}/{name}").schema(schema).parquet(*paths)
        if months is not None:
            rows = rows.where(F.col("month").isNull() | F.col("month").isin([m for m in months if m is not None]))
        old = state["replaced"].get(name)
        return rows.where(~F.concat_ws(" ", "inc", "arrived").isin(old)) if old else rows

    def commit(self, state: dict) -> None:
        """Record a state in a new file."""
        state["schemas"] = {**state["schemas"], **self._schemas}
        final = f"{self._state_dir}/{state['increments'][-1]}.json"
        write_marker(self.spark, f"{final}.tmp", json.dumps(state))
        fs, tmp = _fs(self.spark, f"{final}.tmp")
        _, dst = _fs(self.spark, final)
        fs.rename(tmp, dst)
        self._state = state

    def compact(self, merges: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
        """Write each table's rows, merged by its function, as one increment that stands for all of them."""
        number = self.next_number()
        for name, merge in merges.items():
            self.write(name, number, merge(self.read(name)))
        taken = {
            source: {day: [rows, digest, number] for day, (rows, digest, _) in seen.items()}
            for source, seen in self.state()["taken"].items()
        }
        self.commit({"increments": [number], "taken": taken, "replaced": {}, "schemas": self.state()["schemas"]})
