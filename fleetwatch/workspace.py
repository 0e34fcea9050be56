"""Where jobs keep the models and tables they write between steps.

Outputs live under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor and a restarted driver see the
same files. When the session has none (a local test session), a fresh
folder is made and registered with the session.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Sequence
from functools import cache

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fleetwatch.tables import TRAINING_TABLES, table_path

STATE_VERSION = 3


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder jobs write under: the session's ``spark.checkpoint.dir``.

    The configured folder is used as it is, so a restarted application finds
    what an earlier one wrote (stream checkpoints, finished stages). A
    session without the setting falls back to the folder already given to
    ``SparkContext.setCheckpointDir``; a local session with neither gets a
    fresh folder of its own. A cluster session with neither is an error, as
    a machine-local folder would not be seen by the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetwatch-"))
    return sc.getCheckpointDir().rstrip("/")


@cache
def code_tag() -> str:
    """The library version plus a digest of its source files."""
    from fleetwatch import __version__

    package = os.path.dirname(os.path.abspath(__file__))
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(package)):
        for name in sorted(f for f in files if f.endswith(".py")):
            with open(os.path.join(folder, name), "rb") as fh:
                digest.update(name.encode() + fh.read())
    return f"{__version__}-{digest.hexdigest()[:10]}"


def _base(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/fleetwatch"


def state_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """A folder for state that outlives runs and releases, such as incremental tables.

    It depends on the data set's path alone, so the state goes on when tables
    grow. Raise ``STATE_VERSION`` when its format changes.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{_base(spark)}/state-{STATE_VERSION}/{tag}/{name}"


def tables_tag(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> str:
    """A digest of the paths, sizes and modification times of some tables' files.

    Spark lists the files and its tasks add them up; none is opened.
    """
    paths = [table_path(data_dir, name) for name in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    each = F.xxhash64("path", "length", "modificationTime")
    count, digest = files.agg(F.count(F.lit(1)), F.bit_xor(each)).first()
    return f"{count}-{(digest or 0) % 2**64:016x}"


def output_dir(spark: SparkSession, data_dir: str, name: str, tables: Sequence[str] = TRAINING_TABLES) -> str:
    """A folder for outputs made from these tables as they are now.

    When one of them changes, so does the folder, and no job takes an output of the
    old tables for a current one. The same holds for a change of the code. A job
    asks once and keeps all of its outputs below that folder.
    """
    return f"{_base(spark)}/outputs/{code_tag()}/{'-'.join(tables)}/{tables_tag(spark, data_dir, tables)}/{name}".rstrip("/")
