"""Where jobs keep their saved models, written tables and stream checkpoints.

Everything lives under the shared folder the session names in
``spark.checkpoint.dir`` (or the SparkContext's checkpoint directory), so a
restarted job on any executor set finds what an earlier attempt wrote. Only a
local-mode session without that setting gets a fresh temporary folder; on a
cluster the setting is required, because a machine-local folder would not be
visible to the other nodes.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
PACKAGE_FOLDER = "flightlens"


class NoSharedFolder(RuntimeError):
    """The session names no checkpoint folder and is not running locally."""


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a temporary one only for a local session without it."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise NoSharedFolder(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="flightlens-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Give a session setting another value for a while."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def job_folder(spark: SparkSession, *parts: str) -> str:
    """``<shared root>/flightlens/<parts...>``."""
    return "/".join([shared_root(spark), PACKAGE_FOLDER, *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the Hadoop filesystem, replacing it in one step.

    Readers see the former text or the new one, never a part: the text goes to a file beside it, which then takes
    its name.
    """
    jvm, hadoop = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fresh = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}")
    out = fresh.getFileSystem(hadoop).create(fresh, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    options = jvm.org.apache.hadoop.fs.Options.Rename
    replace = spark.sparkContext._gateway.new_array(options, 1)
    replace[0] = options.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fresh.getFileSystem(hadoop).getUri(), hadoop).rename(fresh, target, replace)


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small text file's content (through the Hadoop filesystem), or None if absent."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def saved_once(spark: SparkSession, folder: str, load: Callable[[str], object], fit: Callable[[], object]):
    """The fitted ML stage kept under ``folder``; the first caller fits and saves it, later ones only load it.

    Each save has a folder of its own, and the file ``current`` names the complete one.
    """
    name = read_text(spark, f"{folder}/current")
    if name is None:
        name = uuid.uuid4().hex
        fit().save(f"{folder}/{name}")
        write_text(spark, f"{folder}/current", name)
    return load(f"{folder}/{name}")
