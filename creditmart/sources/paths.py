"""Locations of shared working folders and existence checks on any Hadoop file system."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Shared folder the cluster names for intermediate tables.

    ``spark.checkpoint.dir`` is read from the session; when the cluster names
    none, the SQL warehouse folder (also cluster-wide) is used instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{shared_root(spark)}/creditmart/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def folder_state(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of a folder's files, which changes whenever they are written anew; '' without files."""
    if not path_exists(spark, path):
        return ""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = sorted(f"{s.getPath().getName()} {s.getLen()} {s.getModificationTime()}" for s in fs.listStatus(hpath))
    return hashlib.sha256("\n".join(files).encode()).hexdigest() if files else ""


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the files directly under ``source`` to ``target`` on the same file system; names already there are left."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = jpath(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(jpath(target))
    for name in list_children(spark, source):
        to = jpath(f"{target}/{name}")
        if not fs.exists(to) and not fs.rename(jpath(f"{source}/{name}"), to):
            raise OSError(f"cannot move {source}/{name} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` (and its parent folders); its existence is the signal."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hpath, True).close()
