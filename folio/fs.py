"""Driver-side file system calls through Hadoop, so they work on any cluster store."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, p: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(p)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def qualified(spark: SparkSession, p: str) -> str:
    """The full address of a path."""
    fs, jp = _fs(spark, p)
    return fs.makeQualified(jp).toString()


def exists(spark: SparkSession, p: str) -> bool:
    fs, jp = _fs(spark, p)
    return bool(fs.exists(jp))


def is_folder(spark: SparkSession, p: str) -> bool:
    fs, jp = _fs(spark, p)
    return bool(fs.exists(jp) and fs.getFileStatus(jp).isDirectory())


def create_empty(spark: SparkSession, p: str) -> None:
    """Create an empty file; its folder is made if needed."""
    fs, jp = _fs(spark, p)
    fs.create(jp, True).close()


def put_if_absent(spark: SparkSession, p: str, text: str) -> bool:
    """Create a file with its text in one step; False, and no change, if it exists.

    Local disks link a finished file to the name. Other stores must refuse to create a file that
    exists and show it only when it is whole, as object stores with conditional writes do.
    """
    fs, jp = _fs(spark, p)
    jvm = spark.sparkContext._jvm
    fs.mkdirs(jp.getParent())
    local = fs.getUri().getScheme() == "file"
    target = jvm.org.apache.hadoop.fs.Path(f"{p}.{uuid.uuid4().hex}") if local else jp
    try:
        out = fs.create(target, False)
        out.write(text.encode())
        out.close()
        if local:
            files = jvm.java.nio.file.Files
            files.createLink(*[jvm.java.io.File(x.toUri().getPath()).toPath() for x in (jp, target)])
        return True
    except Py4JJavaError:
        if fs.exists(jp):
            return False
        raise
    finally:
        if local:
            fs.delete(target, False)


def read_text(spark: SparkSession, p: str) -> str:
    fs, jp = _fs(spark, p)
    stream = fs.open(jp)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a path that must not exist yet."""
    fs, jp = _fs(spark, source)
    _, to = _fs(spark, target)
    if fs.exists(to):
        raise FileExistsError(target)
    fs.mkdirs(to.getParent())
    if not fs.rename(jp, to):
        raise OSError(f"{source} could not be moved to {target}")


def list_names(spark: SparkSession, p: str) -> list[str]:
    fs, jp = _fs(spark, p)
    if not fs.exists(jp):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jp))
