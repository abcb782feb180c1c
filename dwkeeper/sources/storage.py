"""Questions about stored files, asked through Spark so that any address it can read works."""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    system, where = _at(spark, path)
    return system.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    system, where = _at(spark, path)
    return system.exists(where) and system.getFileStatus(where).isDirectory()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, sorted; none if there is no such folder."""
    system, where = _at(spark, path)
    return sorted(f.getPath().getName() for f in system.listStatus(where)) if system.exists(where) else []


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it is there."""
    system, where = _at(spark, path)
    system.mkdirs(where)


def read_text(spark: SparkSession, path: str) -> str:
    """A small UTF-8 file as a whole."""
    system, where = _at(spark, path)
    stream = system.open(where)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file with all its text in one step, unless the name is taken; says whether it did.

    Of several callers with one path exactly one gets True. That rests on hard links for local
    disks and elsewhere on a rename that refuses to replace, as HDFS has.
    """
    system, where = _at(spark, path)
    draft = spark._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.draft")
    stream = system.create(draft, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    claimed = (_link if system.getScheme() == "file" else _rename)(spark, draft, where)
    if system.exists(draft):
        system.delete(draft, False)
    return claimed


def _link(spark: SparkSession, draft, where) -> bool:
    try:
        os.link(draft.toUri().getPath(), where.toUri().getPath())
    except FileExistsError:
        return False
    return True


def _rename(spark: SparkSession, draft, where) -> bool:
    files = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(where.toUri(), spark._jsc.hadoopConfiguration())
    option = getattr(spark._jvm.org.apache.hadoop.fs, "Options$Rename")
    try:
        files.rename(draft, where, spark.sparkContext._gateway.new_array(option, 0))
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in str(error.java_exception.getClass().getName()):
            return False
        raise
    return True
