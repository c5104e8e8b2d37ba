"""Small files and folders on whatever file system a path names."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The path's file system and the path as Hadoop knows it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    fs, jpath = hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def read_text(spark: SparkSession, path: str) -> str:
    """A small UTF-8 file."""
    fs, jpath = hadoop_path(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file; readers see the old or the new one, never a part.

    That holds where a rename is atomic (local, HDFS), not on object stores.
    """
    fs, target = hadoop_path(spark, path)
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    options = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(draft), fs.makeQualified(target), options)


def data_files(spark: SparkSession, folder: str) -> list:
    """Status of every data file below ``folder``; hidden files and folders are left out."""
    fs, top = hadoop_path(spark, folder)
    found, folders = [], [top]
    while folders:
        for status in fs.listStatus(folders.pop()):
            if status.getPath().getName()[0] in "._":
                continue
            if status.isDirectory():
                folders.append(status.getPath())
            else:
                found.append(status)
    return found
