"""Tables addressed by path, in a format chosen by the caller.

Parquet is the default and the only format exercised locally; ``delta`` (or
any other format on the classpath) is passed straight to Spark.  Parquet has
no transaction log, so :func:`overwrite_table` writes a replacement beside the
target and then swaps the two folders.  Whatever step fails, the complete old
or new table can be read afterwards.  Readers never move anything.  Only a writer
repairs an interrupted swap, which is safe as long as a table has one writer at a
time; :func:`exclusive_writer` sees to that.  Transactional formats write directly.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ridelake.sources.files import hadoop_path, path_exists, read_text
from ridelake.sources.sink_log import carry_log, has_log, listed_files

# Formats whose overwrite is already atomic.
TRANSACTIONAL_FORMATS = frozenset({"delta", "iceberg", "hudi"})


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same call."""
    fs, jpath = hadoop_path(spark, path)
    fs.delete(jpath, True)


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables, under the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names shared storage and must be set.
    Only a local session without one gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridelake-"))
        base = sc.getCheckpointDir()
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(
    spark: SparkSession, path: str, format: str = "parquet", columns: Sequence[str] | None = None
) -> DataFrame:
    """The latest snapshot of the table at ``path``; ``columns`` fixes the column order.

    During a swap, or after an interrupted one, that is the old table, where it was
    set aside.
    """
    reader = spark.read.format(format)
    aside = None if path_exists(spark, path) else _set_aside(spark, path)
    if aside is None:
        df = reader.load(path)
    elif has_log(spark, aside):
        df = reader.option("basePath", aside).load(listed_files(spark, aside, path.rstrip("/")))
    else:
        df = reader.load(aside)
    return df.select(*columns) if columns else df


def _write(df: DataFrame, path: str, format: str, partition_by: Sequence[str]) -> None:
    writer = df.write.format(format).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def overwrite_table(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    partition_by: Sequence[str] = (),
    staged: bool | None = None,
) -> None:
    """Replace the whole table at ``path`` with ``df``; reruns are idempotent.

    With ``staged`` (the default for non-transactional formats) the new table
    is written beside the target, the old folder is renamed aside and the new
    one renamed into its place, whatever the number of files.  If the second
    rename fails, the old table is put back; if the process dies between the
    two, the next writer does that.  On object stores a rename is a copy, file by
    file: use a transactional format there.  A stream that appends to the table
    can go on afterwards; stop it for the time of the overwrite.
    """
    if staged is None:
        staged = format not in TRANSACTIONAL_FORMATS
    if not staged:
        _write(df, path, format, partition_by)
        return
    spark = df.sparkSession
    run, target = uuid.uuid4().hex[:12], path.rstrip("/")
    stage, aside = f"{target}.staging-{run}", f"{target}{_ASIDE}{run}"
    _write(df, stage, format, partition_by)
    restore_table(spark, path)
    replaces = path_exists(spark, path)
    if replaces and has_log(spark, target):
        carry_log(spark, target, stage)
    if replaces:
        _rename(spark, target, aside)
    try:
        _rename(spark, stage, target)
    except Exception:
        if replaces:
            _rename(spark, aside, target)
        raise
    if replaces:
        _remove_own(spark, aside)
    spark.catalog.refreshByPath(path)


_ASIDE = ".replaced-"


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, old = hadoop_path(spark, source)
    _, new = hadoop_path(spark, target)
    # A folder that exists would take the other one in.
    if fs.exists(new) or not fs.rename(old, new):
        raise RuntimeError(f"could not move {source} to {target}")


def _set_aside(spark: SparkSession, path: str) -> str | None:
    """Where an unfinished overwrite has put the old table, if there is one."""
    fs, target = hadoop_path(spark, path.rstrip("/"))
    if not fs.exists(target.getParent()):
        return None
    names = [s.getPath() for s in fs.listStatus(target.getParent()) if s.getPath().getName().startswith(target.getName() + _ASIDE)]
    return names[0].toString() if names else None


def restore_table(spark: SparkSession, path: str) -> None:
    """Put back the table that an overwrite set aside before it was interrupted.

    For writers only: a swap that another writer is about to finish looks the same.
    """
    if not path_exists(spark, path) and (aside := _set_aside(spark, path)):
        _rename(spark, aside, path.rstrip("/"))


@contextmanager
def snapshot(df: DataFrame, folder: str, format: str = "parquet") -> Iterator[DataFrame]:
    """Write ``df`` to a new folder and yield it read back; remove the folder afterwards.

    A cached frame is not a snapshot: when a job writes a path, Spark
    recomputes cached plans that read that path.  A written copy stays fixed
    while the tables it was computed from are rewritten, and survives the
    loss of executors.
    """
    spark = df.sparkSession
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.format(format).save(path)
    try:
        yield spark.read.format(format).load(path)
    finally:
        _remove_own(spark, path)


@contextmanager
def exclusive_writer(spark: SparkSession, root: str, name: str = "_writer.lock") -> Iterator[None]:
    """Hold a lock file under ``root`` so that two refreshes never overlap.

    The file is created atomically on HDFS-like stores; a second writer fails
    at once instead of interleaving overwrites with the first.  The file names
    the holder (application id and start time); one left behind by a writer
    that died must be removed by an operator before the next refresh.
    """
    fs, lock = hadoop_path(spark, f"{root.rstrip('/')}/{name}")
    try:
        out = fs.create(lock, False)
    except Exception as error:
        holder = read_text(spark, lock.toString()) if fs.exists(lock) else "unknown holder"
        raise RuntimeError(f"another writer holds {root}/{name}: {holder}") from error
    stamp = f"{spark.sparkContext.applicationId} since {datetime.now(timezone.utc).isoformat()}"
    out.write(bytearray(stamp.encode("utf-8")))
    out.close()
    try:
        yield
    finally:
        fs.delete(lock, False)
