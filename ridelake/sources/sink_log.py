"""Tables that a stream appends to: rewriting their files without disturbing the stream.

Spark's file sink lists the files of each micro-batch in ``_spark_metadata``: a version
line, then a JSON line per file.  Now and then a ``.compact`` list takes the place of
all lists before it.  Readers take the files that the valid lists name and no others,
so new files stay unseen until a list is replaced, which is one step.  The names of the
lists are the stream's progress; they don't change.
"""

from __future__ import annotations

import json
import math
import uuid
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from ridelake.sources.files import data_files, hadoop_path, path_exists, read_text, replace_text

LOG = "_spark_metadata"
_COMPACT = ".compact"
TARGET_BYTES = 256 << 20


def has_log(spark: SparkSession, path: str) -> bool:
    """Whether a stream appends to the table at ``path``."""
    return path_exists(spark, f"{path.rstrip('/')}/{LOG}")


def valid_lists(spark: SparkSession, path: str) -> dict[str, list[dict]]:
    """The entries of each list that counts, by name: the latest ``.compact`` one and those after it."""
    fs, folder = hadoop_path(spark, f"{path.rstrip('/')}/{LOG}")
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    batches = {int(n.removesuffix(_COMPACT)): n for n in sorted(names) if n.removesuffix(_COMPACT).isdigit()}
    first = max((batch for batch, n in batches.items() if n.endswith(_COMPACT)), default=0)
    lists = {}
    for batch in sorted(batches):
        if batch >= first:
            _, *lines = read_text(spark, f"{path.rstrip('/')}/{LOG}/{batches[batch]}").splitlines()
            lists[batches[batch]] = [json.loads(line) for line in lines]
    return lists


def _replace_list(spark: SparkSession, path: str, name: str, entries: list[dict]) -> None:
    lines = ["v1", *(json.dumps(e, separators=(",", ":"), ensure_ascii=False) for e in entries)]
    replace_text(spark, f"{path.rstrip('/')}/{LOG}/{name}", "\n".join(lines))


def _entry(status, uri: str) -> dict:
    return {
        "path": uri,
        "size": status.getLen(),
        "isDir": False,
        "modificationTime": status.getModificationTime(),
        "blockReplication": status.getReplication(),
        "blockSize": status.getBlockSize(),
        "action": "add",
    }


def _inside(fs, folder, path) -> str:
    """Where ``path`` lies in ``folder``; both may be written with or without their file system."""
    return fs.makeQualified(path).toUri().getPath().removeprefix(fs.makeQualified(folder).toUri().getPath())


def listed_files(spark: SparkSession, folder: str, table: str) -> list[str]:
    """The files that the log in ``folder`` names by their place in ``table``, as they lie in ``folder``."""
    fs, target = hadoop_path(spark, table)
    entries = [e for entries in valid_lists(spark, folder).values() for e in entries]
    return [folder + _inside(fs, target, hadoop_path(spark, _plain(spark, e["path"]))[1]) for e in entries]


def carry_log(spark: SparkSession, old: str, new: str) -> None:
    """Give the folder ``new``, which is about to take the place of ``old``, a log of its own files.

    The stream that appends to ``old`` then goes on after the exchange.
    """
    fs, staged = hadoop_path(spark, new)
    entries = []
    for status in data_files(spark, new):
        _, place = hadoop_path(spark, old + _inside(fs, staged, status.getPath()))
        entries.append(_entry(status, fs.makeQualified(place).toUri().toString()))
    for name in valid_lists(spark, old):
        _replace_list(spark, new, name, entries)
        entries = []


@dataclass
class Compaction:
    """What a compaction did: files that readers open before and after, and those no longer read."""

    files_before: int = 0
    files_after: int = 0
    superseded: list[str] = field(default_factory=list)


def _merged(spark: SparkSession, folder: str, paths: list[str], files: int, made: list) -> list[dict]:
    """Entries of ``files`` new files in ``folder`` that hold the rows of ``paths``."""
    run = uuid.uuid4().hex[:12]
    draft = f"{folder}/_compacting-{run}"
    fs, drafted = hadoop_path(spark, draft)
    made.append(drafted)
    spark.read.parquet(*paths).coalesce(files).write.parquet(draft)
    entries = []
    for number, status in enumerate(data_files(spark, draft)):
        _, target = hadoop_path(spark, f"{folder}/part-{number:05d}-{run}.parquet")
        made.append(target)
        if not fs.rename(status.getPath(), target):
            raise RuntimeError(f"could not move {status.getPath()} to {target}")
        # Paths are listed escaped, as file names in a URI are.
        entries.append(_entry(fs.getFileStatus(target), fs.makeQualified(target).toUri().toString()))
    fs.delete(drafted, True)
    return entries


def compact_table(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> Compaction:
    """Merge the small Parquet files that a stream left in the table at ``path`` into few large ones.

    Rows, and the stream's progress, stay as they are.  Files of at least half of
    ``target_bytes`` are left alone, so a compaction costs as much as what arrived since
    the last one.  Files are merged within a folder and a list of the log: those of the
    last few micro-batches each by batch, and all older ones together.  Each list changes
    in one step; a failure leaves the old files in use and every row once.

    Replaced files stay on disk, unread, since a running query or stream may still need
    them.  They are named in ``superseded``; remove them when no such query is left.
    """
    done = Compaction()
    for name, entries in valid_lists(spark, path).items():
        small = defaultdict(list)
        for entry in entries:
            if entry["size"] < target_bytes // 2:
                small[entry["path"].rpartition("/")[0]].append(entry)
        made: list = []
        replaced, merged = set(), []
        try:
            for uri, group in small.items():
                files = math.ceil(sum(e["size"] for e in group) / target_bytes)
                if files < len(group):
                    paths = [_plain(spark, e["path"]) for e in group]
                    merged += _merged(spark, _plain(spark, uri), paths, files, made)
                    replaced |= {e["path"] for e in group}
            kept = [e for e in entries if e["path"] not in replaced]
            # A running stream may have put a new list in the place of this one.
            if replaced and name in valid_lists(spark, path):
                _replace_list(spark, path, name, kept + merged)
            else:
                kept, merged, replaced = entries, [], set()
                _discard(spark, made)
        except Exception:
            _discard(spark, made)
            raise
        done.files_before += len(entries)
        done.files_after += len(kept) + len(merged)
        done.superseded += sorted(replaced)
    spark.catalog.refreshByPath(path)
    return done


def _plain(spark: SparkSession, uri: str) -> str:
    """A listed URI as the path that Spark's readers take."""
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri)).toString()


def _discard(spark: SparkSession, made: list) -> None:
    """Remove what this run wrote and no list names."""
    for path in made:
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
