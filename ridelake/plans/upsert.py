"""Incremental gold tables: merge new records into the groups they touch.

A gold table cannot be merged from its published columns (an average does not
say how many values it came from), so each incremental table keeps a state
table of partial aggregates beside it.  New records become partials, which are
merged with the stored partials of the same groups and finished into gold rows.

Both tables are Parquet partitioned by a shard column: the UTC day of the time
key, or a hash bucket of the driver.  A merge rewrites only the shards that
hold a touched group; within such a shard the other groups are rewritten
unchanged.  A transactional format would do the same with ``MERGE INTO``; the
shard layout keeps the rewrite bounded without one.

Each shard has two slots.  A small file beside them says which one is in use.  A
merge writes the touched shards to their other slots and then replaces that file,
so all shards change in one step, and a failure at any point before leaves every
group as it was.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ridelake.operators.gold import (
    SHARD,
    GoldTable,
    finish,
    gold_partials,
    merge_partials,
)
from ridelake.sources.files import path_exists, read_text, replace_text
from ridelake.sources.tables import TRANSACTIONAL_FORMATS, snapshot

#: Hash buckets of a new table; a stored one keeps the number it was built with.
DEFAULT_SHARDS = 64
SLOT = "slot"
#: Names with a leading underscore are no data to Spark's readers.
_IN_USE = "_shards_in_use.json"


def _in_use(spark: SparkSession, path: str, shards: int = DEFAULT_SHARDS) -> dict:
    """``buckets``, the number of hash buckets, and the shards whose slot 0 or 1 is in use."""
    file = f"{path.rstrip('/')}/{_IN_USE}"
    return json.loads(read_text(spark, file)) if path_exists(spark, file) else {"buckets": shards, "slots": [[], []]}


def _load(spark: SparkSession, path: str, schema: StructType, format: str) -> DataFrame:
    """The rows in use, with their shard; a transaction log knows its own schema."""
    slots = _in_use(spark, path)["slots"]
    if not any(slots):
        return spark.createDataFrame([], StructType([*schema, StructField(SHARD, IntegerType())]))
    reader = spark.read.format(format)
    if format not in TRANSACTIONAL_FORMATS:
        places = [StructField(SLOT, IntegerType()), StructField(SHARD, IntegerType())]
        reader = reader.schema(StructType([*schema, *places]))
    used = [(F.col(SLOT) == slot) & F.col(SHARD).isin(shards) for slot, shards in enumerate(slots)]
    return reader.load(path).where(used[0] | used[1]).drop(SLOT)


def _put(frame: DataFrame, path: str, in_use: dict, touched: list[int], format: str) -> None:
    """Write ``frame`` as the new content of the ``touched`` shards."""
    first = set(in_use["slots"][0])
    now = [sorted(set(touched) - first), sorted(set(touched) & first)]
    (
        # One writer per shard.
        frame.withColumn(SLOT, F.col(SHARD).isin(now[1]).cast("int"))
        .repartition(SHARD)
        .write.format(format)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SLOT, SHARD)
        .save(path)
    )
    slots = [sorted((set(old) - set(touched)) | set(new)) for old, new in zip(in_use["slots"], now)]
    replace_text(frame.sparkSession, f"{path.rstrip('/')}/{_IN_USE}", json.dumps(in_use | {"slots": slots}))


def _null_safe_keys(left: DataFrame, right: DataFrame, keys) -> list:
    return [left[k].eqNullSafe(right[k]) for k in keys]


def upsert_groups(
    rows: DataFrame,
    path: str,
    table: GoldTable,
    shards: int = DEFAULT_SHARDS,
    format: str = "parquet",
) -> None:
    """Replace the stored rows of every group in ``rows``; add groups that are new.

    ``rows`` holds one complete row per touched group (NULL keys compared as
    equal) and must not be computed from the table at ``path`` itself.  Only
    the shards holding those groups are rewritten.
    """
    spark = rows.sparkSession
    in_use = _in_use(spark, path, shards)
    sharded = rows.withColumn(SHARD, table.shard(in_use["buckets"])).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The touched shard ids are bounded by the shard layout (buckets or days).
        touched = [r[SHARD] for r in sharded.select(SHARD).distinct().collect()]
        if not touched:
            return
        current = _load(spark, path, rows.schema, format).where(F.col(SHARD).isin(touched))
        keys = sharded.select(*table.keys)
        kept = current.join(keys, _null_safe_keys(current, keys, table.keys), "left_anti")
        _put(kept.unionByName(sharded), path, in_use, touched, format)
    finally:
        sharded.unpersist()


_MERGED = "_slot_in_use.json"


def is_merged(spark: SparkSession, path: str) -> bool:
    """Whether :func:`merge_rows` has written the table at ``path``."""
    return path_exists(spark, f"{path.rstrip('/')}/{_MERGED}")


def _merged(spark: SparkSession, path: str, format: str) -> tuple[dict, list[DataFrame]]:
    """The slot in use with its latest batch, and the partials in it, if there are any."""
    if not is_merged(spark, path):
        return {SLOT: 1, "batch": -1}, []
    in_use = json.loads(read_text(spark, f"{path.rstrip('/')}/{_MERGED}"))
    return in_use, [spark.read.format(format).load(f"{path.rstrip('/')}/{SLOT}={in_use[SLOT]}")]


def merge_rows(rows: DataFrame, batch: int, path: str, table: GoldTable, format: str = "parquet") -> None:
    """Merge the rows of a micro-batch into a table that has about as many groups as rows.

    Nearly every batch touches all shards of such a table, so it has none.  Stored and new
    partials meet in one exchange, and the result goes to the slot that is not in use.  The
    slot is put in use together with the batch's number: a repeated batch changes nothing.
    """
    spark = rows.sparkSession
    in_use, stored = _merged(spark, path, format)
    if batch <= in_use["batch"]:
        return
    new = rows.withColumns(table.key_columns()).select(*table.keys, *table.single())
    slot = 1 - in_use[SLOT]
    writer = merge_partials([*stored, new], table).write.format(format).mode("overwrite")
    writer.option("compression", "zstd").save(f"{path.rstrip('/')}/{SLOT}={slot}")
    replace_text(spark, f"{path.rstrip('/')}/{_MERGED}", json.dumps({SLOT: slot, "batch": batch}))


def state_path(root: str, table: GoldTable) -> str:
    return f"{root.rstrip('/')}/state/{table.name}"


def gold_path(root: str, table: GoldTable) -> str:
    return f"{root.rstrip('/')}/gold/{table.name}"


def read_gold(
    spark: SparkSession, path: str, table: GoldTable, format: str = "parquet"
) -> DataFrame:
    """The published columns of a stored gold table, in table order."""
    if table.single and (stored := _merged(spark, path, format)[1]):
        return finish(stored[0], table).select(*table.schema.fieldNames())
    return _load(spark, path, table.schema, format).select(*table.schema.fieldNames())


APPLIED = "applied_increment"


def build_incremental(
    silver: DataFrame,
    root: str,
    table: GoldTable,
    increment: int = 0,
    shards: int = DEFAULT_SHARDS,
    format: str = "parquet",
) -> None:
    """Create the state and gold tables of ``table`` from a first silver snapshot.

    ``increment`` labels this first snapshot; later merges use larger labels.
    """
    spark, staging = silver.sparkSession, f"{root.rstrip('/')}/_staging"
    partials = gold_partials(silver, table).withColumn(APPLIED, F.lit(increment).cast("long"))
    with snapshot(partials, staging, format) as stored:
        for rows, path in ((stored, state_path(root, table)), (finish(stored, table), gold_path(root, table))):
            sharded = rows.withColumn(SHARD, table.shard(shards))
            found = [r[SHARD] for r in sharded.select(SHARD).distinct().collect()]
            # Shards of an older build go out of use in the same step.
            before = _in_use(spark, path)["slots"]
            _put(sharded, path, {"buckets": shards, "slots": [[s for s in before[0] if s in found], []]}, found, format)


def merge_increment(
    new_silver: DataFrame,
    root: str,
    table: GoldTable,
    increment: int,
    shards: int = DEFAULT_SHARDS,
    format: str = "parquet",
) -> None:
    """Merge silver rows that arrived since the last build or merge into ``table``.

    Increments are merged in rising order of ``increment``; one below the
    latest that the table has absorbed raises a ValueError.  Each state row
    records the last increment it absorbed, so merging the same increment
    again -- after a failure between the state and gold writes, say -- leaves
    every group as it is.  Repeats within an increment count each time; a
    group only new rows reach is added.
    """
    spark = new_silver.sparkSession
    staging = f"{root.rstrip('/')}/_staging"
    with snapshot(gold_partials(new_silver, table), staging, format) as new:
        schema = StructType([*new.schema, StructField(APPLIED, LongType())])
        shards = _in_use(spark, state_path(root, table), shards)["buckets"]
        stored = _load(spark, state_path(root, table), schema, format)
        latest = stored.agg(F.max(APPLIED)).first()[0]
        if latest is not None and latest > increment:
            raise ValueError(f"{table.name} has absorbed increment {latest}; {increment} comes too late")
        shard_ids = [
            r[SHARD]
            for r in new.select(table.shard(shards).alias(SHARD)).distinct().collect()
        ]
        stored = stored.where(F.col(SHARD).isin(shard_ids)).drop(SHARD)
        new_keys = new.select(*table.keys)
        touched = stored.join(new_keys, _null_safe_keys(stored, new_keys, table.keys), "left_semi")
        absorbed = touched.where(F.col(APPLIED) >= increment)
        absorbed_keys = absorbed.select(*table.keys)
        pending = new.join(
            absorbed_keys, _null_safe_keys(new, absorbed_keys, table.keys), "left_anti"
        )
        merged = merge_partials(
            [touched.where(F.col(APPLIED) < increment).drop(APPLIED), pending], table
        ).withColumn(APPLIED, F.lit(increment).cast("long"))
        # The merged partials must not be recomputed after the state table
        # changes, so both tables are upserted from a written copy.
        with snapshot(merged.unionByName(absorbed), staging, format) as result:
            upsert_groups(result, state_path(root, table), table, shards, format)
            upsert_groups(finish(result, table), gold_path(root, table), table, shards, format)
