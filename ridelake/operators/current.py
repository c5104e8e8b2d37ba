"""One current row per ride: the latest version of each, and how many versions there were."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.operators.cleaning import BRONZE_FROM_EVENTS_SQL
from ridelake.operators.gold import SHARD, GoldTable
from ridelake.schemas import EVENT_FIELDS, EVENT_SCHEMA

# How versions rank: by time, then price, then the other columns in order.  Spark puts
# NULL below and NaN above all other values.
_RANK = ("created_at_ts", "price", *(name for name in EVENT_FIELDS if name not in ("ride_id", "price")))


def _unmatched():
    """Rides without an id are told apart by all they hold; equal ones are counted."""
    others = F.struct(*[name for name in EVENT_FIELDS if name != "ride_id"])
    return F.when(F.col("ride_id").isNull(), F.sha2(F.to_json(others, {"ignoreNullFields": "false"}), 256))


def _shard(shards: int):
    return F.pmod(F.xxhash64("ride_id", "content"), F.lit(shards)).cast("int")


#: Maintained like the summary tables, from bronze rows instead of silver.
CURRENT_RIDES = GoldTable(
    name="current_rides",
    keys=("ride_id", "content"),
    key_columns=lambda: {"content": _unmatched()},
    partials=lambda: [F.max(F.struct(*_RANK)).alias("latest"), F.count(F.lit(1)).alias("versions")],
    single=lambda: [F.struct(*_RANK).alias("latest"), F.lit(1).cast("long").alias("versions")],
    merges=lambda: [F.max("latest").alias("latest"), F.sum("versions").alias("versions")],
    finish=lambda: [
        "ride_id",
        "content",
        *(F.col(f"latest.{name}").alias(name) for name in EVENT_FIELDS if name != "ride_id"),
        "versions",
    ],
    shard=_shard,
    schema=T.StructType(
        [EVENT_SCHEMA["ride_id"], T.StructField("content", T.StringType())]
        + [field for field in EVENT_SCHEMA if field.name != "ride_id"]
        + [T.StructField("versions", T.LongType())]
    ),
)


def current_rides(stored: DataFrame) -> DataFrame:
    """The rows of a stored ``CURRENT_RIDES`` table, with every ride that has no id on a row of its own."""
    single = F.col("ride_id").isNull()
    copies = F.explode(F.when(single, F.sequence(F.lit(1).cast("long"), "versions")).otherwise(F.array(F.lit(1).cast("long"))))
    versions = F.when(single, F.lit(1).cast("long")).otherwise(F.col("versions")).alias("versions")
    return stored.select(*EVENT_FIELDS, versions, copies.alias(SHARD)).drop(SHARD)


_ORDER_SQL = ", ".join(f"{name} DESC NULLS LAST" for name in _RANK)

#: The same rows in DuckDB.
CURRENT_RIDES_SQL = f"""WITH bronze AS ({BRONZE_FROM_EVENTS_SQL}), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY {_ORDER_SQL}) AS place,
         count(*) OVER (PARTITION BY ride_id) AS n
  FROM bronze
)
SELECT {', '.join(EVENT_FIELDS)}, CASE WHEN ride_id IS NULL THEN 1 ELSE n END AS versions
FROM ranked WHERE place = 1 OR ride_id IS NULL"""
