"""The tables the jobs keep, as Parquet folders below one warehouse folder.

* ``rides``: the ride table, partitioned by ``start_date``;
* ``users``: the rider table, in buckets of riders;
* ``staged_logs``: lines of completed rides, partitioned by the batch that wrote them;
* ``deleted_rides``: ids removed by request, so later loads do not restore them;
* ``ride_events``: completed rides, partitioned like their lines;
* ``ride_loads``: which rides the streams have loaded, from which batches of lines;
* ``alert_outbox``: messages sent; ``alert_corrections``: what later profiles change about them;
* ``landed_profiles``, ``waiting_readings``: what the alert streams remember;
* ``reports/daily``: daily report figures, partitioned by ``as_of``.

A warehouse can start from a snapshot of the input tables (``bootstrap``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velolog import schemas
from velolog.schemas import RIDE_COLUMNS
from velolog.sources import tables

RIDES = "rides"
USERS = "users"
STAGED = "staged_logs"
DELETED = "deleted_rides"
RIDE_EVENTS = "ride_events"
RIDE_LOADS = "ride_loads"
ALERT_OUTBOX = "alert_outbox"
ALERT_CORRECTIONS = "alert_corrections"
LANDED_PROFILES = "landed_profiles"
WAITING_READINGS = "waiting_readings"
DAILY_REPORTS = "reports/daily"
DATE_PARTITION = "start_date"
BATCH = "batch"  # such as "staging-7" for a stream's micro-batch
LOADED = "loaded"  # the batch of rows that no stream wrote
BUCKET = "bucket"
RIDER_BUCKETS = 64


def _columns(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


_LONG, _INT, _TEXT, _TIME, _FLAG = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType(), T.BooleanType()
# Where a rider's row comes from, if a stream added it: the order of new riders' profiles.
FIRST_PROFILE = "first_profile"
_PLACE = _columns(late=_FLAG, time=_TIME, source_id=_LONG, seq=_LONG)
_RIDER = _columns(user_id=_LONG, name=_TEXT, email_address=_TEXT, age=_INT)
USERS_LAYOUT = T.StructType([*schemas.USERS.fields, *_columns(first_profile=_PLACE, bucket=_INT).fields])
STAGED_LAYOUT = T.StructType([*schemas.STAGED_LOGS.fields, *_columns(batch=_TEXT).fields])
EVENTS_LAYOUT = _columns(ride_id=_LONG, source_id=_LONG, line_count=_LONG, batch=_TEXT)
LOADS_LAYOUT = _columns(ride_id=_LONG, held=_FLAG, lines_batch=_TEXT, batch=_TEXT)
OUTBOX_LAYOUT = _columns(
    source_id=_LONG,
    seq=_LONG,
    recipient=_TEXT,
    name=_TEXT,
    heart_rate=_LONG,
    lower_bound=_INT,
    upper_bound=_INT,
    subject=_TEXT,
    body=_TEXT,
    batch=_TEXT,
)
LANDED_LAYOUT = _columns(source_id=_LONG, seq=_LONG, landed=_TIME, time=_TIME, heart_rate=_LONG, rider=_RIDER, batch=_TEXT)
# Each table's columns as stored, and the one that partitions it.
LAYOUTS = {
    USERS: (USERS_LAYOUT, BUCKET),
    STAGED: (STAGED_LAYOUT, BATCH),
    RIDE_EVENTS: (EVENTS_LAYOUT, BATCH),
    RIDE_LOADS: (LOADS_LAYOUT, BATCH),
    ALERT_OUTBOX: (OUTBOX_LAYOUT, BATCH),
    LANDED_PROFILES: (LANDED_LAYOUT, BATCH),
    WAITING_READINGS: (LANDED_LAYOUT, BATCH),
}


def location(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def has(spark: SparkSession, warehouse: str, name: str) -> bool:
    return tables.exists(spark, location(warehouse, name))


def read(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    reader = spark.read.schema(LAYOUTS[name][0]) if name in LAYOUTS else spark.read
    return reader.parquet(location(warehouse, name))


def with_layout(rows: DataFrame, name: str, batch: str = LOADED) -> DataFrame:
    """``rows`` with the columns that the stored table adds, in its order."""
    added = {
        BATCH: F.lit(batch),
        FIRST_PROFILE: F.lit(None).cast(USERS_LAYOUT[FIRST_PROFILE].dataType),
        BUCKET: F.pmod(F.xxhash64("user_id"), F.lit(RIDER_BUCKETS)).cast("int"),
    }
    return rows.select(*[c if c in rows.columns else added[c].alias(c) for c in LAYOUTS[name][0].names])


def append_rows(rows: DataFrame, warehouse: str, name: str) -> None:
    tables.append(with_layout(rows, name), location(warehouse, name), [LAYOUTS[name][1]])


def write_batch(rows: DataFrame, warehouse: str, name: str, batch: str) -> None:
    """Make the part of ``batch`` hold these rows, so that a repeated batch adds nothing."""
    tables.replace_partitions(with_layout(rows, name, batch), location(warehouse, name), [BATCH])


def create_missing(spark: SparkSession, warehouse: str, *names: str) -> None:
    for name in names:
        if not has(spark, warehouse, name):
            layout, partition = LAYOUTS[name]
            tables.append(spark.createDataFrame([], layout), location(warehouse, name), [partition])


RIDES_LAYOUT = T.StructType(schemas.RIDES.fields + [T.StructField(DATE_PARTITION, T.DateType())])


def read_rides(spark: SparkSession, warehouse: str) -> DataFrame:
    """The ride table with its ``start_date`` layout column (empty if it has no files yet)."""
    rows = spark.read.schema(RIDES_LAYOUT).parquet(location(warehouse, RIDES)).select(*RIDE_COLUMNS, DATE_PARTITION)
    return rows.where(F.col("ride_id").isNotNull())


def with_start_date(rides: DataFrame) -> DataFrame:
    return rides.select(*RIDE_COLUMNS, F.to_date("start_time").alias(DATE_PARTITION))


def bootstrap(spark: SparkSession, warehouse: str, data_dir: str, names: list[str]) -> None:
    """Start the named warehouse tables from the input tables of ``data_dir``."""
    for name in names:
        df = tables.read_table(spark, data_dir, name)
        if name == RIDES:
            tables.overwrite(with_start_date(df), location(warehouse, RIDES), [DATE_PARTITION])
        elif name in LAYOUTS:
            tables.overwrite(with_layout(df, name), location(warehouse, name), [LAYOUTS[name][1]])
        else:
            tables.overwrite(df, location(warehouse, name))


def append_rides(spark: SparkSession, warehouse: str, rides: DataFrame) -> None:
    tables.append(with_start_date(rides), location(warehouse, RIDES), [DATE_PARTITION])


def rewrite_ride_dates(warehouse: str, new_rows: DataFrame, dates: DataFrame) -> None:
    """Make the ride table's partitions for ``dates`` hold exactly ``new_rows``.

    ``new_rows`` (ride columns) must already be materialised, not read lazily
    from the ride table. A dynamic overwrite leaves partitions without new rows
    as they are, so a date that has lost all its rides gets one row without a
    ride id, which ``read_rides`` passes over.
    """
    dated = with_start_date(new_rows)
    kept = dated.select(F.col(DATE_PARTITION).alias("kept")).distinct()
    emptied = dates.select(DATE_PARTITION).distinct().join(kept, F.col(DATE_PARTITION).eqNullSafe(F.col("kept")), "left_anti")
    rows = dated.unionByName(emptied, allowMissingColumns=True)
    tables.replace_partitions(rows, location(warehouse, RIDES), [DATE_PARTITION])
