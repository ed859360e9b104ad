"""Reading the input tables and writing the tables the jobs keep.

Input tables are Parquet datasets named ``<name>.parquet`` below a data
folder. Tables the jobs write are Parquet folders below a warehouse folder;
the ride table is laid out by ``start_date`` so date filters read only the
partitions of their days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolog import schemas

INPUT_SCHEMAS = {
    "bike_logs": schemas.BIKE_LOGS,
    "log_envelopes": schemas.LOG_ENVELOPES,
    "staged_logs": schemas.STAGED_LOGS,
    "rides": schemas.RIDES,
    "users": schemas.USERS,
    "api_calls": schemas.API_CALLS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, projected to its known columns in their known order."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = INPUT_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def register_views(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Register the input tables of ``data_dir`` as temporary views under their names."""
    names = names or list(INPUT_SCHEMAS)
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return names


def run_sql(spark: SparkSession, query: str, args: dict | None = None) -> DataFrame:
    """Run a SQL query over registered views, with named parameters (``:name``)
    bound as typed values instead of being pasted into the text."""
    return spark.sql(query, args=args or None)


# How an existing table is treated when writing: add rows, replace it, fail,
# or leave it as it is (create only when missing).
WRITE_MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists", "ignore": "ignore"}


def write_table(df: DataFrame, location: str, if_exists: str = "append", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table; ``if_exists`` is one of ``WRITE_MODES``."""
    writer = df.write.mode(WRITE_MODES[if_exists])
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)


def append(df: DataFrame, location: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table, creating it when missing."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)


def overwrite(df: DataFrame, location: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)


def replace_partitions(df: DataFrame, location: str, partition_by: list[str]) -> None:
    """Rewrite only the partitions that ``df`` has rows for; others stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(location)
    )


def write_json_lines(df: DataFrame, column: str, location: str) -> None:
    """Write one JSON record per line (the text of ``column``) as plain text files."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(location)


def exists(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def is_file(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path) and fs.getFileStatus(path).isFile())
