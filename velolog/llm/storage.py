"""Reading the corpus tables and keeping intermediate rows in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velolog.session import new_run_dir
from velolog.sources.tables import table_path

BATCH_BYTES = 4 << 20  # of the rows that Python gets at once; ten thousand long texts could fill a worker's memory


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps neither recompute the rows nor depend on executors that may be
    lost, and a compressed table takes a fraction of the disk of a checkpoint.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    path = new_run_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
