"""Broker records of the log topic: decoding and quarantine.

A record's value is UTF-8 JSON whose ``log`` field is the device line. Records
delivered twice are identical in every column, so one row per
``(partition, offset)`` remains. Decoding uses Spark's variant type to tell a
JSON string from other JSON values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolog.functions.strict_json import is_object, is_text, strict_json


def with_decode_reason(envelopes: DataFrame) -> DataFrame:
    value = F.col("value")
    text = value.cast("string")
    parsed = strict_json(text)
    reason = (
        F.when(value.isNull(), "null_value")
        .when(~F.is_valid_utf8(text), "bad_utf8")
        .when(~is_object(parsed), "not_json")
        .when(~is_text(parsed, "log"), "no_log")
    )
    return envelopes.select(
        "partition",
        "offset",
        "value",
        "timestamp",
        reason.alias("reason"),
        F.when(reason.isNull(), F.try_variant_get(parsed, "$.log", "string")).alias("log"),
    )


def decode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Log lines keyed by stream and position: ``source_id, seq, log, broker_time``."""
    decoded = with_decode_reason(envelopes).where(F.col("reason").isNull())
    one = decoded.groupBy("partition", "offset").agg(
        F.any_value("log").alias("log"), F.any_value("timestamp").alias("broker_time")
    )
    return one.select(
        F.col("partition").cast("long").alias("source_id"), F.col("offset").alias("seq"), "log", "broker_time"
    )


def quarantine_envelopes(envelopes: DataFrame) -> DataFrame:
    """Every distinct record that does not decode, with the first failing check."""
    bad = with_decode_reason(envelopes).where(F.col("reason").isNotNull())
    return bad.groupBy("partition", "offset").agg(
        F.any_value("reason").alias("reason"), F.any_value("value").alias("raw_value")
    )


def envelope_lines(decoded: DataFrame) -> DataFrame:
    """Decoded lines in the shape of the landing table (``received_at`` = broker time)."""
    return decoded.select("source_id", "seq", "log", F.col("broker_time").alias("received_at"))


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    *,
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The log topic as a stream of broker records (Spark's Kafka source).

    A new job starts at the latest record unless told otherwise; one with a
    checkpoint goes on from there. The records have exactly the envelope columns, so ``decode_envelopes``
    and the streaming jobs take them as they are. ``options`` passes client
    settings such as ``kafka.security.protocol`` and ``kafka.sasl.mechanism``.
    Needs the Kafka connector package on the cluster.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()
