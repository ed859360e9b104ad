"""Column lists and schemas of the tables the jobs read and keep."""

from pyspark.sql import types as T

BIKE_LOGS = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("log", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

LOG_ENVELOPES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

STAGED_LOGS = T.StructType(
    [
        T.StructField("ride_id", T.LongType()),
        T.StructField("log", T.StringType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]
)

# The profile JSON carried by "[SYSTEM] data = {...}" lines; both dates are epoch milliseconds.
PROFILE_JSON = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("date_of_birth", T.LongType()),
        T.StructField("email_address", T.StringType()),
        T.StructField("height_cm", T.DoubleType()),
        T.StructField("weight_kg", T.DoubleType()),
        T.StructField("account_create_date", T.LongType()),
        T.StructField("bike_serial", T.StringType()),
        T.StructField("original_source", T.StringType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("date_of_birth", T.TimestampType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("height_cm", T.DoubleType()),
        T.StructField("weight_kg", T.DoubleType()),
        T.StructField("address", T.StringType()),
        T.StructField("email_address", T.StringType()),
        T.StructField("account_created", T.TimestampType()),
        T.StructField("bike_serial", T.StringType()),
        T.StructField("original_source", T.StringType()),
    ]
)

RIDES = T.StructType(
    [
        T.StructField("ride_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("total_duration", T.StringType()),
        T.StructField("max_heart_rate_bpm", T.LongType()),
        T.StructField("min_heart_rate_bpm", T.LongType()),
        T.StructField("avg_heart_rate_bpm", T.LongType()),
        T.StructField("avg_resistance", T.LongType()),
        T.StructField("avg_rpm", T.LongType()),
        T.StructField("total_power_kilojoules", T.DoubleType()),
    ]
)

API_CALLS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("method", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("query", T.StringType()),
    ]
)

USER_COLUMNS = [f.name for f in USERS.fields]
RIDE_COLUMNS = [f.name for f in RIDES.fields]
RIDE_MEASURES = RIDE_COLUMNS[2:]
STAGED_COLUMNS = [f.name for f in STAGED_LOGS.fields]
