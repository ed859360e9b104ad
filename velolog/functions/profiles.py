"""Decoding the rider profile JSON of ``[SYSTEM] data = {...}`` lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velolog import schemas
from velolog.functions import calendar, lines
from velolog.functions.strict_json import is_object, is_text, strict_json

# The first and last millisecond of the years 1 and 9999.
FIRST_MILLI, LAST_MILLI = -62_135_596_800_000, 253_402_300_799_999


def profile_struct(log: str | Column) -> Column:
    """The parsed profile object; every field NULL when the text is not an object.

    A field that is missing, null or of the wrong type is NULL while the other
    fields keep their values.
    """
    text = lines.profile_json(log)
    value, fields = strict_json(text), F.from_json(text, schemas.PROFILE_JSON)
    typed = []
    for f in schemas.PROFILE_JSON.fields:
        field = fields.getField(f.name)
        if isinstance(f.dataType, T.StringType):
            field = F.when(is_text(value, f.name), field)
        elif isinstance(f.dataType, T.DoubleType):
            # Texts such as "NaN" and "Infinity" are read as numbers.
            field = F.when(F.abs(field) < float("inf"), field)
        typed.append(field.alias(f.name))
    return F.when(is_object(value), F.struct(*typed))


def epoch_time(millis: Column) -> Column:
    """The timestamp of epoch milliseconds; NULL outside the years 1 to 9999."""
    return F.when(millis.between(FIRST_MILLI, LAST_MILLI), F.timestamp_millis(millis))


def rider_columns(profile: Column, as_of: dt.date | dt.datetime | str) -> list[Column]:
    """The rider table columns from a parsed profile struct, age on ``as_of``."""
    birth = epoch_time(profile.getField("date_of_birth"))
    return [
        profile.getField("user_id").alias("user_id"),
        profile.getField("name").alias("name"),
        profile.getField("gender").alias("gender"),
        birth.alias("date_of_birth"),
        calendar.age_on(birth, as_of).alias("age"),
        profile.getField("height_cm").alias("height_cm"),
        profile.getField("weight_kg").alias("weight_kg"),
        profile.getField("address").alias("address"),
        profile.getField("email_address").alias("email_address"),
        epoch_time(profile.getField("account_create_date")).alias("account_created"),
        profile.getField("bike_serial").alias("bike_serial"),
        profile.getField("original_source").alias("original_source"),
    ]
