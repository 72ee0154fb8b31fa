"""Transaction messages for streams: a key and a JSON value per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def utc_text(ts: Column, session_tz: str) -> Column:
    """ISO-8601 UTC text with microseconds, whatever the session time zone."""
    wall = F.convert_timezone(F.lit(session_tz), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, ISO_MICROS)


def _json_safe(df: DataFrame, name: str) -> Column:
    dt = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c).alias(name)
    return c.alias(name)


def encode_messages(
    df: DataFrame, now_text: str, position: str = "position", session_tz: str = "UTC", keep: tuple[str, ...] = ()
) -> DataFrame:
    """(key, value) per row: nulls kept as JSON null, NaN as null, timestamps as ISO text.

    The message id is the transaction id, or `txn_<file position>` when it is null.
    """
    msg_id = F.coalesce(F.col("transaction_id"), F.format_string("txn_%d", F.col(position)))
    cols = []
    for f in df.schema.fields:
        if f.name == position:
            continue
        if f.name == "transaction_id":
            cols.append(msg_id.alias("transaction_id"))
        elif isinstance(f.dataType, T.TimestampType):
            cols.append(F.coalesce(utc_text(F.col(f.name), session_tz), F.lit(now_text)).alias(f.name))
        else:
            cols.append(_json_safe(df, f.name))
    value = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return df.select(*keep, msg_id.alias("key"), value.alias("value"))
