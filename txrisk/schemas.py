"""Column names and declared schemas of the inputs."""

from __future__ import annotations

from pyspark.sql import types as T

V_COLS = [f"v{i}" for i in range(1, 29)]

CARD_COLUMNS = ["transaction_id", "time", *V_COLS, "amount", "class", "timestamp", "account_id"]

CARD_SCHEMA = T.StructType(
    [T.StructField("transaction_id", T.StringType()), T.StructField("time", T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c in V_COLS]
    + [
        T.StructField("amount", T.DoubleType()),
        T.StructField("class", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("account_id", T.LongType()),
    ]
)

# Header names used by the published card dataset (CSV form).
CARD_CSV_HEADER = ["transaction_id", "Time", *[f"V{i}" for i in range(1, 29)], "Amount", "Class", "timestamp", "account_id"]

ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("credit_limit", T.DoubleType()),
        T.StructField("current_balance", T.DoubleType()),
        T.StructField("account_age_days", T.IntegerType()),
        T.StructField("delinquent_payments_count", T.IntegerType()),
        T.StructField("avg_monthly_spend", T.DoubleType()),
    ]
)
ACCOUNT_FIELDS = ["credit_limit", "current_balance", "account_age_days", "delinquent_payments_count", "avg_monthly_spend"]

MERCHANT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("card_type", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("previous_transactions", T.IntegerType()),
        T.StructField("avg_amount", T.DoubleType()),
        T.StructField("max_amount", T.DoubleType()),
        T.StructField("is_fraud", T.BooleanType()),
        T.StructField("fraud_type", T.StringType()),
        T.StructField("location_country", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("device_type", T.StringType()),
    ]
)
MERCHANT_CATEGORICALS = ["merchant", "card_type", "location_country", "device_type"]

DECISION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("created_at", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("fraud_score", T.DoubleType()),
        T.StructField("action", T.StringType()),
        T.StructField("risk_tier", T.StringType()),
        T.StructField("reason_codes", T.StringType()),
        T.StructField("model_scores", T.StringType()),
        T.StructField("credit_limit_current", T.DoubleType()),
        T.StructField("credit_limit_recommended", T.DoubleType()),
        T.StructField("is_actual_fraud", T.BooleanType()),
    ]
)

RESOLUTION_SCHEMA = T.StructType(
    [
        T.StructField("resolution_seq", T.LongType()),
        T.StructField("case_id", T.LongType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("is_actual_fraud", T.BooleanType()),
        T.StructField("resolved_at", T.DoubleType()),
    ]
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

REQUEST_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("model", T.StringType()),
        T.StructField("prediction", T.IntegerType()),
    ]
)

PROBE_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("instance", T.StringType()),
        T.StructField("up", T.BooleanType()),
    ]
)

CONTRIBUTION_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("feature", T.StringType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("importance", T.DoubleType()),
            T.StructField("contribution", T.DoubleType()),
        ]
    )
)

TABLE_SCHEMAS = {
    "card_txns": CARD_SCHEMA,
    "accounts": ACCOUNT_SCHEMA,
    "merchant_txns": MERCHANT_SCHEMA,
    "payloads": PAYLOAD_SCHEMA,
    "decision_log": DECISION_LOG_SCHEMA,
    "resolutions": RESOLUTION_SCHEMA,
    "request_events": REQUEST_EVENT_SCHEMA,
    "probes": PROBE_SCHEMA,
}
