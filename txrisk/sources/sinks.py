"""Publishing transaction messages to a broker topic and a capped event stream.

The broker path uses Spark's Kafka sink (`format("kafka")`) when the
connector is on the classpath. The capped stream is appended to through an
injected client with an `xadd(stream, fields, maxlen)` method, so any
Redis-compatible client (or a test double) works.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broker_records(df: DataFrame, key_col: str, topic: str) -> DataFrame:
    """The records a broker write would send: key (default `unknown`), value, topic."""
    return df.select(F.coalesce(F.col(key_col), F.lit("unknown")).alias("key"), F.col("value"), F.lit(topic).alias("topic"))


def write_to_broker(records: DataFrame, bootstrap_servers: str) -> None:
    records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()


def stream_to_broker(records: DataFrame, bootstrap_servers: str, checkpoint: str):
    return (
        records.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def capped_retained(messages: DataFrame, order_col: str, maxlen: int = 10_000) -> DataFrame:
    """The entries a capped stream keeps after appending all messages in order: the newest maxlen."""
    return messages.orderBy(F.col(order_col).desc()).limit(maxlen)


def append_capped(messages: DataFrame, order_col: str, client_factory: Callable[[], object], stream: str, maxlen: int = 10_000) -> tuple[int, str | None]:
    """Append the newest `maxlen` messages in order; returns how many the stream took, and the error that stopped it, if any.

    Older ones would be trimmed at once, so they aren't sent. One task sends the rest, as
    several would mix up their order.
    """

    def send(batches):
        client, sent, error = client_factory(), 0, None
        for batch in batches:
            for row in batch.to_pylist() if error is None else []:
                try:
                    client.xadd(stream, row, maxlen=maxlen)
                except Exception as e:  # reported with the number of messages that got through
                    error = f"{type(e).__name__}: {e}"
                    break
                sent += 1
        yield pa.RecordBatch.from_pydict({"sent": [sent], "error": pa.array([error], pa.string())})

    newest = capped_retained(messages, order_col, maxlen).repartition(1).sortWithinPartitions(order_col)
    results = newest.select("key", "value").mapInArrow(send, "sent long, error string").collect()  # a row for the one task
    return sum(r.sent for r in results), next((r.error for r in results if r.error), None)
