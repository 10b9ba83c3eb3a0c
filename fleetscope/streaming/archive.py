"""Archive arriving node metric rows to date-partitioned Parquet every 30 seconds.

The Parquet file sink records each committed micro-batch in its metadata log,
and readers of the folder only see files listed there, so a retried or
restarted batch never shows up twice. No de-duplication is applied: late rows
and rows delivered twice are archived as they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope.streaming.common import trigger_spec


def start_archive(rows: DataFrame, path: str, checkpoint: str, trigger_seconds: int = 30,
                  available_now: bool = False) -> StreamingQuery:
    out = rows.withColumn("metric_date", F.to_date("ts"))
    return (
        out.writeStream.format("parquet")
        .partitionBy("metric_date")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger_spec(trigger_seconds, available_now))
        .start(path)
    )
