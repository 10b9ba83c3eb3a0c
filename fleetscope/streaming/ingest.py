"""Continuous OTLP ingest into the node metrics table, exactly once per payload id.

Each micro-batch goes through the same intake as the batch job. The batch id names the
stream and its epoch, so a micro-batch replayed after a failure or restart rewrites its
own partitions and several streams can share a table. Of the copies of a payload
that arrive in different micro-batches, the one received first counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetscope.sources import otlp_intake
from fleetscope.streaming.common import stream_id, trigger_spec


def start_otlp_ingest(payload_stream: DataFrame, table_root: str, checkpoint: str, trigger_seconds: int = 30,
                      available_now: bool = False, query_name: str | None = None) -> StreamingQuery:
    stream = stream_id(checkpoint)

    def per_batch(batch: DataFrame, epoch: int) -> None:
        otlp_intake.ingest(batch, table_root, f"{stream}-{epoch:012d}")

    writer = payload_stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**trigger_spec(trigger_seconds, available_now)).start()
