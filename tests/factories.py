"""Small in-memory inputs for unit tests, with the declared table schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from fleetscope import schemas

AS_OF = dt.datetime(2026, 11, 8, 0, 0, 0)
AS_OF_MS = int((AS_OF - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def _schema(spark, ddl: str) -> T.StructType:
    return spark.createDataFrame([], ddl).schema


def frame(spark, table: str, rows: list[dict]):
    ddl = schemas.TABLES[table]
    schema = _schema(spark, ddl)
    names = [f.name for f in schema.fields]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, schema)


def cluster(**kw) -> dict:
    """A running, interactive cluster of four fixed workers that stops after two idle hours."""
    base = {
        "cluster_id": "0412-093000-orders01",
        "cluster_name": "orders exploration",
        "state": "RUNNING",
        "creator_user_name": "dana@acme.example",
        "cluster_source": "UI",
        "spark_version": "15.4.x-scala2.12",
        "node_type_id": "m6g.2xlarge",
        "driver_node_type_id": "m6g.2xlarge",
        "num_workers": 4,
        "autoscale": None,
        "autotermination_minutes": 120,
        "list_pos": 1,
    }
    base.update(kw)
    return base


def clusters(spark, *rows: dict):
    return frame(spark, "clusters", list(rows))
