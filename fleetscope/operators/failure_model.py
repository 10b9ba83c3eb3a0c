"""Failure precursors: learn which telemetry patterns come before a driver runs out of memory or hangs.

* **Windows.** A driver's readings are summarised per cluster and quarter of an hour: memory,
  swap, paging, CPU, disk waits and load, and how memory moved within the window.
* **Labels.** A driver failure marks the window in which it happens and those that begin within
  the hour before that one. Counting back from the failure makes the labelling an
  equi-join on cluster and window.
* **Model.** A class-weighted logistic regression on standardised features, trained on windows
  before a split instant and evaluated on later ones (area under ROC).
* **Scoring.** Clusters that still report get the failure probability of their latest window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.columns import NODE_CPU_SQL
from fleetscope.functions.instants import to_utc, ts_lit
from fleetscope.session import checkpoint_root

FAILURE_CODES = ("DRIVER_OUT_OF_MEMORY", "DRIVER_UNRESPONSIVE")
WINDOW_MINUTES = 15
WARNING_WINDOWS = 4  # windows before the one of the failure that count as its precursors

FEATURES = ["max_mem", "avg_mem", "mem_rise", "max_swap", "paging_out", "max_cpu", "avg_cpu", "avg_wait", "max_disk_io", "max_load_1m"]


def window_start(ts: str) -> F.Column:
    return F.window(ts, f"{WINDOW_MINUTES} minutes")["start"]


def driver_windows(metrics: DataFrame) -> DataFrame:
    """Per cluster and window, the features of the driver's readings (missing measures as 0)."""
    cpu = F.expr(NODE_CPU_SQL)
    summary = metrics.groupBy("cluster_id", window_start("ts").alias("window_start")).agg(
        F.max("mem_used_percent").alias("max_mem"),
        F.avg("mem_used_percent").alias("avg_mem"),
        (F.max_by("mem_used_percent", "ts") - F.min_by("mem_used_percent", "ts")).alias("mem_rise"),
        F.max("mem_swap_percent").alias("max_swap"),
        F.sum("paging_out").cast("double").alias("paging_out"),
        F.max(cpu).alias("max_cpu"),
        F.avg(cpu).alias("avg_cpu"),
        F.avg("cpu_wait_percent").alias("avg_wait"),
        F.max("disk_io_time_ms").alias("max_disk_io"),
        F.max("load_1m").alias("max_load_1m"),
        F.max("ts").alias("last_seen"),
    )
    return summary.fillna(0.0, subset=FEATURES)


def labelled_windows(metrics: DataFrame, terminations: DataFrame) -> DataFrame:
    """Driver windows with ``label`` 1 when the driver fails in them or within the hour after."""
    failures = terminations.where(F.col("code").isin(*FAILURE_CODES)).select("cluster_id", window_start("terminated_at").alias("failed_in"))
    back = F.explode(F.sequence(F.lit(0), F.lit(WARNING_WINDOWS)))
    warned = failures.select("cluster_id", "failed_in", back.alias("back")).select(
        "cluster_id", (F.col("failed_in") - F.make_dt_interval(mins=F.col("back") * WINDOW_MINUTES)).alias("window_start")).distinct().withColumn("label", F.lit(1.0))
    return driver_windows(metrics).join(warned, ["cluster_id", "window_start"], "left").fillna(0.0, subset=["label"])


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50,
                           regParam=0.01),
    ])


def _weighted(df: DataFrame) -> DataFrame:
    """Balance the classes: each class carries half of the total weight."""
    p = df.agg(F.avg("label")).scalar()
    return df.withColumn(
        "weight", F.when(F.col("label") == 1.0, 0.5 / F.greatest(p, F.lit(1e-9)))
        .otherwise(0.5 / F.greatest(1.0 - p, F.lit(1e-9))))


def train(windows: DataFrame, split_at) -> tuple[object, float | None]:
    """Fit on windows before ``split_at``; return the model and held-out area under ROC."""
    split = ts_lit(split_at)
    training = _weighted(windows.where(F.col("window_start") < split))
    model = _pipeline().fit(training)
    held_out = windows.where(F.col("window_start") >= split)
    counts = held_out.agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n")).first()
    auc = None
    if counts.n and counts.pos and counts.pos < counts.n:
        scored = model.transform(held_out.withColumn("weight", F.lit(1.0)))
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                            metricName="areaUnderROC").evaluate(scored)
    return model, auc


def failure_precursor_model(metrics: DataFrame, terminations: DataFrame, as_of, held_out_days: int = 4, live_minutes: int = 30) -> DataFrame:
    """Failure risk of each cluster that reported within ``live_minutes`` before ``as_of``, with the model's held-out AUC.

    The windows are written once; training, evaluation and scoring read them back.
    """
    checkpoint_root(metrics.sparkSession)
    windows = labelled_windows(metrics.where(F.col("ts") <= ts_lit(as_of)), terminations).checkpoint()
    model, auc = train(windows, to_utc(as_of) - dt.timedelta(days=held_out_days))
    live = windows.where(F.col("last_seen") > ts_lit(to_utc(as_of) - dt.timedelta(minutes=live_minutes)))
    latest = live.groupBy("cluster_id").agg(F.max("window_start").alias("window_start"))
    scored = model.transform(live.join(latest, ["cluster_id", "window_start"]).withColumn("weight", F.lit(1.0)))
    return scored.select(
        "cluster_id", "window_start",
        vector_to_array("probability")[1].alias("failure_risk"),
        "max_mem", "mem_rise", "max_swap", "paging_out",
        F.lit(auc).cast("double").alias("held_out_auc"),
    )
