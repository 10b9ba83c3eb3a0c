"""Failure precursor model: held-out accuracy on made-up telemetry where failures follow high memory."""

import datetime as dt
import random

from fleetscope.operators import failure_model as FM
from tests.factories import frame

START = dt.datetime(2026, 11, 1)


def _made_up(spark, clusters=25, hours=72, seed=11):
    """Readings and terminations made up for the test: a driver whose memory passes 93% fails within the hour."""
    rng = random.Random(seed)
    readings, ends = [], []
    for c in range(clusters):
        for h in range(0, hours, 3):
            mem = rng.uniform(40.0, 99.0)
            for minute in range(0, 60, 5):
                readings.append({"cluster_id": f"c{c}", "ts": START + dt.timedelta(hours=h, minutes=minute), "mem_used_percent": mem + rng.uniform(-1, 1),
                                 "cpu_user_percent": rng.uniform(5, 60), "cpu_system_percent": 3.0, "mem_swap_percent": rng.uniform(0, 20)})
            if mem > 93.0:
                ends.append({"cluster_id": f"c{c}", "terminated_at": START + dt.timedelta(hours=h, minutes=59), "code": "DRIVER_OUT_OF_MEMORY"})
    return frame(spark, "driver_metrics", readings), frame(spark, "driver_terminations", ends)


def test_labels_count_back_from_the_failure(spark):
    at = lambda hour, minute: dt.datetime(2026, 11, 1, hour, minute)
    readings = [{"cluster_id": "c", "ts": at(h, m)} for h in (9, 10, 11) for m in range(0, 60, 5)]
    ends = [{"cluster_id": "c", "terminated_at": at(11, 20), "code": "DRIVER_UNRESPONSIVE"}, {"cluster_id": "c", "terminated_at": at(9, 50), "code": "INACTIVITY"},
            {"cluster_id": "c", "terminated_at": at(9, 50), "code": None}, {"cluster_id": "other", "terminated_at": at(9, 50), "code": "DRIVER_OUT_OF_MEMORY"}]
    windows = FM.labelled_windows(frame(spark, "driver_metrics", readings), frame(spark, "driver_terminations", ends)).collect()
    assert len(windows) == 12
    assert sorted(w.window_start for w in windows if w.label == 1.0) == [at(10, 15), at(10, 30), at(10, 45), at(11, 0), at(11, 15)]


def test_held_out_accuracy(spark):
    _, auc = FM.train(FM.labelled_windows(*_made_up(spark)), START + dt.timedelta(hours=48))
    assert auc is not None and auc > 0.9


def test_only_reporting_clusters_are_scored(spark):
    metrics, ends = _made_up(spark, clusters=4, hours=48)
    silent = metrics.where("cluster_id != 'c0' OR ts < '2026-11-02 12:00:00'")
    got = FM.failure_precursor_model(silent, ends, START + dt.timedelta(hours=46), held_out_days=1).collect()
    assert sorted(r.cluster_id for r in got) == ["c1", "c2", "c3"]
    assert all(0.0 <= r.failure_risk <= 1.0 and r.window_start == START + dt.timedelta(hours=45, minutes=45) for r in got)
