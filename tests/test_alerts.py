"""Proactive alert episodes on made-up node readings with hand-computed answers."""

import datetime as dt

from fleetscope.operators.alerts import proactive_alert_episodes
from tests.factories import frame

T0 = dt.datetime(2026, 11, 7, 12, 0, 0)


def reading(minute, node="i1", cluster="c1", driver=False, **measures):
    # made-up telemetry sample for the test
    row = {"cluster_id": cluster, "instance_id": node, "is_driver": driver, "node_type": "m5.xlarge",
           "ts": T0 + dt.timedelta(minutes=minute), "cpu_user_percent": 20.0, "cpu_system_percent": 5.0}
    row.update(measures)
    return row


def test_episodes(spark):
    rows = [
        # memory rising past 85% on three readings, then falling
        reading(0, mem_used_percent=80.0), reading(1, mem_used_percent=86.0), reading(2, mem_used_percent=87.0),
        reading(3, mem_used_percent=88.0), reading(4, mem_used_percent=84.0),
        reading(4, mem_used_percent=84.0),  # delivered twice
        # CPU above 90% from minute 10 to 16, then idle
        *[reading(m, node="i2", cpu_user_percent=90.0, cpu_system_percent=5.0) for m in range(10, 17)],
        reading(17, node="i2", cpu_user_percent=40.0),
        # a swap storm on the last reading: still open
        reading(0, node="i3", paging_out=5), reading(1, node="i3", paging_out=5000),
    ]
    got = {(r.instance_id, r.alert_type): r for r in proactive_alert_episodes(frame(spark, "node_metrics", rows)).collect()}
    assert set(got) == {("i1", "oom_approaching"), ("i2", "cpu_saturated"), ("i3", "swap_storm")}
    oom = got[("i1", "oom_approaching")]
    assert (oom.fired_at, oom.resolved_at, oom.readings, oom.peak_value) == (
        T0 + dt.timedelta(minutes=2), T0 + dt.timedelta(minutes=4), 2, 88.0)
    cpu = got[("i2", "cpu_saturated")]
    assert (cpu.fired_at, cpu.resolved_at, cpu.readings) == (
        T0 + dt.timedelta(minutes=15), T0 + dt.timedelta(minutes=17), 2)
    swap = got[("i3", "swap_storm")]
    assert (swap.fired_at, swap.resolved_at, swap.severity) == (T0 + dt.timedelta(minutes=1), None, "critical")


def test_straggler_needs_a_busy_cluster(spark):
    rows = [reading(0, node="w1", cpu_user_percent=5.0, cpu_system_percent=0.0),
            reading(0, node="w2", cpu_user_percent=95.0, cpu_system_percent=4.0),
            reading(0, node="w3", cpu_user_percent=95.0, cpu_system_percent=4.0),
            reading(5, node="w1", cpu_user_percent=5.0, cpu_system_percent=0.0),
            reading(5, node="w2", cpu_user_percent=30.0, cpu_system_percent=0.0)]
    got = [(r.instance_id, r.alert_type, r.fired_at, r.resolved_at)
           for r in proactive_alert_episodes(frame(spark, "node_metrics", rows)).collect()]
    assert got == [("w1", "straggler", T0, T0 + dt.timedelta(minutes=5))]


def test_readings_sharing_a_timestamp(spark):
    # two different readings of one node at the same instant: growth per minute is undefined, not an error
    rows = [reading(0, node="d1", disk_used_percent=40.0), reading(0, node="d1", disk_used_percent=60.0),
            reading(1, node="d1", disk_used_percent=95.0)]
    got = [(r.alert_type, r.fired_at) for r in proactive_alert_episodes(frame(spark, "node_metrics", rows)).collect()]
    assert got == [("disk_full", T0 + dt.timedelta(minutes=1))]


def test_a_reading_without_cpu_is_no_idle_worker(spark):
    at = dt.datetime(2026, 11, 1, 10)
    reading = lambda node, cpu, driver=False: {"cluster_id": "c", "instance_id": node, "is_driver": driver, "ts": at, "cpu_user_percent": cpu}
    rows = frame(spark, "node_metrics", [reading("d", 90.0, True), reading("busy", 95.0), reading("silent", None), reading("idle", 2.0)])
    assert [r.instance_id for r in proactive_alert_episodes(rows).where("alert_type = 'straggler'").collect()] == ["idle"]
