"""Approximate sketches against exact answers computed in DuckDB over the same rows."""

import math

import pytest

from fleetscope.plans import telemetry as jobs
from tests.compare import duck


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_distinct_nodes_within_five_percent(spark, data_root, which):
    import os
    folder = os.path.join(data_root, which)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck(folder).execute(
        "SELECT cluster_id, CAST(ts AS DATE), COUNT(DISTINCT instance_id), COUNT(*) FROM node_metrics GROUP BY 1, 2"
    ).fetchall()}
    got = jobs.approx_distinct_nodes(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        nodes, samples = exact[(r.cluster_id, r.metric_date)]
        assert r.samples == samples
        assert abs(r.approx_nodes - nodes) <= 0.05 * nodes


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_cpu_percentiles_within_rank_error(spark, data_root, which):
    import os
    folder = os.path.join(data_root, which)
    cpus = {}
    for cid, cpu in duck(folder).execute(
            "SELECT cluster_id, COALESCE(cpu_user_percent, 0) + COALESCE(cpu_system_percent, 0) FROM node_metrics"
    ).fetchall():
        cpus.setdefault(cid, []).append(cpu)
    got = jobs.approx_cpu_percentiles(spark, folder).collect()
    assert len(got) == len(cpus)

    def exact_q(values, q):
        # the value at rank ceil(q * n) of the sorted sample, clamped to the ends
        i = min(max(math.ceil(q * len(values)) - 1, 0), len(values) - 1)
        return values[i]

    for r in got:
        values = sorted(cpus[r.cluster_id])
        assert r.samples == len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert exact_q(values, max(q - 0.01, 0)) <= v <= exact_q(values, min(q + 0.01, 1))
