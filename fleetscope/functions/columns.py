"""Column expressions shared by the inventory, advice and telemetry jobs.

Each helper is one Spark SQL expression (``F.expr``), so building a plan costs a
single call into the JVM per helper, and the expression stays inside
whole-stage codegen when it runs. ``*_SQL`` constants hold the same text for
use inside larger SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.settings import SOURCES, STATES


def _quoted(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


# W: mid-point of the autoscale range (integer division), else the fixed size.
WORKERS_SQL = ("CAST(CASE WHEN autoscale IS NOT NULL "
               "THEN floor((coalesce(autoscale.min_workers, 0) + coalesce(autoscale.max_workers, 0)) / 2) "
               "ELSE coalesce(num_workers, 0) END AS INT)")
# Wf: the same with true division.
WORKERS_EXACT_SQL = ("CASE WHEN autoscale IS NOT NULL "
                     "THEN (coalesce(autoscale.min_workers, 0) + coalesce(autoscale.max_workers, 0)) / 2.0 "
                     "ELSE CAST(coalesce(num_workers, 0) AS DOUBLE) END")
NO_TERM_SQL = "(coalesce(autotermination_minutes, 0) = 0)"
CLUSTER_TYPE_SQL = ("CASE WHEN cluster_source IN ('JOB', 'SQL', 'MODELS') THEN cluster_source "
                    "WHEN cluster_source IN ('PIPELINE', 'PIPELINE_MAINTENANCE') THEN 'PIPELINE' "
                    "ELSE 'INTERACTIVE' END")
CLOUD_SQL = ("CASE WHEN aws_attributes IS NOT NULL THEN 'aws' WHEN azure_attributes IS NOT NULL THEN 'azure' "
             "WHEN gcp_attributes IS NOT NULL THEN 'gcp' ELSE 'unknown' END")
PHOTON_SQL = "coalesce(contains(lower(spark_version), 'photon'), false)"
NODE_CPU_SQL = "(coalesce(cpu_user_percent, 0D) + coalesce(cpu_system_percent, 0D))"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def min_workers() -> Column:
    return F.col("autoscale.min_workers")


def max_workers() -> Column:
    return F.col("autoscale.max_workers")


def is_autoscaling() -> Column:
    return F.expr("autoscale IS NOT NULL")


def nominal_workers() -> Column:
    return F.expr(WORKERS_SQL)


def nominal_workers_exact() -> Column:
    return F.expr(WORKERS_EXACT_SQL)


def never_terminates() -> Column:
    """no_term: auto-termination is unset or 0."""
    return F.expr(NO_TERM_SQL)


def state_is(*states: str) -> Column:
    """Exact, case-sensitive state match; a null state never matches."""
    return F.expr(f"coalesce(state IN ({_quoted(states)}), false)")


def normalized_state() -> Column:
    return F.expr(f"CASE WHEN state IN ({_quoted(STATES)}) THEN state ELSE 'UNKNOWN' END")


def normalized_source() -> Column:
    return F.expr(f"CASE WHEN cluster_source IN ({_quoted(SOURCES)}) THEN cluster_source END")


def display_name(name: str = "cluster_name", default: str = "Unnamed Cluster") -> Column:
    """Null or empty names get a default; white space is kept."""
    return F.expr(f"CASE WHEN {name} IS NULL OR {name} = '' THEN '{default}' ELSE {name} END")


def cluster_type() -> Column:
    """Workload type from the creating source (exact match); anything else is INTERACTIVE."""
    return F.expr(CLUSTER_TYPE_SQL)


def cloud() -> Column:
    return F.expr(CLOUD_SQL)


def is_photon() -> Column:
    return F.expr(PHOTON_SQL)


def epoch_ms_to_ts(c: str) -> Column:
    """Epoch milliseconds to a timestamp; null or 0 means unknown."""
    return F.expr(f"CASE WHEN {c} IS NULL OR {c} = 0 THEN CAST(NULL AS TIMESTAMP) ELSE timestamp_millis({c}) END")


def node_cpu() -> Column:
    """User plus system CPU percent, missing parts as 0."""
    return F.expr(NODE_CPU_SQL)


def fingerprint(names: list[str]) -> Column:
    """A 64-bit hash of several columns. The hash skips nulls, so which columns are null is hashed as well."""
    return F.xxhash64(*names, *(F.col(name).isNull() for name in names))
