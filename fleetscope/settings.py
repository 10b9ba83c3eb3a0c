"""Prices, thresholds and the analysis instant, in one frozen object.

Every operator takes its knobs from a :class:`Settings` instance so a team can
re-price DBUs or move a threshold in one place. The defaults are the values the
fleet-administration tooling uses.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Jobs analyse the tables "as of" now, unless the session sets this to an instant
# (ISO text, read as UTC).
AS_OF_CONF = "fleetscope.as_of"

# Cluster lifecycle states, in the order used to rank listings.
STATES = ("RUNNING", "PENDING", "RESTARTING", "RESIZING", "TERMINATING", "TERMINATED", "ERROR", "UNKNOWN")
# Where a cluster was created from.
SOURCES = ("UI", "API", "JOB", "MODELS", "PIPELINE", "PIPELINE_MAINTENANCE", "SQL")


@dataclass(frozen=True)
class Settings:
    """Knobs shared by all jobs. Money is USD, compute is DBU."""

    dbu_price_usd: float = 0.15
    # billing
    usage_days: int = 30
    billing_by_cluster_limit: int = 50
    top_consumers_limit: int = 10
    # inventory listing
    list_limit: int = 100
    events_limit: int = 50
    # advice
    idle_minutes: int = 30
    busy_cpu: float = 10.0
    oversized_min_workers: int = 10
    efficiency_oversized: float = 30.0
    efficiency_underutilized: float = 50.0
    idle_top_k: int = 10
    # telemetry
    live_window_minutes: int = 30
    active_node_lag_minutes: int = 2
    stale_after_seconds: int = 120
    recent_minutes: int = 5
    hot_window_minutes: int = 15
    history_minutes: int = 60
    latest_rows_per_cluster: int = 200
    history_rows_per_cluster: int = 5000
    cpu_alert: float = 80.0
    mem_alert: float = 90.0
    disk_alert: float = 90.0
    sparkline_samples: int = 12
    retention_days: int = 7
    sample_interval_seconds: int = 15
    # streaming
    trigger_seconds: int = 30
    late_rows_hours: int = 2
    peak_hours: tuple = (9, 10, 11, 14, 15, 16)
    extra: dict = field(default_factory=dict)


DEFAULT = Settings()
