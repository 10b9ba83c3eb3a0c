"""Declared schemas (Spark DDL) for every input table; nothing is inferred.

Readers pass these to ``DataFrameReader.schema`` so a missing optional column
reads as typed nulls and column pruning reaches the Parquet scan.
"""

CLUSTERS = (
    "cluster_id STRING, cluster_name STRING, state STRING, state_message STRING, "
    "creator_user_name STRING, cluster_source STRING, policy_id STRING, spark_version STRING, "
    "node_type_id STRING, driver_node_type_id STRING, num_workers INT, "
    "autoscale STRUCT<min_workers: INT, max_workers: INT>, autotermination_minutes INT, "
    "start_time BIGINT, last_activity_time BIGINT, terminated_time BIGINT, "
    "termination_reason STRUCT<code: STRING, type: STRING, parameters: MAP<STRING, STRING>>, "
    "spark_conf MAP<STRING, STRING>, spark_env_vars MAP<STRING, STRING>, "
    "custom_tags MAP<STRING, STRING>, default_tags MAP<STRING, STRING>, "
    "aws_attributes STRUCT<availability: STRING, first_on_demand: INT, spot_bid_price_percent: INT, "
    "zone_id: STRING, ebs_volume_type: STRING>, "
    "azure_attributes STRUCT<availability: STRING, first_on_demand: INT>, "
    "gcp_attributes STRUCT<use_preemptible_executors: BOOLEAN>, "
    "init_scripts ARRAY<STRING>, cluster_log_conf STRING, disk_spec STRING, enable_elastic_disk BOOLEAN, "
    "single_user_name STRING, data_security_mode STRING, "
    "workspace_name STRING, workspace_url STRING, list_pos BIGINT"
)

POLICIES = (
    "policy_id STRING, name STRING, definition STRING, description STRING, "
    "creator_user_name STRING, created_at_timestamp BIGINT, is_default BOOLEAN, "
    "max_clusters_per_user INT, policy_family_id STRING, policy_family_definition_overrides STRING"
)

CLUSTER_EVENTS = "cluster_id STRING, timestamp BIGINT, type STRING, details STRING"

BILLING_USAGE = (
    "record_id STRING, usage_date DATE, usage_start_time TIMESTAMP, usage_end_time TIMESTAMP, "
    "sku_name STRING, usage_unit STRING, usage_quantity DOUBLE, "
    "usage_metadata STRUCT<cluster_id: STRING, job_id: STRING, warehouse_id: STRING>"
)

CLUSTER_UTILIZATION = (
    "cluster_id STRING, cluster_name STRING, metric_date DATE, cluster_type STRING, "
    "worker_count INT, potential_dbu_per_hour DOUBLE, actual_dbu DOUBLE, uptime_hours DOUBLE, "
    "efficiency_score DOUBLE, job_run_count INT, unique_users INT, "
    "is_oversized BOOLEAN, is_underutilized BOOLEAN"
)

NODE_TIMELINE = (
    "cluster_id STRING, start_time TIMESTAMP, instance_id STRING, driver BOOLEAN, node_type STRING, "
    "cpu_user_percent DOUBLE, cpu_system_percent DOUBLE, cpu_wait_percent DOUBLE, "
    "mem_used_percent DOUBLE, network_sent_bytes BIGINT, network_received_bytes BIGINT"
)

# The wide per-node telemetry row, in storage order.
NODE_METRIC_COLUMNS = [
    ("cluster_id", "STRING"),
    ("instance_id", "STRING"),
    ("is_driver", "BOOLEAN"),
    ("node_type", "STRING"),
    ("ts", "TIMESTAMP"),
    ("cpu_user_percent", "DOUBLE"),
    ("cpu_system_percent", "DOUBLE"),
    ("cpu_wait_percent", "DOUBLE"),
    ("mem_used_percent", "DOUBLE"),
    ("mem_swap_percent", "DOUBLE"),
    ("mem_available_bytes", "BIGINT"),
    ("network_sent_bytes", "BIGINT"),
    ("network_received_bytes", "BIGINT"),
    ("network_errors", "BIGINT"),
    ("network_drops", "BIGINT"),
    ("disk_used_percent", "DOUBLE"),
    ("disk_io_time_ms", "DOUBLE"),
    ("disk_ops_read", "BIGINT"),
    ("disk_ops_write", "BIGINT"),
    ("load_1m", "DOUBLE"),
    ("load_5m", "DOUBLE"),
    ("load_15m", "DOUBLE"),
    ("paging_in", "BIGINT"),
    ("paging_out", "BIGINT"),
    ("process_count", "BIGINT"),
    ("inodes_used_percent", "DOUBLE"),
]
NODE_METRICS = ", ".join(f"{n} {t}" for n, t in NODE_METRIC_COLUMNS)
NODE_METRIC_NAMES = [n for n, _ in NODE_METRIC_COLUMNS]
NODE_METRIC_MEASURES = NODE_METRIC_NAMES[5:]

OTLP_PAYLOADS = "payload_id STRING, received_at TIMESTAMP, body STRING"

# Shape of one OTLP/JSON metrics export. 64-bit integers arrive as JSON strings
# (and sometimes as numbers), so they are declared STRING and cast afterwards.
OTLP_BODY = (
    "resourceMetrics ARRAY<STRUCT<"
    "resource: STRUCT<attributes: ARRAY<STRUCT<key: STRING, value: STRUCT<"
    "stringValue: STRING, intValue: STRING, boolValue: BOOLEAN, doubleValue: DOUBLE>>>>, "
    "scopeMetrics: ARRAY<STRUCT<metrics: ARRAY<STRUCT<name: STRING, "
    "gauge: STRUCT<dataPoints: ARRAY<STRUCT<timeUnixNano: STRING, startTimeUnixNano: STRING, "
    "asDouble: DOUBLE, asInt: STRING, attributes: ARRAY<STRUCT<key: STRING, value: STRUCT<"
    "stringValue: STRING, intValue: STRING, boolValue: BOOLEAN, doubleValue: DOUBLE>>>>>>, "
    "sum: STRUCT<dataPoints: ARRAY<STRUCT<timeUnixNano: STRING, startTimeUnixNano: STRING, "
    "asDouble: DOUBLE, asInt: STRING, attributes: ARRAY<STRUCT<key: STRING, value: STRUCT<"
    "stringValue: STRING, intValue: STRING, boolValue: BOOLEAN, doubleValue: DOUBLE>>>>>>"
    ">>>>>>"
)

DRIVER_METRICS = (
    "cluster_id STRING, ts TIMESTAMP, cpu_user_percent DOUBLE, cpu_system_percent DOUBLE, cpu_wait_percent DOUBLE, "
    "mem_used_percent DOUBLE, mem_swap_percent DOUBLE, disk_io_time_ms DOUBLE, load_1m DOUBLE, paging_out BIGINT"
)

DRIVER_TERMINATIONS = "cluster_id STRING, terminated_at TIMESTAMP, code STRING"

INCIDENT_METRICS = (
    "cluster_id STRING, instance_id STRING, is_driver BOOLEAN, ts TIMESTAMP, cpu_user_percent DOUBLE, cpu_system_percent DOUBLE, "
    "mem_used_percent DOUBLE, disk_used_percent DOUBLE, disk_io_time_ms DOUBLE, inodes_used_percent DOUBLE, "
    "network_errors BIGINT, network_drops BIGINT, paging_out BIGINT"
)

WORKSPACE_LISTINGS = "workspace_url STRING, workspace_name STRING, polled_at TIMESTAMP, page INT, attempt INT, status INT, body STRING"

ACTIVITY_METRICS = "cluster_id STRING, instance_id STRING, is_driver BOOLEAN, ts TIMESTAMP, cpu_user_percent DOUBLE, cpu_system_percent DOUBLE"

TABLES = {
    "clusters": CLUSTERS,
    "policies": POLICIES,
    "cluster_events": CLUSTER_EVENTS,
    "billing_usage": BILLING_USAGE,
    "cluster_utilization": CLUSTER_UTILIZATION,
    "node_timeline": NODE_TIMELINE,
    "node_metrics": NODE_METRICS,
    "otlp_payloads": OTLP_PAYLOADS,
    "driver_metrics": DRIVER_METRICS,
    "driver_terminations": DRIVER_TERMINATIONS,
    "incident_metrics": INCIDENT_METRICS,
    "workspace_listings": WORKSPACE_LISTINGS,
    "activity_metrics": ACTIVITY_METRICS,
}
