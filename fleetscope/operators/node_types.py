"""Instance types of the fleet: what their names say about them, and which ones to change.

The clouds name instance types by published rules, so family, size and generation are
read from the name and everything else follows from a few facts per family. A name
that does not follow the rules of its cluster's cloud stays ``unknown``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import columns as C
from fleetscope.functions.rounding import exact_round_sql
from fleetscope.operators.rules import Rule, capped_sql, prepare, rule_array_sql

GENERAL, COMPUTE, MEMORY, STORAGE, GPU = "general_purpose", "compute_optimized", "memory_optimized", "storage_optimized", "gpu"

# AWS: <class letters><generation><features>.<size>
AWS_CLASSES = {"m": GENERAL, "t": GENERAL, "a": GENERAL, "c": COMPUTE, "r": MEMORY, "x": MEMORY, "z": MEMORY,
               "i": STORAGE, "im": STORAGE, "is": STORAGE, "d": STORAGE, "h": STORAGE, "p": GPU, "g": GPU}
AWS_METAL_VCPUS = {"m5": 96, "m5d": 96, "c5": 96, "r5": 96, "r5d": 96, "g4dn": 96, "i3": 72, "i4i": 128, "m6i": 128, "c6i": 128, "r6i": 128,
                   "m6g": 64, "c6g": 64, "r6g": 64, "m7g": 64, "c7g": 64, "r7g": 64, "g5g": 64}
AWS_GPUS = {"p2.xlarge": 1, "p2.8xlarge": 8, "p2.16xlarge": 16, "p3.2xlarge": 1, "p3.8xlarge": 4, "p3.16xlarge": 8, "p3dn.24xlarge": 8,
            "p4d.24xlarge": 8, "p4de.24xlarge": 8, "p5.48xlarge": 8, "p5e.48xlarge": 8, "p5en.48xlarge": 8, "g3.8xlarge": 2, "g3.16xlarge": 4,
            "g4dn.12xlarge": 4, "g4dn.metal": 8, "g4ad.8xlarge": 2, "g4ad.16xlarge": 4, "g5.12xlarge": 4, "g5.24xlarge": 4, "g5.48xlarge": 8,
            "g5g.16xlarge": 2, "g5g.metal": 2, "g6.12xlarge": 4, "g6.24xlarge": 4, "g6.48xlarge": 8, "g6e.12xlarge": 4, "g6e.24xlarge": 4, "g6e.48xlarge": 8}
AWS_ONE_GPU = ("g3", "g3s", "g4dn", "g4ad", "g5", "g5g", "g6", "g6e")  # in all sizes that are not listed above

# Azure: Standard_<class letters><vCPUs><features>_v<generation>
AZURE_CLASSES = {"a": GENERAL, "b": GENERAL, "d": GENERAL, "dc": GENERAL, "f": COMPUTE, "fx": COMPUTE, "h": COMPUTE, "hb": COMPUTE,
                 "hc": COMPUTE, "e": MEMORY, "ec": MEMORY, "m": MEMORY, "g": MEMORY, "l": STORAGE, "nc": GPU, "nd": GPU, "nv": GPU}
# The first two generations of the D series number their sizes instead of giving the vCPUs.
AZURE_NUMBERED_D = {1: 1, 2: 2, 3: 4, 4: 8, 5: 16, 11: 2, 12: 4, 13: 8, 14: 16, 15: 20}
# GPU series by class, chip and version, with the vCPUs that go with each GPU; smaller sizes have one GPU or a share of it.
AZURE_VCPUS_PER_GPU = {"nc_v1": 6, "nc_v2": 6, "nc_v3": 6, "nc_t4_v3": 16, "nc_a100_v4": 24, "nc_h100_v5": 40, "nd_v1": 6, "nd_v2": 5, "nd_v4": 12, "nd_a100_v4": 12,
                       "nd_h100_v5": 12, "nd_h200_v5": 12, "nd_mi300x_v5": 12, "nv_v1": 6, "nv_v2": 6, "nv_v3": 12, "nv_v4": 32, "nv_a10_v5": 36}
AZURE_OLD_GPU_SERIES = ("nc_v1", "nc_v2", "nc_v3", "nd_v1", "nv_v1", "nv_v2")

# Google Cloud: <family>-<type>-<vCPUs>, or <GPUs>g for the A2 family
GCP_FAMILIES = {"e2": GENERAL, "n1": GENERAL, "n2": GENERAL, "n2d": GENERAL, "n4": GENERAL, "t2d": GENERAL, "t2a": GENERAL, "c3": GENERAL, "c3d": GENERAL,
                "c2": COMPUTE, "c2d": COMPUTE, "h3": COMPUTE, "m1": MEMORY, "m2": MEMORY, "m3": MEMORY, "z3": STORAGE, "a2": GPU, "a3": GPU, "a4": GPU, "g2": GPU}
GCP_G2_GPUS = {24: 2, 48: 4, 96: 8}  # one GPU in the other sizes
GCP_VCPUS_PER_GPU = {"a2-highgpu": 12, "a2-ultragpu": 12, "a2-megagpu": 6, "a3-highgpu": 26, "a3-edgegpu": 26, "a3-megagpu": 26, "a3-ultragpu": 28, "a4-highgpu": 28}

# Superseded families, the family to move to, and the sizes in which that one is sold.
LARGE_TO_48 = ("large", "xlarge", "2xlarge", "4xlarge", "8xlarge", "12xlarge", "16xlarge", "24xlarge", "48xlarge")
AWS_SUCCESSORS = {"m3": "m7i", "m4": "m7i", "c3": "c7i", "c4": "c7i", "r3": "r7i", "r4": "r7i", "i2": "i4i", "i3": "i4i", "d2": "d3", "g3": "g5", "g4dn": "g5", "p2": "", "p3": ""}
AWS_SIZES = {"m7i": LARGE_TO_48, "c7i": LARGE_TO_48, "r7i": LARGE_TO_48, "g5": LARGE_TO_48[1:], "d3": ("xlarge", "2xlarge", "4xlarge", "8xlarge"),
             "i4i": ("large", "xlarge", "2xlarge", "4xlarge", "8xlarge", "12xlarge", "16xlarge", "24xlarge", "32xlarge", "metal")}
AZURE_V5_VCPUS = (2, 4, 8, 16, 32, 48, 64, 96)  # of the Dsv5 and Esv5 series
GCP_N2_VCPUS = (2, 4, 8, 16, 32, 48, 64, 80)  # of n2-standard and n2-highmem


def _lookup(facts: dict, key: str) -> str:
    pairs = ", ".join(f"{k!r}, {v!r}" for k, v in facts.items())
    return f"try_element_at(map({pairs}), {key})"


def _in(key: str, values) -> str:
    return f"{key} IN ({', '.join(repr(v) for v in values)})"


# Each cloud's naming rule and the names of its parts.
NAMES = {
    "aws": ("^([a-z]+)([0-9]+)([a-z]*)[.]([0-9]*)(medium|large|xlarge|metal)$", ("class", "generation", "features", "times", "unit")),
    "azure": ("^standard_([a-z]+?)(s?)([0-9]+)([a-z]*)(_(?:[ath]|mi)[0-9]+x?)?(_v[0-9]+)?$", ("class", "premium", "number", "features", "chip", "generation")),
    "gcp": ("^([a-z]+[0-9]+[a-z]?)-([a-z]+)-([0-9]+)(g?)$", ("family", "type", "number", "unit")),
}


def _facts() -> dict[str, dict[str, str]]:
    """SQL for every fact, per cloud, over the parts ``p`` of a name."""
    family = "concat(p.class, p.generation, p.features)"
    size = "concat(p.times, p.unit)"
    azure_number = "CAST(p.number AS INT)"
    version = "coalesce(CAST(nullif(substring(p.generation, 3), '') AS INT), 1)"
    azure_vcpus = f"CASE WHEN p.class = 'd' AND {version} <= 2 THEN {_lookup(AZURE_NUMBERED_D, azure_number)} ELSE {azure_number} END"
    series = f"concat(p.class, p.chip, '_v', {version})"
    per_gpu = _lookup(AZURE_VCPUS_PER_GPU, series)
    gcp_number = "CAST(p.number AS INT)"
    gcp_type = "concat(p.family, '-', p.type)"
    aws_next = _lookup(AWS_SUCCESSORS, family)
    sold = " OR ".join(f"({aws_next} = '{f}' AND {_in(size, sizes)})" for f, sizes in AWS_SIZES.items())
    return {
        "aws": {
            "category": _lookup(AWS_CLASSES, "p.class"),
            "vcpus": (f"CASE p.unit WHEN 'xlarge' THEN 4 * CAST(coalesce(nullif(p.times, ''), '1') AS INT) WHEN 'large' THEN 2 "
                      f"WHEN 'medium' THEN if(p.class = 't', 2, 1) ELSE {_lookup(AWS_METAL_VCPUS, family)} END"),
            "gpu_count": f"coalesce({_lookup(AWS_GPUS, f'concat({family}, chr(46), {size})')}, if({_in(family, AWS_ONE_GPU)}, 1, NULL))",
            "generation": "p.generation", "size": size, "legacy": f"{aws_next} IS NOT NULL",
            "successor": f"CASE WHEN {sold} THEN concat({aws_next}, '.', {size}) END"},
        "azure": {
            "category": f"if(p.class = 'd' AND {version} <= 2 AND {azure_number} > 10, '{MEMORY}', {_lookup(AZURE_CLASSES, 'p.class')})",
            "vcpus": azure_vcpus,
            "gpu_count": f"if({per_gpu} IS NULL, NULL, greatest(1, {azure_number} DIV {per_gpu}))",
            "generation": f"concat('v', {version})", "size": "p.number", "legacy": f"p.class IN ('d', 'e') AND {version} <= 3 OR {_in(series, AZURE_OLD_GPU_SERIES)}",
            "successor": f"CASE WHEN p.class IN ('d', 'e') AND {version} <= 3 AND {_in(azure_vcpus, AZURE_V5_VCPUS)} THEN concat('Standard_', upper(p.class), {azure_vcpus}, 's_v5') END"},
        "gcp": {
            "category": f"CASE WHEN {_lookup(GCP_FAMILIES, 'p.family')} = '{GENERAL}' AND p.type = 'highmem' THEN '{MEMORY}' "
                        f"WHEN {_lookup(GCP_FAMILIES, 'p.family')} = '{GENERAL}' AND p.type = 'highcpu' THEN '{COMPUTE}' ELSE {_lookup(GCP_FAMILIES, 'p.family')} END",
            "vcpus": f"if(p.unit = 'g', {gcp_number} * {_lookup(GCP_VCPUS_PER_GPU, gcp_type)}, {gcp_number})",
            "gpu_count": f"CASE WHEN p.unit = 'g' THEN {gcp_number} WHEN p.family = 'g2' THEN coalesce({_lookup(GCP_G2_GPUS, gcp_number)}, 1) END",
            "generation": "p.family", "size": "concat(p.number, p.unit)", "legacy": "p.family = 'n1'",
            "successor": f"CASE WHEN p.family = 'n1' AND p.type IN ('standard', 'highmem') AND {_in(gcp_number, GCP_N2_VCPUS)} THEN concat('n2-', p.type, '-', p.number) END"},
    }


_FACTS = _facts()
TYPES = {"vcpus": "INT", "gpu_count": "INT", "generation": "STRING", "size": "STRING", "legacy": "BOOLEAN", "successor": "STRING"}


def _of(vendor: str, fact: str) -> str:
    """A fact's SQL over the column that holds the parts of that cloud's names."""
    return re.sub(r"\bp\.", f"_{vendor}.", _FACTS[vendor][fact])


def node_type_catalog(clusters: DataFrame) -> DataFrame:
    """Every (cloud, instance type) that a worker or driver uses, with what its name says:
    category, vcpus, gpu_count, generation, size, legacy and successor.

    ``successor`` is the type of the same size in the family that replaced a superseded one, if there is one.
    """
    types = clusters.select(F.expr(C.CLOUD_SQL).alias("cloud"), F.explode(F.array("node_type_id", F.coalesce("driver_node_type_id", "node_type_id"))).alias("node_type_id")).distinct()
    low = "lower(trim(node_type_id))"
    for vendor, (pattern, parts) in NAMES.items():
        fields = ", ".join(f"'{part}', coalesce(regexp_extract({low}, '{pattern}', {i}), '')" for i, part in enumerate(parts, 1))
        types = types.withColumn(f"_{vendor}", F.expr(f"CASE WHEN cloud = '{vendor}' AND {low} RLIKE '{pattern}' THEN named_struct({fields}) END"))
    types = types.withColumn("category", F.expr(f"coalesce({', '.join(f'CASE WHEN _{v} IS NOT NULL THEN {_of(v, 'category')} END' for v in NAMES)}, 'unknown')"))
    types = types.withColumn("instance_type", F.expr("coalesce(nullif(node_type_id, ''), 'unknown')"))
    for fact, kind in TYPES.items():
        whens = " ".join(f"WHEN _{v} IS NOT NULL THEN {_of(v, fact)}" for v in NAMES)
        types = types.withColumn(fact, F.expr(f"CAST(CASE WHEN category = 'unknown' THEN NULL {whens} END AS {kind})"))
    return types.select("cloud", "node_type_id", "instance_type", "category", *TYPES)


def node_type_rules() -> list[Rule]:
    def finding(issue: str, severity: str, percent: str, suggested: str = "CAST(NULL AS STRING)") -> dict:
        return {"issue_type": f"'{issue}'", "severity": f"'{severity}'", "savings_percent": percent, "suggested_node_type": suggested}

    return [
        Rule("R10.1", "_driver.vcpus > 2 * _worker.vcpus", finding("oversized_driver", "medium", "15.0D", "node_type_id")),
        Rule("R10.2", "_worker.category = 'gpu' AND _type <> 'MODELS' AND NOT _photon", finding("gpu_underutilized", "high", "70.0D")),
        Rule("R10.3", "_worker.legacy", finding("legacy_instance", "low", "15.0D", "_worker.successor")),
        Rule("R10.4", "_driver.category <> _worker.category AND 'unknown' NOT IN (_driver.category, _worker.category)",
             finding("mismatched_driver_worker", "low", "5.0D", "node_type_id")),
        Rule("R10.5", "_w <= 2 AND _worker.vcpus >= 32", finding("overprovisioned", "medium", "20.0D")),
        Rule("R10.6", "_type = 'SQL' AND _worker.category = 'compute_optimized'", finding("wrong_category", "low", "10.0D")),
    ]


def _findings(clusters: DataFrame) -> DataFrame:
    """Each cluster with its findings ``f``, categories, GPUs and total savings, capped at 80.

    The driver type defaults to the worker type.
    """
    base = prepare(clusters).withColumn("_driver_type", F.coalesce("driver_node_type_id", "node_type_id"))
    catalog = node_type_catalog(clusters)
    specs = base
    for node_type, name in (("node_type_id", "_worker"), ("_driver_type", "_driver")):
        known = catalog.select(F.col("cloud").alias(f"{name}_cloud"), F.col("node_type_id").alias(f"{name}_name"), F.struct("category", *TYPES).alias(name))
        specs = specs.join(known, (F.col("_cloud") == F.col(f"{name}_cloud")) & (F.col(node_type) == F.col(f"{name}_name")), "left")
    capped = exact_round_sql(capped_sql("f", "savings_percent", "80.0D", "0.0D"), 1)
    return specs.select("cluster_id", "list_pos", F.coalesce("_worker.category", F.lit("unknown")).alias("worker_category"), F.coalesce("_driver.category", F.lit("unknown")).alias("driver_category"),
                        F.coalesce("_worker.gpu_count", F.lit(0)).alias("gpu_count"), F.expr(rule_array_sql(node_type_rules())).alias("f")).withColumn("capped_savings", F.expr(capped))


def node_type_report(clusters: DataFrame) -> DataFrame:
    """Oversized or mismatched drivers, idle GPUs, superseded families, large nodes in small
    clusters and wrong categories, with a per-cluster total capped at 80."""
    return _findings(clusters).select("*", F.inline("f")).select(
        "cluster_id", "rule_id", "issue_type", "severity", "savings_percent", "capped_savings", "worker_category", "driver_category", "suggested_node_type", "list_pos")


def node_type_findings(clusters: DataFrame) -> DataFrame:
    """The report in the form that the views over advice reports take: one row per cluster."""
    alike = F.transform("f", lambda f: F.struct(f["rule_id"].alias("rule_id"), f["severity"].alias("severity"), f["issue_type"].alias("class"), f["savings_percent"].alias("savings")))
    return _findings(clusters).select(F.lit("node_types").alias("report"), "cluster_id", "list_pos", alike.alias("findings"), "capped_savings", (F.col("gpu_count") > 0).alias("uses_feature"))
