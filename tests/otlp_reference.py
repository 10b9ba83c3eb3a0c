"""A plain-Python reading of OTLP/JSON payloads, used to check the Spark pipeline row by row."""

from __future__ import annotations

import datetime as dt
import json
import math

EPOCH = dt.datetime(1970, 1, 1)


def _text(v):
    if not isinstance(v, dict):
        return None
    for k in ("stringValue", "intValue"):
        if v.get(k) is not None:
            return str(v[k])
    if v.get("boolValue") is not None:
        return "true" if v["boolValue"] else "false"
    if v.get("doubleValue") is not None:
        return str(v["doubleValue"])
    return None


def accepted(body) -> bool:
    if body is None:
        return False
    try:
        doc = json.loads(body)
    except ValueError:
        return False
    return isinstance(doc, dict)


def points(payload_id: str, body: str) -> list[dict]:
    doc = json.loads(body)
    out = []
    for rm in doc.get("resourceMetrics") or []:
        attrs = {}
        for a in ((rm.get("resource") or {}).get("attributes") or []):
            attrs[a.get("key")] = a.get("value") or {}
        cluster = (_text(attrs.get("cluster_id")) or None) or (_text(attrs.get("host.name")) or None) or "unknown"
        instance = (_text(attrs.get("instance_id")) or None) or (_text(attrs.get("host.id")) or None) or "unknown"
        drv = attrs.get("is_driver") or {}
        is_driver = drv.get("stringValue") == "true" or drv.get("boolValue") is True
        node_type = _text(attrs.get("node_type")) or ""
        if attrs.get("node_type") is not None and _text(attrs.get("node_type")) == "":
            node_type = ""
        for sm in rm.get("scopeMetrics") or []:
            for m in sm.get("metrics") or []:
                holder = m.get("gauge") if m.get("gauge") is not None else m.get("sum")
                for p in (holder or {}).get("dataPoints") or []:
                    value = p.get("asDouble")
                    if value is None and p.get("asInt") is not None:
                        try:
                            value = float(p["asInt"])
                        except ValueError:
                            value = None
                    if value is None:
                        continue
                    nanos = None
                    for key in ("timeUnixNano", "startTimeUnixNano"):
                        if p.get(key) is not None:
                            try:
                                nanos = int(p[key])
                                break
                            except ValueError:
                                continue
                    nanos = nanos or 0
                    pattrs = {}
                    for a in p.get("attributes") or []:
                        if a.get("key") is not None and a["key"] not in pattrs:
                            pattrs[a["key"]] = _text(a.get("value") or {})
                    out.append({
                        "payload_id": payload_id, "cluster_id": cluster, "instance_id": instance,
                        "is_driver": is_driver, "node_type": node_type, "metric": m.get("name"),
                        "ts": EPOCH + dt.timedelta(seconds=nanos // 1_000_000_000), "value": float(value),
                        "attrs": pattrs,
                    })
    for i, p in enumerate(out):
        p["pos"] = i
    return out


def _pct(v):
    return v * 100.0 if v <= 1.0 else v


def rows(pts: list[dict]) -> list[dict]:
    groups: dict[tuple, list[dict]] = {}
    for p in pts:
        groups.setdefault((p["payload_id"], p["cluster_id"], p["instance_id"], p["ts"]), []).append(p)
    out = []
    for key, g in groups.items():
        g = sorted(g, key=lambda p: p["pos"])

        def sel(metric, **attrs):
            return [p for p in g if p["metric"] == metric and all(p["attrs"].get(k) == v for k, v in attrs.items())]

        def last(metric, **attrs):
            s = sel(metric, **attrs)
            return s[-1]["value"] if s else None

        def mean_pct(metric, **attrs):
            s = sel(metric, **attrs)
            return sum(_pct(p["value"]) for p in s) / len(s) if s else None

        def sum_trunc(ps):
            return sum(math.trunc(p["value"]) for p in ps) if ps else None

        u = last("system.memory.utilization")
        u = _pct(u) if u is not None else None
        state = {s: (last("system.memory.usage", state=s) or 0.0)
                 for s in ("used", "free", "cached", "buffered", "inactive", "active")}
        total = state["used"] + state["free"] + state["cached"] + state["buffered"]
        if total == 0:
            total = state["used"] + state["free"] + state["inactive"] + state["active"]
        mem = u
        if u is None or u == 0:
            mem = state["used"] / total * 100.0 if total > 0 else u
        avail = state["free"] + state["cached"] + state["buffered"]
        swap = last("system.paging.utilization")
        disk = [_pct(p["value"]) for p in g if p["metric"] in (
            "system.disk.utilization", "system.disk.usage", "system.filesystem.utilization")
            and p["attrs"].get("type") not in ("devfs", "tmpfs", "autofs")]
        iu = sel("system.filesystem.inodes.usage", state="used")
        ifr = sel("system.filesystem.inodes.usage", state="free")
        iu_s = sum(p["value"] for p in iu) if iu else 0.0
        if_s = sum(p["value"] for p in ifr) if ifr else 0.0
        sent = last("system.network.io", direction="transmit")
        recv = last("system.network.io", direction="receive")
        io = sel("system.disk.io_time")
        procs = [p for p in g if p["metric"] == "system.processes.count"
                 and (p["attrs"].get("status") is None or p["attrs"].get("status") == "running")]
        out.append({
            "payload_id": key[0], "cluster_id": key[1], "instance_id": key[2], "ts": key[3],
            "is_driver": g[0]["is_driver"], "node_type": g[0]["node_type"],
            "cpu_user_percent": mean_pct("system.cpu.utilization", state="user"),
            "cpu_system_percent": mean_pct("system.cpu.utilization", state="system"),
            "cpu_wait_percent": mean_pct("system.cpu.utilization", state="wait"),
            "mem_used_percent": mem,
            "mem_swap_percent": _pct(swap) if swap is not None else None,
            "mem_available_bytes": int(avail) if avail > 0 else None,
            "network_sent_bytes": math.trunc(sent) if sent is not None else None,
            "network_received_bytes": math.trunc(recv) if recv is not None else None,
            "network_errors": sum_trunc(sel("system.network.errors")),
            "network_drops": sum_trunc(sel("system.network.dropped")),
            "disk_used_percent": max(disk) if disk else None,
            "disk_io_time_ms": sum(p["value"] for p in io) if io else None,
            "disk_ops_read": sum_trunc(sel("system.disk.operations", direction="read")),
            "disk_ops_write": sum_trunc(sel("system.disk.operations", direction="write")),
            "load_1m": last("system.cpu.load_average.1m"),
            "load_5m": last("system.cpu.load_average.5m"),
            "load_15m": last("system.cpu.load_average.15m"),
            "paging_in": sum_trunc(sel("system.paging.operations", direction="page_in")),
            "paging_out": sum_trunc(sel("system.paging.operations", direction="page_out")),
            "process_count": sum_trunc(procs),
            "inodes_used_percent": iu_s / (iu_s + if_s) * 100.0 if iu_s + if_s > 0 else None,
            "metric_date": key[3].date(),
        })
    return out


def earliest_copies(records: list[dict]) -> list[dict]:
    best: dict[str, dict] = {}
    for r in records:
        cur = best.get(r["payload_id"])
        if cur is None or (r["received_at"], r["body"] or "") < (cur["received_at"], cur["body"] or ""):
            best[r["payload_id"]] = r
    return list(best.values())
