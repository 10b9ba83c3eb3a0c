"""Workspace listings against a plain reading of the same pages."""

import json
import os

import pytest

from fleetscope.operators import workspaces as W
from fleetscope.sources.tables import read_table


def plain_polls(rows):
    """(url, polled_at) -> the poll's clusters in listing order, or None where it failed."""
    by_page = {}
    for r in rows:
        key = (r.workspace_url.rstrip("/"), r.polled_at)
        best = by_page.setdefault(key, {}).setdefault(r.page, [])
        try:
            body = json.loads(r.body or "")
        except ValueError:
            continue
        if r.status == 200 and isinstance(body, dict) and isinstance(body.get("clusters") or [], list):
            best.append((r.attempt, r.body, body))
    found = {}
    for key, pages in by_page.items():
        clusters, page = {}, 1
        while pages.get(page):
            body = max(pages[page], key=lambda x: x[:2])[2]
            for c in body.get("clusters") or []:
                clusters.setdefault(c["cluster_id"], c)
            if not body.get("next_page_token"):
                break
            page += 1
        found[key] = clusters if pages.get(page) else None
    return found


def settings_of(c):
    scale = c.get("autoscale") or {}
    return (c.get("node_type_id"), c.get("spark_version"), c.get("num_workers"), scale.get("min_workers"), scale.get("max_workers"), c.get("autotermination_minutes"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def listings(spark, data_root, request):
    return read_table(spark, os.path.join(data_root, request.param), "workspace_listings")


def test_inventory_is_each_workspaces_newest_listing(listings):
    polls = plain_polls(listings.collect())
    want = []
    for url in {url for url, _ in polls}:
        at = max(t for u, t in polls if u == url)
        clusters = polls[url, at]
        want += [(url, at, "error" if clusters is None else "ok", None, None)] if not clusters else [(url, at, "ok", c["cluster_id"], (c.get("cluster_name"), *settings_of(c))) for c in clusters.values()]
    got = [(r.workspace_url, r.polled_at, r.poll_status, r.cluster_id, (r.cluster_name, *(r[c] for c in W.CONFIGURATION)) if r.cluster_id else None) for r in W.workspace_inventory(listings).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    failed = {r.workspace_url: r.reason for r in W.failed_workspaces(listings).collect()}
    assert set(failed) == {w[0] for w in want if w[2] == "error"} and all(failed.values())


def test_history_follows_every_successful_poll(listings):
    polls = plain_polls(listings.collect())
    want = []
    for url in {url for url, _ in polls}:
        times = sorted(t for u, t in polls if u == url and polls[u, t] is not None)
        for cluster_id in {c for t in times for c in polls[url, t]}:
            open_since = None
            for i, at in enumerate(times):
                now = settings_of(polls[url, at][cluster_id]) if cluster_id in polls[url, at] else None
                if open_since and now != open_since[1]:
                    want.append((url, cluster_id, open_since[0], at, *open_since[1]))
                    open_since = None
                if now and not open_since:
                    open_since = (at, now)
            if open_since:
                want.append((url, cluster_id, open_since[0], None, *open_since[1]))
    assert sorted(map(tuple, W.cluster_history(listings).collect()), key=str) == sorted(want, key=str)


def test_a_broken_workspace_changes_no_other(listings):
    broken = listings.where("page = 1").limit(1).first().workspace_url
    rows = lambda df: sorted(str(r) for r in W.workspace_inventory(df).collect() if r.workspace_url != broken.rstrip("/"))
    ruined = listings.selectExpr("workspace_url", "workspace_name", "polled_at", "page", "attempt", "status", f"if(rtrim('/', workspace_url) = rtrim('/', '{broken}'), 'no json', body) AS body")
    assert rows(ruined) == rows(listings)
