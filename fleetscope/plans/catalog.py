"""Every named job by name, for the command line and for discovery."""

from __future__ import annotations

import inspect

from fleetscope.plans import advice, billing, inventory, otlp, streams, telemetry

MODULES = [billing, inventory, advice, telemetry, otlp, streams]


def jobs() -> dict:
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                out[name] = fn
    return dict(sorted(out.items()))
