"""Named jobs: each reads a tables directory and returns a lazy DataFrame.

``reference_sql(name)`` returns the DuckDB statement that states what a job
returns, where one exists; the test suite compares each job with it.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL for job ``name`` (DuckDB dialect), or None.

    A ``{{other}}`` placeholder stands for the statement of another reference
    file, so views over a report reuse the report's own SQL as a subquery.
    """
    f = resources.files("fleetscope.plans").joinpath("sql", f"{name}.sql")
    if not f.is_file():
        return None
    text = f.read_text()
    for other in re.findall(r"\{\{(\w+)\}\}", text):
        inner = reference_sql(other)
        body = "\n".join(line for line in inner.splitlines() if not line.startswith("--"))
        text = text.replace("{{" + other + "}}", body)
    return text


def reference_sql_names() -> list[str]:
    folder = resources.files("fleetscope.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
