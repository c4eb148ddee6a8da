"""DuckDB SQL that states what each job returns, used to test the jobs.

Each ``<job>.sql`` file holds the final SELECT of one job over the named
datasets of ``warehouse.sql``, which types the five raw text tables with the
same loading rules. :func:`oracle_queries` joins the two into one statement
per job, runnable over views named after the raw tables.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def oracle_queries() -> dict[str, str]:
    prelude = _read("warehouse.sql").rstrip().rstrip(",")
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        name = entry.name
        if not name.endswith(".sql") or name == "warehouse.sql":
            continue
        body = entry.read_text().strip().rstrip(";")
        out[name[:-4]] = f"{prelude}\n{body}"
    return out
