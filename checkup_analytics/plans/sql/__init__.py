"""DuckDB statements that state what each job returns, for checking the jobs.

Each ``<job>.sql`` is one SELECT over views named like the tables; it is kept
beside the job code as an independent statement of the job's result. A job's
name in braces stands for that job's statement.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    """Jobs that have a statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The statement of one job, with the statements it builds on put in."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z][a-z_]+)\}", lambda used: load(used[1]), text)
