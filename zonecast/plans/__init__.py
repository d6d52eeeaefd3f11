"""The named jobs. Each is a function of (spark, data_dir) returning a DataFrame;
data_dir is a folder holding the Parquet tables player_stats, scoring_players,
stat_lines and match_modes.

Beside the job modules, ``<job>.sql`` files state in DuckDB SQL what a job
returns over the same tables; the tests compare each job with its statement.
"""

from __future__ import annotations

from importlib import resources


def statement_sql(name: str) -> str:
    """The DuckDB statement of what job ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def statement_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
