"""DuckDB SQL stating what some jobs return, one ``<job>.sql`` file per job.

Each file runs over views named after the tables (``bar_feed``,
``market_days``...) and starts from the shared current-bars definition in
``current_bars.sql`` where it needs current bars; the tests compare the
Spark job with it.
"""

from __future__ import annotations

from importlib import resources

SHARED = {"current_bars"}


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def statement(name: str) -> str:
    """The SQL of job ``name``, with the current-bars CTE in front of it."""
    body = _text(name).strip().rstrip(";")
    if "{current_bars}" in body:
        body = body.replace("{current_bars}", _text("current_bars").strip().rstrip(";"))
    return body


def available() -> list[str]:
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in SHARED)


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in available()}
