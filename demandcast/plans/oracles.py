"""Reference SQL of the deterministic jobs, as DuckDB queries over the input tables
registered as views under their own names. Each file in ``sql/`` states in plain SQL
what the job of the same name returns; the tests compare the two."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``sql/<job>.sql`` file."""
    folder = resources.files("demandcast.plans").joinpath("sql")
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
