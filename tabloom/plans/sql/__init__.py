"""What the jobs compute, stated once more in plain DuckDB SQL over the input tables. The tests compare the two."""

from __future__ import annotations

from importlib.resources import files


def load_sql(name: str) -> str:
    """Return the statement in ``<name>.sql``, preceded by the views that the statements share."""
    shared, statement = (
        files(__name__).joinpath(f"{file}.sql").read_text("utf-8")
        for file in ("shared_views", name)
    )
    return f"{shared}SELECT * FROM (\n{statement})"
