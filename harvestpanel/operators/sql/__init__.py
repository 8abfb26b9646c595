"""SQL statements of what some queries compute, for checking them on DuckDB.

Each ``<query>.sql`` file reads the stored tables as views named after them.
"""

from __future__ import annotations

from importlib import resources


#: Queries that return the rows of another one by other means.
SAME_ROWS = {"export_panel_csv": "ingest_season_files", "stream_ingest_season_files": "ingest_season_files"}


def result_statements() -> dict[str, str]:
    """Query name to SQL text, for every statement in this folder."""
    folder = resources.files(__name__)
    texts = {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
    return texts | {name: texts[other] for name, other in SAME_ROWS.items()}
