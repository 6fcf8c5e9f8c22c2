"""Plain SQL statements of what some jobs compute, for checking them.

Each ``<name>.sql`` file in a ``sql`` folder beside an operator module states,
in standard SQL over the raw tables (``card_txns``, ``branches``,
``cardholders``, ``landing_lines`` and the request tables), the rows that job
``name`` returns.  A ``{curated}`` placeholder stands for the common table
expressions of the curated star schema, ``{landing}`` for the parsed lines
of the delivered JSON files, ``{history}`` for the customers' history and
``{now}`` for the time of a run, which the caller fills in.  The statements run on any SQL
engine that reads the raw tables, which gives an independent check of the
Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = [
    Path(__file__).parent / "operators" / "sql",
    Path(__file__).parent / "plans" / "sql",
    Path(__file__).parent / "streaming" / "sql",
]
_CURATED = "curated_tables"
_LANDING = "landing_parsed"
# Shared common table expressions, by the placeholder that stands for them.
_PARTS = {
    "{curated}": _FOLDERS[0] / f"{_CURATED}.sql",
    "{landing}": _FOLDERS[1] / f"{_LANDING}.sql",
}


def _find(name: str) -> Path | None:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path
    return None


def reference_sql(name: str) -> str:
    """The SQL text for job ``name``, with the curated tables filled in."""
    path = _find(name)
    if path is None:
        raise KeyError(name)
    return fill_parts(path.read_text())


def fill_parts(text: str) -> str:
    """Replace the ``{curated}`` and ``{landing}`` placeholders of a statement."""
    for placeholder, part in _PARTS.items():
        if placeholder in text:
            body = "\n".join(line for line in part.read_text().splitlines() if not line.startswith("--"))
            text = text.replace(placeholder, body)
    if "{history}" in text:
        text = text.replace("{history}", reference_sql("customer_history"))
    return text


def available() -> list[str]:
    """Names of all jobs with a reference statement that holds at any time."""
    names = set()
    for folder in _FOLDERS:
        if folder.exists():
            names.update(p.stem for p in folder.glob("*.sql") if "{now}" not in p.read_text())
    names.discard(_CURATED)
    names.discard(_LANDING)
    return sorted(names)
