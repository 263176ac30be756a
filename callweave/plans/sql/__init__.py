"""DuckDB reference queries that reproduce each job's results from the input tables.

``${name}`` expands to the statement in ``name.sql`` as a subquery. The ``transcript_`` statements
return one row per distinct transcript in ``calls``, which the enclosing statement must define.
"""

from __future__ import annotations

import re
from pathlib import Path

from callweave.functions.prompts import (
    DIALOGUE_PROMPT,
    EXTRACTION_PROMPT,
    SUMMARY_PROMPT,
)

_SQL_DIR = Path(__file__).parent
_PROMPT_PARAMS = {
    "dialogue_head": DIALOGUE_PROMPT.head,
    "dialogue_tail": DIALOGUE_PROMPT.tail,
    "extraction_head": EXTRACTION_PROMPT.head,
    "extraction_tail": EXTRACTION_PROMPT.tail,
    "summary_head": SUMMARY_PROMPT.head,
}


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements."""
    return {file.stem for file in _SQL_DIR.glob("*.sql")}


def statement(name: str, sql_dir: Path = _SQL_DIR) -> str:
    """Read ``name.sql`` from ``sql_dir`` and expand its placeholders."""
    template = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: _expand_statement(match[1]), template)


def _expand_statement(name: str) -> str:
    if name in _PROMPT_PARAMS:
        return "'" + _PROMPT_PARAMS[name].replace("'", "''") + "'"
    return f"(\n{statement(name)})"
