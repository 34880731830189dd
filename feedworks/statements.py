"""Reference queries in DuckDB SQL that the tests compare with the jobs' results.

Each is a file in the ``sql`` folder next to its job. ``${name}`` inlines another as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load a query and expand its ``${name}`` references so it reads only the input tables."""
    template = _FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
