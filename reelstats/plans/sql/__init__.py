"""DuckDB SQL stating what some reports return, used to test them.

Each ``<report>.sql`` file is a complete query over the source tables (as views
named after them).  A ``{name}`` placeholder stands for the text of another
report or of a shared part in ``parts/``; ``{name@START@END}`` does the same
for the return window START .. END instead of the default one, so every file
states its report in terms of the detail and summary definitions.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_PARTS = _HERE / "parts"
_PLACEHOLDER = re.compile(r"\{([a-z_]+)(?:@([0-9-]+)@([0-9-]+))?\}")
# Default return window of the reports.
DEFAULT_WINDOW = ("2005-05-24", "2005-08-23")


def _path(name: str) -> Path:
    own = _HERE / f"{name}.sql"
    return own if own.exists() else _PARTS / f"{name}.sql"


def load(name: str, start: str = DEFAULT_WINDOW[0], end: str = DEFAULT_WINDOW[1]) -> str:
    """The SQL of ``name`` for a window, with every placeholder expanded."""
    text = _path(name).read_text()
    text = text.replace("{window_start}", start).replace("{window_end}", end)
    return _PLACEHOLDER.sub(lambda m: load(m.group(1), m.group(2) or start, m.group(3) or end), text)


def available() -> list[str]:
    """Reports that have SQL (shared parts excluded)."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql() -> dict[str, str]:
    return {name: load(name) for name in available()}
