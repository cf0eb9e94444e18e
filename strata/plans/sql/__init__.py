"""Reference SQL for the jobs, stated independently of the DataFrame code.

Each file computes what the job of the same name returns, over the staged tables registered
as views under their table names. ``{name}`` placeholders are filled with the text of the
file ``name.sql`` so shared steps (such as the customer history) are written once.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Full SQL text of ``name.sql`` with its ``{part}`` placeholders expanded."""
    text = (_DIR / f"{name}.sql").read_text()
    return re.sub(r"\{(\w+)\}", lambda m: "(" + reference_sql(m.group(1)) + ")", text)


def available() -> list[str]:
    """Names of all reference SQL files that state a job's full result."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("part_"))
