"""Reference SQL kept beside the code it checks.

Each ``.sql`` file in the package states, in DuckDB SQL over the exports
registered as views under their table names, what one job returns with the
default parameters of ``salescope.config``. A line ``-- include: NAME`` is
replaced by ``NAME AS (<body of NAME.sql>),`` so reports can start from the
cleaned opportunities without repeating the cascade; a line
``-- splice: NAME`` inserts the text of ``NAME.sql`` as it is (a list of CTEs).
"""

from __future__ import annotations

from pathlib import Path

ROOT = Path(__file__).resolve().parent


def _raw() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(ROOT.rglob("*.sql"))}


def _resolve(text: str, raw: dict[str, str]) -> str:
    out = []
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith("-- include:"):
            name = stripped.split(":", 1)[1].strip()
            out.append(f"{name} AS ({_resolve(raw[name], raw).strip().rstrip(';')}),")
        elif stripped.startswith("-- splice:"):
            name = stripped.split(":", 1)[1].strip()
            out.append(_resolve(raw[name], raw))
        else:
            out.append(line)
    return "\n".join(out)


def load_all() -> dict[str, str]:
    """Every reference query by job name, includes resolved. Fragments (leading underscore) are left out."""
    raw = _raw()
    return {name: _resolve(text, raw).strip().rstrip(";") for name, text in raw.items() if not name.startswith("_")}
