"""DuckDB statements of what the queries return, used to test the Spark jobs.

Each ``sql/<query>.sql`` file states one query over the input tables
registered as views under their table names. A first line ``-- uses: a, b``
prepends the shared common table expressions from ``sql/fragments``, in the
order listed.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _fragment(name: str) -> str:
    return (SQL_DIR / "fragments" / f"{name}.sql").read_text().strip()


def render(text: str) -> str:
    """Expand the ``-- uses:`` header of one query file into a WITH clause."""
    lines = text.strip().splitlines()
    if lines and lines[0].startswith("-- uses:"):
        names = [n.strip() for n in lines[0][len("-- uses:"):].split(",") if n.strip()]
        body = "\n".join(lines[1:])
        ctes = ",\n".join(_fragment(n) for n in names)
        if body.lstrip().upper().startswith("WITH "):
            return f"WITH {ctes},\n{body.lstrip()[5:]}"
        return f"WITH {ctes}\n{body}"
    return text.strip()


def oracle_queries() -> dict[str, str]:
    """Query name -> complete DuckDB SQL."""
    return {p.stem: render(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
