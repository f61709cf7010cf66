"""The DuckDB statements that lie beside the queries and state their results a second way."""

import re
from pathlib import Path

_ROOT = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)


def _parse_dependencies(text: str) -> list[str]:
    return [name for line in _USES_PATTERN.findall(text) for name in line.split(", ")]


def _load_cte(name: str, terms: dict[str, str]) -> None:
    if name not in terms:
        text = (_ROOT / "terms" / f"{name}.sql").read_text(encoding="utf-8")
        for needed in _parse_dependencies(text):
            _load_cte(needed, terms)
        terms[name] = text


def list_query_files() -> dict[str, Path]:
    """The file of every query that has a statement."""
    files = sorted(
        path for path in _ROOT.glob("*/*.sql") if path.parent.name != "terms"
    )
    return {path.stem: path for path in files}


def prepend_ctes(statement: str) -> str:
    """A statement, preceded by the shared terms that its ``-- uses:`` line names."""
    terms: dict[str, str] = {}
    for name in _parse_dependencies(statement):
        _load_cte(name, terms)
    if not terms:
        return statement
    definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in terms.items())
    return _USES_PATTERN.sub("", f"WITH {definitions}\nSELECT * FROM (\n{statement}\n)")


def build_duckdb_sql(query: str) -> str:
    """The complete statement of a named query."""
    return prepend_ctes(list_query_files()[query].read_text(encoding="utf-8"))
