"""Reference SQL that defines each query's expected result, in DuckDB's dialect.

The statements live in each package's ``sql`` directory, and the tests compare the Spark jobs
against them. They favor obvious correctness over speed. A statement reads the raw tables by name,
and may reference another statement as ``$name`` or one of the constants below as ``$NAME``.
"""

from functools import cache
from pathlib import Path
from string import Template

from profitloom.functions.text import MISSING_MARKERS, WHITESPACE_CHARS

_CONSTANTS = {
    "WHITE_SPACE": f"'{WHITESPACE_CHARS}'",
    "MISSING_MARKERS": repr(MISSING_MARKERS),
    "ISO_DATE": r"'\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'",
    "NUMBER": r"'^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,2})?$'",
    "WHOLE_NUMBER": r"'^[+-]?\d+$'",
}


@cache
def statements() -> dict[str, str]:
    """Load all of the library's SQL statements, unexpanded and keyed by name."""
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def expand_statement(statement: str) -> str:
    """Make a statement self-contained by inlining its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def resolve(sql: str) -> str:
        template = Template(sql)
        dependencies = [
            name for name in template.get_identifiers() if name not in _CONSTANTS
        ]
        for name in dependencies:
            if name not in ctes:
                ctes[name] = resolve(statements()[name])
        return template.substitute(_CONSTANTS, **{name: name for name in dependencies})

    ctes["result"] = resolve(statement)
    cte_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM result"


def get_query_sql(name: str) -> str:
    """Return the executable reference SQL for the query ``name``."""
    return expand_statement(statements()[name])
