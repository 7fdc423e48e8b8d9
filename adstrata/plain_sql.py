"""Reference implementations of each job in plain DuckDB SQL over the raw tables.

The statements are in the `sql` folder of each package, named after the job and written for its
default parameters. They favour clarity over speed and share no code with the jobs, so the tests
use them as an independent check. A statement may reference another as a table; shared ones, such
as `standing` and `chain`, are in `sources/sql`. A first line of `-- Instead of a: b` substitutes
`b` for `a` in all of the statement's dependencies.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
_TABLE_NAME_PATTERN = re.compile(r"(?:FROM|JOIN) (\w+)")
_SUBSTITUTION_PATTERN = re.compile(r"^-- Instead of (\w+): (\w+)$", re.MULTILINE)


def _read_sql_files(directory: Path, pattern: str = "*/sql/*.sql") -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(directory.glob(pattern))
    }


def inline_dependencies(sql: str) -> str:
    """Prepend the dependencies of `sql` as CTEs, so that it requires only the raw tables."""
    statements = _read_sql_files(PACKAGE_DIR)
    for original, replacement in _SUBSTITUTION_PATTERN.findall(sql):
        statements |= {
            name: statements[name].replace(original, replacement)
            for name in statements
            if name != replacement
        }

    def resolve_dependencies(query: str) -> list[str]:
        direct_deps = [
            name for name in _TABLE_NAME_PATTERN.findall(query) if name in statements
        ]
        return [
            dep
            for name in direct_deps
            for dep in (*resolve_dependencies(statements[name]), name)
        ]

    ctes = {
        **{name: statements[name] for name in resolve_dependencies(sql)},
        "result": sql,
    }
    cte_sql = ",\n".join(f"{name} AS (\n{query}\n)" for name, query in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM result"


def load_statements(directory: Path = PACKAGE_DIR) -> dict[str, str]:
    """Return self-contained SQL for each job in the packages under `directory`, by job name."""
    shared = _read_sql_files(PACKAGE_DIR, "sources/sql/*.sql")
    return {
        name: inline_dependencies(sql)
        for name, sql in _read_sql_files(directory).items()
        if name not in shared
    }
