"""Reference implementations of each query in plain DuckDB SQL.

Each statement lives in the `sql` directory of the package that defines the query. The statements
favor obvious correctness over performance, and the tests compare the Spark results against them.
A statement declares its dependencies in a `-- uses:` line.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Load the named statement as a self-contained query over the landed tables."""
    return with_dependencies(_read_sql_file(name))


def with_dependencies(sql: str) -> str:
    """Return `sql` with its transitive dependencies prepended as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for name in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(statement))):
            if name not in ctes:
                collect_dependencies(_read_sql_file(name))
                ctes[name] = f"{name} AS (\n{_read_sql_file(name)})"

    collect_dependencies(sql)
    if not ctes:
        return sql
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{sql})"


def _read_sql_file(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
