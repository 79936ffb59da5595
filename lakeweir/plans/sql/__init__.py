"""Reference implementations of the queries in DuckDB SQL, used by the tests to compute expected results.

`<query>.sql` holds the statement for the query of that name. A first line of `-- uses: a, b` prepends the common
table expressions (CTEs) in `common/a.sql` and `common/b.sql`.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"\A-- uses: (.*)\n")


def load_expected_result_sql() -> dict[str, str]:
    """Return a self-contained statement for each query that has a SQL file, keyed by query name."""
    sql_files = sorted(
        (file for file in files(__name__).iterdir() if file.name.endswith(".sql")),
        key=str,
    )
    return {
        file.name.removesuffix(".sql"): prepend_required_ctes(
            file.read_text(encoding="utf-8")
        )
        for file in sql_files
    }


def prepend_required_ctes(sql: str) -> str:
    """Return the statement with the CTEs it depends on prepended."""
    ctes: dict[str, str] = {}
    statement = _read(sql, ctes)
    if not ctes:
        return statement
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"


def _read(sql: str, ctes: dict[str, str]) -> str:
    """Return the statement without its `-- uses:` header, adding the required CTEs to `ctes` in dependency order."""
    uses_match = _USES_PATTERN.match(sql)
    for name in uses_match[1].split(", ") if uses_match else ():
        if name not in ctes:
            ctes[name] = _read(
                (files(__name__) / "common" / f"{name}.sql").read_text(
                    encoding="utf-8"
                ),
                ctes,
            )
    return _USES_PATTERN.sub("", sql)
