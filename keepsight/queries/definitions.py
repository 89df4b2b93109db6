"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than for scale.

The statements in `sql/` document the queries, and the tests compare each query with its statement.
A statement can reference another by name, as if it were a view. `$over_these_tables(name)` instead
inlines that statement, so it reads the tables redefined by the enclosing WITH clause.
"""

import re
from collections.abc import Collection
from importlib.resources import files

_FOLDER = files(__package__) / "sql"

# Shared SQL macros, invoked as `$name(argument)`. `percent` uses a column named `whole` as its denominator.
_EXPRESSIONS = {
    "field": "fields[list_position(header, '{0}')]",
    "time": r"""CASE WHEN regexp_full_match($strip({0}), '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        AND $strip({0}) >= '0001' THEN try_cast($strip({0}) AS TIMESTAMP) END""",
    "flag": "coalesce(lower($strip({0})) IN ('true', '1', 'yes'), false)",
    "strip": r"regexp_replace({0}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')",
    "integer": r"CASE WHEN regexp_full_match({0}, '[+-]?\d+') THEN try_cast({0} AS BIGINT) END",
    "real": r"CASE WHEN regexp_full_match({0}, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN try_cast({0} AS DOUBLE) END",
    "number": "if(isnan({0}), NULL, {0})",
    "percent": "round_even(1000 * {0} / whole, 0) / 10",
}


def has_sql(name: str) -> bool:
    """Return whether reference SQL exists for `name`. Fitted models, random splits and approximations have none."""
    return (_FOLDER / f"{name}.sql").is_file()


def _collect_statements(
    name: str, predefined: Collection[str], statements: dict[str, str]
) -> dict[str, str]:
    """Add a statement and its dependencies to `statements` in topological order, skipping `predefined` names."""
    if name in statements or name in predefined or not has_sql(name):
        return statements
    text = (_FOLDER / f"{name}.sql").read_text(encoding="utf-8").strip()
    for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text):
        _collect_statements(dependency, predefined, statements)
    cte_names = re.findall(r"(\w+) AS \(", text)
    statements[name] = re.sub(
        r"\$over_these_tables\((\w+)\)",
        lambda match: build_sql(match[1], cte_names),
        text,
    )
    return statements


def build_sql(name: str, predefined: Collection[str] = ()) -> str:
    """Build a self-contained SQL statement that reads each table in a data folder from a view of the same name."""
    sql = ",\n".join(
        f"{cte} AS (\n{text}\n)"
        for cte, text in _collect_statements(name, predefined, {}).items()
    )
    for macro, template in _EXPRESSIONS.items():
        arg_pattern = r"((?:[^()]|\([^()]*\))*)"
        sql = re.sub(
            rf"\${macro}\({arg_pattern}\)",
            lambda match, template=template: template.format(match[1]),
            sql,
        )
    return f"WITH {sql}\nSELECT * FROM {name}"
