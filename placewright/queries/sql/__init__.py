"""Reference implementations of the queries in DuckDB SQL, used to cross-check the Spark code.

Each file is named after its result and can reference the data tables and other files by name.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    file_names = (file.name for file in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    statements = {}
    for table_name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if table_name in names():
            statements |= _load_with_dependencies(table_name)
    return statements | {name: sql}


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
