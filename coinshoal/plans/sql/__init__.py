"""Independent reference implementations of the plans in DuckDB SQL over the raw tables.

Each file contains one ``SELECT``. A ``-- uses: a, b`` header on the first line exposes other files as CTEs.
``${name}`` expands to another file's complete statement, so it can run against tables of the caller's choice.
"""

from graphlib import TopologicalSorter
from importlib.resources import files
from string import Template

_USES_PREFIX = "-- uses:"


def _read_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def _parse_dependencies(name: str) -> list[str]:
    first_line = _read_sql(name).partition("\n")[0]
    return (
        first_line.removeprefix(_USES_PREFIX).replace(",", " ").split()
        if first_line.startswith(_USES_PREFIX)
        else []
    )


def has_statement(name: str) -> bool:
    return (files(__name__) / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build the complete SQL statement for a file, with its transitive dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        cte_name = pending.pop()
        dependencies[cte_name] = _parse_dependencies(cte_name)
        pending += [
            dependency
            for dependency in dependencies[cte_name]
            if dependency not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_read_sql(cte_name)})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    template = Template(f"WITH {ctes}\nSELECT * FROM {name}")
    return template.substitute(
        {
            placeholder: build_statement(placeholder)
            for placeholder in template.get_identifiers()
        }
    )
