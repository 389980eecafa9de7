"""Reference SQL definitions of the reports, for documentation and cross-checking.

Each ``sql/<name>.sql`` file next to the jobs defines a result in straightforward DuckDB SQL, with default
parameters and no tuning for scale. A ``-- uses: a, b`` header on the first line lists its dependencies.
The library never runs these queries; the tests compare their output with the Spark results.
"""

from functools import cache
from importlib.resources import files

_PACKAGES = ("playledger.plans", "playledger.streaming")
_USES_PREFIX = "-- uses:"


@cache
def _load_sql_definitions() -> dict[str, str]:
    entries = (
        entry for package in _PACKAGES for entry in (files(package) / "sql").iterdir()
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
    }


def names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_sql_definitions())


def _resolve_dependencies(sql: str) -> list[str]:
    header = sql.splitlines()[0]
    direct_deps = (
        header.removeprefix(_USES_PREFIX).replace(",", " ").split()
        if header.startswith(_USES_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            name
            for dep in direct_deps
            for name in (*_resolve_dependencies(_load_sql_definitions()[dep]), dep)
        )
    )


def with_dependencies(sql: str) -> str:
    """Inline a query's dependencies as CTEs, producing a single statement over the raw tables."""
    ctes = [
        *(
            f"{dep} AS (\n{_load_sql_definitions()[dep]})"
            for dep in _resolve_dependencies(sql)
        ),
        f"defined AS (\n{sql})",
    ]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM defined"


def build_standalone_sql(name: str) -> str:
    """Return the named definition as a single statement over the raw tables."""
    return with_dependencies(_load_sql_definitions()[name])
