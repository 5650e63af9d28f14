"""Reference SQL definitions of the queries, in the DuckDB dialect, assuming a UTC session.

A definition describes a query's result without optimising for scale, so it serves as a readable
specification and an independent check of the Spark job. It is stored next to the job, in
`<package>/sql/<name>.sql`, and can reference other definitions in two ways. A `-- uses: a, b` line
adds them as CTEs. An `{a}` placeholder inlines another definition, which then reads the relations
in scope at that point; `{region}` and `{aircraft_class}` expand to the two lookup expressions.
"""

import re
from functools import cache
from pathlib import Path

from skywake.functions.aircraft import CLASS_CODES, UNKNOWN_CLASS
from skywake.functions.regions import DEFAULT_REGION, REGIONS

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"\{([a-z_]+)\}")


def is_defined(name: str) -> bool:
    """Return whether a query has a SQL definition. Approximate and ML queries have none."""
    return name in _load_sql_fragments()


def get_definition(name: str) -> str:
    """Return the named definition as a single SQL statement over a dataset's tables."""
    return expand_sql(_load_sql_fragments()[name])


def expand_sql(sql: str) -> str:
    """Make SQL self-contained by adding its dependencies as CTEs and expanding placeholders."""
    ctes: dict[str, str] = {}

    def collect_ctes(fragment: str) -> None:
        for line in _USES_PATTERN.findall(fragment):
            for name in line.split(", "):
                collect_ctes(_load_sql_fragments()[name])
                ctes.setdefault(name, f"{name} AS (\n{_load_sql_fragments()[name]})")

    collect_ctes(sql)
    if ctes:
        sql = "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{sql})"
    return _INCLUDE_PATTERN.sub(lambda match: get_definition(match[1]), sql)


@cache
def _load_sql_fragments() -> dict[str, str]:
    region_cases = " ".join(
        f"WHEN lat BETWEEN {south} AND {north} AND lon BETWEEN {west} AND {east} THEN '{name}'"
        for name, south, north, west, east in REGIONS
    )
    class_cases = " ".join(
        f"WHEN type_code IN {codes.split()} THEN '{name}'"
        for name, codes in CLASS_CODES.items()
    )
    sql_files = Path(__file__).parent.glob("*/sql/*.sql")
    return {
        "region": f"CASE {region_cases} ELSE '{DEFAULT_REGION}' END",
        "aircraft_class": f"CASE {class_cases} ELSE '{UNKNOWN_CLASS}' END",
        **{path.stem: path.read_text(encoding="utf-8") for path in sql_files},
    }
