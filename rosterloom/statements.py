"""Reference SQL that defines the expected results of the exact queries.

Each statement lives in the ``sql`` folder of its query's package and runs in DuckDB over views
named after the tables in a data folder. The statements favour clarity over speed, and the tests
compare the Spark jobs against them. SQL cannot read workbooks, so statements about loaded workbooks
query data derived from the ``unpacked_rows`` and ``unpacked_profiles`` views.
"""

from __future__ import annotations

from graphlib import TopologicalSorter
from pathlib import Path

_USES_PREFIX = "-- uses:"

# Value of the {white_space} placeholder: every character that str.strip() removes.
_WHITE_SPACE = "".join(chr(code) for code in range(0x10000) if chr(code).isspace())


def load_statement(name: str, *extra_roots: Path | str) -> str:
    """Load the named SQL statement, prepending its ``-- uses:`` dependencies as CTEs.

    ``extra_roots`` are additional package folders to search, for statements that build on these.
    """
    roots = [Path(__file__).parent, *map(Path, extra_roots)]
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        if current not in sql_by_name:
            (path,) = (
                match for root in roots for match in root.glob(f"*/sql/{current}.sql")
            )
            sql_by_name[current] = path.read_text(encoding="utf-8")
            lines = [
                line
                for line in sql_by_name[current].splitlines()
                if line.startswith(_USES_PREFIX)
            ]
            dependencies[current] = [
                dep for line in lines for dep in line.removeprefix(_USES_PREFIX).split()
            ]
            pending += dependencies[current]
    ctes = [
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    ]
    query = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return query.replace("{white_space}", f"'{_WHITE_SPACE}'")
