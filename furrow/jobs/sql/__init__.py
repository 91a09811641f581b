"""Reference implementations of the jobs with exact results, in DuckDB SQL over the raw tables.

The queries follow the definitions literally and are not optimized: they build the full panel before
collapsing it and compare all pairs. That makes them an independent check on the Spark plans. Each
file declares its dependencies on other files in a `-- uses: a, b` line.
"""

import re
from importlib import resources


def load_query(name: str) -> str:
    """Load `<name>.sql` as a self-contained query, with its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = (
                resources.files(__name__)
                .joinpath(f"{cte_name}.sql")
                .read_text(encoding="utf-8")
            )
            for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
