"""Reference SQL implementations of the queries.

Each query has a `.sql` file next to its code that expresses the same logic as simply as possible, without
regard for scale. The tests run it on DuckDB and compare results. A directive like `-- uses: clean_listings`
declares the other files that a statement reads as tables.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def load_sql(name: str, *folders: Path) -> str:
    """Load `<name>.sql` with its dependencies inlined as CTEs, searching both the package and `folders`."""
    sql_files = {
        path.stem: path
        for folder in (_PACKAGE_DIR, *folders)
        for path in folder.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
