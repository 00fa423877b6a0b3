"""Reference implementations of the queries, in plain DuckDB SQL over the input tables.

These statements are not optimised for scale. They define the expected results that the tests
compare the Spark code against.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SHARED_TERMS = "shared_terms"


def list_defined_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    filename_parts = (entry.name.rpartition(".") for entry in _SQL_DIR.iterdir())
    return sorted(
        name
        for name, _, suffix in filename_parts
        if suffix == "sql" and name != _SHARED_TERMS
    )


def get_sql_definition(name: str) -> str:
    """Return self-contained SQL for a query, expanding ``{{query_name}}`` into a subquery."""
    return f"{_read_sql(_SHARED_TERMS)}\nSELECT * FROM (\n{_expand_sql_template(name)})"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _expand_sql_template(name: str) -> str:
    sql = _read_sql(name)
    for query_name in list_defined_queries():
        placeholder = "{{" + query_name + "}}"
        if placeholder in sql:
            sql = sql.replace(placeholder, f"(\n{_expand_sql_template(query_name)})")
    return sql
