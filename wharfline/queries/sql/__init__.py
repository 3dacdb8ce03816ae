"""DuckDB SQL reference implementations of the built-in queries over the snapshot tables.

The SQL shares no code with the Spark jobs, and the tests compare their results.
Random run and audit IDs and the text of most error messages are omitted from the SQL.
"""

from __future__ import annotations

from importlib.resources import files

# Queries in which `feed_config` is the config after all uploads and `earlier_config` is the config before them.
_POST_REGISTRATION_QUERIES = ("register_then_ingest",)


def get_query_sql(name: str) -> str:
    """Return the SQL for the named query."""
    if name not in _POST_REGISTRATION_QUERIES:
        return with_shared_ctes(_read_sql_file(name))
    post_registration_sql = f"WITH feed_config AS (FROM registered) FROM ({_prepend_ctes(_read_sql_file(name), 'feeds_and_files', 'file_records')})"
    return _prepend_ctes(
        f"WITH earlier_config AS (FROM feed_config) FROM ({post_registration_sql})",
        "config_uploads",
    )


def with_shared_ctes(sql: str) -> str:
    """Prepend the CTEs shared by all queries."""
    return _prepend_ctes(sql, "feeds_and_files", "file_records", "config_uploads")


def _prepend_ctes(sql: str, *terms: str) -> str:
    ctes = ",\n".join(_read_sql_file(f"terms/{cte_file}") for cte_file in terms)
    return f"WITH\n{ctes}\nSELECT * FROM (\n{sql}\n)"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
