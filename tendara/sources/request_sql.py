"""DuckDB snippets for request bodies, used by the reference SQL of the jobs.

`obj` is the body when it parses as a JSON object, else NULL (as `{}`).
"""

from __future__ import annotations

from tendara.sources.change_log import first_requests_sql


def j_type(field: str, obj: str = "obj") -> str:
    """JSON type of a field (VARCHAR, BIGINT, UBIGINT, DOUBLE, BOOLEAN, NULL, ARRAY, OBJECT); NULL if absent."""
    return f"json_type({obj}, '$.{field}')"


def j_text(field: str, obj: str = "obj") -> str:
    """Field as text: strings unquoted, other scalars as their JSON text."""
    return f"json_extract_string({obj}, '$.{field}')"


def j_present(field: str, obj: str = "obj") -> str:
    return f"coalesce({j_type(field, obj)} <> 'NULL', false)"


def j_truthy(field: str, obj: str = "obj") -> str:
    """Absent, null, '', 0 and false are false; anything else is true."""
    t, x = j_type(field, obj), j_text(field, obj)
    return (f"(CASE WHEN {t} = 'VARCHAR' THEN length({x}) > 0 WHEN {t} = 'BOOLEAN' THEN {x} = 'true' "
            f"WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({x} AS DOUBLE) <> 0 "
            f"WHEN {t} IN ('ARRAY', 'OBJECT') THEN true ELSE false END)")


def j_num(field: str, sql_type: str = "DOUBLE", obj: str = "obj") -> str:
    """Field as a number: JSON numbers and numeric strings; else NULL."""
    return (f"(CASE WHEN {j_type(field, obj)} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') "
            f"THEN TRY_CAST({j_text(field, obj)} AS {sql_type}) END)")


def j_string(field: str, obj: str = "obj") -> str:
    """Field only when it is a JSON string."""
    return f"(CASE WHEN {j_type(field, obj)} = 'VARCHAR' THEN {j_text(field, obj)} END)"


def j_list(field: str, obj: str = "obj") -> str:
    """Field as a list of text when it is a JSON array, else NULL."""
    return (f"(CASE WHEN {j_type(field, obj)} = 'ARRAY' "
            f"THEN CAST(json_extract_string({obj}, '$.{field}[*]') AS VARCHAR[]) END)")


def j_date(field: str, obj: str = "obj") -> str:
    """A 'YYYY-MM-DD' string field as a DATE, else NULL."""
    s = j_string(field, obj)
    return f"(CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({s} AS DATE) END)"


def requests_cte(kind: str | None = None, source: str = "change_requests") -> str:
    """First received row of every request (optionally of one kind), with `obj`."""
    where = f" WHERE kind = '{kind}'" if kind else ""
    return f"SELECT * FROM ({first_requests_sql(source)}){where}"


def required(*fields: str) -> str:
    return " AND ".join(j_truthy(f) for f in fields)


def in_set(expr: str, values) -> str:
    vals = ", ".join(f"'{v}'" for v in values)
    return f"coalesce({expr} IN ({vals}), false)"


def ordered_rank(order: str) -> str:
    return f"CAST(row_number() OVER (ORDER BY {order}) AS BIGINT)"
