"""Typed access to the JSON bodies of logged requests.

A body is parsed once into a VARIANT column (`v`). A body that is null, not
JSON, or JSON but not an object acts as `{}`: every field of it is absent.
Field access keeps JSON types, which the site's rules depend on: the text
`"0"` is present while the number `0` is not.

A field's expressions are made once and used again: a plan over all kinds of
request needs hundreds of them, and each is a dozen calls to the JVM.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

BODY = "v"

_NUMERIC_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


def parse_body(body: Column | str = "body") -> Column:
    """The body as a VARIANT object, or NULL when it is null, malformed or not an object.

    Text after the object is ignored here; `is_object` tells such bodies apart when the log is ingested.
    """
    parsed = F.try_parse_json(F.col(body) if isinstance(body, str) else body)
    return F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed)


def is_object(body: Column | str = "body") -> Column:
    """True when the body text is one JSON object and nothing else.

    The parser stops after the first JSON value. Read as the only element of a list, a body with
    more text after its object isn't valid.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(body) if isinstance(body, str) else body, F.lit("]")))
    first = F.schema_of_variant(F.try_variant_get(listed, "$[0]", "variant"))
    return F.coalesce(first.startswith("OBJECT") & F.try_variant_get(listed, "$[1]", "variant").isNull(), F.lit(False))


def _path(name: str) -> str:
    return f"$.{name}"


@cache
def field(name: str) -> Column:
    """The raw VARIANT value of a field; SQL NULL when absent."""
    return F.variant_get(F.col(BODY), _path(name), "variant")


@cache
def json_type(name: str) -> Column:
    """JSON type of a field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID (null),
    ARRAY<...>, OBJECT<...>; SQL NULL when absent."""
    return F.schema_of_variant(field(name))


def is_number_type(t: Column) -> Column:
    cond = F.lit(False)
    for prefix in _NUMERIC_PREFIXES:
        cond = cond | t.startswith(prefix)
    return cond


@cache
def present(name: str) -> Column:
    """Field present with a non-null value."""
    t = json_type(name)
    return t.isNotNull() & (t != "VOID")


@cache
def text(name: str) -> Column:
    """Field as text, as sent: strings unchanged, numbers and booleans as their JSON text."""
    return F.try_variant_get(F.col(BODY), _path(name), "string")


@cache
def string_value(name: str) -> Column:
    """Field only when it is a JSON string, else NULL."""
    return F.when(json_type(name) == "STRING", text(name))


# Decimal notation only: "NaN", "Infinity" and "12d" are texts, though a cast would take them.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


@cache
def number(name: str, to: str = "double") -> Column:
    """Field as a number: JSON numbers, and strings holding a number. Else NULL."""
    t = json_type(name)
    return F.when(is_number_type(t) | ((t == "STRING") & text(name).rlike(NUMBER)),
                  F.try_variant_get(F.col(BODY), _path(name), to))


def boolean_value(name: str) -> Column:
    """Field when it is a JSON boolean, else NULL."""
    return F.when(json_type(name) == "BOOLEAN",
                  F.try_variant_get(F.col(BODY), _path(name), "boolean"))


@cache
def truthy(name: str) -> Column:
    """The site's truthiness: absent, null, '', 0 and false are false; anything else
    (including ' ', '0', [] and {}) is true."""
    t = json_type(name)
    return (F.when(t.isNull() | (t == "VOID"), F.lit(False))
            .when(t == "BOOLEAN", F.try_variant_get(F.col(BODY), _path(name), "boolean"))
            .when(t == "STRING", F.length(text(name)) > 0)
            .when(is_number_type(t), F.try_variant_get(F.col(BODY), _path(name), "double") != 0)
            .otherwise(F.lit(True)))


@cache
def string_list(name: str) -> Column:
    """Field as an array of strings when it is a JSON array, else NULL."""
    return F.when(json_type(name).startswith("ARRAY"),
                  F.try_variant_get(F.col(BODY), _path(name), "array<string>"))


@cache
def list_size(name: str) -> Column:
    """Number of elements when the field is a JSON array, else NULL."""
    return F.when(json_type(name).startswith("ARRAY"),
                  F.size(F.try_variant_get(F.col(BODY), _path(name), "array<variant>")))


def nonempty_list(name: str) -> Column:
    """Field is a JSON array with at least one element."""
    return F.coalesce(list_size(name) > 0, F.lit(False))


def iso_date(name: str) -> Column:
    """A 'YYYY-MM-DD' text field as a DATE; any other value gives NULL."""
    s = string_value(name)
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(s, "yyyy-MM-dd"))


def null_unless_truthy(value: Column, name: str) -> Column:
    """The site stores a falsy number (0, '', false) as NULL."""
    return F.when(truthy(name), value)


def value_truthy(value: Column) -> Column:
    """Truthiness of a VARIANT value (for elements of a list field)."""
    t = F.schema_of_variant(value)
    return (F.when(value.isNull() | (t == "VOID"), F.lit(False))
            .when(t == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
            .when(t == "STRING", F.length(F.try_variant_get(value, "$", "string")) > 0)
            .when(is_number_type(t), F.try_variant_get(value, "$", "double") != 0)
            .otherwise(F.lit(True)))


def variant_list(name: str) -> Column:
    """Field as an array of VARIANT elements when it is a JSON array, else NULL."""
    return F.when(json_type(name).startswith("ARRAY"),
                  F.try_variant_get(F.col(BODY), _path(name), "array<variant>"))


def default_if_absent(value: Column, name: str, default) -> Column:
    """`value`, or `default` when the field is absent or null."""
    return F.when(present(name), value).otherwise(F.lit(default))
