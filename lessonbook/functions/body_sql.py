"""Spark SQL text for reading JSON body fields held as variants.

The same tests as :mod:`lessonbook.functions.body`, written as SQL snippets
over a variant column or lambda variable. A whole rule set is assembled as
text and parsed by Spark once, instead of being built call by call.
"""

from __future__ import annotations

from lessonbook.functions.body import NUMERIC_TEXT, YEAR_FIRST

_NUMBER_KINDS = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'FLOAT', 'DOUBLE')"


def lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def raw(pattern: str) -> str:
    """A raw SQL string literal, for regular expressions."""
    return "r'" + pattern + "'"


def kind(v: str) -> str:
    return f"schema_of_variant({v})"


def is_null(v: str) -> str:
    return f"({v} IS NULL OR {kind(v)} = 'VOID')"


def is_string(v: str) -> str:
    return f"coalesce({kind(v)} = 'STRING', false)"


def is_array(v: str) -> str:
    return f"coalesce(startswith({kind(v)}, 'ARRAY'), false)"


def is_object(v: str) -> str:
    return f"coalesce(startswith({kind(v)}, 'OBJECT'), false)"


def text(v: str) -> str:
    return f"(CASE WHEN {is_string(v)} THEN try_variant_get({v}, '$', 'string') END)"


def is_json_number(v: str) -> str:
    return f"coalesce({kind(v)} IN {_NUMBER_KINDS} OR startswith({kind(v)}, 'DECIMAL'), false)"


def is_numeric(v: str) -> str:
    return f"({is_json_number(v)} OR coalesce({text(v)} RLIKE {raw(NUMERIC_TEXT)}, false))"


def number(v: str) -> str:
    return f"(CASE WHEN {is_numeric(v)} THEN try_variant_get({v}, '$', 'double') END)"


def is_date(v: str) -> str:
    t = text(v)
    parsed = f"coalesce(try_to_date({t}, 'yyyy-MM-dd'), to_date(try_to_timestamp({t})))"
    return f"({is_json_number(v)} OR coalesce({t} RLIKE {raw(YEAR_FIRST)} AND {parsed} IS NOT NULL, false))"


def is_missing(v: str) -> str:
    return f"({is_null(v)} OR coalesce({text(v)} = '', false))"


def as_array(v: str) -> str:
    return f"(CASE WHEN {is_array(v)} THEN try_variant_get({v}, '$', 'array<variant>') END)"


def as_map(v: str) -> str:
    return f"(CASE WHEN {is_object(v)} THEN try_variant_get({v}, '$', 'map<string,variant>') END)"
