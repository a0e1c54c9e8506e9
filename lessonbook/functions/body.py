"""Reading JSON request bodies with Spark's variant type.

A body is parsed once with ``try_parse_json`` (unparsable or truncated text
gives null). Fields are read by JSON path; their JSON kind comes from
``schema_of_variant`` (``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``,
``BOOLEAN``, ``ARRAY<...>``, ``OBJECT<...>``, or ``VOID`` for JSON null). A
field absent from the body reads as SQL null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that converts to a number: optional sign, digits with an optional
# fraction, optional exponent, surrounding white space allowed.
NUMERIC_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"

# Strict calendar date text, checked again by parsing.
DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}"

# Dates begin with a year; a time alone would read as today.
YEAR_FIRST = r"^\s*\d{4}(-|\s*\z)"


def try_cast(c: Column | str, dtype: str) -> Column:
    """``c`` cast to ``dtype``, null where the value does not convert."""
    return (F.col(c) if isinstance(c, str) else c).try_cast(dtype)


_NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def admit_repeated_keys(df: DataFrame) -> DataFrame:
    """Let this session parse objects that repeat a key; the last value counts, as in JavaScript."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parse(body: Column) -> Column:
    """The body as a variant; null unless the text is one JSON object, with white space around it at most.

    The parser does not look beyond the first value. So the body is parsed as
    the first entry of an array whose second is a hash of the body: anything more
    in the text breaks the array or moves the hash.
    """
    seal = F.xxhash64(body).cast("string")
    sealed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), seal, F.lit('"]')))
    found = F.try_variant_get(sealed, "$[0]", "variant")
    whole = is_object(found) & F.coalesce(F.try_variant_get(sealed, "$[1]", "string") == seal, F.lit(False))
    return F.when(whole, found)


def field(doc: Column, path: str) -> Column:
    """The variant at ``path`` (``$.a.b`` style), null when absent."""
    return F.try_variant_get(doc, path if path.startswith("$") else f"$.{path}", "variant")


def kind(v: Column) -> Column:
    """The JSON kind of a variant; null for SQL null (an absent field)."""
    return F.when(v.isNotNull(), F.schema_of_variant(v))


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("ARRAY"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == "STRING", F.lit(False))


def is_null(v: Column) -> Column:
    """Absent, or present as JSON null."""
    return v.isNull() | F.coalesce(kind(v) == "VOID", F.lit(False))


def text(v: Column) -> Column:
    """A string field's text; null for any other kind."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def scalar_text(v: Column) -> Column:
    """Text of a string, number or boolean field; null for arrays, objects and null."""
    k = kind(v)
    scalar = ~(k.startswith("ARRAY") | k.startswith("OBJECT") | (k == "VOID"))
    return F.when(F.coalesce(scalar, F.lit(False)), F.try_variant_get(v, "$", "string"))


def is_missing(v: Column) -> Column:
    """Absent, JSON null, or the empty string."""
    return is_null(v) | F.coalesce(text(v) == "", F.lit(False))


def is_json_number(v: Column) -> Column:
    k = kind(v)
    return F.coalesce(k.isin(*_NUMBER_KINDS) | k.startswith("DECIMAL"), F.lit(False))


def is_numeric(v: Column) -> Column:
    """A JSON number, or text that converts to one."""
    return is_json_number(v) | F.coalesce(text(v).rlike(NUMERIC_TEXT), F.lit(False))


def number(v: Column) -> Column:
    """The value of a number or numeric text as a double; null otherwise."""
    return F.when(is_numeric(v), F.try_variant_get(v, "$", "double"))


def exact_decimal(v: Column, dtype: str) -> Column:
    """The value of a number or numeric text as a decimal, read from its text."""
    return F.when(is_numeric(v), try_cast(F.trim(F.try_variant_get(v, "$", "string")), dtype))


def whole_number(v: Column) -> Column:
    """The value as a bigint when it is a whole number; null otherwise."""
    n = number(v)
    return F.when(n == F.floor(n), try_cast(exact_decimal(v, "decimal(38,6)"), "bigint"))


def is_date(v: Column) -> Column:
    """A date as a lenient client would accept it: ISO date or date-time text, or a number."""
    t = text(v)
    parsed = F.coalesce(F.try_to_date(t, "yyyy-MM-dd"), F.to_date(F.try_to_timestamp(t)))
    return is_json_number(v) | F.coalesce(t.rlike(YEAR_FIRST) & parsed.isNotNull(), F.lit(False))


def day_prefix(v: Column) -> Column:
    """The calendar day named by the first ten characters of a string field, when valid."""
    t = text(v)
    return F.when(t.rlike(DATE_PREFIX), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def string_array(v: Column) -> Column:
    """An array field as array<variant>; null when it is not an array."""
    return F.when(is_array(v), F.try_variant_get(v, "$", "array<variant>"))


def object_map(v: Column) -> Column:
    """An object field as map<string, variant>; null when it is not an object."""
    return F.when(is_object(v), F.try_variant_get(v, "$", "map<string,variant>"))


def string_values(v: Column) -> Column:
    """An object field as map<string,string>, keeping only entries whose value is a string."""
    m = F.map_filter(object_map(v), lambda _k, x: F.coalesce(kind(x) == "STRING", F.lit(False)))
    return F.transform_values(m, lambda _k, x: F.try_variant_get(x, "$", "string"))


def all_strings(arr: Column) -> Column:
    """Every element of an array<variant> is a string (true for an empty array)."""
    return F.forall(arr, lambda x: F.coalesce(kind(x) == "STRING", F.lit(False)))


def string_list_map(v: Column) -> Column:
    """An object as map<string, array<string>>, keeping keys whose value is an array of strings."""
    m = F.map_filter(
        object_map(v),
        lambda _k, x: is_array(x) & all_strings(F.try_variant_get(x, "$", "array<variant>")),
    )
    return F.transform_values(m, lambda _k, x: F.try_variant_get(x, "$", "array<string>"))
