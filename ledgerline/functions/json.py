"""JSON helpers over Spark's VARIANT type.

Documents are parsed once into a VARIANT column. ``with_members`` then gives members
and their JSON kinds columns of their own; the readers below take such a column by its
name and return the SQL text of an expression over it. Text is used because the
checks hold hundreds of expressions, which are slow to build one function at a time.
"""

from __future__ import annotations

import uuid
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds a JSON value can have, as reported by ``kind``.
OBJECT, ARRAY, STRING, BOOLEAN, NULL, INTEGER, FLOAT = (
    "object", "array", "string", "boolean", "null", "integer", "float",
)

# The kind that each type in a variant's schema text stands for.
_SCHEMA_KINDS = {
    "VOID": NULL, "OBJECT": OBJECT, "ARRAY": ARRAY, "STRING": STRING, "BOOLEAN": BOOLEAN,
    "TINYINT": INTEGER, "SMALLINT": INTEGER, "INT": INTEGER, "BIGINT": INTEGER,
    "DECIMAL": FLOAT, "FLOAT": FLOAT, "DOUBLE": FLOAT,
}
_KIND_MAP = ", ".join(f"'{schema}', '{kind}'" for schema, kind in _SCHEMA_KINDS.items())
_NUMBER_TEXT = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_SEAL = uuid.uuid4().hex
# Where a document lies in the result of ``sealed_parse``.
DOCUMENT = "$[0]"
# Reads the names of an object's members and leaves nearly every value out, which saves copying them.
_NAMES = "map<string,array<boolean>>"


def member_path(name: str) -> str:
    """A JSON path selecting one object member by its exact name."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def sealed_parse(text: Column) -> Column:
    """Parse text that must be exactly one RFC 8259 JSON document, into a list with a seal.

    ``is_sealed`` tells whether it was one, and ``DOCUMENT`` is its path in the list.
    ``try_parse_json`` is strict about
    quotes, comments, NaN and leading zeros but stops at the end of the first
    value, so trailing text would slip through. Parsing ``[text,"<seal>"]``
    instead and requiring exactly these two elements rejects anything after the
    document. The seal is random, so no text can close the list itself.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_SEAL}"]')))


def is_sealed(parsed: Column) -> Column:
    """Whether ``sealed_parse`` found exactly one document."""
    sealed = (F.try_variant_get(parsed, "$[1]", "string") == _SEAL) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    return F.coalesce(sealed, F.lit(False))


def strict_parse(text: Column) -> tuple[Column, Column]:
    """``(decoded, document)`` of text that must be exactly one RFC 8259 JSON document."""
    parsed = sealed_parse(text)
    return is_sealed(parsed), F.when(is_sealed(parsed), F.try_variant_get(parsed, DOCUMENT, "variant"))


def member(value: Column, name: str) -> Column:
    """An object member as VARIANT; SQL NULL when absent, VARIANT null when JSON null."""
    return F.try_variant_get(value, member_path(name), "variant")


def as_object(value: Column) -> Column:
    """The members of a JSON object as ``map<string, variant>``; NULL for non-objects."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def object_keys(value: Column) -> Column:
    """Member names of a JSON object, distinct and sorted by code point; NULL otherwise."""
    return F.array_sort(F.map_keys(F.try_variant_get(value, "$", _NAMES)))


def is_full_object(value: Column) -> Column:
    """Whether a value is a JSON object with members."""
    return F.coalesce(F.size(F.try_variant_get(value, "$", _NAMES)) > 0, F.lit(False))


def kind_column(name: str) -> str:
    return f"{name}__k"


def kind(value: str) -> str:
    """The JSON kind of a VARIANT expression, or NULL when the value is absent."""
    schema = f"schema_of_variant({value})"
    return f"element_at(map({_KIND_MAP}), substring_index(substring_index({schema}, '<', 1), '(', 1))"


def _read(name: str, spark_type: str) -> str:
    return f"try_variant_get(`{name}`, '$', '{spark_type}')"


def as_string(name: str) -> str:
    """The JSON string's text; NULL for any other kind."""
    return f"CASE WHEN `{kind_column(name)}` = '{STRING}' THEN {_read(name, 'string')} END"


def as_text(name: str) -> str:
    """A value as text: strings as they are, other values as their JSON text, NULL for null."""
    k = f"`{kind_column(name)}`"
    return f"CASE WHEN {k} = '{STRING}' THEN {_read(name, 'string')} WHEN {k} <> '{NULL}' THEN to_json(`{name}`) END"


def trimmed(text: str) -> str:
    """Text without leading and trailing white space (not only blanks)."""
    return rf"regexp_replace({text}, r'^\s+|\s+$', '')"


def _integral_double(number: str) -> str:
    """A double that holds an integer within 64 bits, as bigint; NULL otherwise."""
    limit = "9.223372036854775808E18D"
    fits = f"NOT isnan({number}) AND {number} = floor({number}) AND {number} >= -{limit} AND {number} < {limit}"
    return f"CASE WHEN {fits} THEN try_cast({number} AS BIGINT) END"


def integer_like(name: str, allow_boolean: bool = True) -> str:
    """Lenient integer reading used by the entity contracts.

    Accepts JSON integers, integral floats (``5.0``), text of either
    (``"5"``, ``" 5.0 "``) and, when allowed, booleans as 1 and 0. Gives the
    integer, or NULL when the value is not integer-like (``5.5``, null, text).
    """
    text = trimmed(_read(name, "string"))
    boolean = f"WHEN '{BOOLEAN}' THEN CAST({_read(name, 'boolean')} AS BIGINT)" if allow_boolean else ""
    return f"""CASE `{kind_column(name)}`
        WHEN '{INTEGER}' THEN {_read(name, 'bigint')}
        WHEN '{FLOAT}' THEN {_integral_double(_read(name, 'double'))}
        WHEN '{STRING}' THEN CASE
            WHEN {text} RLIKE '^[+-]?[0-9]+$' THEN try_cast({text} AS BIGINT)
            WHEN {text} RLIKE '{_NUMBER_TEXT}' THEN {_integral_double(f"try_cast({text} AS DOUBLE)")} END
        {boolean} END"""


def number_like(name: str) -> str:
    """A JSON number or numeric text as double; NULL for other kinds and for NaN."""
    text = trimmed(_read(name, "string"))
    return f"""nullif(CASE
        WHEN `{kind_column(name)}` IN ('{INTEGER}', '{FLOAT}') THEN {_read(name, 'double')}
        WHEN `{kind_column(name)}` = '{STRING}' AND {text} RLIKE '{_NUMBER_TEXT}' THEN try_cast({text} AS DOUBLE)
        END, double('NaN'))"""


def cast_member(name: str, spark_type: str) -> str:
    """Cast a member to a column type when it casts, else NULL (used for delete images)."""
    return as_text(name) if spark_type == "string" else _read(name, spark_type)


def with_sql(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add columns given as SQL text."""
    return df.withColumns({name: F.expr(text) for name, text in columns.items()})


def with_members(df: DataFrame, source: str, names: dict[str, str]) -> DataFrame:
    """Extract object members of VARIANT column ``source`` into their own columns.

    ``names`` maps a member name to the column that receives it; each column
    also gets its JSON kind in ``<column>__k``. Materialising members and
    kinds as columns keeps later checks small: they refer to these columns
    instead of re-reading the document at every use.
    """
    df = df.withColumns({col: member(F.col(source), m) for m, col in names.items()})
    return with_sql(df, {kind_column(col): kind(f"`{col}`") for col in names.values()})
