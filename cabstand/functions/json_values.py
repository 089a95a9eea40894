"""Strict JSON parsing. By default, Spark accepts single quotes, trailing content and ``"7"`` in place of 7.

Untyped values are read as strings. To distinguish the string ``"7"`` from the number, every string in the document,
including field names, is prefixed with a marker before parsing. For duplicate keys, the last value is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from cabstand.schemas import STRING, build_schema

ANY_VALUE = STRING

_STRING_MARKER = "s"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def json_object_schema(**fields: DataType) -> StructType:
    """Build the schema for reading ``fields`` from a JSON object."""
    return build_schema(
        **{_STRING_MARKER + name: data_type for name, data_type in fields.items()}
    )


def get_json_field(parsed: Column, name: str) -> Column:
    """Return the named field of an object parsed with a :func:`json_object_schema`."""
    return parsed[_STRING_MARKER + name]


def parse_json_object(text: Column, object_schema: StructType) -> Column:
    """Parse ``text``, returning null unless it is a single valid JSON object that matches ``object_schema``.

    The parser stops after the first value. To detect trailing content, the text is wrapped in an array and
    followed by a sentinel document, which must parse intact. The sentinel's only key has no marker prefix.
    """
    marked = F.regexp_replace(text, _STRING_LITERAL, f'"{_STRING_MARKER}$1')
    wrapped = F.concat(F.lit('{"documents":['), marked, F.lit(',{"_seal":0}]}'))
    schema = build_schema(
        documents=ArrayType(build_schema(object_schema, _seal=STRING)), corrupt=STRING
    )

    def get_first_document(parsed: Column) -> Column:
        documents = parsed["documents"]
        return F.when(
            parsed["corrupt"].isNull() & F.get(documents, 1)["_seal"].isNotNull(),
            F.get(documents, 0),
        )

    # Bind the result to a lambda variable to parse only once, however often ``get_first_document`` references it.
    return F.transform(
        F.array(F.from_json(wrapped, schema, _STRICT_OPTIONS)), get_first_document
    )[0]


def parse_json_number(value: Column) -> Column:
    """Parse a JSON value as a double, returning null if it is not a number. Overflow yields infinity."""
    # The parser returns an overflowing number as "Infinity", including the quotes.
    return F.btrim(value, F.lit('"')).try_cast("double")


def json_string(value: Column) -> Column:
    """Return a JSON string without its marker prefix, or null if the value is not a string."""
    return F.when(
        value.startswith(_STRING_MARKER),
        F.substr(value, F.lit(len(_STRING_MARKER) + 1)),
    )


def extract_json_number(value: Column, path: Sequence[str]) -> Column:
    """Extract the number at the nested field ``path`` of a JSON value, or null if there is none."""
    for name in path:
        value = get_json_field(
            F.from_json(
                F.when(value.startswith("{"), value),
                json_object_schema(**{name: ANY_VALUE}),
            ),
            name,
        )
    return parse_json_number(value)
