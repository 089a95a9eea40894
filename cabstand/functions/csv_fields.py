"""Split unquoted CSV lines into fields, and validate and parse each field by column type.

Spark's casts accept ``1e3`` as money and ``2019-1-1`` as a timestamp, but reject ``2.0`` as an integer.
Each field is therefore matched against its type's pattern before it is cast.

These functions take and return Spark SQL expression strings, because building the same expressions
from ``Column`` objects takes seconds for a file's eighteen columns.
"""

from pyspark.sql.types import DataType

from cabstand.schemas import DOUBLE, INT, LONG, MONEY, STRING, TIMESTAMP_NTZ

# Exporters write integer columns that contain nulls as floats: 1.0, 2.0 and so on.
INTEGER_PATTERN = r"-?\d{1,9}(?:\.0)?"
FIELD_PATTERNS = {
    INT: INTEGER_PATTERN,
    LONG: INTEGER_PATTERN,
    MONEY: r"-?(?:\d{1,10}(?:\.\d{1,2})?|\.\d{1,2})",
    DOUBLE: r"-?(?:\d{1,10}(?:\.\d+)?|\.\d+)",
    TIMESTAMP_NTZ: r"(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}


def trim_padding(text: str) -> str:
    """Strip leading and trailing spaces and carriage returns from ``text``."""
    return rf"btrim({text}, ' \r')"


def split_fields(line: str) -> str:
    """Split a trimmed line into fields, leaving only spaces for ``trim`` to remove.

    Trimming a set of characters from every field costs as much as parsing it, so the rare carriage return
    inside a line is handled here.
    """
    normalized_line = rf"regexp_replace({line}, '(?:(?<![ \r])[ \r]++)?,[ \r]*', ',')"
    return rf"split(if(contains({line}, '\r'), {normalized_line}, {line}), ',')"


def header_names(header: str) -> str:
    """Parse a header line into trimmed, lowercase column names."""
    return f"transform(split(lower({header}), ','), name -> {trim_padding('name')})"


def is_not_missing(field: str) -> str:
    """Check whether a trimmed field has a value. Empty strings and ``NaN`` are treated as null."""
    return f"({field} != '' AND {field} != 'NaN')"


def parse_field(field: str, kind: DataType) -> str:
    """Parse a trimmed field as type ``kind``, returning null if it is missing or invalid."""
    if kind == STRING:
        return f"if({is_not_missing(field)}, {field}, NULL)"
    value_expr = f"substring_index({field}, '.', 1)" if kind in (INT, LONG) else field
    return f"if({_matches_type_pattern(field, kind)}, try_cast({value_expr} AS {kind.simpleString()}), NULL)"


def valid_field(field: str, kind: DataType) -> str:
    """Return null exactly when :func:`parse_field` does. Numbers need only a pattern match, so are not cast."""
    return (
        parse_field(field, kind)
        if kind in (STRING, TIMESTAMP_NTZ)
        else f"if({_matches_type_pattern(field, kind)}, true, NULL)"
    )


def _matches_type_pattern(field: str, kind: DataType) -> str:
    return rf"{field} RLIKE r'\A{FIELD_PATTERNS[kind]}\z'"
