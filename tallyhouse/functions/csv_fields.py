"""Split CSV records whose field count isn't known in advance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep the regex engine from recursing, regardless of field length.
_TEXT = '(?:[^"]++|"")*+'
_QUOTED = f'"{_TEXT}"'
_UNCLOSED = rf'"{_TEXT}\z'
_FIELD_AFTER_COMMA = rf",({_QUOTED}(?=,|\z)|[^,]*+)"


def split_fields(record: Column) -> Column:
    """Split a record into fields. Quotes that don't enclose a whole field are kept as literals."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA)
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.rlike(rf"\A{_QUOTED}\z"), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def has_open_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside an unclosed quoted field."""
    preceding_fields = f"(?:(?!{_UNCLOSED})(?:{_QUOTED}(?=,)|[^,]*+),)*+"
    return line.contains('"') & line.rlike(rf"\A{preceding_fields}{_UNCLOSED}")


def has_unpaired_quote(line: Column) -> Column:
    """Check for an unescaped quote, which means the line can't be wholly inside a quoted field."""
    return line.contains('"') & ~line.rlike(rf"\A{_TEXT}\z")


def closes_field(line: Column) -> Column:
    """Check whether the line properly closes a quoted field opened on an earlier line."""
    return line.rlike(rf'\A{_TEXT}"(,|\r?\z)')
