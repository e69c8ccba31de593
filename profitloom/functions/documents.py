"""Parsing of semi-structured text: JSON documents and ``key=value`` logs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    from_json,
    left,
    lit,
    ltrim,
    map_entries,
    regexp_extract_all,
    replace,
    reverse,
    size,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructType

from profitloom.functions import ColumnOrName
from profitloom.functions.text import WHITESPACE_PATTERN, ascii_lower

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CONTENT = "envelope_content"
_END = "envelope_end"
_MISFIT = "envelope_misfit"

_LOG_VALUE_PATTERN = (
    rf"{WHITESPACE_PATTERN}*+={WHITESPACE_PATTERN}*+([^|]*[^|{WHITESPACE_PATTERN}])"
)
_LOG_KEY_VALUE_PATTERN = rf"(?:\A|\|){WHITESPACE_PATTERN}*+([^|=]*[^|={WHITESPACE_PATTERN}]){_LOG_VALUE_PATTERN}"


def build_schema_from_paths(types_by_path: Mapping[str, DataType]) -> StructType:
    """Build the minimal nested schema that contains the given dotted paths."""
    root = StructType()
    for path, leaf_type in types_by_path.items():
        *parents, leaf = path.split(".")
        struct = root
        for parent in parents:
            if parent not in struct.fieldNames():
                struct.add(parent, StructType())
            struct = struct[parent].dataType
        struct.add(leaf, leaf_type)
    return root


def parse_json_envelope(text: ColumnOrName, schema: DataType) -> Column:
    """Parse JSON text into an envelope struct for `unwrap_document` and `has_type_mismatches`.

    ``from_json`` stops after the first value and ignores trailing content. Wrapping the text as the
    first element of a two-element array verifies that it is exactly one value: extra fields or
    values either make the array malformed or change its length.
    """
    envelope_schema = (
        StructType().add(_CONTENT, ArrayType(schema)).add(_END, BooleanType())
    )
    wrapped = concat(lit(f'{{"{_CONTENT}":['), text, lit(f',null],"{_END}":true}}'))
    options = _STANDARD_JSON | {"columnNameOfCorruptRecord": _MISFIT}
    return from_json(wrapped, envelope_schema.add(_MISFIT, StringType()), options)


def unwrap_document(envelope: Column) -> Column:
    """Return the document from a `parse_json_envelope` result, or null for malformed JSON."""
    return when(envelope[_END] & (size(envelope[_CONTENT]) == 2), envelope[_CONTENT][0])


def has_type_mismatches(envelope: Column) -> Column:
    """Check whether the parser skipped a value that doesn't match its type in the schema."""
    return envelope[_MISFIT].isNotNull()


def mark_json_strings(text: ColumnOrName) -> Column:
    """Prefix every JSON string value and key with a space.

    Fields read as strings then start with a bracket only if they are objects or arrays.
    """
    return replace(text, lit('"'), lit('" '))


def first_chars_at_paths(text: ColumnOrName, paths: Sequence[str]) -> Column:
    """Return the first character of the value at each dotted path, or a space for string values.

    For duplicate keys, the last occurrence is used. The JSON is parsed once per nesting level, so
    use this sparingly.
    """

    def get_field(parent: Column, name: Column) -> Column:
        json_object = when(parent.startswith("{"), parent)
        entries = map_entries(
            from_json(json_object, "map<string,string>", _STANDARD_JSON)
        )
        matches = F.filter(
            entries, lambda entry: entry["key"] == concat(lit(" "), name)
        )
        return try_element_at(matches, lit(-1))["value"]

    root = ltrim(mark_json_strings(text), lit(" \t\r\n"))
    split_paths = lit([path.split(".") for path in paths])
    return transform(
        split_paths, lambda path: left(aggregate(path, root, get_field), lit(1))
    )


def log_keys(log: ColumnOrName) -> Column:
    """Extract the lowercased keys of a ``key=value|key=value`` log, in reverse order.

    Entries with a missing key or value are skipped, as they are in `log_values`.
    """
    return reverse(regexp_extract_all(ascii_lower(log), lit(_LOG_KEY_VALUE_PATTERN), 1))


def log_values(log: ColumnOrName) -> Column:
    """Extract the stripped values of a log, aligned by position with `log_keys`."""
    return reverse(regexp_extract_all(log, lit(_LOG_KEY_VALUE_PATTERN), 2))


def extract_log_value(log: ColumnOrName, key: str) -> Column:
    """Extract the last value for a key, or null if absent, without parsing every entry."""
    pattern = rf"(?i)(?:\A|\|){WHITESPACE_PATTERN}*+\Q{key}\E{_LOG_VALUE_PATTERN}"
    return try_element_at(regexp_extract_all(log, lit(pattern), 1), lit(-1))
