"""Parse CSV stored in a string column, where each row may have its own header."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    col,
    concat,
    get,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_CELL_AND_COMMA = rf'\G("{_INSIDE_QUOTES}"[^,]*+|"(?s:.*)|[^,]*+),'
_QUOTED_CELL = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'
_CLOSED_CELL = rf'(?:"{_INSIDE_QUOTES}"[^,]*+|(?!")[^,]*+)'
_CLOSED_LINE = rf"\A{_CLOSED_CELL}(?:,{_CLOSED_CELL})*+\z"


def split_lines(content: Column) -> Column:
    """Split file content on LF or CRLF and drop empty lines."""
    return array_remove(split(replace(content, lit("\r\n"), lit("\n")), "\n"), "")


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells and unquote them. An unclosed quote consumes the rest of the line."""
    raw_cells = regexp_extract_all(concat(line, lit(",")), lit(_CELL_AND_COMMA))
    return when(line.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(line, ",")
    )


def has_unclosed_quote(line: Column) -> Column:
    """Return true if the line ends inside a quoted cell. Quotes within an unquoted cell are treated as literals."""
    return line.contains('"') & ~line.rlike(_CLOSED_LINE)


def map_from_header(header: Column, values: Column) -> Column:
    """Map header names to values by position. Missing values are null; duplicate names use the first occurrence."""
    names = array_distinct(header)
    is_aligned = (size(names) == size(header)) & (size(values) == size(header))
    aligned_values = transform(
        names, lambda name: get(values, array_position(header, name).cast("int") - 1)
    )
    return map_from_arrays(names, when(is_aligned, values).otherwise(aligned_values))


def _unquote(cell: Column) -> Column:
    unescaped = replace(regexp_extract(cell, _QUOTED_CELL, 1), lit('""'), lit('"'))
    return when(
        cell.startswith('"'), concat(unescaped, regexp_extract(cell, _QUOTED_CELL, 2))
    ).otherwise(cell)


def columns_to_map(names: list[str]) -> Column:
    """Build a map from the given column names to their values cast to strings."""
    string_cols = [
        col("`" + name.replace("`", "``") + "`").cast("string") for name in names
    ]
    return map_from_arrays(lit(names), array(*string_cols))
