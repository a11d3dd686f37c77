"""Parse CSV content stored in a string column.

``from_csv`` parses one record with a known schema. These expressions handle a whole file whose
schema is only known from its header: commas separate fields, a line feed ends a record, and a field
containing either delimiter or a quote is enclosed in double quotes, with inner quotes doubled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    translate,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+"?)++'
_FIELD_PATTERN = r',"?+((?<=")(?:[^"]++|"")*+|[^,]*+)'


def normalize_csv(text: Column) -> Column:
    """Lowercase the header, strip the byte order mark and convert CRLF line endings to LF.

    A carriage return is removed only where it ends a record, so quoted text is preserved.
    """
    first_line = substring_index(text, "\n", 1)
    clean_header = translate(first_line, ascii_uppercase + "\ufeff\r", ascii_lowercase)
    return concat(
        clean_header, regexp_replace(strip_header(text), r'("[^"]*+")|\r(?=\n)', "$1")
    )


def header(text: Column) -> Column:
    """Return the column names from the first line."""
    return split(substring_index(text, "\n", 1), ",")


def strip_header(text: Column) -> Column:
    """Return the text after the header."""
    return substr(text, length(substring_index(text, "\n", 1)) + 1)


def pieces(text: Column, chunk_size: int) -> Column:
    """Split the text at record boundaries into chunks of at most ``chunk_size`` records."""
    return regexp_extract_all(
        text, lit(rf"(?:{_RECORD_PATTERN}\n*+){{1,{chunk_size}}}+"), 0
    )


def records(text: Column) -> Column:
    """Split a CSV body or chunk into records, skipping empty lines outside quotes."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def fields(record: Column) -> Column:
    """Split a record into fields, keeping inner quotes escaped. Unquoted records use ``split``."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), record), lit(_FIELD_PATTERN), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def as_field(column: str) -> Column:
    """Escape the quotes in an already parsed value to match the output of :func:`fields`."""
    return replace(column, lit('"'), lit('""'))


def value(field_sql: str) -> Column:
    """Unescape the field given by the SQL expression ``field_sql``; return null if it is empty."""
    return expr(f"""nullif(replace({field_sql}, '""', '"'), '')""")
