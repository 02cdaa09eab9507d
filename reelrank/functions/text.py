"""Column expressions for trimming, tokenizing and splitting text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters and the separators U+001C to U+001F, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A run of non-whitespace characters. Java matches category Z several times faster than a list of its members.
TOKEN = r"[^\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}]+"

# The contents of a quoted field. Possessive quantifiers avoid growing the backtracking stack on long fields.
QUOTED_TEXT = '(?:[^"]++|"")*+'


def strip(column_name: str) -> Column:
    """Strip leading and trailing Unicode whitespace from a column; ``trim`` only removes ASCII spaces.

    Trimming by a character set is slow, so it is skipped for values with a visible ASCII character at each end.
    """
    is_trimmed = F.expr(
        f"`{column_name}` >= '!' AND `{column_name}` < '~' AND substring(`{column_name}`, -1) BETWEEN '!' AND '~'"
    )
    return F.when(is_trimmed, F.col(column_name)).otherwise(
        F.btrim(column_name, F.lit(WHITE_SPACE))
    )


def tokens(text: Column | str) -> Column:
    """Split text into whitespace-delimited tokens. Returns an empty array for a blank line."""
    return F.regexp_extract_all(text, F.lit(TOKEN), 0)


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the first and last name with a space, which is kept even if the first name is empty."""
    return F.concat(first_name, F.lit(" "), last_name)


def separator_pattern(separator: str) -> str:
    """Validate a field separator and escape it for use in a regex, including inside a character class."""
    if len(separator) != 1 or separator.isalnum() or separator in '"\r\n':
        raise ValueError(f"{separator!r} cannot separate fields")
    return f"\\{separator}"


def delimited_fields(record: Column, separator: str = ",") -> Column:
    """Split a CSV record into a variable-length array of fields.

    Spark's CSV reader returns null for both empty and missing fields, but that distinction determines
    whether a record is complete. A field is quoted only if it starts with a double quote; embedded quotes
    are escaped by doubling. Backslashes are literal. An empty record has no fields.
    """
    escaped_sep = separator_pattern(separator)
    field_pattern = f'{escaped_sep}((?:"{QUOTED_TEXT}"?)?[^{escaped_sep}]*+)'
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(separator), record), F.lit(field_pattern), 1
    )
    return (
        F.when(record == "", F.array())
        .when(record.contains('"'), F.transform(raw_fields, _unquote))
        .otherwise(F.split(record, escaped_sep))
    )


def _unquote(field: Column) -> Column:
    pattern = f'(?s)\\A"({QUOTED_TEXT})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)
