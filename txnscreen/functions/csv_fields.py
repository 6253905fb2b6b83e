"""Column expressions for splitting CSV lines, normalizing headers and casting fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    concat_ws,
    create_map,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    translate,
    try_element_at,
    try_make_timestamp_ntz,
    when,
)

from txnscreen.functions.strings import strip

# Exports name both account columns "Account": the first is the sender's, the second the receiver's.
ACCOUNT_COLUMNS = {"account": "from_account", "account.1": "to_account"}

# Possessive quantifiers match fields of any length in a single pass without recursion.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_ANY_FIELD_PATTERN = rf',("{_QUOTED_CONTENT_PATTERN}"?[^,]*+|[^,]*+)'
_VALID_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")[^,]*+)'
_VALID_LINE_PATTERN = rf"\A{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN})*+\z"
_AMOUNT_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}\z"
# (start, length) of the year, month, day, hour and minute in a timestamp such as 2026/03/01 17:05.
_TIMESTAMP_PART_SPANS = ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Most lines have no quotes and use a plain split as a fast path."""
    fields = regexp_extract_all(concat(lit(","), line), lit(_ANY_FIELD_PATTERN))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    content = regexp_extract(field, rf'\A"({_QUOTED_CONTENT_PATTERN})', 1)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def has_malformed_quotes(line: Column) -> Column:
    """Check whether any quoted field lacks a closing quote directly before a comma or the end of the line."""
    return line.contains('"') & ~line.rlike(_VALID_LINE_PATTERN)


def column_names(raw_names: Column) -> Column:
    """Normalize header names: trim, lowercase, replace spaces with underscores and disambiguate duplicates."""
    names = transform(raw_names, lambda name: translate(lower(strip(name)), " ", "_"))
    account_aliases = create_map(
        *(lit(name) for pair in ACCOUNT_COLUMNS.items() for name in pair)
    )

    def add_duplicate_suffix(name: Column, index: Column) -> Column:
        prior_occurrences = index - size(array_remove(F.slice(names, 1, index), name))
        return concat_ws(".", name, nullif(prior_occurrences, lit(0)).cast("string"))

    unique_names = transform(names, add_duplicate_suffix)
    return transform(
        unique_names, lambda name: coalesce(try_element_at(account_aliases, name), name)
    )


def is_valid_amount(field: Column) -> Column:
    """Check whether a field is null or a decimal number. Unlike a cast, this rejects literals such as NaN."""
    return field.isNull() | field.rlike(_AMOUNT_PATTERN)


def to_amount(field: Column) -> Column:
    return field.try_cast("double")


def to_time(field: Column) -> Column:
    """Parse a timestamp in strict yyyy/MM/dd HH:mm format, returning null if it is invalid."""
    parts = [
        substring(field, start, length).try_cast("int")
        for start, length in _TIMESTAMP_PART_SPANS
    ]
    return when(field.rlike(_TIMESTAMP_PATTERN), try_make_timestamp_ntz(*parts, lit(0)))


def to_bank_code(field: Column) -> Column:
    """Strip leading zeros from numeric bank codes, since exports pad the same code to different widths."""
    return regexp_replace(field, r"\A(?=[0-9]++\z)0+(?!\z)", "")


def to_label(field: Column) -> Column:
    return when(field == "0", 0).when(field == "1", 1)
