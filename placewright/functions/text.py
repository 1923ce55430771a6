"""Helpers for building Spark SQL expressions: literals, logical operators and string handling."""

from collections.abc import Iterable

# Unicode space separators (category Zs). This excludes tabs and line breaks.
SPACES = "".join(
    map(chr, (0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000))
)

_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote(text: str) -> str:
    """Quote a SQL string literal, escaping ``$`` to prevent Spark's ``${...}`` variable substitution."""
    return f"'{text.translate(_ESCAPES)}'"


def quote_all(values: Iterable[str]) -> str:
    """Format strings as comma-separated SQL literals."""
    return ", ".join(map(quote, values))


def literal(value: str | int | float) -> str:
    """Format a string, integer or float as a SQL literal."""
    if isinstance(value, float):
        return f"double('{value}')"
    return quote(value) if isinstance(value, str) else str(value)


def any_of(*conditions: str) -> str:
    """Combine conditions with OR, evaluated from left to right."""
    return f"({' OR '.join(conditions)})"


def all_of(*conditions: str) -> str:
    """Combine conditions with AND, evaluated from left to right."""
    return f"({' AND '.join(conditions)})"


def coalesce(*values: str) -> str:
    """Select the first non-null value."""
    return f"coalesce({', '.join(values)})"


def array_of(values: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(values)})"


def named_struct(**fields: str) -> str:
    """Build a struct with the given fields, in order."""
    return f"named_struct({', '.join(f'{quote(name)}, {sql}' for name, sql in fields.items())})"


def case_when(*branches: tuple[str, object], otherwise: object = "NULL") -> str:
    """Build a CASE expression that selects the first matching ``(condition, value)`` branch."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END"


def bind(body: str, /, **bindings: str) -> str:
    """Evaluate each binding once, in order, and expose it by name to later bindings and ``body``.

    SQL has no local variables, so this emulates them with the finish lambda of ``aggregate`` over
    an empty array.
    """
    for name, value in reversed(bindings.items()):
        body = f"aggregate(array(), {value}, (kept, unused) -> kept, {name} -> {body})"
    return body


def is_in(value: str, options: Iterable[str]) -> str:
    """Check whether the value equals one of the given strings; false for null."""
    return f"coalesce({value} IN ({quote_all(options)}), false)"


def trimmed(value: str) -> str:
    """Trim leading and trailing Unicode space separators."""
    return f"btrim({value}, {quote(SPACES)})"


def non_blank(value: str) -> str:
    """Check whether the string is non-empty after trimming; false for null."""
    return f"coalesce(trim(LEADING {quote(SPACES)} FROM {value}) != '', false)"


def normalise_name(value: str) -> str:
    """Trim and lowercase a name for comparison."""
    return f"lower({trimmed(value)})"


def try_parse_integer(value: str, data_type: str) -> str:
    """Parse a string as an integer of type ``data_type``; null if it is malformed or out of range."""
    return (
        rf"IF({value} RLIKE r'\A[-+]?[0-9]+\z', try_cast({value} AS {data_type}), NULL)"
    )


def is_finite(value: str) -> str:
    """Check whether a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def distinct_strings(values: str) -> str:
    """Deduplicate a string array, drop nulls and empty strings, and sort by code point."""
    return f"sort_array(array_distinct(filter({values}, entry -> entry != '')))"


def format_map_entries(mapping: str) -> str:
    """Format a string map as a sorted array of ``key=value`` strings."""
    return f"sort_array(transform(map_entries({mapping}), e -> concat(e.key, '=', e.value)))"
