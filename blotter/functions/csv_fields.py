"""CSV field parsing and type conversion. All functions take and return SQL expression strings."""

from blotter.functions.calendar import parse_timestamp

_INTEGER_PATTERN = r"r'^ *[+-]?\d+(?:\.0+)? *\z'"
_DECIMAL_PATTERN = r"r'^ *[+-]?\d+(?:\.\d+)? *\z'"
_SCIENTIFIC_PATTERN = r"r'^ *[+-]?\d+(?:\.\d+)?[eE][+-]?\d+ *\z'"


def is_blank(expr: str) -> str:
    """Check whether the value is empty or contains only spaces."""
    return f"ltrim({expr}) = ''"


def unquote_field(field: str, skip_leading_spaces: bool = False) -> str:
    """Remove CSV quoting from a field. If ``skip_leading_spaces`` is set, left-trim unquoted fields."""
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    plain = f"ltrim({field})" if skip_leading_spaces else field
    return f"""IF(startswith({field}, '"'), {unquoted}, {plain})"""


def normalize_header(header: str) -> str:
    """Lowercase a header and replace its spaces with underscores."""
    return f"replace(lower({header}), ' ', '_')"


def is_boolean(expr: str) -> str:
    """Check whether the value is ``true`` or ``false``, ignoring case and surrounding spaces."""
    return f"lower(trim({expr})) IN ('true', 'false')"


def is_number(expr: str) -> str:
    """Check whether the value is a decimal with optional sign and fraction, ignoring surrounding spaces."""
    return f"{expr} RLIKE {_DECIMAL_PATTERN}"


def has_exponent(expr: str) -> str:
    """Check whether the value uses scientific notation, such as ``1.17e6``, which ``parse_value`` rejects."""
    return f"{expr} RLIKE {_SCIENTIFIC_PATTERN}"


def parse_value(expr: str, data_type: str) -> str:
    """Parse a string as ``data_type``; null if empty, malformed or out of range. ``007`` and ``7.0`` are integers."""
    match data_type:
        case "string":
            return f"nullif({expr}, '')"
        case "timestamp_ntz":
            return parse_timestamp(expr)
        case "boolean":
            return f"IF({is_boolean(expr)}, try_cast({expr} AS boolean), NULL)"
        case "int" | "bigint":
            integer_part = f"try_cast(substring_index({expr}, '.', 1) AS {data_type})"
            return f"IF({expr} RLIKE {_INTEGER_PATTERN}, {integer_part}, NULL)"
        case "double":
            value = f"try_cast({expr} AS double)"
            is_finite = f"octet_length({expr}) < 300 OR abs({value}) < double('inf')"
            return f"IF({is_number(expr)} AND ({is_finite}), {value}, NULL)"
    raise ValueError(f"CSV fields cannot be read as {data_type}.")
