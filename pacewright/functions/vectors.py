"""Parse, validate and format vectors: comma-separated decimals, optionally in square brackets."""

# The pattern only checks allowed characters and brackets; the cast to double validates each number.
# Digits are spelled out because the JVM matches a plain character list faster than a range.
_VECTOR_CHARS_PATTERN = "[-+.,0123456789eE ]*+"
_VECTOR_PATTERN = rf"\A(?:{_VECTOR_CHARS_PATTERN}| *+\[{_VECTOR_CHARS_PATTERN}\] *+)\z"


def parse_vector(text: str) -> str:
    """Text as ``array<double>``. Check the result with :func:`is_vector` before using it."""
    elements = f"split(replace(replace({text}, '['), ']'), ',')"
    return f"CASE WHEN {text} RLIKE r'{_VECTOR_PATTERN}' THEN try_cast({elements} AS array<double>) END"


def is_vector(values: str, length: int | str | None = None) -> str:
    """Check that an array has only finite values, and ``length`` of them if given. Never null."""
    # array_contains is null for an array that holds a null, and NaN sorts above infinity.
    checks = [
        f"NOT array_contains({values}, double('-Infinity'))",
        f"array_max({values}) < double('Infinity')",
    ]
    if length is not None:
        checks.append(f"size({values}) = {length}")
    return f"(({' AND '.join(checks)}) IS TRUE)"


def is_plain_vector(text: str, length: int) -> str:
    """Check for exactly ``length`` short decimals without parsing: a fast, sufficient-only test."""
    decimal_pattern = r"-?\d{1,99}+\.\d++"
    return rf"({text} RLIKE r'\A(?:{decimal_pattern},){{{length - 1}}}+{decimal_pattern}\z') IS TRUE"


def format_vector(values: str) -> str:
    """Format an array as unbracketed text that round-trips exactly; null if any element is null."""
    text = f"array_join(cast({values} AS array<string>), ',')"
    return f"CASE WHEN forall({values}, number -> number IS NOT NULL) THEN {text} END"
