"""Parse the portal's raw text into timestamps, numbers, categories and join keys. Invalid input returns null."""

_SPACE = r"\p{IsWhite_Space}"

# Accepted formats. Spark's casts alone would also accept '2021', '3d' or 'NaN'.
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6}+)?+)?+"
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def strip(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return f"regexp_extract({text}, r'(?s)[^{_SPACE}](?:.*[^{_SPACE}])?', 0)"


def _extract_full_match(text: str, pattern: str) -> str:
    return (
        rf"nullif(regexp_extract({text}, r'^{_SPACE}*+({pattern}){_SPACE}*+\z', 1), '')"
    )


def parse_time(text: str) -> str:
    """Parse a valid ``yyyy-MM-dd`` date with an optional time of day as a ``TIMESTAMP_NTZ``."""
    return f"try_cast({_extract_full_match(text, _TIMESTAMP_PATTERN)} AS TIMESTAMP_NTZ)"


def parse_number(text: str) -> str:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    return f"nullif(nullif(try_cast({_extract_full_match(text, _NUMBER_PATTERN)} AS DOUBLE), double('inf')), double('-inf'))"


def code(text: str) -> str:
    """Uppercase and strip the text, returning null if the result is empty."""
    return f"nullif({strip(f'upper({text})')}, '')"


def category(text: str) -> str:
    """Collapse each run of whitespace to a single space and apply :func:`code`. Accents are preserved."""
    return code(f"regexp_replace({text}, r'{_SPACE}+', ' ')")


def entity_key(text: str) -> str:
    """Build a cross-source join key from a place name: apply Unicode NFKD, drop combining marks, apply :func:`code`.

    Spark SQL has no normalisation function, so this calls the ICU library that ships with Spark and stays in the JVM.
    """
    decomposed = f"java_method('com.ibm.icu.text.Normalizer', 'decompose', coalesce({text}, ''), true)"
    return code(rf"regexp_replace({decomposed}, r'\p{{M}}', '')")
