"""What each job returns, stated a second time in plain DuckDB SQL so that the tests can compare the two.

The statements are written for clarity, not for scale. They read the input tables by name and may read one another
by file name. :func:`statement` joins a file and those it reads into one query, and spells out the text rules below,
which the files call as ``as_time(column)``, ``as_entity(column)`` and so on.
"""

import re
from functools import cache
from importlib.resources import files

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
)
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

# DuckDB has no NFKD, so the compatibility characters that occur in place names are listed.
_COMPATIBILITY_FORMS = {
    "\N{LATIN SMALL LIGATURE FI}": "fi",
    "\N{LATIN SMALL LIGATURE FL}": "fl",
    "\xa0": " ",
}


def _strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _normalize_code(text: str) -> str:
    return f"nullif(upper({_strip_whitespace(text)}), '')"


def _normalize_category(text: str) -> str:
    return _normalize_code(
        f"regexp_replace({text}, '{_WHITESPACE_PATTERN}+', ' ', 'g')"
    )


def _normalize_entity(text: str) -> str:
    for character, letters in _COMPATIBILITY_FORMS.items():
        text = f"replace({text}, chr({ord(character)}), '{letters}')"
    return _normalize_code(f"strip_accents({text})")


def _parse_timestamp(text: str) -> str:
    return f"CASE WHEN regexp_full_match({_strip_whitespace(text)}, '{_TIMESTAMP_PATTERN}') THEN try_cast({_strip_whitespace(text)} AS TIMESTAMP) END"


def _parse_number(text: str) -> str:
    number = f"try_cast({_strip_whitespace(text)} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({_strip_whitespace(text)}, '{_NUMBER_PATTERN}') AND isfinite({number}) THEN {number} END"


_TEXT_RULES = {
    "code": _normalize_code,
    "category": _normalize_category,
    "entity": _normalize_entity,
    "time": _parse_timestamp,
    "number": _parse_number,
}


@cache
def names() -> tuple[str, ...]:
    """The names of all statements: jobs, and steps that several jobs share."""
    return tuple(
        sorted(
            item.name[:-4]
            for item in files(__name__).iterdir()
            if item.name.endswith(".sql")
        )
    )


def render_query(name: str) -> str:
    """The named statement as one self-contained query."""
    steps: dict[str, str] = {}

    def include(step: str) -> None:
        text = files(__name__).joinpath(f"{step}.sql").read_text(encoding="utf-8")
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text):
            if source in names() and source not in steps:
                include(source)
        steps[step] = re.sub(
            r"\bas_(\w+)\((\w+)\)", lambda call: _TEXT_RULES[call[1]](call[2]), text
        )

    include(name)
    definitions = ",\n".join(
        f"{step} AS MATERIALIZED (\n{text})" for step, text in steps.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
