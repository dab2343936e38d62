r"""Chat template for rendering turns as training text and parsing them back.

::

    [SYS]Be brief.[/SYS]
    [INST]What does <\/s> mean?[/INST]
    [ANS]The end.</s>
    [ROLE]tool[/ROLE]Any other role is named.[/TURN]

A control string inside a text or a role is escaped with a backslash after its first character, and existing backslashes
are doubled. Every control string in the output therefore comes from the template.
"""

import re
from collections.abc import Iterator

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

_ROLE_DELIMITERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANS]", "</s>"),
}
_NAME_BEGINS = "[ROLE]"
_NAME_ENDS = "[/ROLE]"
_NAMED_TURN_ENDS = "[/TURN]"

CONTROL_STRINGS = (
    *(delim for pair in _ROLE_DELIMITERS.values() for delim in pair),
    _NAME_BEGINS,
    _NAME_ENDS,
    _NAMED_TURN_ENDS,
)

_ROLE_BY_OPENING_DELIMITER = {
    opening: role for role, (opening, _) in _ROLE_DELIMITERS.items()
}
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


def render(role: str, text: str) -> tuple[str, str, str]:
    """Render a turn as its opening delimiter, escaped text and closing delimiter."""
    opening, closing = _ROLE_DELIMITERS.get(role) or (
        f"{_NAME_BEGINS}{escape(role)}{_NAME_ENDS}",
        _NAMED_TURN_ENDS,
    )
    return opening, escape(text), f"{closing}\n"


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn in a formatted text."""
    parts = _CONTROL_PATTERN.split(formatted)
    for before, delimiter, after in zip(parts[::2], parts[1::2], parts[2::2]):
        if delimiter in _ROLE_BY_OPENING_DELIMITER:
            yield _ROLE_BY_OPENING_DELIMITER[delimiter], unescape(after)
        elif delimiter == _NAME_ENDS:
            yield unescape(before), unescape(after)


def escape(text: str) -> str:
    """Escape backslashes and control strings, so that the result contains no control string."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(escaped: str) -> str:
    """Reverse :func:`escape` to recover the original text."""
    return _ESCAPE_PATTERN.sub(r"\1", escaped)
