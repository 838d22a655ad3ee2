r"""Chat template that serializes each turn as ``<turn>role``, a newline, the text, ``</turn>`` and a newline.

Within a role or text, backslashes are doubled and turn markers are escaped as ``<\turn`` and ``<\/turn``, so that
no message can close its own turn or inject another, and every message round-trips exactly.
"""

import re

TURN_START = "<turn>"
TURN_END = "</turn>\n"


def escape(text: str) -> str:
    """Escape backslashes and turn markers in the text."""
    return (
        text.replace("\\", "\\\\")
        .replace("<turn", "<\\turn")
        .replace("</turn", "<\\/turn")
    )


def unescape(escaped: str) -> str:
    """Restore the original text or role from its escaped form."""
    return re.sub(
        r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], escaped
    )


def format_header(role: str) -> str:
    """Return a turn's header: the start marker, the escaped role and a newline."""
    return TURN_START + escape(role).replace("\n", "\\n") + "\n"


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one (role, text) pair per turn."""
    turns = (
        turn.removeprefix(TURN_START).partition("\n")
        for turn in formatted.split(TURN_END)[:-1]
    )
    return [(unescape(role), unescape(text)) for role, _, text in turns]
