"""A chat template that round-trips losslessly for any message content.

A turn is rendered as ``<turn>``, the role, a newline, the text, ``</turn>`` and a newline.
In roles and texts, backslashes are doubled and a backslash is inserted after the ``<`` of either
tag, so content cannot close its turn or open another. Newlines in roles are also escaped.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(r"<turn>((?:\\.|[^\\\n])*+)\n(.*?)</turn>\n", re.DOTALL)


class Message(NamedTuple):
    """One turn of a conversation."""

    role: str
    text: str


def escape(text: str) -> str:
    """Escape backslashes and turn tags so that ``text`` can be embedded in a turn."""
    return (
        text.replace("\\", "\\\\")
        .replace("<turn>", "<\\turn>")
        .replace("</turn>", "<\\/turn>")
    )


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def render_turns(messages: Sequence[Message]) -> str:
    """Render a conversation as a string of tagged turns."""
    return "".join(
        f"<turn>{escape(role).replace('\n', '\\\n')}\n{escape(text)}</turn>\n"
        for role, text in messages
    )


def parse_turns(rendered: str) -> list[Message]:
    """Parse the output of ``render_turns`` back into messages."""
    messages, pos = [], 0
    while pos < len(rendered):
        turn_match = _TURN_PATTERN.match(rendered, pos)
        if not turn_match:
            raise ValueError(f"no turn starts at character {pos}")
        messages.append(Message(*map(unescape, turn_match.groups())))
        pos = turn_match.end()
    return messages
