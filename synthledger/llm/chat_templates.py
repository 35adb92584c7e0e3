"""Reversible chat templates that delimit each turn with control tokens.

Control tokens inside message text are escaped with a backslash after their first character, so a
tokenizer cannot mistake them for delimiters. A token that already has backslashes in that position
gets one more, which makes the escaping reversible. All other text is unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote


class Message(NamedTuple):
    """One turn of a conversation."""

    role: str
    text: str


class ControlTokenTemplate:
    """Render `start`, then each message using its `by_role` format, falling back to `turn`.

    Each format must contain `{text}` followed by one of the `controls`. `turn` also contains
    `{role}`, which is URL-encoded so that any role name is safe.
    """

    def __init__(
        self,
        controls: Sequence[str],
        turn: str,
        by_role: Mapping[str, str] | None = None,
        start: str = "",
    ) -> None:
        self._turn = turn
        self._by_role = dict(by_role or {})
        self._start = start
        self._openers = {control[0] for control in controls}
        if any(
            char in control[1:]
            for control in controls
            for char in {"\\", *self._openers}
        ):
            raise ValueError(
                "a control string must hold no backslash and no start of another"
            )
        formats = [*self._by_role.items(), (None, turn)]
        for _, layout in formats:
            if not any(
                control in layout.partition("{text}")[2] for control in controls
            ):
                raise ValueError(f"no control string ends the text in {layout!r}")

        def compile_escape_pattern(escape: str) -> re.Pattern:
            parts = (
                (re.escape(control[0]), re.escape(control[1:])) for control in controls
            )
            return re.compile(
                "|".join(rf"{head}{escape}(?=\\*+{tail})" for head, tail in parts)
            )

        self._to_escape = compile_escape_pattern("")
        self._to_unescape = compile_escape_pattern(r"\\")
        self._readers = [
            (role, _compile_turn_pattern(layout)) for role, layout in formats
        ]

    def __call__(self, messages: Sequence[Message]) -> str:
        return self._start + "".join(map(self._marked, messages))

    def escape(self, text: str) -> str:
        """Escape all control tokens in `text`."""
        if not any(char in text for char in self._openers):
            return text
        return self._to_escape.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        """Reverse `escape` and return the original text."""
        return self._to_unescape.sub(lambda match: match[0][0], text)

    def parse(self, output: str) -> list[Message]:
        """Parse rendered output back into its original messages."""
        if not output.startswith(self._start):
            raise ValueError(f"the output does not begin with {self._start!r}")
        messages, offset = [], len(self._start)
        while offset < len(output):
            message, offset = self._read_turn(output, offset)
            messages.append(message)
        return messages

    def _marked(self, message: Message) -> str:
        text = self.escape(message.text)
        if message.role in self._by_role:
            return self._by_role[message.role].format(text=text)
        return self._turn.format(role=quote(message.role, safe=""), text=text)

    def _read_turn(self, output: str, offset: int) -> tuple[Message, int]:
        for role, pattern in self._readers:
            if match := pattern.match(output, offset):
                role_name = unquote(match["role"]) if role is None else role
                return Message(role_name, self.unescape(match["text"])), match.end()
        raise ValueError(f"no turn begins at character {offset}")


def _compile_turn_pattern(layout: str) -> re.Pattern:
    pattern = re.escape(layout).replace(r"\{role\}", r"(?P<role>[\w.~%-]*)")
    return re.compile(pattern.replace(r"\{text\}", "(?P<text>.*?)"), re.DOTALL)


INSTRUCT = ControlTokenTemplate(
    controls=("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]"),
    turn="[ROLE]{role} {text} [/ROLE]",
    by_role={"user": "[INST] {text} [/INST]", "assistant": " {text}</s>"},
    start="<s>",
)
CHATML = ControlTokenTemplate(
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    turn="<|im_start|>{role}\n{text}<|im_end|>\n",
)
