"""Chat templates that render a list of turns as a single training text."""

import re
from collections.abc import Sequence
from typing import NamedTuple, Protocol


class Turn(NamedTuple):
    """The role and text of a single chat message."""

    role: str
    text: str


class ChatTemplate(Protocol):
    """Interface required by the formatter, which otherwise treats a template as a black box."""

    def escape(self, text: str) -> str:
        """Escape the template's special tokens in ``text``."""

    def render(self, turns: Sequence[Turn]) -> str:
        """Render a conversation of one or more turns whose text is already escaped."""


class InstructTemplate:
    """A template that wraps each turn in its role's special tokens and can parse its own output.

    A special token in the text is escaped with a backslash after its first character. Tokens that
    already look escaped get one more, so escaping is reversible. All other text is unchanged.
    """

    BEGIN = "<s>"
    MARKS = {
        "system": ("[SYSTEM]", "[/SYSTEM]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    }
    # Tokens for custom roles: before the role name, between the name and text, and after the text.
    OTHER_MARKS = ("[ROLE]", "[TEXT]", "[/TEXT]")

    def __init__(self):
        tokens = [
            self.BEGIN,
            *self.OTHER_MARKS,
            *(t for pair in self.MARKS.values() for t in pair),
        ]

        def compile_token_pattern(backslashes: str) -> re.Pattern:
            patterns = (
                re.escape(token[0]) + backslashes + re.escape(token[1:])
                for token in tokens
            )
            return re.compile(f"({'|'.join(patterns)})")

        self._mark, self._unsafe, self._escaped = map(
            compile_token_pattern, ("", r"\\*", r"\\+")
        )
        self._roles = {prefix: role for role, (prefix, _) in self.MARKS.items()}

    def escape(self, text: str) -> str:
        """Escape all special tokens in ``text``."""
        return self._unsafe.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)

    def unescape(self, text: str) -> str:
        """Restore text that was escaped by ``escape``."""
        return self._escaped.sub(lambda match: match[0][0] + match[0][2:], text)

    def render(self, turns: Sequence[Turn]) -> str:
        """Render the ``BEGIN`` token, followed by each turn wrapped in its role's tokens."""
        role_start, text_start, text_end = self.OTHER_MARKS
        parts = [self.BEGIN]
        for role, text in turns:
            prefix, suffix = self.MARKS.get(role) or (
                role_start + self.escape(role) + text_start,
                text_end,
            )
            parts += (prefix, text, suffix)
        return "".join(parts)

    def parse(self, rendered: str) -> list[Turn]:
        """Parse rendered text into unescaped turns."""
        _, *parts = self._mark.split(rendered)
        turns, previous = [], ""
        for token, content in zip(
            parts[::2], map(self.unescape, parts[1::2]), strict=True
        ):
            if token in self._roles:
                turns.append(Turn(self._roles[token], content))
            elif token == self.OTHER_MARKS[1]:
                turns.append(Turn(previous, content))
            previous = content
        return turns
