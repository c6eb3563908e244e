"""Chat templates that define role transitions, turn markers and text escaping."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Role:
    """A state in the template's state machine, with its turn markers, loss flag and allowed transitions."""

    opening: str
    closing: str
    followed_by: tuple[str, ...]
    loss: bool = False
    may_start: bool = False
    may_end: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Role definitions, plus fallback markers (role prefix, text prefix, text suffix) for unknown roles.

    Markers inside text are escaped with a backslash after their first character, and backslashes are
    doubled. This prevents turn injection and lets any text round-trip exactly.
    """

    roles: Mapping[str, Role]
    other_role: tuple[str, str, str]

    def __post_init__(self) -> None:
        opening_markers = [role.opening for role in self.roles.values()] + [
            self.other_role[0]
        ]
        if len(set(opening_markers)) < len(opening_markers):
            raise ValueError("every role needs an opening marker of its own")
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError("a marker has two characters or more, and no backslash")
        for left, right in product(self.markers, repeat=2):
            if (
                left != right
                and left in right
                or any(right.startswith(left[i:]) for i in range(1, len(left)))
            ):
                raise ValueError(f"the markers {left!r} and {right!r} can overlap")

    @property
    def markers(self) -> list[str]:
        role_markers = (
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        )
        return sorted({*role_markers, *self.other_role})

    def escape(self, text: Column) -> Column:
        marker_pattern = "|".join(rf"\Q{marker}\E" for marker in self.markers)
        return F.regexp_replace(text, rf"(?s)(?=\\|{marker_pattern}).", r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted_text: str) -> Iterator[tuple[str, str]]:
        """Yield the role and unescaped text of each turn in ``formatted_text``."""
        position = 0
        while position < len(formatted_text):
            for name, pattern in self._frames.items():
                if match := pattern.match(formatted_text, position):
                    yield (
                        self.unescape(match["role"]) if name is None else name
                    ), self.unescape(match["text"])
                    position = match.end()
                    break
            else:
                raise ValueError(f"no turn starts at character {position}")

    @cached_property
    def _frames(self) -> dict[str | None, re.Pattern]:
        patterns = {
            name: f"{re.escape(role.opening)}(?P<text>.*?){re.escape(role.closing)}"
            for name, role in self.roles.items()
        }
        patterns[None] = "{}(?P<role>.*?){}(?P<text>.*?){}".format(
            *map(re.escape, self.other_role)
        )
        return {
            name: re.compile(pattern, re.DOTALL) for name, pattern in patterns.items()
        }


INSTRUCT = ChatTemplate(
    roles={
        "system": Role("[SYS]", "[/SYS]", followed_by=("user",), may_start=True),
        "user": Role("[INST]", "[/INST]", followed_by=("assistant",), may_start=True),
        "assistant": Role(
            "<s>", "</s>", followed_by=("user",), loss=True, may_end=True
        ),
    },
    other_role=("[ROLE]", "[TEXT]", "[/TEXT]"),
)
