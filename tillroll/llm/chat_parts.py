"""Renders the typed parts of chat turns as a single text with placeholders, and parses it back.

A turn consists of ``<|im_start|>role``, a newline, the content, ``<|im_end|>`` and a newline. Every
special token begins with ``<|``. Within content, ``<`` followed by zero or more backslashes and
``|`` is escaped with one extra backslash, so content cannot inject a special token and round-trips
exactly. Roles are percent-encoded for the same reason.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
IMAGE, AUDIO = "<|image|>", "<|audio|>"
DOCUMENT_START = "<|document_start|>"
DOCUMENT_END = "<|document_end|>"

_CONTROL_PREFIX_PATTERN = re.compile(r"<(\\*+\|)")
_ESCAPED_PREFIX_PATTERN = re.compile(r"<\\(\\*+\|)")


@dataclass(frozen=True)
class ChatTemplate:
    """Configures which roles are trained on and how many tokens each placeholder expands to.

    An image uses one token per square patch of side ``patch_pixels``, capped at
    ``max_image_tokens``. The cap is also used when the image size is unknown. Audio of unknown
    duration is assumed to last ``default_audio_seconds``.
    """

    trained_roles: Sequence[str] = ("assistant",)
    patch_pixels: int = 28
    max_image_tokens: int = 1024
    audio_tokens_per_second: float = 25
    default_audio_seconds: float = 30


class ConversationRenderer:
    """A visitor that renders the turns of one conversation in order.

    ``loss_spans`` holds the (start, end) of text from trained roles, and ``attachments`` the (type,
    uri, start, n_tokens) of each placeholder. Offsets are code points in ``text``. ``n_tokens``
    counts each special token as one token and each placeholder at its expanded size.
    """

    def __init__(
        self, template: ChatTemplate, count_tokens: Callable[[str], int]
    ) -> None:
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[tuple] = []
        self.n_tokens = 0
        self._template = template
        self._count_tokens = count_tokens
        self._written, self._length = [], 0
        self._pending, self._trained = [], False

    @property
    def text(self) -> str:
        return "".join(self._written)

    def add_turn(self, role: str, parts: Sequence[dict | None] | None) -> None:
        self._write(TURN_START, 1)
        self._write(header := f"{quote(role)}\n", self._count_tokens(header))
        self._visit_all(parts, trained=role in self._template.trained_roles)
        self._write(f"{TURN_END}\n", 2)

    def visit(self, part: dict) -> None:
        """Dispatch on the part's type, treating unknown types as text."""
        getattr(self, f"visit_{part['type']}", self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        # Buffer adjacent texts and escape them together, as a special token could span two parts.
        self._pending.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        n_tokens = self._template.max_image_tokens
        dimensions = (part["width"], part["height"])
        if all(dim and dim > 0 for dim in dimensions):
            patch_counts = (
                math.ceil(dim / self._template.patch_pixels) for dim in dimensions
            )
            n_tokens = min(n_tokens, math.prod(patch_counts))
        self._attach(part, IMAGE, n_tokens)

    def visit_audio(self, part: dict) -> None:
        has_duration = part["seconds"] is not None and 0 < part["seconds"] < math.inf
        seconds = (
            part["seconds"] if has_duration else self._template.default_audio_seconds
        )
        self._attach(
            part, AUDIO, math.ceil(seconds * self._template.audio_tokens_per_second)
        )

    def visit_document(self, part: dict) -> None:
        """Render a delimited document, excluded from the loss. Its token count covers all pages."""
        self._attach(part, DOCUMENT_START, 1)
        index = len(self.attachments) - 1
        tokens_before = self.n_tokens - 1
        self._visit_all(
            [part | {"type": "text"}, *(part.get("pages") or [])], trained=False
        )
        self._write(DOCUMENT_END, 1)
        self.attachments[index] = (
            *self.attachments[index][:3],
            self.n_tokens - tokens_before,
        )

    def _visit_all(self, parts: Sequence[dict | None] | None, trained: bool) -> None:
        previous_trained, self._trained = self._trained, trained
        for part in filter(None, parts or []):
            self.visit(part)
        self._flush_text()
        self._trained = previous_trained

    def _attach(self, part: dict, placeholder: str, n_tokens: int) -> None:
        self._flush_text()
        self.attachments.append((part["type"], part["uri"], self._length, n_tokens))
        self._write(placeholder, n_tokens)

    def _flush_text(self) -> None:
        text, self._pending = escape("".join(self._pending)), []
        if text:
            if self._trained:
                self.loss_spans.append((self._length, self._length + len(text)))
            self._write(text, self._count_tokens(text))

    def _write(self, text: str, n_tokens: int) -> None:
        self._written.append(text)
        self._length += len(text)
        self.n_tokens += n_tokens


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped content of each turn. Placeholders remain in the content."""
    for turn in formatted_text.split(TURN_START)[1:]:
        role, _, content = turn.removesuffix(f"{TURN_END}\n").partition("\n")
        yield unquote(role), unescape(content)


def escape(text: str) -> str:
    return _CONTROL_PREFIX_PATTERN.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED_PREFIX_PATTERN.sub(r"<\1", text)
