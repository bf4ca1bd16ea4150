"""The items of a list in a JSON file of any size, read block by block inside a task."""

from __future__ import annotations

import io
import json
import re
from collections.abc import Iterator
from typing import BinaryIO

from packhouse.sources.filesystem import BLOCK_BYTES

_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")
# An error or an end this close to the end of a block may come from the cut alone.
_TRUNCATION_MARGIN = 16


def iter_list_items(
    stream: BinaryIO, member: str, block_size: int = BLOCK_BYTES
) -> Iterator[str]:
    """The text of each item of the list ``member`` of a file that is one JSON object.

    Only a block and one item are in memory at a time. A ``ValueError`` follows the items read so
    far unless the file is complete, standard JSON in UTF-8 that has such a list exactly once.
    """
    text = _JsonBuffer(io.TextIOWrapper(stream, "utf-8", newline=""), block_size)
    n_lists = 0
    for _ in text.entries("{", "}"):
        key = json.loads(text.value())
        if not (isinstance(key, str) and text.takes(":")):
            raise ValueError("malformed member")
        if key == member:
            n_lists += 1
            yield from (text.value() for _ in text.entries("[", "]"))
        else:
            text.value()
    if text.peek() or n_lists != 1:
        raise ValueError(f"not one object with one list of {member}")


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


class _JsonBuffer:
    """A window that moves over a JSON text."""

    def __init__(self, source: io.TextIOBase, block_size: int):
        self.source = source
        self.block_size = block_size
        self.held = ""
        self.place = 0
        # Values are only checked and measured here, so numbers are not converted.
        self.decoder = json.JSONDecoder(
            parse_int=len, parse_float=len, parse_constant=_reject_constant
        )

    def read_on(self) -> bool:
        block = self.source.read(max(self.block_size, len(self.held) - self.place))
        self.held, self.place = self.held[self.place :] + block, 0
        return bool(block)

    def peek(self) -> str:
        """The next character that is not white space; none at the end."""
        while True:
            self.place = _WHITESPACE_PATTERN.match(self.held, self.place).end()
            if self.place < len(self.held) or not self.read_on():
                return self.held[self.place : self.place + 1]

    def takes(self, mark: str) -> bool:
        is_next = self.peek() == mark
        self.place += is_next
        return is_next

    def entries(self, opening: str, closing: str) -> Iterator[None]:
        """Stop before each entry of a list or an object, for the caller to read it."""
        if not self.takes(opening):
            raise ValueError(f"{opening} expected")
        is_first = True
        while not self.takes(closing):
            if not (is_first or self.takes(",")):
                raise ValueError("comma expected")
            is_first = False
            yield

    def value(self) -> str:
        self.peek()
        while True:
            try:
                length = self.decoder.raw_decode(self.held, self.place)[1] - self.place
            except json.JSONDecodeError as error:
                is_cut = (
                    error.pos + _TRUNCATION_MARGIN > len(self.held)
                    or self.held[error.pos] == '"'
                )
                if is_cut and self.read_on():
                    continue
                raise
            except RecursionError as error:
                raise ValueError("nested too deeply") from error
            if (
                self.place + length + _TRUNCATION_MARGIN < len(self.held)
                or not self.read_on()
            ):
                self.place += length
                return self.held[self.place - length : self.place]
