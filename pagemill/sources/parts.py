"""Naming and parsing of the part folders and commit markers that record a table's writes."""

import re
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

_PART_NAME_PATTERN = re.compile(r"part=(\d+)-(added|whole)-[0-9a-f]+(?:-([\w.-]+))?")


class Part(NamedTuple):
    """The subfolder of one write. A full snapshot (``is_whole``) supersedes all earlier parts."""

    name: str
    number: int
    is_whole: bool
    label: str | None
    is_finished: bool


def commit_marker_name(part_name: str) -> str:
    """Return the name of the marker file that marks a part as committed."""
    return f"_finished.{part_name.removeprefix('part=')}"


def parse_parts(names: Iterable[str]) -> list[Part]:
    """Parse a table's folder listing into parts, oldest first."""
    names = set(names)
    return [
        Part(m[0], int(m[1]), m[2] == "whole", m[3], commit_marker_name(m[0]) in names)
        for m in filter(None, map(_PART_NAME_PATTERN.fullmatch, sorted(names)))
    ]


def active_parts(parts: Sequence[Part]) -> list[Part]:
    """Return the committed parts, starting from the latest full snapshot if there is one."""
    committed = [part for part in parts if part.is_finished]
    return committed[
        max((i for i, part in enumerate(committed) if part.is_whole), default=0) :
    ]


def next_part_number(parts: Sequence[Part]) -> int:
    """Return the sequence number for the next write."""
    return 1 + max((part.number for part in parts), default=0)


def next_part(parts: Sequence[Part], is_whole: bool, label: str | None) -> Part:
    """Build the metadata for the next part as it will appear once committed."""
    number = next_part_number(parts)
    part_type = "whole" if is_whole else "added"
    name = f"part={number:08}-{part_type}-{uuid.uuid4().hex[:8]}{f'-{label}' if label else ''}"
    if not _PART_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
        )
    return Part(name, number, is_whole, label, is_finished=True)
