"""Select HTML elements using a small subset of CSS selectors."""

import re
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import islice

from pagemill.markup.tree import Element, DocumentIndex

_ATTRIBUTE_TEST_PATTERN = r"""([.#])([\w-]+)|\[([\w:-]+)(?:([*^$~]?=)(?:"([^"]*)"|'([^']*)'|([^\]"'\s]+)))?\]"""
_STEP_PATTERN = re.compile(
    rf"(?P<axis>\s*>\s*|\s+)(?=[a-zA-Z*.#\[])(?P<tag>[\w-]+|\*)?(?P<tests>(?:{_ATTRIBUTE_TEST_PATTERN})*)"
    r"(?::(?P<pick>first|last|nth\((?P<number>[1-9][0-9]*)\)))?"
)
# Maps each attribute operator to the regex template to search for in the attribute value.
_OPERATOR_PATTERNS = {
    "": "",
    "=": r"\A{}\Z",
    "*=": "{}",
    "^=": r"\A{}",
    "$=": r"{}\Z",
    "~=": r"(?<!\S){}(?!\S)",
}
_SHORTHANDS = {".": ("class", "~="), "#": ("id", "=")}
_PSEUDO_CLASS_POSITIONS = {None: 0, "first": 1, "last": -1}
_TAG_CACHE_SIZE = 4096


class Selector:
    """A CSS selector such as ``div.card > a[href]``, validated on construction.

    Supports tag names, ``*``, ``.class``, ``#id``, ``[name]``, ``[name=value]`` with ``=``, ``*=``,
    ``^=``, ``$=`` or ``~=``, and the descendant and child (``>``) combinators. Selectors are
    relative to the scope element: a leading ``>`` matches its children, and an empty selector
    matches the element itself. ``:first``, ``:last`` and ``:nth(2)`` select a single element from
    all matches up to that step.
    """

    def __init__(self, path: str):
        self.path = path
        self._steps = []
        remaining = f" {path}".rstrip()
        while remaining:
            step = _STEP_PATTERN.match(remaining)
            if not step:
                raise ValueError(f"Invalid selector {path!r} at {remaining.strip()!r}")
            tag = (step["tag"] or "").strip("*").lower()
            match_cache = _AttributeMatchCache(step["tests"]) if step["tests"] else None
            nth = int(step["number"] or _PSEUDO_CLASS_POSITIONS[step["pick"]])
            self._steps.append(
                (
                    _filter_children if ">" in step["axis"] else _filter_descendants,
                    tag,
                    match_cache,
                    nth,
                )
            )
            remaining = remaining[step.end() :]

    def select(self, scope: Element) -> list[Element]:
        """Return the distinct matching elements within ``scope``, in document order."""
        page = DocumentIndex(scope)
        return [page.elements[index] for index in self.find(page, 0)]

    def find(self, page: DocumentIndex, scope_index: int) -> Iterator[int]:
        """Return a lazy iterator over the indices of matches within the element at ``scope_index``."""
        if (candidates := page.candidates_by_path.get(self.path)) is None:
            candidates = page.candidates_by_path[self.path] = self._candidates(page)
        matches = iter((scope_index,))
        for axis, indices, nth in candidates:
            matches = axis(page, matches, indices)
            if nth:
                matches = (
                    islice(matches, nth - 1, nth)
                    if nth > 0
                    else iter(deque(matches, 1))
                )
        return matches

    def _candidates(self, page: DocumentIndex) -> list[tuple]:
        """Return each step's candidate element indices, pruning those with no match in the next step."""
        candidates = []
        for axis, tag, match_cache, nth in reversed(self._steps):
            indices = (
                page.places_by_tag.get(tag, ()) if tag else range(len(page.elements))
            )
            if match_cache is not None:
                indices = [
                    i for i in indices if match_cache[page.elements[i].attribute_text]
                ]
            if candidates and not nth:
                next_axis, next_indices, _ = candidates[0]
                indices = [
                    i
                    for i in indices
                    if next(next_axis(page, (i,), next_indices), None)
                ]
            candidates.insert(
                0, (axis, set(indices) if axis is _filter_children else indices, nth)
            )
        return candidates


def filter_outermost(page: DocumentIndex, places: Iterable[int]) -> Iterator[int]:
    """Given element indices in document order, yield those not nested inside another one."""
    end = 0
    for index in places:
        if index >= end:
            end = page.ends[index]
            yield index


def _filter_descendants(
    page: DocumentIndex, scopes: Iterable[int], places: list[int]
) -> Iterator[int]:
    for scope in filter_outermost(page, scopes):
        for i in range(
            bisect_right(places, scope), bisect_left(places, page.ends[scope])
        ):
            yield places[i]


def _filter_children(
    page: DocumentIndex, parents: Iterable[int], places: set[int]
) -> Iterator[int]:
    # Use a heap to keep document order: a nested parent's children may precede the outer parent's.
    heap = []
    for parent in parents:
        while heap and heap[0] <= parent:
            yield heappop(heap)
        child, end = parent + 1, page.ends[parent]
        while child < end:
            if child in places:
                heappush(heap, child)
            child = page.ends[child]
    yield from sorted(heap)


class _AttributeMatchCache(dict):
    """Cache whether a tag's attribute text matches, since pages tend to repeat the same few tags."""

    def __init__(self, attribute_selectors: str):
        self._patterns = []
        for prefix, identifier, attribute, operator, *values in re.findall(
            _ATTRIBUTE_TEST_PATTERN, attribute_selectors
        ):
            attribute, operator = _SHORTHANDS.get(prefix, (attribute.lower(), operator))
            pattern = _OPERATOR_PATTERNS[operator].format(
                re.escape(identifier or "".join(values))
            )
            self._patterns.append((attribute, re.compile(pattern, re.ASCII)))

    def __missing__(self, attribute_text: str) -> bool:
        if len(self) >= _TAG_CACHE_SIZE:
            self.clear()
        element = Element("", attribute_text)
        self[attribute_text] = all(
            (value := element.attribute(name)) is not None and pattern.search(value)
            for name, pattern in self._patterns
        )
        return self[attribute_text]
