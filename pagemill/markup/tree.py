"""Parse an HTML page into a tree, with browser-style error recovery.

Supported: implied ``html``, ``head``, ``body`` and ``tbody``; implied end tags; unmatched end tags;
unclosed or misnested formatting tags; misplaced content in a table; scripts, comments and
truncated pages. Not supported: framesets.

Nesting depth is unlimited. Open elements are indexed by tag, so checking whether a tag closes one
of them takes constant time regardless of depth.
"""

import re
from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from html import unescape
from html.entities import html5
from itertools import chain, count, pairwise
from operator import attrgetter


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the parsing section of the HTML standard.
_VOID = _tag_set("area base br col embed hr img input link meta param source track wbr")
_METADATA = _tag_set("base link meta script style title")
_FORMATTING = _tag_set("a b big code em font i nobr s small strike strong tt u")
_HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
_BLOCKS = _HEADINGS | _tag_set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form header hgroup hr li listing main menu nav ol p pre search section "
    "summary table ul"
)
_CELLS = _tag_set("td th")
_ROW_GROUPS = _tag_set("tbody tfoot thead")
_TABLE_PARTS = _CELLS | _ROW_GROUPS | _tag_set("caption tr")
_TABLE_CONTAINERS = _ROW_GROUPS | _tag_set("table tr")
_ALLOWED_IN_TABLE_CONTAINER = _TABLE_PARTS | _tag_set(
    "col colgroup form script style template"
)
_TABLE_SCOPE = _tag_set("html table template")
_SCOPE = _TABLE_SCOPE | _CELLS | _tag_set("applet caption marquee object")
_SPECIAL = (
    _BLOCKS | _SCOPE | _TABLE_PARTS | _tag_set("body button head noscript select")
)

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_LIST_ITEM_SCOPE = _SPECIAL - _tag_set("address div p")
_IMPLIED_END_TAGS = {
    "li": (_tag_set("li"), _LIST_ITEM_SCOPE),
    "tr": (_tag_set("tr"), _TABLE_SCOPE),
    "table": (_tag_set("table"), _SCOPE),
    "option": (_tag_set("option"), _SPECIAL),
    "button": (_tag_set("button"), _SCOPE),
    **dict.fromkeys(("dd", "dt"), (_tag_set("dd dt"), _LIST_ITEM_SCOPE)),
    **dict.fromkeys(_HEADINGS, (_HEADINGS, _SPECIAL)),
    **dict.fromkeys(_CELLS, (_CELLS, _TABLE_SCOPE)),
    **dict.fromkeys(_ROW_GROUPS, (_ROW_GROUPS, _TABLE_SCOPE)),
}
# End tag -> scope boundaries that stop the search for its open element.
_END_TAG_SCOPES = {
    **dict.fromkeys(_SPECIAL, _SCOPE),
    **dict.fromkeys(_TABLE_PARTS | {"table"}, _TABLE_SCOPE),
    "li": _SCOPE | _tag_set("ol ul"),
}
# Limits from the standard's adoption agency algorithm: how many blocks are moved out of a misnested
# formatting element, and how many ancestors of each block are checked for formatting to reopen.
_MOVED_BLOCKS, _REOPENED_ELEMENTS = 8, 3
_RANK = attrgetter("rank")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+))*+"""
_TOKEN = re.compile(
    rf"""((?:[^<]++|<(?![a-z/!?]))*+)                          # text, followed by one of:
    (?: <(script|style|title|textarea|iframe|xmp|noembed|noframes)(?=[\s/>])({_ATTRIBUTES})>
        ((?:[^<]++|<(?!/\2[\s/>]))*+)(?:</[^>]*>?)?            # an element that holds only text
      | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>                  # a start or end tag
      | <!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?/][^>]*>?            # a comment or declaration
      | .* )                                                   # a cut-off tag, or the end
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z0-9]++(?:;|(?!=)))")

# Python rejects very long digit strings in int(), and no valid code point is that long anyway.
_OVERLONG_ENTITY = re.compile(r"&#[0-9]{100,};?")


class Element:
    """An HTML element whose ``children`` are elements and text nodes (``str``)."""

    __slots__ = ("tag", "attribute_text", "children", "rank")

    def __init__(self, tag: str, attribute_text: str = "", rank: int = 0):
        self.tag = tag
        self.attribute_text = attribute_text
        self.children: list[Element | str] = []
        # Invariant during parsing: an open element's rank is never lower than its ancestors'.
        self.rank = rank

    def attribute_names(self) -> list[str]:
        """Return the attribute names in lowercase."""
        return [name.lower() for name, *_ in _ATTRIBUTE.findall(self.attribute_text)]

    def attribute(self, name: str) -> str | None:
        """Return an attribute's decoded value, leaving queries like ``?a=1&copy=2`` intact."""
        for attr_name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
            self.attribute_text
        ):
            if attr_name.lower() == name:
                value = double_quoted or single_quoted or unquoted
                return _ENTITY.sub(_decode_entity, value) if "&" in value else value
        return None

    def descendants(self) -> list["Element"]:
        """Return the descendant elements in document order."""
        return DocumentIndex(self).elements[1:]

    def text_nodes(self) -> list[str]:
        """Return the descendant text nodes in document order."""
        return DocumentIndex(self).texts


class DocumentIndex:
    """An index of a subtree's ``elements`` and ``texts`` in document order.

    An element's position (``place``) is its index in ``elements``; the root is at 0. Its
    descendants form a contiguous range of these lists, so one traversal serves all items and fields
    of a page, however they are nested. As in a browser, a ``template`` has no descendants.
    """

    def __init__(self, root: Element):
        elements, texts = self.elements, self.texts = [root], []
        ends, text_starts, text_ends = self.ends, self._text_starts, self._text_ends = (
            {},
            [0],
            {},
        )
        positions_by_tag = self.places_by_tag = defaultdict(list)
        self.candidates_by_path: dict[str, list] = {}
        stack = [(0, iter(root.children))]
        while stack:
            position, child_iter = stack[-1]
            for node in child_iter:
                if type(node) is str:
                    texts.append(node)
                    continue
                positions_by_tag[node.tag].append(child_position := len(elements))
                elements.append(node)
                text_starts.append(len(texts))
                children = node.children if node.tag != "template" else ()
                if children and (len(children) > 1 or type(children[0]) is not str):
                    stack.append((child_position, iter(children)))
                    break
                texts += children
                ends[child_position], text_ends[child_position] = (
                    child_position + 1,
                    len(texts),
                )
            else:
                ends[position], text_ends[position] = len(elements), len(texts)
                stack.pop()

    def text_nodes(self, position: int) -> list[str]:
        """Return the text nodes inside the element at ``position``."""
        return self.texts[self._text_starts[position] : self._text_ends[position]]

    def first_text(self, position: int) -> str | None:
        """Return the first text node inside the element at ``position``, if any."""
        start = self._text_starts[position]
        return self.texts[start] if start < self._text_ends[position] else None


def _decode_entity(match: re.Match) -> str:
    return unescape(match[0]) if match[1][0] == "#" or match[1] in html5 else match[0]


def parse(markup: str) -> Element:
    """Parse HTML and return the document node. Never raises on malformed input."""
    builder = _TreeBuilder()
    if "\r" in markup:
        markup = markup.replace("\r\n", "\n").replace("\r", "\n")
    tokens = _TOKEN.findall(
        _OVERLONG_ENTITY.sub("\ufffd", markup.removeprefix("\ufeff"))
    )
    for (
        text,
        leaf_tag,
        leaf_attributes,
        leaf_text,
        end_slash,
        tag,
        attribute_text,
    ) in tokens:
        if text:
            builder.text(unescape(text))
        if end_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attribute_text)
        elif leaf_tag:
            builder.leaf(leaf_tag.lower(), leaf_attributes, leaf_text)
    for tag, attribute_texts in builder.frame_attributes.items():
        builder.frame[tag].attribute_text = " ".join(attribute_texts)
    return builder.document


class _TreeBuilder:
    def __init__(self) -> None:
        self.document, html, head, body = map(Element, ("", "html", "head", "body"))
        self.document.children, html.children = [html], [head, body]
        self.frame = {"html": html, "head": head, "body": body}
        self.frame_attributes: dict[str, list[str]] = defaultdict(list)
        self.body_content = body.children
        self.open = [html, body]
        self.open_by_tag: dict[str, list[Element]] = defaultdict(list)
        # Formatting elements implicitly closed by another tag; reopened at the next inline content.
        self.interrupted: dict[str, deque[Element]] = {}
        self.interruptions = count(-1, -1)

    def text(self, text: str) -> None:
        if not self.body_content:
            text = text.lstrip(" \t\n\f")
        if not text:
            return
        if self.open[-1].tag in _TABLE_CONTAINERS and not text.strip(" \t\n\f"):
            self.open[-1].children.append(text)
            return
        if self.interrupted:
            self._resume_formatting()
        self._insert(self.open[-1], text)

    def leaf(self, tag: str, attribute_text: str, text: str = "") -> None:
        element = Element(tag, attribute_text)
        if text:
            element.children.append(
                unescape(text) if tag in ("title", "textarea") else text
            )
        if tag in _METADATA and not self.body_content:
            self.frame["head"].children.append(element)
        else:
            self._insert(self.open[-1], element, tag)

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in self.frame:
            self.frame_attributes[tag].append(attribute_text)
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(self._find(*_IMPLIED_END_TAGS[tag]))
        if tag in _BLOCKS:
            self._close(self._find(("p",), _SPECIAL))
        elif tag in _TABLE_PARTS:
            container = self._find(
                ("table",) if tag == "caption" else _TABLE_CONTAINERS, _TABLE_SCOPE
            )
            if not container:
                return
            self._pop_above(container)
            if self.open[-1].tag == "table" and (tag == "tr" or tag in _CELLS):
                self._push("tbody")
            if self.open[-1].tag in _ROW_GROUPS and tag in _CELLS:
                self._push("tr")
        else:
            if tag == "a":
                self._end_formatting(tag)
            if self.interrupted:
                self._resume_formatting()
        is_void = tag in _VOID or (
            tag == "form" and self.open[-1].tag in _TABLE_CONTAINERS
        )
        if is_void or (attribute_text.endswith("/") and self._is_foreign(tag)):
            self.leaf(tag, attribute_text)
        else:
            self._push(tag, attribute_text)

    def end(self, tag: str) -> None:
        if tag in self.frame:
            return
        if self.open[-1].tag == tag and not self.interrupted:
            self.open_by_tag[self.open.pop().tag].pop()
        elif tag in _FORMATTING:
            self._end_formatting(tag)
        else:
            tags = _HEADINGS if tag in _HEADINGS else (tag,)
            element = self._find(tags, _END_TAG_SCOPES.get(tag, _SPECIAL))
            self._close(element)
            if not element and tag in ("p", "br"):
                self.leaf(tag, "")

    def _push(self, tag: str, attribute_text: str = "") -> None:
        parent = self.open[-1]
        element = Element(tag, attribute_text, parent.rank + 1)
        self._insert(parent, element, tag)
        self.open.append(element)
        self.open_by_tag[tag].append(element)

    def _insert(self, parent: Element, node: Element | str, tag: str = "") -> None:
        """Append a node to ``parent``; foster-parent misplaced table content before the table."""
        if parent.tag not in _TABLE_CONTAINERS or tag in _ALLOWED_IN_TABLE_CONTAINER:
            parent.children.append(node)
            return
        siblings = self.open[self._depth_of(self.open_by_tag["table"][-1]) - 1].children
        if not tag and len(siblings) > 1 and type(siblings[-2]) is str:
            # Pop first: CPython extends a string in place only if nothing else references it.
            merged_text = siblings.pop(-2)
            merged_text += node
            node = merged_text
        siblings.insert(-1, node)

    def _find(self, tags, boundary_tags) -> Element | None:
        """Return the innermost open element in ``tags``, unless a boundary is open inside it."""
        innermost = None
        for tag in tags:
            if (stack := self.open_by_tag.get(tag)) and (
                not innermost or stack[-1].rank > innermost.rank
            ):
                innermost = stack[-1]
        boundary = (
            innermost
            and innermost is not self.open[-1]
            and self._find(boundary_tags, ())
        )
        return None if boundary and boundary.rank > innermost.rank else innermost

    def _depth_of(self, element: Element) -> int:
        return self.open.index(element, bisect_left(self.open, element.rank, key=_RANK))

    def _is_foreign(self, tag: str) -> bool:
        return tag in ("svg", "math") or bool(self._find(("svg", "math"), _SPECIAL))

    def _pop_above(self, element: Element) -> list[Element]:
        popped = []
        while self.open[-1] is not element:
            popped.append(self.open_by_tag[self.open.pop().tag].pop())
        return popped

    def _close(self, element: Element | None) -> None:
        if not element:
            return
        descendants = self._pop_above(element)
        self._pop_above(self.open[-2])
        if any(closed.tag in _SCOPE for closed in (element, *descendants)):
            self.interrupted.clear()
            return
        for closed in descendants:
            if closed.tag in _FORMATTING:
                closed.rank = next(self.interruptions)
                self.interrupted.setdefault(closed.tag, deque()).appendleft(closed)

    def _resume_formatting(self) -> None:
        outermost_first = sorted(chain(*self.interrupted.values()), key=_RANK)
        pending = [(element.tag, element.attribute_text) for element in outermost_first]
        self.interrupted.clear()
        remaining = Counter(pending)
        for start_tag in pending:
            # Browsers keep only the last three identical formatting elements.
            if remaining[start_tag] <= 3:
                self._push(*start_tag)
            remaining[start_tag] -= 1

    def _end_formatting(self, tag: str) -> None:
        if pending := self.interrupted.get(tag):
            pending.pop()
            if not pending:
                del self.interrupted[tag]
            return
        for _ in range(_MOVED_BLOCKS):
            if not (formatting := self._find((tag,), _SCOPE)):
                return
            depths = range(self._depth_of(formatting), len(self.open))
            block_depth = next(
                (depth for depth in depths if self.open[depth].tag in _SPECIAL), None
            )
            if block_depth is None:
                self._close(formatting)
                return
            self._move_out(depths[0], block_depth)

    def _move_out(self, formatting_depth: int, block_depth: int) -> None:
        """Reparent a block and keep it open: ``<b><p>x</b>y`` becomes ``<b></b><p><b>x</b>y``."""
        formatting, *intermediate, block = self.open[formatting_depth : block_depth + 1]
        self.open[block_depth - 1].children.pop()
        to_reopen = (
            e for e in intermediate[-_REOPENED_ELEMENTS:] if e.tag in _FORMATTING
        )
        wrappers = [Element(e.tag, e.attribute_text, e.rank) for e in to_reopen]
        clone = Element(formatting.tag, formatting.attribute_text, block.rank)
        clone.children, block.children = block.children, []
        for element in (formatting, *intermediate):
            stack = self.open_by_tag[element.tag]
            del stack[bisect_left(stack, element.rank, key=_RANK)]
        for element in (*wrappers, clone):
            insort(self.open_by_tag[element.tag], element, key=_RANK)
        self.open[formatting_depth : block_depth + 1] = [*wrappers, block, clone]
        for parent, child in pairwise(
            [self.open[formatting_depth - 1], *wrappers, block, clone]
        ):
            self._insert(parent, child, child.tag)
