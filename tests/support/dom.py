"""An independent reference HTML parser built on the standard library's tokenizer."""

import re
from html.parser import HTMLParser

from tests.support.values import clean

VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}


class Node:
    """An HTML element. A lookup with no match returns an empty, falsy node, so lookups can chain."""

    def __init__(self, tag=None, attrs=(), parent=None):
        self.tag = tag
        self.parent = parent
        self.content = []
        self.attrs = {name: value or "" for name, value in reversed(list(attrs))}

    def __bool__(self):
        return self.tag is not None

    def walk(self):
        for node in self.content:
            yield node
            if isinstance(node, Node):
                yield from node.walk()

    def ancestors(self):
        return [self.parent, *self.parent.ancestors()] if self.parent else []

    def every(self, predicate, *, child_of=None, inside=None):
        return [
            node
            for node in self.walk()
            if isinstance(node, Node)
            and predicate(node)
            and (child_of is None or child_of(node.parent))
            and (inside is None or any(map(inside, node.ancestors())))
        ]

    def first(self, predicate, **filters):
        return next(iter(self.every(predicate, **filters)), Node())

    def children(self, predicate=bool):
        return [
            node for node in self.content if isinstance(node, Node) and predicate(node)
        ]

    def child(self, predicate=bool):
        return next(iter(self.children(predicate)), Node())

    def texts(self):
        return [node for node in self.walk() if isinstance(node, str)]

    def text(self):
        return clean("".join(self.texts()))

    def first_text(self):
        return clean(next(iter(self.texts()), None))

    def own_text(self):
        return clean(
            next((node for node in self.content if isinstance(node, str)), None)
        )


def tag(name):
    return lambda node: node.tag == name


def attr_equals(tag_name, attribute, value):
    return lambda node: node.tag == tag_name and node.attrs.get(attribute) == value


def attr_contains(tag_name, attribute, substring=""):
    return (
        lambda n: n.tag == tag_name
        and attribute in n.attrs
        and substring in n.attrs[attribute]
    )


def with_class(tag_name, class_name):
    return (
        lambda node: node.tag == tag_name
        and class_name in node.attrs.get("class", "").split()
    )


def joined_text(nodes):
    return clean("".join(text for node in nodes for text in node.texts()))


class _DomBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.at = Node("document")

    def handle_starttag(self, name, attrs):
        open_list_tags = [
            n.tag for n in [self.at, *self.at.ancestors()] if n.tag in ("li", "ul")
        ]
        if name == "li" and open_list_tags[:1] == ["li"]:
            self.handle_endtag("li")
        if self.at.tag == "p" and name in ("p", "div", "ul"):
            self.handle_endtag("p")
        node = Node(name, attrs, self.at)
        self.at.content.append(node)
        if name not in VOID_TAGS:
            self.at = node

    def handle_endtag(self, name):
        closed_node = next(filter(tag(name), [self.at, *self.at.ancestors()]), None)
        self.at = closed_node.parent if closed_node else self.at

    def handle_data(self, text):
        self.at.content.append(text)


def parse_html(markup):
    parser = _DomBuilder()
    # Unlike browsers, the standard library would decode the "&copy" of "?a=1&copy=2" in a tag.
    parser.feed(re.sub(r"&(?=\w+=[^<>]*>)", "&amp;", markup or ""))
    parser.close()
    return parser.root
