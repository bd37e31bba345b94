"""Field types and builders for extraction specs.

A spec maps column names to fields::

    {
        "heading": text("article > h1"),
        "menu": items("nav li", label=first_text("a"), target=link("a")),
    }

A field defines which raw strings to extract from a page, and which Spark expression (``then``)
transforms them into the column value. Unless documented otherwise, it reads the first match of its
selector and is null if there is none. Selectors are validated when the spec is built, before any
page is read.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType

from pagemill.functions.text import clean, concatenated
from pagemill.markup.selectors import Selector, filter_outermost
from pagemill.markup.tree import DocumentIndex

FieldReader = Callable[[DocumentIndex, Iterator[int]], object]
ColumnTransform = Callable[[Column], Column]


@dataclass(frozen=True)
class Field:
    """A single value: ``read`` lazily consumes matches in Python, and ``then`` runs in Spark."""

    selector: Selector
    read: FieldReader
    raw_type: DataType = StringType()
    then: ColumnTransform | None = None
    is_link: bool = False


@dataclass(frozen=True)
class Items:
    """An array with one struct per selector match, in document order."""

    selector: Selector
    fields: "Spec"

    def only(self, *names: str) -> "Items":
        """Select a subset of the fields, since Spark cannot prune columns inside a Python UDF."""
        return Items(
            self.selector, {n: f for n, f in self.fields.items() if n in names}
        )


Spec = Mapping[str, Field | Items]


def validate_spec(spec: Spec) -> None:
    """Raise ``ValueError`` if the spec is empty or has an invalid name or a non-field value."""
    if not spec:
        raise ValueError("A spec needs at least one field.")
    for name, field in spec.items():
        if not name.isidentifier():
            raise ValueError(f"{name!r} cannot be the name of a field.")
        if not isinstance(field, Field | Items):
            raise ValueError(
                f"{name!r} is not a field; build it with text(), link(), items(), ..."
            )


def items(selector: str, /, **fields: Field | Items) -> Items:
    """Extract one record per match, with ``fields`` scoped to the matched element."""
    validate_spec(fields)
    return Items(Selector(selector), fields)


def text(selector: str, then: ColumnTransform | None = clean) -> Field:
    """Extract all text inside the element."""
    return Field(Selector(selector), _first_match_reader(_read_all_text), then=then)


def first_text(selector: str, then: ColumnTransform | None = clean) -> Field:
    """Extract the first text node inside the element; tags and comments delimit text nodes."""
    return Field(
        Selector(selector), _first_match_reader(DocumentIndex.first_text), then=then
    )


def own_text(selector: str, then: ColumnTransform | None = clean) -> Field:
    """Extract the first text node that is a direct child of the element."""
    return Field(Selector(selector), _first_match_reader(_read_own_text), then=then)


def all_texts(selector: str, then: ColumnTransform | None = concatenated) -> Field:
    """Extract the text nodes of every match; ``then`` receives them as an array."""

    def read(page: DocumentIndex, matches: Iterator[int]) -> list[str]:
        return [
            node
            for match in filter_outermost(page, matches)
            for node in page.text_nodes(match)
        ]

    return Field(Selector(selector), read, ArrayType(StringType()), then)


def attribute(selector: str, name: str, then: ColumnTransform | None = None) -> Field:
    """Extract an attribute's value, with entities decoded."""
    return Field(Selector(selector), _first_attribute_reader(name.lower()), then=then)


def all_attributes(selector: str, name: str) -> Field:
    """Extract an array of an attribute's values from every match that has it."""

    def read(page: DocumentIndex, matches: Iterator[int]) -> list[str]:
        values = (page.elements[match].attribute(name.lower()) for match in matches)
        return [value for value in values if value is not None]

    return Field(Selector(selector), read, ArrayType(StringType()))


def link(selector: str) -> Field:
    """Extract the element's ``href``, resolved to an absolute URL against the page's address."""
    return Field(Selector(selector), _first_attribute_reader("href"), is_link=True)


def exists(selector: str) -> Field:
    """Check whether the selector matches any element."""
    return Field(
        Selector(selector), lambda _, matches: next(matches, -1) >= 0, BooleanType()
    )


def remove_pattern(pattern: str) -> ColumnTransform:
    """Return a ``then`` transform that removes all Java regex matches and cleans the result."""
    return lambda value: clean(regexp_replace(value, pattern, ""))


def _first_match_reader(
    read: Callable[[DocumentIndex, int], str | None],
) -> FieldReader:
    def read_first(page: DocumentIndex, matches: Iterator[int]) -> str | None:
        match = next(matches, None)
        return None if match is None else read(page, match)

    return read_first


def _first_attribute_reader(name: str) -> FieldReader:
    return _first_match_reader(lambda page, place: page.elements[place].attribute(name))


def _read_all_text(page: DocumentIndex, place: int) -> str:
    return "".join(page.text_nodes(place))


def _read_own_text(page: DocumentIndex, place: int) -> str | None:
    return next(
        (node for node in page.elements[place].children if type(node) is str), None
    )
