"""Detection and surrogate generation for each type of personally identifiable information (PII).

Each mention is normalized to a *value*, which identifies the entity regardless of formatting, and
a *shape*, a template that describes the surrogate's format without revealing the value.
"""

import ipaddress
import math
import re
import string
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from random import Random
from typing import NamedTuple

from pagemill.llm.name_forms import generate_name, format_name
from pagemill.llm.person_names import NAME_PREFILTER, find_names

# Interchangeable characters: digits, and Latin, Cyrillic and Greek vowels and consonants.
_CHARACTER_CLASSES = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâãäåèéêëìíîïòóôõöùúûü",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)
_NON_IDENTIFYING_IPS = ("0.0.0.0", "127.0.0.1", "255.255.255.0", "255.255.255.255")
_OCTET_RANGES = {"1": range(1, 10), "2": range(10, 100), "3": range(100, 224)}


class Mention(NamedTuple):
    """An entity's span in a text. If its shapes conflict, the highest ``certainty`` wins."""

    start: int
    end: int
    kind: str
    value: str
    shape: str
    certainty: int = 0


class _MixedRadixChooser(Random):
    """Deterministic ``Random`` that takes its choices from the mixed-radix digits of ``number``.

    ``ways`` tracks the number of possible combinations of the choices made so far.
    """

    def __init__(self, number: int):
        self.number, self.ways = number, 1

    def choice(self, options: Sequence):
        self.number, index = divmod(self.number, len(options))
        self.ways *= len(options)
        return options[index]


def _character_class(character: str) -> str:
    """Return a character's possible replacements, using nearby code points for other scripts."""
    for char_class in _CHARACTER_CLASSES:
        if character in char_class:
            return char_class
    neighbors = map(chr, range(ord(character) & ~0x3F, (ord(character) | 0x3F) + 1))
    letters = [
        c for c in neighbors if c.isalpha() and c == c.lower() == c.upper().lower()
    ]
    return "".join(letters) if letters and character.isalpha() else character


def _to_mask(value: str) -> str:
    return "".join(_character_class(character)[0] for character in value)


def _fill_mask(mask: str, random: Random) -> str:
    return "".join(random.choice(_character_class(character)) for character in mask)


def _normalize_alphanumeric(surface: str) -> str:
    return "".join(filter(str.isalnum, surface)).lower()


def _apply_layout(surface: str, value: str) -> str:
    """Replace the last alphanumerics of ``surface`` with ``value``, preserving the formatting."""
    characters = list(surface)
    positions = [
        index for index, character in enumerate(surface) if character.isalnum()
    ]
    for index, replacement in zip(reversed(positions), reversed(value)):
        characters[index] = (
            replacement.upper() if surface[index].isupper() else replacement
        )
    return "".join(characters)


def _apply_case(surface: str, value: str) -> str:
    """Apply the capitalization of ``surface`` to ``value``."""
    if surface.isupper():
        return value.upper()
    return "".join(
        c.upper() if surface[i : i + 1].isupper() else c for i, c in enumerate(value)
    )


def _parse_email(surface: str) -> tuple[str, str]:
    prefix, _, tld = surface.lower().rpartition(".")
    return surface.lower(), f"{_to_mask(prefix)}.{tld}"


def _generate_email(shape: str, random: Random) -> str:
    mask, _, tld = shape.rpartition(".")
    return f"{_fill_mask(mask, random)}.{tld}"


def _parse_phone(surface: str) -> tuple[str, str] | None:
    """Parse a phone number, excluding the country code or trunk prefix, which is not replaced."""
    if not 8 <= len(_normalize_alphanumeric(surface)) <= 15:
        return None
    national = _normalize_alphanumeric(
        re.sub(r"^\+(?:[0-9]{1,3}\b|[17]|[0-9]{2})", "", surface)
    )
    value = re.sub("^0" if surface[0] == "+" else "^(?:0|[18](?=.{10}$))", "", national)
    return value, _to_mask(value)


def _generate_number(shape: str, random: Random) -> str:
    return random.choice("2345678") + _fill_mask(shape[1:], random)


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit for a partial card number."""
    digit_sums = (
        sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits))
    )
    return str(-sum(digit_sums) % 10)


def _parse_card(surface: str) -> tuple[str, str] | None:
    value = _normalize_alphanumeric(surface)
    return (
        (value, value[0] + _to_mask(value[1:-1]))
        if luhn_check_digit(value[:-1]) == value[-1]
        else None
    )


def _generate_card(shape: str, random: Random) -> str:
    digits = shape[0] + _fill_mask(shape[1:], random)
    return digits + luhn_check_digit(digits)


def _build_iban(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{country}{98 - number % 97:02}{account}"


def _parse_iban(surface: str) -> tuple[str, str] | None:
    value = _normalize_alphanumeric(surface)
    return (
        (value, value[:2] + _to_mask(value[4:]))
        if _build_iban(value[:2], value[4:]) == value
        else None
    )


def _generate_iban(shape: str, random: Random) -> str:
    return _build_iban(shape[:2], _fill_mask(shape[2:], random))


def _parse_number(surface: str) -> tuple[str, str]:
    return _normalize_alphanumeric(surface), _to_mask(_normalize_alphanumeric(surface))


def _parse_ipv4(surface: str) -> tuple[str, str] | None:
    octets = surface.split(".")
    if surface in _NON_IDENTIFYING_IPS or max(map(int, octets)) > 255:
        return None
    return surface, "".join(str(len(octet)) for octet in octets)


def _generate_ipv4(shape: str, random: Random) -> str:
    return ".".join(
        str(random.choice(_OCTET_RANGES[num_digits])) for num_digits in shape
    )


def _parse_ipv6(surface: str) -> tuple[str, str] | None:
    try:
        value = ipaddress.IPv6Address(surface).compressed
    except ValueError:
        return None
    return value, re.sub("[^:]", "0", value)


def _generate_ipv6(shape: str, random: Random) -> str:
    return re.sub("0", lambda _: random.choice("123456789abcdef"), shape)


@dataclass(frozen=True)
class EntityFormat:
    """The regex, parser, surrogate generator and formatter for a fixed-format entity type.

    ``read`` returns a match's value and shape, or None if the match is not a valid entity.
    ``open_ended`` means that the pattern may also consume the words following the entity.
    """

    pattern: str
    read: Callable[[str], tuple[str, str] | None]
    make: Callable[[str, Random], str]
    write: Callable[[str, str], str]
    open_ended: bool = False


# If two types match at the same offset, the longer match wins. Ties go to the type listed first.
ENTITY_FORMATS = {
    "email": EntityFormat(
        r"(?<![\w.%+-])[\w.%+-]+@(?:[\w-]+\.)+[^\W\d_]{2,}",
        _parse_email,
        _generate_email,
        _apply_case,
    ),
    "iban": EntityFormat(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _parse_iban,
        _generate_iban,
        _apply_layout,
        open_ended=True,
    ),
    "card": EntityFormat(
        r"\b[2-6][0-9]{3}(?:[0-9]{9,15}|([ -])(?:[0-9]{4}\1[0-9]{4}|[0-9]{6})\1[0-9]{4,5})\b",
        _parse_card,
        _generate_card,
        _apply_layout,
    ),
    "ssn": EntityFormat(
        r"(?<![\w-])[0-8][0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _parse_number,
        _generate_number,
        _apply_layout,
    ),
    "ipv4": EntityFormat(
        r"\b(?<![0-9]\.)(?:[0-9]{1,3}\.){3}[0-9]{1,3}\b(?!\.[0-9])",
        _parse_ipv4,
        _generate_ipv4,
        _apply_case,
    ),
    "ipv6": EntityFormat(
        r"(?<![\w:])[0-9a-fA-F]{4}(?::[0-9a-fA-F]{0,4}){2,7}(?<!:)(?!\w)",
        _parse_ipv6,
        _generate_ipv6,
        _apply_case,
    ),
    "phone": EntityFormat(
        r"(?<![\w+])(?:(?:\+[0-9]{1,3}|[18])[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])"
        r"[0-9]{3}[ .-][0-9]{2}[ -]?[0-9]{2}\b"
        r"|(?<![\w+])\+(?:[17](?:[ .-]?[0-9]){10}|[2-689](?:[ .()-]{0,2}[0-9]){7,13})\b"
        # Space-separated phone numbers must not be part of a longer sequence of numbers.
        r"|(?<![\w+.,-])(?=[0-9])(?<![0-9] )(?:[2-9][0-9]{2} [2-9][0-9]{2} [0-9]{4}"
        r"|0[1-9](?:[ .][0-9]{2}){4}|0[1-9][0-9]{1,3}[ /-][0-9]{3,4} ?[0-9]{3,4})\b(?![ .,-][0-9])",
        _parse_phone,
        _generate_number,
        _apply_layout,
    ),
}
# RE2 prefilter that matches every text containing a mention, so the rest can be skipped cheaply.
ENTITY_PREFILTER = rf"@|[0-9]{{2}}|[0-9][ .-][0-9]|[0-9a-fA-F]{{4}}:|{NAME_PREFILTER}"


def find_mentions(text: str, common_words: Collection[str] = ()) -> list[Mention]:
    """Return non-overlapping mentions in text order. Names cannot start with ``common_words``."""
    name_mentions = (Mention(*match) for match in find_names(text, common_words))
    mentions: list[Mention] = []
    for mention in sorted(
        [*_find_pattern_mentions(text), *name_mentions], key=lambda m: (m.start, -m.end)
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    for kind, fmt in ENTITY_FORMATS.items():
        for match in (_find_overlapping_matches if fmt.open_ended else re.finditer)(
            fmt.pattern, text
        ):
            if entity := fmt.read(match[0]):
                yield Mention(*match.span(), kind, *entity)


def _find_overlapping_matches(pattern: str, text: str) -> Iterator[re.Match]:
    """Yield all matches, including those that start inside another or end at one of its spaces."""
    regex, start = re.compile(pattern), 0
    while match := regex.search(text, start):
        start = match.start() + 1
        while match:
            yield match
            match = regex.fullmatch(text, match.start(), text.rfind(" ", *match.span()))


def generate_surrogate(kind: str, shape: str, random: Random, attempt: int) -> str:
    """Generate a surrogate value for the given entity type and shape."""
    if kind in ENTITY_FORMATS:
        return ENTITY_FORMATS[kind].make(shape, random)
    return generate_name(shape, random, attempt)


def capacity(kind: str, shape: str) -> float:
    """Return the number of possible surrogates for an entity type and shape (infinite for names)."""
    if kind not in ENTITY_FORMATS:
        return math.inf
    ENTITY_FORMATS[kind].make(shape, chooser := _MixedRadixChooser(0))
    return chooser.ways


def surrogate_at_index(kind: str, shape: str, number: int) -> str:
    """Return the surrogate at index ``number``, unique for each index below :func:`capacity`."""
    return ENTITY_FORMATS[kind].make(shape, _MixedRadixChooser(number))


def generate_secret_surrogate(surface: str, random: Random) -> str:
    """Generate a surrogate credential with the same length, punctuation and character classes."""
    letters = (
        "abcdef" if set(surface) <= set(string.hexdigits) else string.ascii_lowercase
    )
    char_classes = dict.fromkeys(string.digits, string.digits)
    char_classes |= dict.fromkeys(letters, letters) | dict.fromkeys(
        letters.upper(), letters.upper()
    )
    return "".join(
        random.choice(char_classes.get(character, character)) for character in surface
    )


def format_surrogate(mention: Mention, surface: str, value: str) -> str:
    """Format a surrogate value to match the original text in ``surface``."""
    if mention.kind in ENTITY_FORMATS:
        return ENTITY_FORMATS[mention.kind].write(surface, value)
    return format_name(surface, mention.value, value)
