"""Unoptimized pure-Python reference implementations of the data cleaning rules."""

import json
import re
import unicodedata
from datetime import date
from decimal import Decimal, localcontext

WHITESPACE_CHARS = "\t\n\v\f\r\x85" + "".join(
    chr(code)
    for code in range(0x3001)
    if unicodedata.category(chr(code)).startswith("Z")
)
DOMAINS = ("jobs-a.example", "jobs-b.example", "books.example", "blogs.example")
MONTH_STEMS = "янв фев мар апр ма[йя] июн июл авг сен окт ноя дек".split()
URI_PATTERN = re.compile(
    r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?"
)


def clean(text):
    return (
        text
        and text.replace("\xa0", " ").replace("\u202f", " ").strip(WHITESPACE_CHARS)
        or None
    )


def remove_whitespace(text):
    return "".join(char for char in text or "" if char not in WHITESPACE_CHARS)


def bigint(digits):
    return int(digits) if digits and int(digits) < 2**63 else None


def found(pattern, text):
    match = re.search(pattern, text)
    return match and match[1]


def pay(text):
    text = remove_whitespace(text)
    currency = found(r"[0-9](бел\.?руб|руб|тенге|грн|сум|[A-Z]{3}|[₽$€])", text) or ""
    return (
        bigint(found("^(?:[оО]т)?([0-9]+)", text)) or 0,
        bigint(found("(?:[дД]о|[0-9][-–—])([0-9]+)", text)) or 0,
        currency.replace(".", ""),
        not found("([0-9])", text),
    )


def price(text):
    return bigint(found("([0-9]+)", remove_whitespace(text)))


def counter(text):
    match = re.match("([0-9]+(?:[.,][0-9]+)?)([KM]?)", remove_whitespace(text))
    if not match:
        return 0
    with localcontext(prec=200):
        value = (
            Decimal(match[1].replace(",", "."))
            * {"": 1, "K": 1000, "M": 10**6}[match[2]]
        )
    return bigint(int(value)) or 0


def date_or_none(year, month, day):
    try:
        return date(int(year), int(month), int(day))
    except ValueError:
        return None


def parse_iso_date(text):
    match = re.fullmatch("([0-9]{4})-([0-9]{2})-([0-9]{2})", text or "")
    return match and date_or_none(*match.groups())


def strip_time_suffix(text):
    return text and (found("^([0-9]{4}-[0-9]{2}-[0-9]{2})T", text) or text)


def stated_day(text):
    text = strip_time_suffix(text) or ""
    pattern = r"(?<![0-9])(?=([0-9]{1,2}) +([^\W\d_]+) +([0-9]{4})(?![0-9]))"
    for day, month_name, year in re.findall(pattern, text):
        for month, stem in enumerate(MONTH_STEMS, start=1):
            if re.match(stem, month_name.lower()):
                return date_or_none(year, month, day)
    return parse_iso_date(text)


def words(text):
    normalized_chars = (
        char if char.isalpha() or char in "0123456789" else " " for char in text.lower()
    )
    return set("".join(normalized_chars).split())


def remove_dot_segments(path):
    """Remove "." and ".." path segments, following the steps in RFC 3986, section 5.2.4."""
    output = []
    while path:
        if path.startswith(("../", "./")):
            path = path.partition("/")[2]
        elif path.startswith("/./") or path == "/.":
            path = "/" + path[3:]
        elif path.startswith("/../") or path == "/..":
            path, output = "/" + path[4:], output[:-1]
        elif path in (".", ".."):
            path = ""
        else:
            segment = re.match("/?[^/]*", path)[0]
            path = path[len(segment) :]
            output = [*output, segment]
    return "".join(output)


def resolve(href, base_url):
    """Resolve ``href`` against ``base_url`` per RFC 3986, section 5.2.2, dropping the fragment."""
    href = (href or "").strip(WHITESPACE_CHARS)
    if not href or base_url is None:
        return None
    scheme, authority, path, query = URI_PATTERN.match(href).groups()
    base_scheme, base_authority, base_path, base_query = URI_PATTERN.match(
        base_url
    ).groups()
    if scheme is not None or authority is not None:
        path = remove_dot_segments(path)
    elif not path:
        authority = base_authority
        path = base_path
        query = base_query if query is None else query
    else:
        base_dir = base_path[: base_path.rfind("/") + 1] or (
            "" if base_authority is None else "/"
        )
        authority = base_authority
        path = remove_dot_segments(path if path[0] == "/" else base_dir + path)
    if not (scheme := scheme or base_scheme):
        return None
    authority = "" if authority is None else f"//{authority}"
    return f"{scheme}:{authority}{path}{'' if query is None else '?' + query}"


def host(url):
    authority = (URI_PATTERN.match(url or "")[2] or "").rpartition("@")[2]
    return (
        found(r"^(\[.*?\])", authority) or authority.partition(":")[0]
    ).lower() or None


def is_in_domain(url, domain):
    return host(url) == domain or (host(url) or "").endswith("." + domain)


def onsite_domain(url):
    if url and (URI_PATTERN.match(url)[1] or "").lower() in ("http", "https"):
        return next((domain for domain in DOMAINS if is_in_domain(url, domain)), None)
    return None


def encode(text):
    def escape_char(char):
        return "+" if char == " " else "".join(f"%{byte:02X}" for byte in char.encode())

    return re.sub(r"[^A-Za-z0-9_.*-]", lambda match: escape_char(match[0]), text)


def image_path(title, url):
    latin = "a b v g d e io zh z i i k l m n o p r s t u f kh ts ch sh shch _ y _ e iu ia".split()
    cyrillic_to_latin = dict(
        zip("абвгдеёжзийклмнопрстуфхцчшщъыьэюя", (s.strip("_") for s in latin))
    )
    transliterated = "".join(
        cyrillic_to_latin.get(char, char) for char in (title or "").lower()
    )
    file_name = re.split("[?#]", url)[0].rpartition("/")[2]
    return f"full/{'-'.join(re.findall('[a-z0-9]+', transliterated))}/{file_name}"


def decode(body):
    """Parse ``body`` as a JSON object or array, returning None for anything else."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict | list) else None


def get_json_path(value, *path, of=object):
    """Return the JSON value at a path of keys and indexes, or None if missing or not of type ``of``."""
    for key in path:
        if isinstance(value, list) and isinstance(key, int):
            value = dict(enumerate(value))
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, of) else None
