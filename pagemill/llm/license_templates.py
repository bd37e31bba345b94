"""Templates for detecting license names, notices and SPDX tags."""

import re
from dataclasses import dataclass

# Java's regex engine matches this several times faster than the equivalent negated class.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"
NAME, TAG, NOTICE = "name", "tag", "notice"


@dataclass(frozen=True)
class Template:
    """A text template for the license identified by ``label``.

    Braces in ``text`` mark key phrases, which must match word for word. Without braces, the entire
    text is one key phrase. ``kind`` is ``NAME``, ``TAG`` or ``NOTICE``.
    """

    label: str
    text: str
    kind: str = NOTICE

    def __post_init__(self) -> None:
        if not all(phrase for _, phrase in self.key_phrases):
            raise ValueError(f"A key phrase of {self.label!r} has no words.")

    @property
    def words(self) -> list[str]:
        """The tokenized text, with only A-Z lowercased."""
        return _tokenize(self.text)

    @property
    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """The ``(word offset, words)`` pair for each key phrase."""
        matches = re.finditer(r"\{(.*?)\}", self.text, re.DOTALL)
        phrases = [
            (len(_tokenize(self.text[: match.start()])), _tokenize(match[1]))
            for match in matches
        ]
        return phrases or [(0, self.words)]


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


NAME_TEMPLATES = (
    Template("mit", "MIT License", NAME),
    Template("apache", "Apache License", NAME),
    Template("gpl", "General Public License", NAME),
)

_BSD_TEXT = (
    "{Redistribution and use in source and binary forms}, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials "
)
# Official license grants and standard headers, labeled by SPDX identifier.
_GRANT_TEMPLATES = (
    Template(
        "mit",
        "{Permission is hereby granted, free of charge, to any person obtaining a copy} of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "{without restriction}, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so",
    ),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("apache-2.0", "apache.org/licenses/LICENSE-2.0"),
    Template(
        "bsd-2-clause",
        _BSD_TEXT + "provided with the {distribution. This software is provided}",
    ),
    Template(
        "bsd-3-clause",
        _BSD_TEXT
        + "provided with the distribution. Neither the name of the copyright holder nor the "
        "names of its contributors may be used to {endorse or promote products} derived from this "
        "software without specific prior written permission.",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or {distribute this software for any purpose with or "
        "without fee is hereby granted, provided} that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template(
        "bsl-1.0",
        "{Permission is hereby granted, free of charge, to any person or organization} obtaining a "
        "copy of the software and accompanying documentation covered by this license (the "
        "Software) to use, reproduce, display, distribute, execute, and transmit the Software",
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to {alter it and redistribute it freely}, subject to the "
        "following restrictions: The origin of this software {must not be misrepresented}",
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}.",
    ),
    Template(
        "epl-2.0",
        "This program and the accompanying materials are made available under the terms of the "
        "{Eclipse Public License} {2.0}",
    ),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}.",
    ),
    Template("cc0-1.0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved"),
)

_GNU_LICENSES = (
    ("gpl-2.0", "General", "2"),
    ("gpl-3.0", "General", "3"),
    ("lgpl-2.1", "Lesser General", "2.1"),
    ("lgpl-3.0", "Lesser General", "3"),
    ("agpl-3.0", "Affero General", "3"),
)
_GNU_WORDINGS = (
    "GNU %s Public License, version %s",
    "is free software: you can redistribute it and/or modify it under the terms of the {GNU %s "
    "Public License} as published by the Free Software Foundation, {either version %s of} the "
    "License, or (at your option) any later version.",
)
_GNU_TEMPLATES = tuple(
    Template(label, wording % (name, version))
    for label, name, version in _GNU_LICENSES
    for wording in _GNU_WORDINGS
)

_CC_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CC_TEMPLATES = tuple(
    Template(f"cc-{code}-{version}", f"{title} {version}")
    for code, name in _CC_TERMS.items()
    for version in ("2.0", "3.0", "4.0")
    for title in (f"CC {code}", f"Creative Commons {name}")
)

_NOTICE_TEMPLATES = (*_GRANT_TEMPLATES, *_GNU_TEMPLATES, *_CC_TEMPLATES)
_SPDX_TEMPLATES = tuple(
    Template(label, f"SPDX-License-Identifier: {label}", TAG)
    for label in sorted(
        {notice.label for notice in _NOTICE_TEMPLATES} - {"all-rights-reserved"}
    )
)

TEMPLATES = (*NAME_TEMPLATES, *_NOTICE_TEMPLATES, *_SPDX_TEMPLATES)
