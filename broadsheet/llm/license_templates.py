"""License name and notice templates used by the license scanner."""

import re
from dataclasses import dataclass

# Matches a word in ASCII-lowercased text: a run of digits, a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """License text that maps to ``label``. Key phrases, in square brackets, must match word for word.

    ``slack`` is the number of words that may be inserted or omitted between key phrases, such as a
    copyright holder's name.
    """

    label: str
    wording: str
    slack: int = 0

    def words(self) -> list[str]:
        return _tokenize(self.wording)

    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """Return the starting word offset and the words of each key phrase."""
        matches = re.finditer(r"\[(.*?)\]", self.wording)
        phrases = [
            (len(_tokenize(self.wording[: match.start()])), _tokenize(match[1]))
            for match in matches
        ]
        if not any(words for _, words in phrases):
            raise ValueError(f"A template for {self.label} has no key phrase.")
        return phrases


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


# Names of the four most common license families.
BASE_NAMES = (
    Template("gpl", "[GNU General Public License]"),
    Template("apache", "[Apache License]"),
    Template("cc-by", "[CC BY]"),
    Template("mit", "[MIT License]"),
)

# Other license names, SPDX identifiers and rights-reserved statements.
OTHER_NAMES = (
    Template("lgpl", "[GNU Lesser General Public License]"),
    Template("agpl", "[GNU Affero General Public License]"),
    Template("gfdl", "[GNU Free Documentation License]"),
    Template("mpl", "[Mozilla Public License]"),
    Template("epl", "[Eclipse Public License]"),
    Template("cc-by", "[Creative Commons Attribution]"),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-nc", "[CC BY-NC]"),
    Template("cc-by-nd", "[CC BY-ND]"),
    Template("cc0", "[CC0 1.0]"),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template("apache", "[SPDX-License-Identifier: Apache]"),
    Template("gpl", "[SPDX-License-Identifier: GPL]"),
    Template("bsd", "[SPDX-License-Identifier: BSD]"),
    Template("all-rights-reserved", "[All rights reserved]"),
)

# Opening sentences of the standard notices, several of which never name their license.
NOTICES = (
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software [without restriction]",
        slack=8,
    ),
    Template(
        "bsd",
        "[Redistribution and use] in [source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
        slack=8,
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] "
        "is hereby granted",
        slack=8,
    ),
    Template(
        "apache",
        "you may not use this file [except in compliance with the License]. You may obtain a copy of the License at "
        "www.[apache.org/licenses]",
        slack=8,
    ),
    Template(
        "gpl",
        "is free software: you can [redistribute it and/or modify] it under the terms of the [GNU GPL] as published "
        "by the Free Software Foundation",
        slack=8,
    ),
    Template(
        "zlib",
        "[Permission is granted to anyone] to use this software for any purpose, including commercial applications, "
        "and to [alter it and redistribute it freely]",
        slack=8,
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered] software released into the [public domain]",
        slack=4,
    ),
)

TEMPLATES = BASE_NAMES + OTHER_NAMES + NOTICES
