"""License scanning by conditional compression.

A notice that repeats a known license text adds almost nothing to it.  The
words around each mention of a license are compressed on their own and again
with each template as a raw zstandard dictionary.  Templates are tried by how much they
save, and the first one confirmed by the exact differences in wording wins: no
word that tells licenses or versions apart may be missing or added, and few others.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from .storage import text_udf

#: The usual notices of common licenses, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC0-1.0", "Released under CC0 1.0 Universal"),
    # Headings and names
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache License Version 2.0"),
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "3-Clause BSD License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", "2-Clause BSD License"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    ("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    # The text that all BSD licenses begin with; see CLAUSES
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
]
#: Headings and standard headers of the GNU licenses.
for name, title, version in (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")):
    TEMPLATES += [(name, f"GNU {title} Public License version {version}"),
                  (name, f"GNU {title} Public License as published by the Free Software Foundation, either version {version} of the License")]
TEMPLATES += [(name, f"SPDX-License-Identifier: {name}") for name in dict(TEMPLATES)]
#: Clauses after the common beginning of the BSD licenses, and the license that has them.
CLAUSES = [("BSD-4-Clause", re.compile(r"advertising\W+materials\W+mentioning", re.I)), ("BSD-3-Clause", re.compile(r"endorse\W+or\W+promote", re.I))]
#: Characters in which the clauses follow, with room for comment signs.
CLAUSES_WITHIN = 3000
#: Words that say nothing about which license it is.
COMMON = frozenset("a and any are as by either for form free in is of or released license licensed code source subject terms that the this to under version work".split())
#: Words that make another license of a name.
OTHERS = frozenset({"library", "documentation", "clear"})
CUE = re.compile(r"licen[cs]e|hereby\W+granted|released\W+under|redistribution\W+and\W+use|creative\W+commons|\bcc0", re.I)
WORD = re.compile(r"[A-Za-z]+|\d+(?:\.\d+)*")
#: Share of a template's common words that may be missing or added.
CHANGED = 0.15
#: Names of fewer words count only as written, with a capital letter: "mit License" can be German.
SHORT = 3
SPELLINGS = {"licence": "license", "licenced": "licensed", "v": "version"}


def words_of(text: str) -> list[tuple[str, int, int]]:
    """Words and numbers in one spelling, where 3.0 is 3, with their places."""
    found = ((m[0].lower(), *m.span()) for m in WORD.finditer(text))
    return [(re.sub(r"(\.0+)+$", "", w) if w[0].isdigit() else SPELLINGS.get(w, w), a, b) for w, a, b in found]


def bsd_license(rest: str) -> str:
    """Which BSD license it is by the clauses in ``rest``, the text after the common beginning."""
    again = re.search(r"redistribution\W+and\W+use", rest, re.I)
    return next((name for name, clause in CLAUSES if clause.search(rest, 0, again.start() if again else len(rest))), "BSD-2-Clause")


class Template:
    """A notice as words, as a compressor that knows it, and the places of its cues."""

    def __init__(self, name: str, text: str):
        import zstandard as z

        found = words_of(text)
        self.name, self.words = name, [w for w, _, _ in found]
        self.telling = {*self.words} - COMMON
        self.compressor = z.ZstdCompressor(level=3, dict_data=z.ZstdCompressionDict(text.lower().encode(), dict_type=z.DICT_TYPE_RAWCONTENT))
        self.cues = sorted({next(k for k, w in enumerate(found) if w[2] > m.start()) for m in CUE.finditer(text)})
        self.slack = 1 + int(CHANGED * len(self.words))


class Templates:
    """All templates, and the search for them."""

    def __init__(self):
        import zstandard as z

        self.alone = z.ZstdCompressor(level=3)
        self.known = [Template(*t) for t in TEMPLATES]
        self.telling = OTHERS.union(*(t.telling for t in self.known))
        self.reach = max(len(t.words) + t.slack for t in self.known)

    def ranked(self, block: list[str]) -> list[tuple[float, Template]]:
        """The templates whose telling words are in the block, with the share of its compressed size that each saves, largest first."""
        held = set(block)
        if not (known := [t for t in self.known if t.telling <= held]):
            return []
        raw = " ".join(block).encode("utf-8", "replace")
        size = len(self.alone.compress(raw))
        return sorted(((1 - len(t.compressor.compress(raw)) / size, t) for t in known), key=lambda r: (-r[0], r[1].name))

    def compared(self, template: Template, words: list[str], cue: int, first: int) -> tuple[int, int, list[str], list[str]] | None:
        """First and last word of the notice around the word ``cue``, and the words missing and added, if the template is confirmed."""
        n = len(template.words)
        for k in template.cues:
            low = max(first, cue - k - template.slack)
            near = words[low:cue - k + n + template.slack]
            same = [m for m in SequenceMatcher(None, template.words, near, autojunk=False).get_matching_blocks() if m.size]
            if not same:
                continue
            held = {i for m in same for i in range(m.a, m.a + m.size)}
            inside = {i for m in same for i in range(m.b, m.b + m.size)}
            missing = [w for i, w in enumerate(template.words) if i not in held]
            added = [near[i] for i in range(min(inside), max(inside)) if i not in inside]
            telling = self.telling & {*missing, *added}  # another license, or another version
            if not telling and len(missing) <= CHANGED * n and len(added) <= template.slack:
                return low + min(inside), low + max(inside), missing, added
        return None

    def find(self, text: str) -> list[dict]:
        """License notices in ``text``: name, code-point span, saving, and words missing and added."""
        if not (cues := [m.start() for m in CUE.finditer(text)]):
            return []
        found, first, places = [], 0, words_of(text)
        words, ends = [w for w, _, _ in places], [end for _, _, end in places]
        for cue in (bisect_right(ends, c) for c in cues):
            if cue < first:
                continue
            for saved, template in self.ranked(words[max(first, cue - self.reach):cue + self.reach]):
                if notice := self.compared(template, words, cue, first):
                    start, last, missing, added = notice
                    if len(template.words) < SHORT and (added or not text[places[start][1]].isupper()):
                        continue
                    first = last + 1
                    name = bsd_license(text[ends[last]:ends[last] + CLAUSES_WITHIN]) if template.words[0] == "redistribution" else template.name
                    found.append({"license": name, "start": places[start][1], "end": ends[last], "saved": saved, "missing": missing, "added": added})
                    break
        return found


def license_notices(text: Column) -> Column:
    """Column with an array of the license notices in ``text``; null and empty texts have none."""
    @text_udf("array<struct<license: string, start: int, end: int, saved: double, missing: array<string>, added: array<string>>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        templates = Templates()
        for texts in batches:
            yield pd.Series([templates.find(t or "") for t in texts], dtype=object)

    return scan(text)
