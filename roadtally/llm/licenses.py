"""Find license notices by how well each license's wording helps to compress the text.

Candidates are comment blocks and paragraphs with legal words. A block that says
what a license says shrinks most when that license's wordings are the
compressor's dictionary. That ranks the licenses; those whose wording stands in
the block, but for a few words, are confirmed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.session import ship_package

_GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
               "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_BSD_TEXT = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
             "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
             "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
             "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")

# Names, standard headers and full grants of common licenses, by SPDX identifier.
WORDINGS = {
    "MIT": ("MIT License", "MIT licensed", "License: MIT", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
            "persons to whom the Software is furnished to do so, subject to the following conditions:"),
    "Apache-2.0": ("Apache-2.0", "Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at"),
    "BSD-2-Clause": ("BSD-2-Clause", "BSD 2-Clause", "Simplified BSD License", _BSD_TEXT + " THIS SOFTWARE IS PROVIDED"),
    "BSD-3-Clause": ("BSD-3-Clause", "BSD 3-Clause", "New BSD License",
                     _BSD_TEXT + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED"),
    "ISC": ("ISC License", "License: ISC", "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    "MPL-2.0": ("MPL-2.0", "MPL 2.0", "Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0"),
    "GPL-2.0": ("GPL-2.0", "GPLv2", "GPL version 2", "GNU General Public License, version 2", "GNU General Public License v2",
                _GNU_HEADER.format("General Public License", 2)),
    "GPL-3.0": ("GPL-3.0", "GPLv3", "GPL version 3", "GNU General Public License, version 3", "GNU General Public License v3",
                _GNU_HEADER.format("General Public License", 3)),
    "LGPL-2.1": ("LGPL-2.1", "LGPLv2.1", "GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1",
                 _GNU_HEADER.format("Lesser General Public License", 2.1)),
    "LGPL-3.0": ("LGPL-3.0", "LGPLv3", "GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3",
                 _GNU_HEADER.format("Lesser General Public License", 3)),
    "AGPL-3.0": ("AGPL-3.0", "AGPLv3", "GNU Affero General Public License, version 3", "GNU Affero General Public License v3",
                 _GNU_HEADER.format("Affero General Public License", 3)),
    "CC-BY-4.0": ("CC-BY-4.0", "CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-SA-4.0": ("CC-BY-SA-4.0", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC-BY-NC-4.0": ("CC-BY-NC-4.0", "CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC0-1.0": ("CC0-1.0", "CC0 1.0", "CC0 Public Domain Dedication"),
}

MOST_CHANGED = 0.08         # share of a wording's words that may differ; names of licenses have to be exact
LEGAL = re.compile(r"licen[cs]|copyright|permission|redistribut|warrant|liab|endorse|public domain|\bspdx|gpl|\bmpl|\bbsd|\bcc0|\bcc[ -]by\b",
                   re.IGNORECASE)
_BLANK_LINE = re.compile(r"\n[^\S\n]*\n\s*")
_WORD = re.compile(r"[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*")
_SUFFIX = re.compile(r"(?:\.0)?(?:-only|-or-later)?$")


class Notice(NamedTuple):
    license: str
    start: int
    end: int
    saved: int
    words_changed: int


def _plain(word: str) -> str:
    """A word as it is compared: in lower case, 3.0 as 3 and GPL-3.0-or-later as GPL-3."""
    return _SUFFIX.sub("", word.lower()).replace("licence", "license")


def blocks(text: str) -> Iterator[tuple[int, int]]:
    """Where runs of neighbouring paragraphs with legal words start and end."""
    if not LEGAL.search(text):
        return
    low, start, end = 0, None, 0
    for close, after in [*(m.span() for m in _BLANK_LINE.finditer(text)), (len(text), len(text))]:
        if LEGAL.search(text, low, close):
            start, end = low if start is None else start, close
        elif start is not None:
            yield start, end
            start = None
        low = after
    if start is not None:
        yield start, end


def least_changes(wording: list[str], said: list[str]) -> tuple[int, int, int]:
    """Fewest words to change, add or drop to find ``wording`` in ``said``, and the run of words where it stands."""
    row = [(0, at) for at in range(len(said) + 1)]
    for count, word in enumerate(wording, 1):
        new = [(count, 0)]
        for at, other in enumerate(said, 1):
            new.append(min((row[at - 1][0] + (word != other), row[at - 1][1]), (row[at][0] + 1, row[at][1]),
                           (new[-1][0] + 1, new[-1][1])))
        row = new
    (changes, first), last = min((cell, at) for at, cell in enumerate(row))
    return changes, first, last


class Licenses:
    """License wordings, each license with a compressor that knows them."""

    def __init__(self, wordings: dict[str, tuple[str, ...]]):
        self.wordings = {name: [[_plain(w) for w in _WORD.findall(text)] for text in texts] for name, texts in wordings.items()}
        self.plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.primed = {name: zstandard.ZstdCompressor(level=3, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
            "\n".join(texts).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for name, texts in wordings.items()}
        self.notices = lru_cache(maxsize=1000)(self._notices)

    def _ranked(self, block: str) -> dict[str, int]:
        """Bytes that each license's wordings save when the block is compressed, most first.

        In a block that is mostly prose, a short notice may save nothing; it still has its rank.
        """
        data = block.encode("utf-8", "replace")
        alone = len(self.plain.compress(data))
        saved = {name: alone - len(primed.compress(data)) for name, primed in self.primed.items()}
        return {name: saved[name] for name in sorted(saved, key=lambda name: (-saved[name], name))}

    def _notices(self, block: str) -> list[Notice]:
        """The confirmed licenses of a block, in the order of their places."""
        places = list(_WORD.finditer(block))
        said = [_plain(w[0]) for w in places]
        line, known = f" {' '.join(said)} ", set(said)
        found = []
        for rank, (name, saved) in enumerate(self._ranked(block).items()):
            for wording in self.wordings[name]:
                most = int(MOST_CHANGED * len(wording))
                if sum(w not in known for w in wording) > most:
                    continue
                at = line.find(f" {' '.join(wording)} ")
                if at >= 0:
                    first = line.count(" ", 0, at)
                    changes, last = 0, first + len(wording)
                else:
                    changes, first, last = least_changes(wording, said) if most else (1, 0, 0)
                if changes <= most:
                    found.append((changes - len(wording), changes, rank, first, last, name, saved))
        # Wordings that overlap: the one with most words in place counts, then the better rank.
        chosen: list[tuple] = []
        for match in sorted(found):
            if all(match[5] != m[5] and (match[4] <= m[3] or m[4] <= match[3]) for m in chosen):
                chosen.append(match)
        return [Notice(name, places[first].start(), places[last - 1].end(), saved, changes)
                for _, changes, _, first, last, name, saved in sorted(chosen, key=lambda m: m[3])]

    def find(self, text: str) -> Iterator[Notice]:
        for start, end in blocks(text):
            for notice in self.notices(text[start:end]):
                yield notice._replace(start=notice.start + start, end=notice.end + start)


def license_notices(docs: DataFrame, wordings: dict[str, tuple[str, ...]] | None = None, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per license that a block of a text names or grants: the id, license, start, end, saved and words_changed.

    Start and end (code points, the end exclusive) are those of the confirmed
    wording. ``saved`` is how many bytes smaller the license's wordings make the
    compressed block, ``words_changed`` how many words differ from the wording.
    A license that a block holds several times gives one row, at its longest
    wording. Texts without a confirmed license, and null texts, give none.
    Repeated documents each get their rows.
    """
    ship_package(docs.sparkSession)
    chosen = dict(WORDINGS if wordings is None else wordings)

    def scan(batches):
        known = Licenses(chosen)
        for batch in batches:
            rows = [(at, *notice) for at, text in enumerate(batch.column("text").to_pylist()) for notice in known.find(text or "")]
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.string()),
                 *[pa.array(c, pa.int64()) for c in columns[2:]]],
                [id_column, "license", "start", "end", "saved", "words_changed"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        scan, f"`{id_column}` {kind}, license string, start long, end long, saved long, words_changed long")
