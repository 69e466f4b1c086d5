"""License notices in documents, found by conditional compression.

A block of text that resembles a license notice takes far fewer bytes when the
notice is the compressor's dictionary.  The notice with the largest saving is
then confirmed word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met:"
)
BSD_CLAUSES = (
    " Redistributions of source code must retain the above copyright notice, this list of conditions and the following"
    " disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and"
    " the following disclaimer in the documentation and/or other materials provided with the distribution."
)
BSD_THIRD_CLAUSE = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission."
)
#: What a license is called in one sentence, by SPDX identifier.
SHORT_NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "BSL-1.0": ["Boost Software License 1.0"],
    "GPL-2.0": ["GPLv2 license", "GNU General Public License v2.0"],
    "GPL-3.0": ["GPLv3 license", "GNU General Public License v3.0"],
    "LGPL-2.1": ["LGPLv2.1 license", "GNU Lesser General Public License v2.1"],
    "LGPL-3.0": ["LGPLv3 license", "GNU Lesser General Public License v3.0"],
    "AGPL-3.0": ["AGPLv3 license", "GNU Affero General Public License v3.0"],
}
#: Longer notices, in their usual wordings.
HEADERS = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance"
        " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    **{
        license_id: [
            f"This work is licensed under the GNU {name} License, version {version.removesuffix('.0')}.",
            f"This {kind} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {name}"
            f" License as published by the Free Software Foundation, either version {version.removesuffix('.0')} of the"
            " License, or (at your option) any later version.",
        ]
        for license_id, name, version, kind, mark in [
            ("GPL-2.0", "General Public", "2.0", "program", ";"),
            ("GPL-3.0", "General Public", "3.0", "program", ":"),
            ("LGPL-2.0", "Library General Public", "2.0", "library", ";"),
            ("LGPL-2.1", "Lesser General Public", "2.1", "library", ";"),
            ("LGPL-3.0", "Lesser General Public", "3.0", "program", ":"),
            ("AGPL-3.0", "Affero General Public", "3.0", "program", ":"),
        ]
    },
    # The opening that the BSD licenses share; the clauses after it tell them apart.
    "BSD": [BSD_OPENING],
    "BSD-2-Clause": [BSD_OPENING + BSD_CLAUSES],
    "BSD-3-Clause": [BSD_OPENING + BSD_CLAUSES + BSD_THIRD_CLAUSE],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to"
        " alter it and redistribute it freely, subject to the following restrictions:"
    ],
    **{
        f"EPL-{version}": [
            "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
            f" v{version} which accompanies this distribution."
        ]
        for version in ("1.0", "2.0")
    },
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright; licensed under CC0 1.0 Universal."],
    **{
        f"CC-{code}-{version}": [
            f"This work is licensed under a Creative Commons {name} {version} {reach} License.",
            f"Available under the Creative Commons {name} {version} License.",
            f"Licensed under CC {code} {version}.",
            f"Licensed under CC {name} {version}.",
        ]
        for version, reach in [("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")]
        for code, name in [
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        ]
    },
}
#: Public license notices by SPDX identifier.
NOTICES = {
    license_id: [
        *(
            f"{verb} under {called}."
            for name in SHORT_NAMES.get(license_id, [])
            for verb in ("Released", "Licensed")
            for called in (f"the {name}", re.sub(" license", "", name, flags=re.IGNORECASE))
        ),
        *HEADERS.get(license_id, []),
    ]
    for license_id in {**SHORT_NAMES, **HEADERS}
}
#: Single words at which a block is proposed.  Every notice has one, and the longer ones have several.
ANCHOR = r"(?i)\b(?:licen[sc]ed?|released|hereby|sublicen[sc]e|redistributions?|redistribute)\b"
#: Words that name a license or its version: a notice that differs in one of them is another license's.
NAMING = re.compile(
    r"\d|^(?:affero|apache|boost|bsd|cc|creative|eclipse|gnu|isc|lesser|library|mit|mozilla|zlib)$"
    r"|^by(?:-|$)|attribution|non-?commercial|no-?deriv|share-?alike"
)
WORD = re.compile(r"\w+(?:[.-]\w+)*")
#: Versions 2, 2.0 and v2.0 are one.
VERSION = re.compile(r"v?(\d+(?:\.[1-9]\d*)?)(?:\.0)?")


def compared(word: str) -> str:
    """The form in which words are compared."""
    version = VERSION.fullmatch(word)
    return version[1] if version else word.lower()


def anchor_word(found: re.Match) -> str:
    """The anchor in lower case and one spelling."""
    return found[0].lower().replace("licenc", "licens")


class Notice:
    """One wording of a license with a compressor that knows it."""

    def __init__(self, license_id: str, text: str):
        self.license_id, self.text = license_id, text
        self.words = [compared(word) for word in WORD.findall(text)]
        self.naming = {word for word in self.words if NAMING.search(word)}
        self.leads: dict[str, int] = {}
        for anchor in re.finditer(ANCHOR, text):
            self.leads.setdefault(anchor_word(anchor), len(WORD.findall(text[: anchor.start()])))
        known = zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=known)

    def saving(self, block: str, plain: int) -> float:
        """Share of the plainly compressed size that the notice saves."""
        return 1 - len(self.compressor.compress(block.lower().encode("utf-8", "surrogatepass"))) / plain


def block_at(text: str, words: list[tuple[int, int]], first: int, lead: int, notice: Notice) -> tuple[int, int]:
    """Start and end of the words at which the notice would stand, if its word number ``lead`` is at word ``first``."""
    start = max(first - lead, 0)
    stop = min(start + len(notice.words), len(words))
    return words[start][0], words[stop - 1][1]


def compare_words(known: list[str], words: list[str]) -> tuple[int, int, int, bool]:
    """Words missing from and added to a known notice, the words used up to its end, and whether a difference names a license or version.

    Words after the last common one belong to the text around the notice.
    Whole numbers that are only added number its clauses.
    """
    codes = SequenceMatcher(None, known, words, autojunk=False).get_opcodes()
    used = max((d for kind, *_, d in codes if kind == "equal"), default=0)
    missing, added, named = 0, 0, False
    for kind, a, b, c, d in codes:
        if kind != "equal":
            other = words[c : min(d, used)]
            missing, added = missing + b - a, added + len(other)
            named = named or any(map(NAMING.search, known[a:b])) or (c > 0 and any(NAMING.search(w) for w in other if not w.isdigit()))
    return missing, added, used, named


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, most_differences: float = 0.15) -> DataFrame:
    """One row per notice found: doc_id, license, start, length (characters), saving, words_missing and words_added.

    Blocks are laid around single words of license wordings, anywhere in the
    text.  A block is compressed with each notice as raw dictionary whose names
    and versions stand near it.  Those that save space stay, from the largest
    saving on, if they differ in at most ``most_differences`` of their words, or
    have one word replaced if the notice has names and over three words, and if no difference names a
    license or a version.  The one with the most words in common, less the differing ones,
    wins; of equal ones, the larger saving, then the first license by name.

    Null and empty texts have no rows.  Repeated rows are reported each.
    Other columns are ignored.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Notice(name, text) for name, texts in sorted(notices.items()) for text in texts]
        reach = 2 * max(len(notice.words) for notice in known)
        plain = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                done = -1
                spans = [m.span() for m in WORD.finditer(text)]
                words = [compared(text[start:end]) for start, end in spans]
                starts = {start: i for i, (start, _) in enumerate(spans)}
                for anchor in re.finditer(ANCHOR, text):
                    first, word = starts.get(anchor.start()), anchor_word(anchor)
                    if first is None or anchor.start() < done:
                        continue
                    near = set(words[max(first - reach, 0) : first + reach])
                    blocks = [(n, *block_at(text, spans, first, n.leads[word], n)) for n in known if word in n.leads and n.naming <= near]
                    sizes = {(a, b): len(plain.compress(text[a:b].lower().encode("utf-8", "surrogatepass"))) for _, a, b in blocks}
                    ranked = sorted(((notice.saving(text[a:b], sizes[a, b]), i) for i, (notice, a, b) in enumerate(blocks)), reverse=True)
                    found = []
                    for saving, i in ranked:
                        if saving <= 0:
                            break
                        notice, a, _ = blocks[i]
                        size, at = len(notice.words), max(first - notice.leads[word], 0)
                        most = int(most_differences * size)
                        # Added words push the end of the notice back.
                        missing, added, used, named = compare_words(notice.words, words[at : at + size + max(most, 1)])
                        one_replaced = bool(notice.naming) and size > 3 and max(missing, added) <= 1
                        if not named and (missing + added <= most or one_replaced):
                            b = spans[at + used - 1][1]
                            found.append((2 * missing + added - size, -saving, notice.license_id, a, b - a, missing, added))
                    if found:
                        _, saving, name, start, length, missing, added = min(found)
                        rows.append((doc_id, name, start, length, -saving, missing, added))
                        done = start + length
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    id_type = docs.schema["doc_id"].dataType
    found = {"doc_id": to_arrow_type(id_type), "license": pa.string(), "start": pa.int64(), "length": pa.int64()}
    schema = pa.schema({**found, "saving": pa.float64(), "words_missing": pa.int64(), "words_added": pa.int64()})
    return docs.where(F.col("text").rlike(ANCHOR)).select("doc_id", "text").mapInArrow(
        scanned, f"doc_id {id_type.simpleString()}, license string, start long, length long, saving double, words_missing long, words_added long"
    )
