"""License notices with changed wording, and preference pairs put together again."""

from playledger.llm.license_scan import NOTICES, scan_licenses
from playledger.llm.preference_format import format_preferences

TURNS = "pair_id long, side string, turn int, role string, text string, part string"


def test_notices_are_found_with_small_changes_only(make_docs, odd_rows):
    rows = [(1000 + i, f"Some words before.\n{text} Some words after.", "en", "a") for i, text in enumerate(t for texts in NOTICES.values() for t in texts)]
    changed = NOTICES["GPL-3.0"][-1].replace("Free Software Foundation", "Free  Software\nFoundation").replace("any later", "a later").upper()
    rows += [(300, changed, "en", "a"), (301, "Licensed under the terms that both sides have agreed on.", "en", "a")]
    got = scan_licenses(make_docs([*rows, *odd_rows])).collect()
    names = [name for name, texts in NOTICES.items() for _ in texts]
    assert {r.doc_id: r.license for r in got} == {**{1000 + i: name for i, name in enumerate(names)}, 300: "GPL-3.0"}
    exact = {r.doc_id: r for r in got}
    for (doc_id, text, *_), notice in zip(rows, (t for texts in NOTICES.values() for t in texts)):
        r = exact[doc_id]
        # The found stretch ends with the notice's last word.
        assert (r.words_missing, r.words_added) == (0, 0) and text[r.start : r.start + r.length] == notice.rstrip(".:;")
    assert exact[300].words_missing == 1
    assert scan_licenses(make_docs([])).count() == 0


def test_neighbouring_licenses_are_told_apart(make_docs):
    gpl = NOTICES["GPL-3.0"][-1]
    texts = {
        "AGPL-3.0": gpl.replace("GNU General", "GNU Affero General"),
        "LGPL-3.0": gpl.replace("GNU General", "GNU Lesser General"),
        "GPL-2.0": gpl.replace("software:", "software;").replace("version 3", "version 2"),
        "BSD-2-Clause": NOTICES["BSD-2-Clause"][-1] + " This software is provided as is, without any warranty." * 5,
        "BSD-3-Clause": NOTICES["BSD-3-Clause"][-1].replace(" Redistributions of", "\n1. Redistributions of").replace(" Redistributions in", "\n2. Redistributions in").replace(" Neither", "\n3. Neither"),
        "Apache-2.0": "Licensed\nunder  the Apache License,\n Version 2.0.",
        "MIT": NOTICES["MIT"][-1].replace("is hereby granted", "is hereby given"),
        # No license has this name or this version.
        None: gpl.replace("version 3", "version 7"),
    }
    got = scan_licenses(make_docs([(i, text, "en", "a") for i, text in enumerate(texts.values())])).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(i, name) for i, name in enumerate(texts) if name]


def test_common_wordings(make_docs):
    """Notices as people write them, and sentences that only resemble them."""
    texts = [
        ("MIT", "Licensed under the MIT license."),
        ("MIT", "This project is licensed under the MIT License - see the LICENSE file."),
        ("MIT", "It is licensed under MIT."),
        ("Apache-2.0", "Licensed under the Apache License 2.0."),
        ("Apache-2.0", "Distributed under the Apache License v2.0"),
        ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
        ("CC-BY-SA-3.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
        ("CC-BY-SA-3.0", "Text is available under the Creative Commons Attribution-ShareAlike 3.0 License."),
        ("CC-BY-SA-3.0", "Licensed under CC BY-SA 3.0"),
        ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
        (None, "She released the MIT students under protest."),
        (None, "The license of the driver was released under the table in 2.0 seconds."),
        (None, "Licensed under version 2.0 of our own terms."),
    ]
    got = scan_licenses(make_docs([(i, f"First words. {text} More words follow.", "en", "a") for i, (_, text) in enumerate(texts)])).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(i, name) for i, (name, _) in enumerate(texts) if name]


def test_preferences(spark):
    # Conversations made up for the test.
    shared = [(0, "system", "Be brief."), (1, "user", "Hello?")]
    pairs = {
        1: ([*shared, (2, "assistant", "Hi.")], [*shared, (2, "assistant", "Go away."), (3, "user", "Why?")]),
        2: (shared, shared),
        3: (shared, []),
        4: ([(0, None, None), (None, "assistant", "late")], [(0, None, None)]),
    }
    rows = [(pair, side, *turn, None) for pair, sides in pairs.items() for side, turns in zip(("chosen", "rejected"), sides) for turn in turns]
    got = format_preferences(spark.createDataFrame([*rows, rows[0]], TURNS)).collect()

    def text(pair, part):
        own = [r for r in got if (r.pair_id, r.part) == (pair, part)]
        return "".join(r.rendered for r in sorted(own, key=lambda r: (r.turn is None, r.turn)))

    render = lambda turns: "".join(f"<|im_start|>{role or 'unknown'}\n{words or ''}<|im_end|>\n" for _, role, words in turns)
    for pair, (chosen, rejected) in pairs.items():
        assert text(pair, "prompt") + text(pair, "chosen") == render(chosen)
        assert text(pair, "prompt") + text(pair, "rejected") == render(rejected)
    assert text(1, "prompt") == render(shared) and text(2, "chosen") == text(3, "prompt") == ""
    trained = {r.rendered[r.mask_start : r.mask_start + r.mask_length] for r in got if r.mask_length}
    assert trained == {"Hi.<|im_end|>\n", "Go away.<|im_end|>\n", "late<|im_end|>\n"}
    assert format_preferences(spark.createDataFrame([], TURNS)).count() == 0
