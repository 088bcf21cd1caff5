"""License scans over notices in running text; the texts are made up."""

from __future__ import annotations

import random

from cratedig.llm.license_scan import TEMPLATES, align, licenses_of, prepared, rising, scan_licenses
from tests.llm.texts import documents, made_up_texts


def test_licenses_are_found_where_they_stand(spark):
    mit = TEMPLATES["MIT"][1]
    changed = mit.replace("free of charge", "at no charge").replace("merge, ", "")
    texts = [f"word {'filler ' * 3000}\n{changed} more", "Released under  the\nMIT LICENSE. x", "the license of a version", f"{TEMPLATES['GPL-3.0'][0]} {TEMPLATES['Apache-2.0'][0]}"]
    texts += made_up_texts(10)
    got = {r.doc_id: r.licenses for r in scan_licenses(documents(spark, texts)).collect()}
    assert [x.license for x in got[0]] == ["MIT"] and 0.9 < got[0][0].coverage < 1
    assert texts[0][got[0][0].start :].startswith("Permission is hereby")
    assert [(x.license, x.coverage) for x in got[1]] == [("MIT", 1.0)] and got[2] == []
    assert [x.license for x in got[3]] == ["Apache-2.0", "GPL-3.0"]
    assert all(got[i] == [] for i in range(4, len(texts))) and len(got) == len(texts)


def test_alignment_rises_and_matches():
    draw = random.Random(2)
    for _ in range(200):
        a, b = (draw.choices("abcdefgh", k=draw.randrange(12)) for _ in range(2))
        pairs = align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
        assert align(a, a) == [(i, i) for i in range(len(a))]
    assert rising([(0, 3), (1, 1), (2, 2), (3, 0), (4, 5)]) == [(1, 1), (2, 2), (4, 5)]


def names(text: str) -> list[str]:
    return [x[0] for x in licenses_of(text, prepared(TEMPLATES, 0.8))]


def test_full_texts_and_notices_of_common_licenses():
    for license, templates in TEMPLATES.items():
        for template in templates:
            assert license in names(f"Some words first. {template} And more."), template
    assert {"BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", "LGPL-3.0", "AGPL-3.0", "Unlicense", "CC-BY-4.0"} <= {*TEMPLATES}
    assert names("Released under the Sample License.") == [] and names("Licensed under CC BY-NC-SA 4.0.") == ["CC-BY-NC-SA-4.0"]


def test_own_templates(spark):
    rows = scan_licenses(documents(spark, ["x Free for all readers of this page."]), templates={"Own": ["free for all readers"]}).collect()
    assert [(x.license, x.coverage) for x in rows[0].licenses] == [("Own", 1.0)]


def test_changed_longest_word_and_doubled_notices():
    assert names("It is distributed under the MIT License since then.") == ["MIT"]
    assert names(TEMPLATES["MIT"][1].replace("sublicense", "sub1icense").replace("documentation", "d0cumentation")) == ["MIT"]
    filler = "some other words that stand here " * 5
    for notice in ("Released under the MIT License. ", TEMPLATES["GPL-3.0"][1] + " "):
        for times in (2, 3):
            assert len(names(filler + notice * times + filler)) == 1, (notice, times)


def test_short_statements(spark):
    texts = {
        "# SPDX-License-Identifier: MIT": "MIT", "// SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0", "/* SPDX-License-Identifier: Apache-2.0 */ code": "Apache-2.0",
        "This project is MIT licensed.": "MIT", "Use it under the terms of the GNU GPL v3.": "GPL-3.0", "Wir gehen mit dem Hund, license or not, und mit dir.": None,
    }
    rows = scan_licenses(documents(spark, [*texts])).collect()
    found = {}
    for r in rows:
        found.setdefault(r.doc_id, r)
    for i, (text, license) in enumerate(texts.items()):
        assert (license in str(found[i])) if license else not any(name in str(found[i]) for name in ("MIT", "GPL")), (text, found.get(i))
