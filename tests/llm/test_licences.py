"""Licence notices against Dice coefficients by hand."""

from __future__ import annotations

import random

import pytest

from eventide.llm import licences


def test_notices(texts):
    mit = licences.TEMPLATES["MIT"][1]
    half = mit.replace("including", "including\n", 1)
    rows = [None, "", "Nothing here.", "x\nReleased under the MIT license\ny", f"a\n\n{half}\n\nAll rights reserved.",
            "This work is licensed under the GNU General Public License, version 3.", mit + " " + " ".join(map(str, range(500))), "word " * 50_000]
    got = {r.doc_id: r for r in licences.licence_notices(texts(rows)).collect()}
    assert [got[i].licence for i in range(len(rows))] == [None, None, None, "MIT", "MIT", "GPL-3.0", "MIT", None]
    assert [(n.licence, n["from"], n["to"]) for n in got[4].notices] == [("MIT", 2, 4), ("all-rights-reserved", 5, 6)]
    assert got[5].score == 1 and licences.licence_notices(texts([])).count() == 0


def test_notices_beside_other_words():
    own = licences.Templates(licences.TEMPLATES, licences.SIMILARITY)
    header = licences.TEMPLATES["GPL-3.0"][1].replace("modify ", "modify\n# ")
    warranty = "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even " * 2
    for text, name, lines in [
        ("Copyright 2020 Jane Doe. Released under the MIT License.", "MIT", (0, 1)),
        (f"# A tool.\n# {header}\n# {warranty}", "GPL-3.0", (1, 3)),
    ]:
        assert [(n["licence"], n["score"], (n["from"], n["to"])) for n in own.notices(text)] == [(name, 1, lines)]


@pytest.mark.parametrize("name", ["0BSD", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "ISC", "MIT", "MIT-0", "MPL-2.0"])
def test_whole_terms_name_their_own_licence_only(name):
    own = licences.Templates(licences.TEMPLATES, licences.SIMILARITY)
    text = f"Copyright 2020 Jane Doe\n{licences.TEMPLATES[name][-1]}\nAnd other words."
    assert {n["licence"] for n in own.notices(text)} == {name}


def test_best_passage_of_any_length():
    rng = random.Random(5)
    template = "a b c d e f g h"
    own, wanted = licences.Templates({"x": [template]}, 0.6), licences.bigrams(template)
    n_found = 0
    for _ in range(300):
        notice = [w for w in template.split() for w in [w] * (rng.random() > 0.1) + ["new"] * (rng.random() < 0.1)]
        words = [rng.choice("abcdefghijklm") for _ in range(6)] + notice + [rng.choice("abcdefghijklm") for _ in range(6)]
        parts = [licences.bigrams(" ".join(words[i:j])) for i in range(len(words)) for j in range(i + 2, len(words) + 1)]
        best = max(2 * len(p & wanted) / (len(p) + len(wanted)) for p in parts)
        got = max((n["score"] for n in own.notices(" ".join(words))), default=0)
        assert got == (pytest.approx(best) if best >= 0.6 else 0), words
        n_found += got > 0
    assert 100 < n_found < 300


def test_bounds_drop_no_match():
    own = licences.Templates(licences.TEMPLATES, 0.8)
    for _, t in own.sets:
        whole = sorted(t)
        for cut in range(1, len(whole)):
            dice = 2 * cut / (cut + len(whole))
            low, high = next(b for b, (_, s) in zip(own.bounds, own.sets) if s == t)
            assert (low <= cut <= high) >= (dice >= 0.8)
