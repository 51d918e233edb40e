"""Predicted languages against the out-of-place distance worked out gram by gram."""

from __future__ import annotations

import random
from collections import Counter

from eventide.llm.language import identify


def ranking(texts, depth):
    """The most frequent runs of one to three characters inside words, a word's edges included."""
    seen = Counter()
    for text in texts:
        said = "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
        said = f" {' '.join(said.split())} " if said.split() else " "
        for n in (1, 2, 3):
            for i in range(len(said) - n + 1):
                gram = said[i : i + n]
                # a space alone and the edge between two words don't count
                if gram != " " and not (n == 3 and gram[1] == " "):
                    seen[gram] += 1
    # equal counts: shorter runs first, then by character
    return sorted(seen, key=lambda g: (-seen[g], len(g), g))[:depth]


def nearest(text, profiles, depth):
    own = ranking([text or ""], depth)
    if not own:
        return "und", 0.0
    apart = {
        lang: sum(abs(places.index(g) - i) if g in places else depth for i, g in enumerate(own))
        for lang, places in profiles.items()
    }
    best = min(sorted(apart), key=apart.get)
    return best, 1 - apart[best] / (depth * len(own))


def test_predictions_equal_brute_force(spark):
    """Made-up words from three alphabets that overlap; keys repeat or are missing."""
    draw = random.Random(4)
    letters = {"a": "abcdeé", "b": "cdefgж", "c": "aefghñ"}
    word = lambda lang: "".join(draw.choice(letters[lang]) for _ in range(draw.randint(1, 6)))
    say = lambda lang: "".join(word(lang) + draw.choice([" ", ", ", "7", "\n"]) for _ in range(draw.randint(1, 40)))
    labelled = [(say(lang), lang) for lang in letters for _ in range(20)]
    rows = [(draw.choice([None, 1, 2]), draw.choice([say("a"), say("b").upper(), say("c"), "é", None, "", "4 !"])) for _ in range(60)]
    rows += rows[:10]
    depth = 60
    profiles = {lang: ranking([t for t, own in labelled if own == lang], depth) for lang in letters}
    want = [(key, *nearest(text, profiles, depth)) for key, text in rows]
    found = identify(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labelled, "text string, lang string"), depth=depth
    ).collect()
    show = lambda key, lang, score: (str(key), lang, round(score, 9))
    assert sorted(show(*r) for r in found) == sorted(show(*r) for r in want)
