"""Reply threads on made-up messages."""

from __future__ import annotations

import random

from eventide.llm.quotations import reply_threads


def test_threads(spark):
    rows = [
        (1, 0, "user", "Where is\nthe key?"),
        (1, 1, "user", "Is it cold?"),
        (1, 2, "assistant", "> where is\n> the KEY?\nOn the  table."),
        (1, 3, "assistant", "> Is it cold?\nNo."),
        (1, 4, "user", ">> Where is\n>> the key?\n> On the table.\nThanks\n\n> not said before"),
        (1, 5, "user", "> the key?\nWhich one?"),
        (1, 5, "user", "> the key?\nWhich one?"),
        (1, 6, "user", None),
        (2, 0, "user", "> the key?"),
        (None, None, None, "> x"),
    ]
    got = reply_threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.turn): (r.thread, r.depth, r.reply_to, r.text) for r in got} == {
        (1, 0): (0, 0, None, "Where is\nthe key?"),
        (1, 1): (1, 0, None, "Is it cold?"),
        (1, 2): (0, 1, 0, "On the  table."),
        (1, 3): (1, 1, 1, "No."),
        (1, 4): (0, 2, 2, "Thanks"),
        (1, 5): (0, 1, 0, "Which one?"),
        (1, 6): (6, 0, None, ""),
        (2, 0): (0, 0, None, ""),
        (None, None): (None, 0, None, ""),
    }
    assert len(got) == 9


def test_deeper_quotations_stand_in_for_a_missing_message(spark):
    """Made-up messages; the one that turns 3 and 4 answer is not in the table."""
    rows = [
        (1, 0, "user", "Where is the key?"),
        (1, 1, "user", "Is it cold?"),
        (1, 3, "user", ">> Where is the key?\n> On the table.\nThanks"),
        (1, 4, "user", ">>> Where is the key?\n>> Is it cold?\n> No.\nGood"),
        (1, 5, "user", ">> Where is the key?\n>> Is it cold?\n> Thanks\nBye"),
    ]
    got = reply_threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.turn: (r.thread, r.depth, r.reply_to) for r in got} == {
        0: (0, 0, None), 1: (1, 0, None), 3: (0, 1, 0), 4: (1, 1, 1), 5: (0, 2, 3),
    }


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert reply_threads(none).count() == 0


def test_random_conversations_end_and_equal_brute_force(spark):
    """Made-up messages of one own line each, which quote lines said earlier, later, by themselves or never."""
    draw = random.Random(6)
    rows = {(draw.choice([1, 2, None]), draw.choice([None, *range(8)]), f"w{draw.randrange(6)}", draw.choice([None, *range(7)])) for _ in range(150)}
    rows |= {(3, None, "w0", 0), (3, None, "w1", 0), (3, 0, "w2", 1)}
    data = [(c, t, f"{'' if q is None else f'> w{q}' + chr(10)}{w}") for c, t, w, q in rows]
    got = reply_threads(spark.createDataFrame([(c, t, "user", x) for c, t, x in data], "conv_id long, turn long, role string, text string")).collect()
    low = lambda turn: -1 if turn is None else turn
    said = {(c, low(t), w) for c, t, w, _ in rows if c is not None}
    want = []
    for conv, turn, own, quoted in rows:
        before = [t for c, t, w in said if c == conv and w == f"w{quoted}" and t < low(turn)]
        if conv is None:
            before = [low(t) for c, t, w, _ in rows if c is None and w == f"w{quoted}" and low(t) < low(turn)]
        parent = max(before, default=None)
        want.append((str(conv), low(turn), own, parent is not None, str(None if parent in (None, -1) else parent)))
    assert sorted((str(r.conv_id), low(r.turn), r.text, r.depth > 0, str(r.reply_to)) for r in got) == sorted(want)
