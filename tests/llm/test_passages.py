"""Repeated lines, sentences and the passages around them, against brute force."""

from __future__ import annotations

import random

from cardwatch.llm.repeated_passages import cut_repeated_passages
from tests.llm.rows import ODD, documents, words


def _by_place(text):
    """The words of every line of three or more and every sentence of six or more, with where they begin."""
    at = 0
    for line in text.lower().split("\n"):
        found = line.split()
        if len(found) >= 3:
            yield at, tuple(found)
        begin = 0
        for i, word in enumerate(found, 1):
            if word[-1] in ".!?" or i == len(found):
                if i - begin >= 6:
                    yield at + begin, tuple(found[begin:i])
                begin = i
        at += len(found)


def test_cuts_match_brute_force(spark):
    rng = random.Random(6)
    lines = [words(100 * i, rng.randrange(1, 14)) + rng.choice([".", ""]) for i in range(60)]
    texts = [(i, "".join(rng.choice(lines) + rng.choice([" ", "\n"]) for _ in range(rng.randrange(9)))) for i in range(150)]
    first, want = {}, {}
    for i, text in texts:
        for at, unit in _by_place(text):
            first.setdefault(unit, (i, at))
    split = {i: text.lower().split() for i, text in texts}
    for i, text in texts:
        cut = set()
        repeated = [(at, at + len(unit), first[unit]) for at, unit in _by_place(text) if first[unit] < (i, at)]
        for begin, end, _ in repeated:
            cut.update(range(begin, end))
        want[i] = split[i], cut
    for row in cut_repeated_passages(documents(spark, texts)).collect():
        found, cut = want[row.doc_id]
        text = texts[row.doc_id][1]
        gone = [n for span in row.removed for n in range(len(text[: span.start].split()), len(text[: span.end].split()))]
        assert cut <= set(gone)
        # Whatever else is cut adjoins a cut and stands beside the same words in an earlier place.
        for n in set(gone) - cut:
            around = [tuple(found[a:b]) for a, b in ((n - 1, n + 1), (n, n + 2)) if 0 <= a and b <= len(found)]
            assert any(pair == tuple(other[k : k + 2]) for pair in around for j, other in split.items() if j <= row.doc_id for k in range(len(other)))
        assert row.text == _without(text, row.removed) and row.n_removed == len(text) - len(row.text)


def _without(text, spans):
    for span in reversed(spans):
        text = text[: span.start] + text[span.end :]
    return text


def test_passages_are_cut_whole_wherever_they_begin(spark):
    passage = f"head of it {words(0, 9)}. Short one. Middle {words(20, 12)}. Tail {words(40, 9)} and on"
    texts = [(1, f"Own start one {passage} own end one."), (2, f"Another start {passage} another end."), (3, f"Third\n{passage.upper()}\nLast")]
    rows = {r.doc_id: r for r in cut_repeated_passages(documents(spark, texts)).collect()}
    assert rows[1].text == texts[0][1] and rows[1].removed == []
    assert rows[2].text == "Another start  another end."
    assert rows[3].text == "Third\n\nLast" and rows[3].n_removed == len(passage)


def test_short_lines_and_repeats_within_a_text(spark):
    texts = [(1, "All rights reserved.\nYes.\nmine"), (2, "first\nall  RIGHTS reserved.\nYes.\nall rights reserved."), (3, "a b c\nx\na b c")]
    rows = {r.doc_id: r.text for r in cut_repeated_passages(documents(spark, texts)).collect()}
    assert rows == {1: texts[0][1], 2: "first\n", 3: "a b c\nx\n"}


def test_odd_rows(spark):
    rows = cut_repeated_passages(documents(spark, ODD)).collect()
    assert len(rows) == len(ODD)
    assert {r.doc_id: r.text for r in rows if r.doc_id in (1, 2, 11)} == {1: "One two three.", 2: "", 11: ""}
    assert cut_repeated_passages(documents(spark, [])).count() == 0
    shared = "the same line"
    twice = [(1, shared), (2, f"{shared}\nown"), (2, f"other\n{shared}"), (None, shared), (None, None)]
    texts = sorted(r.text for r in cut_repeated_passages(documents(spark, twice)).collect())
    assert texts == sorted([shared, "\nown", "other\n", "", ""])
