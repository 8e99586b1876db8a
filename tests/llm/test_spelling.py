"""Spelling variants against brute force. All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from ordermart.llm import spelling


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def _variant(word: str, draw: random.Random) -> str:
    at, letter = draw.randrange(len(word)), draw.choice("abcdé")
    return draw.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])


def _words(seed: int) -> list[str]:
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcé", k=draw.randint(6, 11))) for _ in range(60)] + ["aaaaaa", "aaaaaaa", "aaaaaaaa", "b" * 3000, "b" * 3001]
    for _ in range(200):
        words.append(_variant(draw.choice(words[:62] + words[65:]), draw))
    return sorted({word for word in words if len(word) >= 6})


def test_near_words_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "QUERY_WORDS", 50)
    words = _words(1)
    want = {(a, b) for a in words for b in words if a != b and abs(len(a) - len(b)) < 2 and (len(a) > 2000 or _edits(a, b) == 1)}
    frame = spark.createDataFrame([(word,) for word in words], "word string")
    for block in (10_000, 7):
        monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
        got = [tuple(row) for row in spelling.near_words(frame).collect()]
        assert len(got) == len(set(got)) and set(got) == want
    assert len(want) > 400


def test_groups_match_brute_force(spark):
    draw, text = random.Random(3), []
    for i, word in enumerate(_words(2)[:150]):
        text += [word] * draw.choice([3, 5, 6, 25, 30, 150, 800])
    draw.shuffle(text)
    docs = [" ".join(text[i::40]).upper().replace("É", "é") for i in range(40)] + [None, "", "123 _", "short"]
    counts = {word: n for word, n in Counter(text).items() if n >= 5}
    want = set()
    forms = {}
    for word, n in counts.items():
        near = sorted((-counts[x], x) for x in counts if _edits(word, x) == 1)
        forms[word] = (near[0][1], -near[0][0]) if near and -near[0][0] >= 5 * n else (None, None), len(near)
    for word, ((form, form_n), near) in forms.items():
        root = word
        while forms[root][0][0]:
            root = forms[root][0][0]
        want.add((word, form, root, counts[word], near, form_n))
    frame = spark.createDataFrame([(text,) for text in docs], "text string")
    got = spelling.spelling_groups(spelling.word_counts(frame))
    assert set(map(tuple, got.collect())) == want and got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert any(root not in (word, form) for word, form, root, *_ in want)
    assert spelling.spelling_groups(spelling.word_counts(frame.limit(0))).count() == 0
