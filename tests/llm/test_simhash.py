"""SimHash groups against brute force. All texts and fingerprints are made up for the tests."""

from __future__ import annotations

import random

import xxhash

from ordermart.llm import simhash


def _plain(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    votes = [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if sum(vote >> bit & 1 for vote in votes) * 2 > len(votes))


def _groups(rows: list[tuple[int | None, int]]) -> list[int | None]:
    """The smallest id that each row can reach, by comparing all pairs."""
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if (a ^ b).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if x == group[i] else x for x in group]
    least = {}
    for (doc, _), x in zip(rows, group):
        least[x] = min((y for y in (doc, least.get(x)) if y is not None), default=None)
    return [least[x] for x in group]


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK_BYTES", 50)
    draw = random.Random(7)
    base = [draw.choice(["One", "two", "thrée", "four", "five"]) + str(draw.randint(0, 99)) for _ in range(400)]
    texts = [None, "", " \t", "one", "one Two", "one  two\nthree", "ONE two three", "x" * 5000, " ".join(base), " ".join(base)]
    for i in range(60):
        words = list(base)
        for _ in range(i % 12):
            words[draw.randrange(len(words))] = "changed"
        texts.append("\v".join(words))
    rows = [(None if i == 4 else i, text, "clash") for i, text in enumerate(texts)] + [(5, texts[5], "clash")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    plain = [(doc, _plain(text)) for doc, text, _ in rows]
    want = sorted((str(doc), mark, str(least)) for (doc, mark), least in zip(plain, _groups(plain)))
    got = [(str(r.doc_id), r.fingerprint % 2**64, str(r.component_id)) for r in simhash.near_copies(docs).collect()]
    assert sorted(got) == want
    assert 5 < len({least for _, _, least in want}) < len(want) - 10
    assert simhash.near_copies(docs.limit(0)).count() == 0


def test_links_find_every_close_pair(spark):
    draw, marks = random.Random(8), set()
    for _ in range(60):
        mark = draw.getrandbits(64)
        for _ in range(20):
            marks.add(mark)
            for _ in range(draw.randint(0, 4)):
                mark ^= 1 << draw.randrange(64)
    signed = [mark - (mark >> 63 << 64) for mark in marks]
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3}
    got = [tuple(r) for r in simhash.links(spark.createDataFrame([(x,) for x in signed], "fingerprint long")).collect()]
    assert sorted(got) == sorted(want) and len(want) > 500


def test_anchors_are_never_broadcast(spark, tmp_path):
    spark.range(1000).selectExpr("xxhash64(id) AS fingerprint").write.parquet(f"{tmp_path}/marks")
    found = simhash.links(spark.read.parquet(f"{tmp_path}/marks"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
