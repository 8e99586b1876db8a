"""Corpus operations against brute force, round trips and held-out accuracy on small tables.

All texts, addresses and turns here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermart.llm import decontaminate, fingerprints, hosts, language, mixing, near_duplicates, pii, preferences, repeats, token_files
from ordermart.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, n_words string"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmno", k=draw.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies and shared passages among null, empty, very long and repeated rows."""
    base, passage = prose(1, 300), prose(2, 70)
    near = [*base[:150], "changed", *base[151:]]
    rows = [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base)), (4, " ".join([*prose(3, 40), *passage, *prose(4, 9)]))]
    rows += [(5, "\n".join([*prose(5, 10), *passage[:60]])), (6, None), (7, ""), (8, " \t "), (9, "one two"), (9, "one two"), (None, "no id at all")]
    rows += [(10, " ".join(prose(6, 30_000))), (11, "x" * 100_000), (12, " ".join(passage[:49])), (13, " ".join(["again"] * 200)), (14, " ".join(["again"] * 120))]
    return spark.createDataFrame([(*row, "en", "src", "clash") for row in rows], DOCS)


def test_repeats_match_brute_force(docs):
    rows, first = [(r.doc_id, (r.text or "").encode().split()) for r in docs.collect()], {}
    rank = lambda doc: 2**63 if doc is None else doc
    for doc, words in rows:
        for i in range(len(words) - 49):
            key = tuple(words[i : i + 50])
            first[key] = min(first.get(key, 2**64), rank(doc))
    want = Counter()
    for doc, words in rows:
        gone = {j for i in range(len(words) - 49) if first[tuple(words[i : i + 50])] < rank(doc) for j in range(i, i + 50)}
        want[doc, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()] += 1
    assert Counter(map(tuple, repeats.remove_repeats(docs).collect())) == want
    assert sum(n for (_, _, gone, _), n in want.items() if gone) >= 4


def test_near_duplicates_group_copies_and_keep_one(docs):
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert (got[1], got[2], got[3]) == (1, 1, 1) and got[6] == got[7] == 6
    assert all(got[x] == x for x in (4, 5, 10, 11, 12, 13, 14))
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 5, 6, 8, 9, 10, 11, 12, 13, 14]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_unlike_texts_stay_where_ids_are_null_or_repeat(spark):
    rows = [(None, "first text"), (None, "second text"), (3, "third text"), (3, "fourth text"), (3, "fourth text"), (None, "third text")]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter(rows[:4])


def test_near_duplicates_find_partners_among_unlike_pages_of_a_template(spark):
    page, draw, rows = prose(20, 600), random.Random(21), []
    for pair in range(200):
        changed = set(draw.sample(range(2, 600, 5), 10))
        for half in "ab":
            rows.append((len(rows), " ".join(f"{w}{pair}{half}" if i in changed else w for i, w in enumerate(page))))
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i in range(400)}


@pytest.mark.parametrize("crowd", [16, 0])
def test_members_of_a_band_are_held_against_all_other_groups(spark, monkeypatch, crowd):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    page, draw = prose(22, 300), random.Random(23)
    changed = [set(draw.sample(range(2, 300, 5), draw.randint(0, 9))) for _ in range(60)]
    texts = [(n, " ".join(f"{w}{n}" if i in mine else w for i, w in enumerate(page))) for n, mine in enumerate(changed)]
    root = [0 if n < 30 else 30 if n < 40 else n for n in range(60)]
    bands = spark.createDataFrame([(1, n) for n in range(60)] + [(2, n) for n in range(30)], "band long, node long")
    roots = spark.createDataFrame([(n, r) for n, r in enumerate(root) if n < 40], "node long, root long")
    got = near_duplicates._apart(bands, roots, spark.createDataFrame(texts, "node long, text string"), 5, 0.8).collect()
    units = [{tuple(text.split()[i : i + 5]) for i in range(296)} for _, text in texts]
    alike = {(a, b) for a in range(60) for b in range(a) if root[a] != root[b] and len(units[a] & units[b]) >= 0.8 * len(units[a] | units[b])}
    assert alike and alike <= {tuple(r) for r in got}
    assert all(root[r.a] != root[r.b] for r in got)


def test_similar_sets_share_a_leading_unit():
    draw = np.random.default_rng(24)
    sets = []
    for _ in range(150):
        base = draw.choice(10**6, draw.integers(1, 60), replace=False)
        sets += [base, np.unique(np.append(base[draw.random(len(base)) > 0.1], draw.integers(0, 10**6, draw.integers(0, 5))))]
    units = np.concatenate(sets).astype(np.uint64)
    text = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    at, leads = near_duplicates.rarest(units, text, np.bincount(units.astype(np.int64) % 64, minlength=64), 0.8)
    rare, leading = ([set(units[mine[text[mine] == i]].tolist()) for i in range(len(sets))] for mine in (at, at[leads]))
    similar = 0
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            both = len(np.intersect1d(a, b))
            if i != j and 0 < len(a) <= len(b) and both >= 0.8 * (len(a) + len(b) - both):
                similar += 1
                assert leading[i] & rare[j]
    assert similar > 50


def test_pages_of_a_template_cost_no_more_each_when_there_are_more(spark):
    """Pages with a third of their text changed meet only their own partner."""
    page, draw = prose(25, 300), random.Random(26)
    held = []
    for pairs in (150, 300):
        rows = []
        for pair in range(pairs):
            changed = set(draw.sample(range(2, 300, 5), 20))
            text = [f"{w}{pair}" if i in changed else w for i, w in enumerate(page)]
            rows += [(2 * pair, " ".join(text)), (2 * pair + 1, " ".join([*text, "end"]))]
        rare = near_duplicates._rare_units(spark.createDataFrame(rows, "node long, text string"), 5, 0.8)
        members = near_duplicates._mixed(rare.withColumn("root", F.col("node")))
        met = members.where("leads").join(members.select("band", F.col("node").alias("other")), "band").where("node <> other")
        met = {(r.node, r.other) for r in met.select("node", "other").distinct().collect()}
        assert all((2 * pair, 2 * pair + 1) in met for pair in range(pairs))
        held.append(len(met))
    assert held[1] <= 2.2 * held[0]


def test_columns_of_any_name_survive(spark):
    rows = [(1, "a b c", 1, 2, 3, 4), (2, "a b c", 5, 6, 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node long, kept long, row long, root long")
    assert list(map(tuple, near_duplicates.without_near_duplicates(docs).collect())) == rows[:1]


def test_signatures_estimate_weighted_jaccard():
    import pyarrow as pa

    base = prose(7, 400)
    texts = [" ".join(base), " ".join("other" if i % 40 == 0 else w for i, w in enumerate(base))]
    units, text = near_duplicates.shingles(pa.array(texts), 5)
    darts = near_duplicates._all_signatures(units, text, 2, 4000)
    a, b = (Counter(tuple(t.split()[i : i + 5]) for i in range(396)) for t in texts)
    assert abs((darts[0] == darts[1]).mean() - (a & b).total() / (a | b).total()) < 0.03


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(9)] + [(7, 7), (3, 2)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {100 + i: 100 for i in range(9)}


def test_benchmark_passages_are_found_with_their_places(spark, docs):
    words = prose(8, 30)
    texts = [(1, "So: " + "; ".join(words[3:15]).upper() + " é."), (2, " ".join(words[:9])), (3, None), (4, "short item"), (5, "A SHORT, item!")]
    found = spark.createDataFrame(texts, "doc_id long, text string")
    bench = spark.createDataFrame([("b", " ".join(words)), ("a", "short item"), ("n", None), ("e", "?!"), ("a", "short item")], "item_id string, text string")
    got = {r.doc_id: r for r in decontaminate.benchmark_hits(found, bench).collect()}
    assert {k: (r.n_words, len(r.hits), r["items"]) for k, r in got.items()} == {
        1: (14, 12, ["b"]), 2: (9, 0, []), 3: (0, 0, []), 4: (2, 2, ["a"]), 5: (3, 2, ["a"])
    }
    assert texts[4][1][got[5].hits[0].start : got[5].hits[-1].end] == "SHORT, item"
    assert all(r.hits == [] for r in decontaminate.benchmark_hits(found, bench.limit(0)).collect())
    with pytest.raises(ValueError, match="more than the 9 that"):
        decontaminate.benchmark_hits(found, bench, most_bytes=9)
    assert decontaminate.without_benchmark_passages(docs, bench).columns == docs.columns


def test_passages_match_brute_force():
    """Texts of few different words, so that windows overlap, repeat and belong to several items."""
    draw = random.Random(27)
    items = [(str(i % 50), " ".join(draw.choices("abcé", k=draw.randint(0, 9))).encode()) for i in range(60)]
    passages = decontaminate.Passages(items, 5)
    for _ in range(200):
        words = [w.encode() for w in draw.choices("abcéx", k=draw.randint(0, 40))]
        inside, met = set(), set()
        for item, text in items:
            own = text.split()
            for window in [own[i : i + 5] for i in range(max(len(own) - 5, 0) + 1)] if own else []:
                for i in range(len(words) - len(window) + 1):
                    if words[i : i + len(window)] == window:
                        inside |= set(range(i, i + len(window)))
                        met.add(item)
        places, ids = passages.find(words)
        assert (set(places.tolist()), ids) == (inside, sorted(met))


def test_languages_are_told_apart_on_unseen_texts(spark):
    sounds = {"aa": ["ba", "ko", "mi", "é"], "bb": ["sch", "ung", "ko", "ter"]}
    draw = random.Random(9)
    text = lambda lang, n: " ".join("".join(draw.choices(sounds[lang], k=3)) for _ in range(n))
    known = spark.createDataFrame([(i, text(x, 60), x) for i in range(20) for x in sounds], "doc_id long, text string, lang string")
    model = language.learn(known.union(known.limit(1).selectExpr("doc_id", "text", "null")))
    new = [(x, text(x, 12).upper()) for x in sounds for _ in range(20)] + [("und", None), ("und", ""), ("und", "12 ²!")]
    got = language.identify(spark.createDataFrame(new, "want string, text string"), model).collect()
    assert all(r.want == r.lang_pred and 0 <= r.score <= 1 for r in got)
    one = model.lengths(np.arange(256, dtype=np.uint32) | np.uint32(0x20202000))
    assert np.allclose(np.exp(-one).sum(axis=0), 1, atol=0.35)  # escapes leave a little unused
    none = language.identify(known, language.learn(known.limit(0))).select("lang_pred", "score").distinct().collect()
    assert list(map(tuple, none)) == [("und", 0.0)]
    mark = spark.createDataFrame([(1, " \u0301\u0301 "), (2, "é")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred == "und" for r in language.identify(mark, model).collect()} == {1: True, 2: False}


def test_token_files_round_trip(spark, docs, workdir):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    extra = [(20 + i, t, "", "", "") for i, t in enumerate(["  a   b \n\n c.", "it's, it's. \n x", "é  ß,", " "])]
    docs = docs.union(spark.createDataFrame(extra, DOCS))
    token_files.write_tokens(docs, f"{workdir}/tokens", file)
    got = sorted(map(tuple, token_files.read_tokens(spark, f"{workdir}/tokens").collect()), key=lambda r: r[1])
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    tokenizer, start = Tokenizer.from_file(file), 0
    assert len(got) == len(rows)
    for (doc, text), (name, at, n, ids) in zip(rows, got, strict=True):
        want = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], dtype="<u4").tobytes()
        assert (name, at, n, zlib.crc32(ids)) == (doc, start, len(want) // 4, zlib.crc32(want))
        start += n


def test_mix_reaches_targets_and_repeats_itself(spark):
    draw = random.Random(3)
    rows = [(i, draw.choice(["a", "b", None]), int(draw.paretovariate(1.1) * 40)) for i in range(3000)] + [(9000, "z", 0), (9001, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    sizes = mixing.source_sizes(docs.na.fill(0, ["size"]))
    targets = mixing.shared_targets(sizes, [3, 1, 2], 1.5 * sum(sizes.values()), 2)
    assert abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1 and all(targets[k] <= 2 * sizes[k] for k in sizes)
    got = mixing.mix(docs, targets).collect()
    assert len(got) == len(rows) and {r.copies for r in got} <= {0, 1, 2}
    for source, target in targets.items():
        assert abs(sum(r.size * r.copies for r in got if r.source == source) - target) <= 0.01 * target
    clashing = docs.withColumns({name: F.lit("own") for name in ("row", "rate", "target", "part", "bin", "tilt")})
    again = mixing.mix(clashing, targets).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in got)
    assert {(r.row, r.rate, r.part, r.bin, r.tilt) for r in again} == {("own",) * 5}


def test_priors_tilt_rates_up_to_the_cut_off(spark):
    docs = spark.createDataFrame([(i, "a", 10, 9.0 if i < 100 else 1.0) for i in range(1000)], "doc_id long, source string, size long, prior double")
    got = mixing.mix(docs, {"a": 6500.0}).collect()
    assert all(r.copies == 2 for r in got if r.doc_id < 100)
    assert abs(sum(10 * r.copies for r in got) - 6500) <= 10


def test_strict_forms_match_the_plain_patterns():
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    digits = lambda text: re.sub("[^0-9]", "", text)
    checks = [
        lambda m: True,
        lambda m: all(int(x) <= 255 for x in m.split(".")),
        lambda m: 16 <= len(digits(m)) <= 19 and pii._luhn(digits(m)),
        lambda m: 8 <= len(digits(m)) <= 15,
    ]
    draw = random.Random(4)
    parts = ["1", "25", "00", ".", ".", "-", " ", "+", "(", ")", "@", "a", "b.c", "é", "4111111111111111", "192.168.0.1", "x@y.zz"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        want = [(k, *m.span()) for k, p in enumerate(plain) for m in re.finditer(p, text) if checks[k](m[0])]
        assert pii.strict_spans(text) == want, text
    assert pii.strict_spans("1" * 200_000 + "@" + "a" * 200_000) == []


def test_judge_adds_written_out_addresses(spark):
    words = lambda i: " ".join(prose(i, 12))
    texts = [f"{words(i)} mail {prose(i, 1)[0]}@{prose(i + 1, 1)[0]}.example.com {words(i + 2)}" for i in range(900)]
    texts += [f"{words(i)} token=\"{i * 7919 + 10**9}\" {words(i + 1)}" for i in range(900)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])], "doc_id long, text string")
    judge = pii.learn_judge(docs)
    assert 0 in judge.thresholds and 3 not in judge.thresholds
    new = spark.createDataFrame([(1, "mail jo at mail dot example dot com now"), (2, None), (3, "a 1234567 b")], "doc_id long, text string")
    got = {r.doc_id: [tuple(x) for x in r.personal_data] for r in pii.find_personal_data(new, judge).collect()}
    assert got == {1: [("email", 5, 35, False)], 2: [], 3: []}


def test_judge_finds_written_out_forms_that_are_common_in_its_texts(spark):
    # All addresses and numbers are made up for this test.
    name, draw, texts = lambda i: prose(i, 1)[0], random.Random(31), []
    for i in range(500):
        number = f"{draw.randint(20, 99)} {draw.randint(100, 999)} {draw.randint(1000, 9999)}"
        texts += [f"{name(i)} mail {name(i + 1)}@{name(i + 2)}.example.com {name(i + 3)}", f"{name(i)} call +49 {number} {name(i + 1)}"]
        texts += 2 * [f"{name(i)} mail {name(i + 4)} at {name(i + 5)} dot example dot com {name(i)}", f"{name(i)} call 0{number} {name(i + 2)}"]
        texts += [f'{name(i)} token="{i * 7919 + 10**9}" {name(i + 1)}', f"{name(i)} on 2024-{i % 12 + 1:02}-{i % 28 + 1:02} {name(i)}"]
    texts = [f"{i} {text}" for i, text in enumerate(texts)]
    judge = pii.learn_judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    new = [(1, "mail jo at mail dot example dot com now"), (2, "call 030 555 1234 now"), (3, 'a token="1234567890" b'), (4, "on 2024-05-06 b")]
    found = pii.find_personal_data(spark.createDataFrame(new, "doc_id long, text string"), judge).collect()
    assert {r.doc_id: [tuple(x) for x in r.personal_data] for r in found} == {1: [("email", 5, 35, False)], 2: [("phone", 5, 17, False)], 3: [], 4: []}


def test_judge_learns_from_every_text(spark, monkeypatch):
    # Made-up addresses, one in each text.
    docs = spark.range(60_000).selectExpr("id AS doc_id", "concat('a', id, '@b.example') AS text")
    seen, saved = [], pii.saved
    monkeypatch.setattr(pii, "saved", lambda *args: seen.append(saved(*args)) or seen[-1])
    pii.learn_judge(docs)
    assert seen[0].where("fold = 0").count() == docs.where("pmod(hash(text), 3) = 0").count()


def test_pages_follow_rules_and_then_links(spark):
    link = '<a href="https://{}/x">'.format
    rows = [(1, "http://A.good.org/p?q", link("www.friend.net")), (2, "http://bad.com/x/1", ""), (3, "http://farm.net/", link("BAD.com") + link("bad.com"))]
    rows += [(4, "http://www.friend.net#x", None), (5, None, None), (6, "no address", "<p>"), (7, "ftp://bad.com/ok", ""), (7, "ftp://bad.com/ok", "")]
    rules = [hosts.Rule("allow", "org", "/"), hosts.Rule("block", "bad.com", "/x"), hosts.Rule("allow", "bad.com", "/x/2")]
    got = hosts.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in got if r.rule) == [(1, "a.good.org", "/p", "org/", "allow"), (2, "bad.com", "/x/1", "bad.com/x", "block")]
    rest = {r.page_id: (r.host, r.path, r.verdict) for r in got if not r.rule}
    assert rest == {3: ("farm.net", "/", "block"), 4: ("www.friend.net", "", "allow"), 5: ("", "", "allow"), 6: ("", "", "allow"), 7: ("bad.com", "/ok", "block")}
    assert len(got) == len(rows)


def test_hosts_under_a_registry_are_strangers(spark):
    rows = [(1, "http://bad.co.uk/", None), (2, "http://shop.co.uk/", None), (3, "http://www.bad.co.uk/", None)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = hosts.judge_pages(frame, [hosts.Rule("block", "bad.co.uk", "/x"), hosts.Rule("block", "bad.co.uk", "/")]).collect()
    assert {r.page_id: r.verdict for r in got} == {1: "block", 2: "allow", 3: "block"}


def test_preference_pairs_share_their_prompt(spark):
    turns = [("p", x, i, role, text) for x in (True, False) for i, (role, text) in enumerate([("user", "hi"), ("assistant", "yo" if x else "no <|end|>"), ("user", None)])]
    turns += [("p", True, 0, "user", "hi"), ("q", True, 0, "user", "only"), (None, True, 0, "user", "lost"), ("s", True, 0, "user", "same"), ("s", False, 0, "user", "same")]
    got = {r.pair_id: r for r in preferences.preference_pairs(spark.createDataFrame(turns, "pair_id string, chosen boolean, turn long, role string, text string")).collect()}
    assert set(got) == {"p", "q", "s"}
    p = got["p"]
    assert (p.prompt_turns, p.prompt) == (1, "<|user|>\nhi<|end|>\n")
    assert [p.chosen[s.start : s.end] for s in p.chosen_learned] == ["yo<|end|>\n"]
    assert [p.rejected[s.start : s.end] for s in p.rejected_learned] == ["no < |end|><|end|>\n"]
    assert p.chosen.endswith("<|user|>\n<|end|>\n")
    assert (got["q"].prompt, got["q"].rejected, got["s"].chosen, got["s"].prompt_turns) == ("", "", "", 1)


def test_fingerprints_are_alike_where_texts_are(spark, docs):
    rarity = fingerprints.learn_rarity(docs)
    text = " ".join(prose(11, 400))
    rows = [(1, text, text), (2, text, text[: len(text) // 2] + " ".join(prose(12, 200))), (3, text, " ".join(prose(13, 400))), (4, None, ""), (5, "ab", "abc"), (6, "ab", None), (7, "ab", "ab")]
    pairs = spark.createDataFrame(rows, "doc_id long, text string, other string")
    both = fingerprints.fingerprint(fingerprints.fingerprint(pairs, rarity), rarity, "other", "theirs")
    near = {r.doc_id: r.near for r in fingerprints.likeness(both, "fingerprint", "theirs", "near").collect()}
    assert near[1] == near[4] == near[7] == 1 and near[6] == 0 and near[5] < 0.3
    assert 0.3 < near[2] < 0.8 and near[3] < 0.1
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    shares = [np.array(list(Counter(data[i : i + 64].tolist()).values())) / 64 for i in range(0, 200, 7)]
    want = [round(float(-(s * np.log2(s)).sum()) / 6 * 1000) for s in shares]
    assert np.abs(fingerprints.entropy_levels(data)[:200:7] - want).max() <= 1
    assert fingerprints.fingerprint(docs, rarity).count() == docs.count()


def test_short_texts_are_like_their_edited_copies(spark, docs):
    rarity, rows = fingerprints.learn_rarity(docs), []
    for size in (30, 63, 64, 100, 126):
        text, other = (" ".join(prose(seed + size, 60))[:size] for seed in (40, 400))
        rows += [(size, text, text[: size - size // 2] + other[: size // 2]), (-size, text, other)]
    pairs = spark.createDataFrame(rows, "doc_id long, text string, other string")
    both = fingerprints.fingerprint(fingerprints.fingerprint(pairs, rarity), rarity, "other", "theirs")
    near = {r.doc_id: r.near for r in fingerprints.likeness(both, "fingerprint", "theirs", "near").collect()}
    assert all(0.25 < x < 0.7 if size > 0 else x < 0.15 for size, x in near.items()), near
