"""The corpus operators against brute force, libraries and exact round trips.

All texts, addresses and numbers here are made up for the tests.
"""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spinlog.llm import (components, corpus, decontamination, fingerprints, language, near_copies, pii, sharding,
                         subwords, token_store, toxicity, url_filter)

WORDS = "alder birch cedar dune ember fjord grove heath inlet jetty knoll larch marsh notch oxbow pine quay ridge shoal tarn".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + str(rnd.randrange(50)) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and blank texts, ties and repeated rows."""
    long = prose(9, 3000)
    return [(1, None), (2, ""), (3, " \n "), (None, prose(1, 40)), (4, prose(1, 40)), (4, prose(1, 40)), (5, "Two words"),
            (6, "two  WORDS"), (7, long), (8, long + " end"), (9, prose(2, 60)), (10, prose(2, 58) + " x y"), (11, "é ü\u00a0z <|endoftext|> \t q")]


def shingle_set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()


def test_near_copy_groups_match_all_pairs(spark, odd):
    rnd = random.Random(3)
    texts = list(odd)
    for i in range(20, 80, 3):
        base = prose(i, 50).split()
        for k in range(3):
            own = list(base)
            for _ in range(rnd.randrange(4)):
                own[rnd.randrange(len(own))] = "changed"
            texts.append((i + k, " ".join(own)))
    sets = [shingle_set(t) for _, t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    least = {}
    for r, (i, _) in zip(root, texts):
        least[r] = min((v for v in (least.get(r), i) if v is not None), default=None)
    expected = sorted((str(i), len(s), str(least[r])) for (i, _), s, r in zip(texts, sets, root))
    got = near_copies.groups(documents(spark, texts)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == expected
    kept = near_copies.without_near_copies(documents(spark, texts))
    assert kept.columns == documents(spark, []).columns
    assert kept.count() == len({r for r, s in zip(root, sets) if s}) + sum(not s for s in sets)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "x long, y long")
    got = {r.node: r.root for r in components.components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_leaks_are_found_with_small_changes_only(spark, odd):
    items = [(i, prose(100 + i, 30)) for i in range(5)] + [(8, "too short"), (9, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    changed = items[1][1].upper().split()
    texts = odd + [(50, prose(5, 20) + " " + items[0][1] + "! " + prose(6, 20)), (51, " ".join(changed[1:]) + " tail"),
                   (52, " ".join(items[2][1].split()[:12])), (53, "too short")]
    got = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}
    assert set(got) == {(50, 0), (51, 1)}
    assert got[50, 0].start_word == 20 and got[50, 0].similarity == 1.0
    assert decontamination.without_leaks(documents(spark, texts), benchmark).count() == len(texts) - 2


def test_leaks_are_those_of_all_windows(spark):
    def shingles(words):
        return Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))

    def similarity(a, b):
        return sum((a & b).values()) / sum((a | b).values())

    rnd = random.Random(8)
    items = [(i, prose(300 + i, rnd.randrange(20, 70))) for i in range(40)] + [(40, "again and " * 20), (41, prose(300, 19) + " other")]
    texts = []
    for i, text in items:
        for k in range(1, 9):
            own = text.split()
            own = [own[:-k], own[k:], own[k // 2 : -k], own[:15] + ["put", "in"][: k % 3] + own[15:-k]][(i + k) % 4]
            around = prose(1000 * i + k, 40).split() if k % 3 else []
            texts.append((100 * i + k, " ".join(around[:20] + own + around[20:])))
    expected = {}
    for d, text in texts:
        words = text.split()
        for i, item in items:
            n, wanted = len(item.split()), shingles(item.split())
            best = max(similarity(shingles(words[at : at + n]), wanted) for at in range(max(0, len(words) - n) + 1))
            if best >= 0.75:
                expected[d, i] = round(best, 9)
    found = decontamination.find_leaks(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found} == expected and len(found) == len(expected) > 100


def test_addresses_follow_the_longest_rule(spark):
    urls = [None, "no host", "http://A.Example.NET/en/1?x", "https://example.net/de/", "http://www.example.com/de/9#t", "x://y.org/fr/",
            "http://casino-one.example.org/en/", "http://example.org", "http://notexample.net.org/fr/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judge(pages).collect()}
    assert got == {0: ("", None, "allow"), 1: ("", None, "allow"), 2: ("a.example.net", "example.net/en/", "allow"), 3: ("example.net", "net/", "block"),
                   4: ("www.example.com", "example.com/de/", "block"), 5: ("y.org", "org/fr/", "allow"), 6: ("casino-one.example.org", None, "block"),
                   7: ("example.org", None, "allow"), 8: ("notexample.net.org", "org/fr/", "allow")}
    assert url_filter.judge(pages.limit(0)).count() == 0


def test_long_hosts_are_judged_in_linear_time(spark):
    host = "a." * 500_000
    pages = spark.createDataFrame([(1, f"http://{host}example.net/en/x"), (2, f"http://{host}net"), (3, f"http://{host}casino.org")],
                                  "page_id long, url string")
    started = time.monotonic()
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge(pages).select("page_id", "rule", "verdict").collect()}
    assert got == {1: ("example.net/en/", "allow"), 2: (None, "allow"), 3: (None, "block")}
    assert time.monotonic() - started < 60


def test_cascade_is_exact_for_its_universe():
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    first = url_filter.encode(keys[:500], 0.05, 0)
    mistaken = keys[500:][first.accepts(keys[500:])]
    assert (url_filter.deepen(first, keys[:500], mistaken).contains(keys) == (np.arange(len(keys)) < 500)).all()


def test_shards_are_even_and_gapless(spark, odd):
    texts = odd + [(i, "hot text " * 20) for i in range(100, 400)] + [(i, prose(i, 30)) for i in range(400, 900)]
    rows = sharding.assign_shards(documents(spark, texts), 8).toPandas()
    rest = rows[rows["size"] < 10_000].groupby("shard")
    assert len(rows) == len(texts) and len(rest) == 8
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))
    sizes = rows.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= rows["size"].max()
    assert sharding.assign_shards(documents(spark, [])).count() == 0


def test_fingerprints_of_equal_and_edited_texts(spark, odd):
    texts = [(i, t) for i, t in odd if i is not None] + [(i, prose(i, 80)) for i in range(100, 160)]
    rows = fingerprints.compare_neighbours(documents(spark, texts), band=(0.0, 0.9)).collect()
    order = sorted(texts, key=lambda x: (x[0], x[1] or ""))
    expected = []
    for k, (i, t) in enumerate(order):
        t, after = t or "", order[(k + 1) % len(order)][1] or ""
        half = len(t) // 2
        expected.append((i, len(t), hashlib.sha256((t[: len(t) - half] + after[:half]).encode()).hexdigest()))
    assert sorted((r.doc_id, r.n_chars, r.edited_sha256) for r in rows) == sorted(expected)
    assert len({r.fingerprint for r in rows if r.doc_id == 4}) == 1
    edited, after = (np.mean([getattr(r, c) for r in rows if r.doc_id >= 100]) for c in ("near_edited", "near_next"))
    assert edited > after + 0.1 and all(0 <= r.near_next <= 1 for r in rows)


def test_language_and_toxicity_on_held_out_rows(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = corpus.read(spark, data, "documents")
    found = language.identify_documents(spark, data).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert (found.lang_pred == found["lang"]).mean() > 0.95
    scored = toxicity.score_documents(spark, data).join(corpus.read(spark, data, "labels"), "doc_id").where("held_out").toPandas()
    assert scored[scored.toxic == 1].score.mean() > scored[scored.toxic == 0].score.mean() + 0.2
    empty = documents(spark, [(1, None), (2, "12 !?")])
    assert {r.lang_pred for r in language.identify(empty, language.fit(empty)).collect()} == {"und"}


def test_personal_data(spark):
    card = "4539578763621486"
    text = f"é mail a.b@x-y.example.com or 10.0.0.256 at 10.0.0.25, card {card} {card}, +1 (555) 010-9999 end {card[:-1]}0"
    model = pii.fit(documents(spark, [(i, f"n {i} {card} or {card[:-1]}{i % 10} and {card} {card}") for i in range(300)]))
    rows = {r.doc_id: r for r in pii.report(documents(spark, [(1, text), (2, None), (3, "")]), model).collect()}
    assert (rows[1].n_email, rows[1].n_ip, rows[1].n_card, rows[1].n_phone) == (1, 1, 0, 1)
    assert rows[1].spans.count("card:") == 2 and rows[2].spans == rows[3].spans == ""
    assert rows[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    docs = documents(spark, [(1, "to a@b.example now")])
    assert docs.select(pii.redacted(model, docs["text"])).first()[0] == "to [EMAIL] now"


def test_personal_data_in_long_texts_and_split_numbers(spark):
    card = "4539578763621486"
    model = pii.fit(documents(spark, [(i, f"n {i} {card} or {card[:-1]}{i % 10} and {card} {card}") for i in range(300)]))
    row = " ".join([card[:2], card[2:5], card[5:7], card[7:10], card[10:12], card[12:14], card[14:], card])
    assert not [s for s, passed in pii.matches(row) if passed and s.kind == 2]
    assert pii.Span(2, 0, len(card) + 6) in set(pii.proposals(row, list(pii.matches(row))))
    part = f"a@b.example 10.0.0.1 {card} {card}; "
    started = time.monotonic()
    base, spans = model.find(part * (2_000_000 // len(part)))
    assert len(base) == 2 * (2_000_000 // len(part)) and len(spans) == 2 * len(base)
    assert time.monotonic() - started < 60


def test_personal_data_in_looser_spellings(spark):
    rnd = random.Random(2)
    learnt = [f"{prose(i, 5)} u{i}.x@mail{i % 9}.example.com {prose(i, 3)} +1 ({rnd.randrange(200, 999)}) 555-{rnd.randrange(1000, 9999)} and "
              f"{rnd.randrange(10**15, 10**16)} {prose(i, 4)}" for i in range(400)]
    model = pii.fit(documents(spark, list(enumerate(learnt))))
    cases = {"write to jo.doe [at] host [dot] example [dot] com today": "email", "or jo(at)example.org, please": "email",
             "reach us at (415) 555-2671 today": "phone", "or 415 555-2671 then": "phone",
             "meet jo (at) noon today": "", "doors open (at) 5.30 today": "", "row 1234 5678 9012 3456 7890 1234 ends": ""}
    assert {t: ",".join(pii.KINDS[s.kind] for s in model.find(t)[1]) for t in cases} == cases


def test_stored_tokens_are_those_of_the_library(spark, odd, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER)
    mixed = ["a \u00a0 \u00a0 b", "a\u00a0 \u00a0 b c", " \n \n x y", "x  y z ", "tab\t and \0 zero", "\u3000 wide \u2003 \u2003 end \u00a0"]
    texts = odd + list(enumerate(mixed, 20))
    token_store.write(documents(spark, texts), str(tmp_path / "t"), path, shard_tokens=100)
    own, start, expected = Tokenizer.from_file(path), 0, []
    for i, t in sorted(texts, key=lambda x: (-1 if x[0] is None else x[0], x[1] or "")):
        ids = np.array(own.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_store.read(spark, str(tmp_path / "t")).collect()), key=lambda r: r[1]) == expected


def test_wavelet_matrix_answers():
    ids = np.random.default_rng(5).integers(0, 40, 3000).astype(np.uint32)
    built = token_store.WaveletMatrix.build(ids)
    again = token_store.WaveletMatrix(built.size, built.width, built.planes.tobytes(), built.counts.tobytes())
    assert (again.ids() == ids).all() and all(again.access(i) == ids[i] for i in range(0, 3000, 97))
    for value in (0, 7, 39, 1000):
        assert again.count(value, 100, 2500) == (ids[100:2500] == value).sum()
        assert (again.locate(value) == np.flatnonzero(ids == value)).all()


def test_subwords_are_those_of_the_library_and_restore_the_text(spark, odd):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL)
    own = SentencePieceProcessor(model_file=model)
    texts = [(i, t) for i, t in odd if i is not None] + [(90, "Größe  kein-Problem: 漢字 10% (x)  "), (91, " lead")]
    rows = subwords.encode_and_decode(documents(spark, texts), model).collect()
    assert sorted((r.doc_id, r.ids, r.text) for r in rows) == sorted((i, own.encode(t or ""), t or "") for i, t in texts)


def test_long_runs_are_encoded_whole(spark):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL)
    own, rnd = SentencePieceProcessor(model_file=model), random.Random(4)
    runs = [c * n for c in "-=. " for n in (99, 150, 1003)] + ["".join(rnd.choices("ACGT", k=n)) for n in (150, 20_000)] + ["漢字かな" * 60]
    texts = [(i, f"see {run} end {run}") for i, run in enumerate(runs)]
    rows = subwords.encode_and_decode(documents(spark, texts), model).collect()
    assert sorted((r.doc_id, r.ids, r.text) for r in rows) == [(i, own.encode(t), t) for i, t in texts]


def test_viterbi_finds_the_best_path(spark):
    pieces = subwords.Pieces([("a", 0, -3.0), ("b", 1, -3.0), ("ab", 2, -4.0), ("ba", 3, -1.0), ("aba", 4, -6.0)], 10, [], merges=False)
    words = spark.createDataFrame([("abab",), ("a",), ("abc",)], "word string")
    best = subwords.lattice(words, pieces).select("word", subwords.best_path(subwords.F.col("word"), subwords.F.col("edges"), pieces.first_byte).alias("ids"))
    assert dict(map(tuple, best.collect())) == {"abab": [0, 3, 1], "a": [0], "abc": [2, 10 + ord("c")]}
    assert [subwords.Words([], pieces).fold(w) for w in ("abab", "a", "abc")] == [[0, 3, 1], [0], [2, 10 + ord("c")]]


def test_short_and_long_words_are_merged_alike():
    rnd = random.Random(8)
    parts = ["a", "b", "ab", "ba", "aa", "aba", "abab", "bb", "aab", "baba"]
    words = subwords.Words([], subwords.Pieces([(p, i, -float(i)) for i, p in enumerate(parts)], 20, []))
    words.fold("a")
    for n in range(1, 30):
        word = "".join(rnd.choice("aab") for _ in range(n))
        assert words._merged_short(word) == words._merged_long(word)


def test_shards_stay_even_with_many_empty_texts(spark):
    """A quarter of all texts is empty; a group of copies that fits a shard stays whole."""
    rnd = random.Random(6)
    copies = "same words " * 30
    texts = [(i, "" if i % 4 == 0 else copies if i % 40 == 1 else prose(i, rnd.randrange(5, 60))) for i in range(8000)]
    rows = sharding.assign_shards(documents(spark, texts), 12).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 12 and sizes.max() - sizes.min() < 0.01 * sizes.mean()
    assert rows.groupby("text_crc32")["shard"].nunique().max() == 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))


def test_columns_of_any_name_survive(spark):
    docs = documents(spark, [(1, prose(1, 40)), (2, prose(1, 40)), (3, prose(2, 40))]).selectExpr(
        "*", "'own' as _text", "'too' as text_id", "1 as TEXT_ID_")
    kept = near_copies.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r._text, r.text_id) for r in kept.collect()) == [(1, "own", "too"), (3, "own", "too")]


def test_every_maximal_run_is_found():
    def brute(scores, at=0):
        runs = [(sum(scores[i:j]), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        best, i, j = max(runs, default=(0, 0, 0))
        return [] if best <= 0 else brute(scores[:i], at) + [(at + i, at + j, round(best, 9))] + brute(scores[j:], at + j)

    assert toxicity.maximal_runs(np.array([10.0, -9, 5, -9])) == [(0, 1, 10), (2, 3, 5)]
    rnd = np.random.default_rng(3)
    for n in range(60):
        scores = rnd.normal(-0.2, 1, n % 30)
        assert [(i, j, round(v, 9)) for i, j, v in toxicity.maximal_runs(scores)] == brute(scores.tolist())


def test_toxic_passages_and_odd_rows(spark, odd):
    """The toxic words are made up: 'vex' and 'grub'. Passages this far apart aren't one run."""
    bad = "vex grub " * 4
    learnt = [(i, prose(i, 40) + (" " + bad if i % 3 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in learnt] + [(1, None), (3, 1)], "doc_id long, toxic int")
    model = toxicity.fit(documents(spark, learnt), labels)
    texts = documents(spark, [*odd, (50, f"{prose(900, 30)} {bad}{prose(901, 5000)} {bad}{prose(902, 30)}"), (51, None)])
    found = toxicity.find_passages(texts, model).collect()
    assert [(r.doc_id, r.start_word, r.end_word) for r in found] == [(50, 30, 38), (50, 5038, 5046)]
    scored = toxicity.score(texts, model).collect()
    assert len(scored) == len(odd) + 2 and {r.doc_id for r in scored if r.predicted} == {50}
    assert toxicity.score(documents(spark, []), model).count() == 0
    unknown = toxicity.fit(documents(spark, learnt), labels.limit(0))
    assert {(round(r.score, 6), r.predicted) for r in toxicity.score(texts, unknown).collect()} == {(0.1, 0)}


def test_ranges_of_clustered_ids_are_even(spark):
    ids = spark.range(600_000).selectExpr("if(id % 2 = 0, id, id + 1000000000000) as key")
    sizes = [r["count"] for r in fingerprints.in_ranges(ids, "key").groupBy("_range").count().collect()]
    assert sum(sizes) == 600_000 and max(sizes) < 2 * fingerprints.RANGE_ROWS * 1.5
    assert fingerprints.in_ranges(ids.limit(0), "key").count() == 0


def test_few_texts_are_held_as_strings_at_once():
    texts, seen = pa.array([None if i % 7 == 0 else f"text {i}" for i in range(2 * pii.TEXTS_AT_ONCE + 3)]), []

    def same(some):
        seen.append(len(some))
        return pa.array(some, pa.string())

    assert pii._in_parts(texts, same).equals(texts)
    assert seen == [pii.TEXTS_AT_ONCE, pii.TEXTS_AT_ONCE, 3]
    assert len(pii._in_parts(texts[:0], same)) == 0
