"""The similarity join against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa

from contigflow.llm import near_duplicates as module
from contigflow.llm import tokens
from contigflow.llm.near_duplicates import _measure_region, near_duplicates, only_likely
from contigflow.sources.workspace import checkpoint_root

WORD = re.compile("[^\x20\x09-\x0D]+")


def shingles(text, words):
    found = WORD.findall((text or "").lower())
    return {tuple(found[i : i + words]) for i in range(max(len(found) - words + 1, bool(found)))}


def all_pairs(rows, words, percent):
    sets = {doc: shingles(text, words) for doc, text in rows}
    root = {doc: doc for doc in sets}

    def find(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {doc: (doc, len(sets[doc]), find(doc)) for doc in docs}


def edited(rng, base, edits):
    words = list(base)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def made_up_rows(seed):
    rng = random.Random(seed)
    texts = [None, "", " \t\n", "One", "one", "one two", "ONE  two", "a b c", "a b c d"]
    for length, copies, most in ((12, 12, 3), (40, 25, 4), (300, 60, 14), (900, 12, 40)):
        base = [f"w{rng.randrange(5000)}" for _ in range(length)]
        texts += [edited(rng, base, rng.randrange(most)) for _ in range(copies)]
    texts += [" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randrange(1, 200))) for _ in range(80)]
    return list(enumerate(texts, 1))


def check(spark, rows, words, percent, **kw):
    documents = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, region string")
    got = {r[0]: tuple(r) for r in near_duplicates(documents, words, percent, **kw).collect()}
    assert got == all_pairs(rows, words, percent)


def test_finds_every_link(spark):
    check(spark, made_up_rows(1), 3, 90)
    check(spark, made_up_rows(2), 5, 80)


def test_large_regions_are_split_around_pivots(spark):
    check(spark, made_up_rows(3), 3, 80, region_rows=12)


def test_crowded_regions_are_parted_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(module, "CROWDED", 2)
    monkeypatch.setattr(module, "BLOCK", 8)
    rng = random.Random(4)
    passages = [" ".join(f"p{rng.randrange(900)}" for _ in range(30)) for _ in range(3)]
    rows = [(doc, f"{text or ''} {passages[doc % 3] if doc % 5 else ''}") for doc, text in made_up_rows(5)]
    check(spark, rows, 3, 80)


def test_pivots_linked_only_through_a_later_one_are_tied_in_every_piece():
    words = [f"w{i}" for i in range(20)]
    texts = {1: ["a", "b", *words[2:]], 2: [*words[:2], "c", "d", *words[4:]], 3: words}
    rows = [{"doc_id": doc, "text": " ".join(text)} for doc, text in texts.items()]
    rows += [{"doc_id": 10 + doc, "text": " ".join([*text[:-1], "e"])} for doc, text in texts.items()]
    for piece, pivots in ((rows[::2], rows[:3]), (rows[1::2], rows[2::-1])):
        measured = _measure_region(1, 80)(pa.Table.from_pylist(piece), pa.Table.from_pylist(pivots))
        assert measured.column("tie").to_pylist() == [1] * 3 and all(measured.column("core").to_pylist())


def test_repeated_ids_missing_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "a b c d"), (3, None)]
    got = sorted(map(str, near_duplicates(spark.createDataFrame(rows, schema)).collect()))
    assert got == sorted(
        f"Row(doc_id={d}, n_shingles={n}, component_id={c})"
        for d, n, c in [(1, 1, 1), (1, 1, 1), (2, 1, 1), (None, 1, None), (3, 0, 3)]
    )
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []


def test_rows_that_are_not_listed_never_pass_the_join(spark, capsys):
    documents = spark.range(20000).selectExpr("id AS doc_id", "'text' AS text")
    likely = only_likely(documents, documents.where("doc_id % 1000 = 7").select("doc_id"))
    found = {r.doc_id for r in likely.collect()}
    assert {d for d in range(20000) if d % 1000 == 7} <= found and len(found) < 40
    likely.explain()
    assert "LeftOuter" not in capsys.readouterr().out


def test_a_regions_memory_stays_near_the_size_of_its_sets():
    rng = np.random.default_rng(6)
    sets = [np.unique(rng.integers(0, 1 << 63, 5000, dtype=np.uint64)) for _ in range(200)]
    tracemalloc.start()
    region = module._Region(sets, 80)
    region.distances(0, np.arange(200))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 28 * sum(map(len, sets))
    assert len(region.shared(0, np.arange(0))) == 0


def test_a_worker_frees_the_tokenizer_of_earlier_tasks():
    tokens._opened["{}"] = object()
    assert list(module._key_documents(3, 90)(iter([]))) == [] and not tokens._opened


def test_barely_linked_sets_share_a_pivot_when_each_leaves_out_what_it_can():
    rng = np.random.default_rng(7)
    lows = module._size_classes(1 << 16)
    for size in (9, 45, 90, 180, 400, 900, 1800):
        for apart in (size // 9, size // 5):  # 80 of 100 shingles in common: one set lacks some of the other's, or each has its own
            own = rng.integers(0, 1 << 63, size + apart, dtype=np.uint64)
            one, other = own[:size], own[apart:] if apart == size // 9 else own[: size - apart]
            assert 100 * len(np.intersect1d(one, other)) >= 80 * len(np.union1d(one, other))
            fewest = [module._pivot_keys(np.sort(s), 80, lows, fewest=True)[0] for s in (one, other)]
            assert len(np.intersect1d(*fewest))
            assert len(fewest[0]) <= len(module._pivot_keys(np.sort(one), 80, lows)[0])


def test_documents_meet_once_however_many_pivots_they_share(spark):
    held = [(doc, pivot, 0) for docs, pivots in (((1, 2), range(20)), ((2, 3, 4), range(20, 25)), ((5,), range(25, 30))) for doc in docs for pivot in pivots]
    rows = module._telling_pivots(spark.createDataFrame(held, "doc_id long, region long, kind long")).collect()
    met = {}
    for row in rows:
        met.setdefault((row.region, row.rows), []).append(row.doc_id)
    assert sorted((rows, sorted(docs)) for (_, rows), docs in met.items()) == [(2, [1, 2]), (3, [2, 3, 4])]


def test_kept_files_take_less_room_than_the_texts(spark):
    rng = random.Random(8)
    rows = [(doc, " ".join(f"w{rng.randrange(10**5)}" for _ in range(400))) for doc in range(400)]
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(folder.rglob("*.parquet"))
    assert near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).count() == len(rows)
    kept = sum(file.stat().st_size for file in set(folder.rglob("*.parquet")) - before)
    assert kept < 0.5 * sum(len(text) for _, text in rows)
