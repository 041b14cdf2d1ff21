"""Byte-pair encoding, fill-in-the-middle texts and source divergence against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from contigflow.llm import byte_pairs, fill_in_middle, source_divergence

ODD_TEXTS = [
    None,
    "",
    " ",
    "don't 's  's ''s 'll'll 're' 'rest's",
    "x<|endoftext|>y  <|endoftext|>  <|endoftext|>'s",
    "　   x　y 　z \n\n\tq\n 'd",
    "a" * 4000 + "-" * 300 + " " * 300 + "=" * 77,
    "1234.56 ½ ² \x1c\x00 日本語 \U0001f389\U0001f389 é",
]


@pytest.fixture(scope="module")
def random_texts():
    rng, characters = random.Random(1), "ab c'sdtrevlm  \n\t1!é　ñ<|>endoftx.,—\U0001f389"
    return ODD_TEXTS + ["".join(rng.choices(characters, k=rng.randrange(60))) for _ in range(1500)]


def test_byte_pairs_equal_the_library(random_texts, monkeypatch):
    from tokenizers import Tokenizer

    definition = byte_pairs.read_definition(None)
    library = Tokenizer.from_str(definition)
    for piece, cache in ((1 << 20, 96 << 20), (100, 20_000)):  # also with texts cut often and a cache that overflows
        monkeypatch.setattr(byte_pairs, "PIECE", piece)
        monkeypatch.setattr(byte_pairs, "CACHE_BYTES", cache)
        encoder, decoder = byte_pairs.Encoder(definition), byte_pairs.Decoder(definition)
        for text, ids in zip(random_texts, encoder.encode(pa.array(random_texts, pa.string())), strict=True):
            assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids, text
            assert decoder.decode(ids) == (text or "")
    broken = np.array([50256, 1 << 30, *library.encode("日").ids[:1]], np.uint32)
    assert decoder.decode(broken) == library.decode(broken.tolist(), skip_special_tokens=False)


def test_neighbours_fit_if_merging_keeps_them():
    merges = byte_pairs.Merges({"a": 0, "b": 1, "aa": 2, "ab": 3, "aab": 4}, ["a a", "a b", "aa b"])
    assert merges.fits(2, 2) and merges.fits(2, 3) and not merges.fits(0, 2) and not merges.fits(0, 1) and not merges.fits(0, 3)
    ids, sizes = merges.encode([b"aaa", b"aaab", b"aab"], {})
    assert (ids.tolist(), sizes.tolist()) == ([2, 0, 2, 3, 4], [2, 2, 1])


def test_encoded_documents_decode_to_their_texts(odd_documents, no_documents):
    encoded = byte_pairs.encode_documents(odd_documents)
    assert all(r.n_tokens * 4 == len(r.ids) for r in encoded.collect())
    back = byte_pairs.decode_documents(encoded).collect()
    expected = [(r.doc_id, r.text or "") for r in odd_documents.collect()]
    at_once = byte_pairs.encode_documents(odd_documents, with_text=True).collect()
    for rows in (back, at_once):
        assert sorted(((r.doc_id, r.text) for r in rows), key=str) == sorted(expected, key=str)
    assert byte_pairs.decode_documents(byte_pairs.encode_documents(no_documents)).count() == 0


def test_index_converts_all_cuts():
    for text in ("", "abc", "é", "aé日b\U0001f389c", "\U0001f389" * 3):
        data = text.encode()
        index = fill_in_middle.ExceptionIndex(np.frombuffer(data, np.uint8))
        assert index.length == len(text)
        for chars in range(len(text) + 1):
            size = len(text[:chars].encode())
            assert index.to_bytes(chars) == size and index.to_chars(size) == chars


def plain_fill_in_middle(doc_id, text):
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    text, n = text or "", len(text or "")
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    i, j = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:i], text[i:j], text[j:]
    if h4 % 100 < 20:
        return doc_id, n, "spm", i, j - i, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", i, j - i, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_equals_a_plain_version(spark, random_texts, odd_documents, no_documents):
    rows = [*enumerate(random_texts), (7000, "a<P>b"), (7001, "<<S<<S>"), (7002, "<S"), (7003, "S><M"), *[(8000 + k, "<S><" * (k % 2) + "<P<M<S" * 5) for k in range(40)]]
    rows += [(r.doc_id, r.text) for r in odd_documents.collect()]
    documents = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, output string")
    done = fill_in_middle.fill_in_middle(documents)
    restored = done.withColumn("restored", fill_in_middle.restored_text(done["output"], done["form"])).collect()
    assert sorted((tuple(r)[:-1] for r in restored), key=str) == sorted((plain_fill_in_middle(*row) for row in rows), key=str)
    assert sorted(((r.doc_id, r.restored) for r in restored), key=str) == sorted(((i, t or "") for i, t in rows), key=str)
    assert {r.form for r in restored} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(no_documents).count() == 0


def plain_divergence(rows, least, most):
    seen, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = [w.lower() if w.isascii() else w for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        seen[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    found = []
    for lang in seen:
        kept = [w for w, n in seen[lang].items() if n >= least]
        groups = {source: c for (of, source), c in counts.items() if of == lang}

        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 2) // (total + 2 * len(kept)) for w in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        whole = shares(sum(groups.values(), Counter()))
        of = {source: shares(count) for source, count in groups.items()}
        for a, p in of.items():
            pairs = [(b, sum(apart(p[w], q[w]) for w in kept)) for b, q in of.items() if b != a]
            terms = [(w, apart(p[w], whole[w])) for w in kept if groups[a][w] and p[w] > whole[w]]
            for part, values, limit in (("pair", pairs, None), ("term", terms, most)):
                ranked = sorted(values, key=lambda v: (-v[1], v[0].encode()))[:limit]
                found += [(lang, a, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(found)


def test_divergence_equals_a_plain_version(spark, no_documents, monkeypatch):
    rng = random.Random(2)
    words = ["Tree", "tree", "Über", "x1y", "sea-side", "naïve", *(f"w{chr(97 + a)}{chr(97 + b)}" for a in range(8) for b in range(12))]
    rows = [
        (rng.choice(["en", "en", "de", None]), rng.choice(["s1", "s2", "s3", "sé", None]), " ".join(rng.choices(words, k=rng.randrange(40))))
        for _ in range(400)
    ]
    rows += [("fr", "only", "un deux"), ("it", "a", "uno"), ("it", "b", None), ("en", "mute", "1 2 3"), ("en", "s1", "tree " * 5000), rows[0], rows[0]]
    documents = spark.createDataFrame([(*row, 0) for row in rows], "lang string, source string, text string, count int")
    monkeypatch.setattr(source_divergence, "BLOCK", 20)
    for least, most in ((3, 4), (10, 10)):
        found = source_divergence.source_divergence(documents, least, most).collect()
        assert sorted(map(tuple, found)) == plain_divergence(rows, least, most)
    assert source_divergence.source_divergence(no_documents.selectExpr("*", "'en' as lang")).count() == 0


def test_counting_terms_needs_little_memory_for_large_batches():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(50_000)]
    texts = [" ".join(rng.choices(words, k=2000)) for _ in range(1400)]
    names = pa.array(["en"] * len(texts))
    batch = pa.RecordBatch.from_arrays([names, names, pa.array(texts)], ["lang", "source", "text"])
    tracemalloc.start()
    counted = sum(pa.compute.sum(found.column("count")).as_py() for found in source_divergence._count_terms(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == 2000 * len(texts)
    assert peak < 100 << 20


def test_weights_are_exact_for_large_counts():
    counts = np.array([0, 10**12, 123_456_789_012])
    total, terms = 5 * 10**12 + 7, 10**8
    assert source_divergence._weights(counts, total, terms).tolist() == [1 + 10**9 * (int(c) + 2) // (total + 2 * terms) for c in counts]
