"""Secrets in text: fixed patterns, and values that are costly to guess where a credential stands.

A value after a word such as "passphrase:" is cut into words, dates, repeats,
keyboard walks, sequences and arbitrary characters, so that the number of guesses
an attacker needs is least. Values that stay costly are secrets; "changeme2024"
is not. Words are known from the credential values of the whole corpus: what
recurs in many different values is guessed early. Copies of one value count once,
so a secret doesn't become known by being copied.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contigflow.sources.workspace import saved

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|pin|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credentials?|auth|login|bearer)["']?\s{0,8}[:=]\s{0,8}["']?([^\s"'<>]{6,})""",
    re.A | re.I,
)
KINDS = ("assign", "access", "hex", "costly")

#: Words that people use in passwords and placeholders everywhere, most common first.
COMMON = (
    "password pass admin secret test user login welcome changeme example letmein master root guest default hello love monkey dragon "
    "football baseball shadow sunshine princess summer winter spring autumn computer internet server database token key your here "
    "required optional username example placeholder redacted undefined unknown disabled enabled string value none null true false change "
    "insert replace enter demo sample temp temporary credentials private public session bearer basic email address account name"
).split()
ALPHABETS = ((re.compile(r"[^\W\dA-Z_]"), 26), (re.compile(r"[A-Z]"), 26), (re.compile(r"\d"), 10), (re.compile(r"[^\w.-]"), 33))
SEPARATORS = "-_."
ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "1qaz2wsx3edc4rfv5tgb6yhn7ujm")
WALKS = {a + b for row in ROWS for line in (row, row[::-1]) for a, b in zip(line, line[1:])}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?\d\d")
LONGEST = 32


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """Decimal logarithm of the guesses needed for `value`, by its cheapest segmentation.

    `ranks` numbers known words from 1. Each part costs its own guesses and a
    doubling for where it ends; parts of a kind other than arbitrary characters
    are at most LONGEST long, so time is linear in the length. An arbitrary
    character takes as many guesses as the alphabets that the value uses have
    characters, and a separator ten.
    """
    low, n = value.lower(), len(value)
    character = math.log10(max(10, sum(size for used, size in ALPHABETS if used.search(value))))
    best = [0.0] + [math.inf] * n
    walk = same = 1
    ends: dict[int, list[tuple[int, float]]] = {}
    for start in range(n):
        for match in (DATE.match(value, start),) if value[start].isdigit() else ():
            if match:
                ends.setdefault(match.end(), []).append((start, 4.6 if match.end() - start > 4 else 2.1))
    for end in range(1, n + 1):
        cost = best[end - 1] + (1.0 if value[end - 1] in SEPARATORS else character)
        if end > 1:
            walk = walk + 1 if low[end - 2 : end] in WALKS else 1
            same = same + 1 if low[end - 1] == low[end - 2] else 1
        for length, guesses in ((walk, 2.0), (same, 1.5)):
            for used in range(3, min(length, LONGEST) + 1):
                cost = min(cost, best[end - used] + guesses + math.log10(used) + 0.3)
        for start, guesses in ends.get(end, ()):
            cost = min(cost, best[start] + guesses + 0.3)
        for length in range(2, min(end, LONGEST) // 2 + 1):  # the same part twice
            if low[end - length : end] == low[end - 2 * length : end - length]:
                cost = min(cost, best[end - length] + 0.6)
        for start in range(max(0, end - LONGEST), end - 2):
            if rank := ranks.get(low[start:end]):
                capitals = value[start:end] not in (low[start:end], low[start:end].capitalize())
                cost = min(cost, best[start] + math.log10(rank) + 0.3 + 1.5 * capitals)
        best[end] = cost
    return best[n]


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all matches of the fixed patterns, in code points."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            text = text.as_py() or ""
            spans = pattern_spans(text)
            values = [m.span(1) for m in CONTEXT.finditer(text)] if "=" in text or ":" in text else []
            count = [sum(kind == k for _, kind, _ in spans) for k in range(3)]
            rows.append((*count, [x for s in spans for x in s], [a for a, _ in values], [text[a:b] for a, b in values]))
        columns = list(zip(*rows)) or [[]] * 6
        kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2 + [pa.list_(pa.string())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
            ["doc_id", "n_assign", "n_access", "n_hex", "spans", "starts", "values"],
        )


def _judge(ranks: dict[str, int], least_cost: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, every = [], []
            for flat, starts, values in zip(*(batch.column(c).to_pylist() for c in ("spans", "starts", "values"))):
                spans = list(zip(flat[::3], flat[1::3], flat[2::3]))
                base.append(hashlib.sha256(_listed(spans).encode()).hexdigest())
                costly = [(a, 3, a + len(v)) for a, v in zip(starts, values) if guess_cost(v, ranks) >= least_cost]
                every.append(_listed(spans + costly))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(base, pa.string()), pa.array(every, pa.string())], [*batch.schema.names[:4], "base_sha256", "spans"]
            )

    return run


def find_secrets(documents: DataFrame, least_cost: float = 10.0, known_words: int = 20000) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) of each row.

    The counts and the digest are of the fixed patterns; spans lists these and
    the values that take at least 10**`least_cost` guesses, as kind:start:end by
    start. Null reads as empty. The `known_words` most widespread words of all
    different credential values count as known. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = "doc_id long, n_assign long, n_access long, n_hex long"
    found = saved(texts.mapInArrow(_scan, f"{counts}, spans array<long>, starts array<long>, values array<string>"), "secret-spans")
    values = found.select(F.explode("values").alias("value"))
    values = values.select(F.regexp_replace(F.lower("value"), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "").alias("value")).distinct()
    runs = F.array_distinct(F.regexp_extract_all("value", F.lit(r"\p{L}{3,32}"), F.lit(0)))
    words = values.select(F.explode(runs).alias("word")).groupBy("word").count().where("count > 1")
    learned = [r.word for r in words.orderBy(F.desc("count"), "word").limit(known_words).collect()]
    ranks = {word: rank for rank, word in enumerate(dict.fromkeys([*COMMON, *learned]), 1)}
    return found.mapInArrow(_judge(ranks, least_cost), f"{counts}, base_sha256 string, spans string")
