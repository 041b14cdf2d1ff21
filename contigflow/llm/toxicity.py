"""Toxicity scores by a support vector machine on a subsequence string kernel.

Two words are alike in the measure that they share letter subsequences, gaps
counting less the wider they are. So an insult with letters put in, or with a
new ending, stays close to the insult. Marks inside words are dropped and
letters that stand apart are joined before. A text is as toxic as its most
toxic word.

The kernel is approximated from landmark words (Nyström). Since each kernel
value is a dot product over subsequences, the landmarks' weights add up to one
table, with which tasks score words by lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contigflow.llm.labelled import held_out, training_rows
from contigflow.llm.tokens import close_tokenizer
from contigflow.llm.words import LOWER, WORDS, find_words, mix, text_bytes
from contigflow.llm.workers import tidy
from contigflow.sources.workspace import saved

WIDTH = 24  # letters of a word that are compared at once; longer words are cut into overlapping parts
SPAN = 6
DECAY = 0.6
LANDMARKS = 256

#: Letter codes: 0 ends a word, 1-26 are a-z (digits stand for the letters they resemble), 27-31 the bytes of other letters.
CODES = np.zeros(256, np.uint8)
CODES[97:123] = np.arange(1, 27)
CODES[65:91] = np.arange(1, 27)
CODES[128:] = 27 + np.arange(128) % 5
for _digit, _letter in zip(b"0134578", b"oieastb"):
    CODES[_digit] = _letter - 96
_LETTERS = CODES > 0
_STEPS = [(j, k, DECAY ** (k - 2)) for j in range(1, SPAN) for k in range(j + 1, SPAN)]


def plain_letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of texts without marks, and with single letters that stand apart joined."""
    data, offsets = text_bytes(column)
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    for _ in range(2):  # first the marks, then the gaps between single letters
        kept = np.concatenate(([0], np.cumsum(keep := _LETTERS[data] | (WORDS[data] == 0) if _ == 0 else ~apart)))
        data, offsets = data[keep], kept[offsets]
        if _ == 0:
            gap = np.concatenate(([True] * 2, WORDS[data] == 0, [True] * 2))
            apart = gap[2:-2] & ~gap[1:-3] & gap[:-4] & ~gap[3:-1] & gap[4:]
    return data, offsets


def letter_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A row of WIDTH + 2 codes for each word, with a 0 before it and zeros behind."""
    at = starts[:, None] + np.arange(WIDTH)
    codes = np.zeros((len(starts), WIDTH + 2 + SPAN), np.int32)
    codes[:, 1 : WIDTH + 1] = np.where(at < ends[:, None], CODES[data[np.minimum(at, max(len(data) - 1, 0))]], 0)
    return codes


def subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(index, value) of the subsequences of three codes, a position of all words at a time.

    A word's end takes part as a code, so that prefixes and endings count. Values
    are scaled by the word's length to make every word about as heavy.
    """
    length = np.maximum((codes > 0).sum(axis=1), 1)
    scale = (1 / np.sqrt(length)).astype(np.float32)
    for i in range(int(length.max(initial=0)) + 1):
        inside = i <= length
        for j, k, value in _STEPS:
            ends = inside & (i + k <= length + 1)
            if ends.any():
                yield (codes[:, i] << 10) + (codes[:, i + j] << 5) + codes[:, i + k], np.where(ends, value * scale, np.float32(0))


@dataclass
class Model:
    """Weights of all subsequences, and the logistic curve from a text's highest margin to its score."""

    table: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, codes: np.ndarray) -> np.ndarray:
        total = np.full(len(codes), self.bias, np.float32)
        for at, value in subsequences(codes):
            total += self.table[at] * value
        return total

    def score(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def distinct_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(codes of distinct words, each word's row there, bounds of the texts' words, word hashes)."""
    data, offsets = plain_letters(column)
    starts, ends, hashes = find_words(data, offsets)
    parts = np.maximum(1, -(-(ends - starts - WIDTH) // (WIDTH // 2)) + 1)
    if parts.max(initial=1) > 1:
        of = np.repeat(np.arange(len(starts)), parts)
        step = (np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)) * (WIDTH // 2)
        starts, ends, hashes = starts[of] + step, ends[of], np.where(step > 0, mix(hashes[of] + step.astype(np.uint64)), hashes[of])
    _, first, row = np.unique(hashes, return_index=True, return_inverse=True)
    return letter_codes(data, starts[first], ends[first]), row, np.searchsorted(starts, offsets), hashes


def text_margins(column: pa.Array, model: Model) -> np.ndarray:
    """The highest word margin of each text; one without words has the margin of a harmless one."""
    out = []
    for start in range(0, len(column), 256):
        codes, row, bounds, _ = distinct_words(column.slice(start, 256))
        margin = np.append(model.margins(codes)[row], np.float32(-2))
        most = np.maximum.reduceat(margin, bounds[:-1]) if len(bounds) > 1 else margin[:0]
        out.append(np.where(np.diff(bounds) > 0, most, np.float32(-2)))
    return np.concatenate([np.empty(0, np.float32), *out]).astype(np.float64)


@tidy
def _word_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of labelled texts with its neighbours, once per text."""
    close_tokenizer()
    for batch in batches:
        column, labels = batch.column("text"), batch.column("label").to_numpy()
        for start in range(0, len(column), 256):
            codes, row, bounds, hashes = distinct_words(column.slice(start, 256))
            around = np.concatenate(([0, 0], hashes, [0])).astype(np.uint64)
            place = mix(around[1:-2] * np.uint64(31) + around[3:]) if len(hashes) > 0 else hashes
            label = np.repeat(labels[start : start + 256], np.diff(bounds))
            words = pa.array([c.tobytes() for c in codes[:, 1 : WIDTH + 1].astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [words.take(pa.array(row)), pa.array(place.view(np.int64)), pa.array(label.astype(np.int32))], ["word", "place", "label"]
            )


def _as_codes(words: list[bytes]) -> np.ndarray:
    codes = np.zeros((len(words), WIDTH + 2 + SPAN), np.int32)
    codes[:, 1 : WIDTH + 1] = np.frombuffer(b"".join(words), np.uint8).reshape(-1, WIDTH)
    return codes


def _with_letter_put_in(codes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Each word with a random letter put in at a random place inside."""
    out = codes.copy()
    for row, length in zip(out, (codes > 0).sum(axis=1)):
        if 3 < length < WIDTH:
            at = rng.integers(2, length + 1)
            row[at + 1 : length + 2] = row[at : length + 1].copy()
            row[at] = rng.integers(1, 27)
    return out


def fit_words(codes: np.ndarray, toxic: np.ndarray, seed: int = 3) -> Model:
    """Support vector machine on the words' kernel values with a bounded number of landmarks."""
    rng = np.random.default_rng(seed)
    marks = np.concatenate([rng.permutation(np.flatnonzero(toxic == side))[: LANDMARKS // 2] for side in (True, False)])
    landmarks = np.zeros((1 << 15, len(marks)), np.float32)
    for at, value in subsequences(codes[marks]):
        landmarks[at, np.arange(len(marks))] += value

    def kernel(rows: np.ndarray) -> np.ndarray:
        total = np.zeros((len(rows), len(marks)), np.float32)
        for at, value in subsequences(rows):
            total += landmarks[at] * value[:, None]
        return total

    spread, axes = np.linalg.eigh(kernel(codes[marks]).astype(np.float64))
    root = axes / np.sqrt(np.maximum(spread, 1e-3 * spread.max()))
    points = np.concatenate([kernel(codes[i : i + 2000]) for i in range(0, len(codes), 2000)]) @ root
    points = np.hstack([points, np.ones((len(points), 1))])
    side = np.where(toxic, 1.0, -1.0)
    cost = np.where(toxic, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())) * 20
    plane = np.zeros(points.shape[1])
    for _ in range(30):  # Newton steps of the squared hinge loss
        active = side * (points @ plane) < 1
        near, weight = points[active], cost[active]
        new = np.linalg.solve((near * weight[:, None]).T @ near + np.eye(len(plane)), near.T @ (weight * side[active]))
        if np.allclose(new, plane, atol=1e-6):
            break
        plane = new
    return Model((landmarks @ (root @ plane[:-1])).astype(np.float32), float(plane[-1]))


def _fit_curve(model: Model, margin: np.ndarray, toxic: np.ndarray) -> None:
    """Logistic curve through the texts' margins, with targets pulled in a little for small samples."""
    ones, zeros = toxic.sum(), (~toxic).sum()
    goal = np.where(toxic, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    points, curve = np.stack([margin, np.ones(len(margin))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(points @ curve, -30, 30)))
        bend = (points * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ points + 1e-3 * np.eye(2)
        curve = curve - np.clip(np.linalg.solve(bend, points.T @ (p - goal)), -2, 2)
    model.slope, model.shift = float(max(curve[0], 0.01)), float(curve[1])


def train_toxicity(rows: DataFrame, words: int = 8000, seed: int = 3) -> Model:
    """Model learned from `rows` (doc_id, text, label 0 or 1), whose number the caller bounds.

    Toxic words are those that stand in toxic texts between so many different
    neighbours that chance does not explain it; copies of a text count once. The
    machine learns from at most `words` of these and twice as many others, half
    of them those that a first machine takes for toxic. Without both labels, or
    without such words, every text scores 0.
    """
    places = saved(rows.select("text", "label").mapInArrow(_word_places, "word binary, place long, label int").distinct(), "word-places")
    found = saved(places.groupBy("word").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all")), "word-counts")
    toxic, total, kinds = found.agg(F.sum("toxic"), F.sum("all"), F.count(F.lit(1))).first()
    harmless = Model(np.zeros(1 << 15, np.float32), -2.0, 10.0, 0.0)
    if not toxic or toxic == total:
        return harmless
    rate = toxic / total
    evidence = F.col("toxic") * float(np.log(0.95 / rate)) + (F.col("all") - F.col("toxic")) * float(np.log(0.05 / (1 - rate)))
    guilty = [bytes(r.word) for r in found.where(evidence > float(np.log(kinds) + 2)).orderBy(evidence.desc(), "word").limit(words).collect()]
    if not guilty:
        return harmless
    clean = found.where("toxic < all").select("word")
    others = [bytes(r.word) for r in clean.orderBy(F.xxhash64("word"), "word").limit(words).collect()]
    rng, bad = np.random.default_rng(seed), _as_codes(guilty)
    bad = np.concatenate([bad, *[_with_letter_put_in(bad, rng) for _ in range(max(2, 200 // len(bad)))]])
    for _ in range(3):
        good = _as_codes(others)
        model = fit_words(np.concatenate([bad, good]), np.arange(len(bad) + len(good)) < len(bad), seed)

        @tidy
        def margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                margin = model.margins(_as_codes(batch.column("word").to_pylist()))
                yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(margin.astype(np.float64))], ["word", "margin"])

        hard = clean.mapInArrow(margins, "word binary, margin double").where("margin > -0.9").orderBy(F.desc("margin"), "word")
        others = list(dict.fromkeys(others + [bytes(r.word) for r in hard.limit(words // 3).collect()]))

    @tidy
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(text_margins(batch.column("text"), model)), batch.column("label")], ["margin", "label"])

    seen = rows.select("text", "label").mapInArrow(texts, "margin double, label int").toArrow()
    _fit_curve(model, seen.column("margin").to_numpy(), seen.column("label").to_numpy() == 1)
    return model


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of each row: how likely its text is labelled toxic. Null reads as empty."""

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(text_margins(batch.column("text"), model))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, score double"
    )


def toxicity_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.7, sample_rows: int = 20000) -> DataFrame:
    """(doc_id, held_out, score, predicted) of each row of `documents`.

    Learns `labels.toxic` from at most `sample_rows` labelled documents, none of
    the held-out third. Texts without letters score as harmless. Rows that
    repeat a doc_id are scored each by its text.
    """
    model = train_toxicity(saved(training_rows(documents, labels, "toxic", 3, 1, sample_rows), "toxicity-sample"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.7, sample_rows: int = 20000) -> DataFrame:
    """The rows of `documents` that score below `threshold`, all columns unchanged."""
    model = train_toxicity(saved(training_rows(documents, labels, "toxic", 3, 1, sample_rows), "toxicity-sample"))

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        close_tokenizer()
        for batch in batches:
            yield batch.filter(pa.array(model.score(text_margins(batch.column("text"), model)) < threshold))

    return documents.mapInArrow(run, documents.schema)
