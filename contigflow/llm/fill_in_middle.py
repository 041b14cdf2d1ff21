"""Fill-in-the-middle transformation with a sparse index of multibyte characters.

A text is cut at two code points into prefix, middle and suffix, which are put in a
new order behind marks. Texts are UTF-8, so cuts have to be turned into bytes. The
index records only the multibyte characters, each with its position and the excess
bytes up to there; a binary search in it converts a cut, and stretches of ASCII
between them cost nothing but an addition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contigflow.llm.words import text_bytes

ROWS = 256
MARKS = ("<P>", "<S>", "<M>")


class ExceptionIndex:
    """The multibyte characters of one text, given as an array of its UTF-8 bytes."""

    def __init__(self, data: np.ndarray):
        self.bytes_at = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes_at]
        extra = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate(([0], np.cumsum(extra)))
        self.chars_at = self.bytes_at - self.excess[:-1]
        self.length = len(data) - int(self.excess[-1])

    def to_bytes(self, chars: int) -> int:
        """Bytes that the first `chars` code points take."""
        return chars + int(self.excess[np.searchsorted(self.chars_at, chars)])

    def to_chars(self, size: int) -> int:
        """Code points in the first `size` bytes, which must end between two of them."""
        return size - int(self.excess[np.searchsorted(self.bytes_at, size)])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, ROWS):
            batch = whole.slice(start, ROWS)
            data, offsets = text_bytes(batch.column("text"))
            draws = zip(*(batch.column(name).to_pylist() for name in ("form", "cut1", "cut2")))
            lengths, sizes, output = [], [], []
            for (form, *cuts), a, b in zip(draws, offsets[:-1], offsets[1:]):
                index = ExceptionIndex(data[a:b])
                text, n = data[a:b].tobytes(), index.length
                lengths.append(n)
                if form == "plain":
                    sizes.append((None, None))
                    output.append(text)
                    continue
                first, last = sorted(cut % (n + 1) for cut in cuts)
                sizes.append((first, last - first))
                i, j = index.to_bytes(first), index.to_bytes(last)
                prefix, middle, suffix = b"<P>" + text[:i], b"<M>" + text[i:j], b"<S>" + text[j:]
                output.append((suffix + prefix if form == "spm" else prefix + suffix) + middle)
            columns = [pa.array(c, pa.int64()) for c in (lengths, *zip(*sizes))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), columns[0], batch.column("form"), *columns[1:], pa.array(output, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )


def fill_in_middle(documents: DataFrame, percent: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of each row; n and sizes count code points.

    `percent` of the texts are cut in two random places. Form psm is
    `<P>`prefix`<S>`suffix`<M>`middle; `suffix_first` percent of the cut texts have
    form spm, `<S>`suffix`<P>`prefix`<M>`middle. Empty texts and those that hold one
    of the marks stay plain, without sizes. Null reads as empty. Draws depend on seed and doc_id
    only, so reruns agree and rows that share a doc_id are drawn alike; a missing
    doc_id counts as an empty one. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    hashed = documents.select("doc_id", text.alias("text"), drawn.alias("drawn"))

    def number(k: int) -> Column:
        return F.conv(F.substring("drawn", 8 * k + 1, 8), 16, 10).cast("long")

    plain = (F.col("text") == "") | (number(2) % 100 >= percent)
    for mark in MARKS:
        plain |= F.contains(F.col("text"), F.lit(mark))
    form = F.when(plain, "plain").when(number(3) % 100 < suffix_first, "spm").otherwise("psm")
    ready = hashed.select("doc_id", "text", form.alias("form"), number(0).alias("cut1"), number(1).alias("cut2"))
    kind = dict(documents.dtypes)["doc_id"]
    return ready.mapInArrow(_cut, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` turned into `output`. No part holds a mark, so marks are found by search."""

    def part(mark: str, until: str) -> Column:
        return F.split_part(F.split_part(output, F.lit(mark), F.lit(2)), F.lit(until), F.lit(1))

    middle = F.split_part(output, F.lit("<M>"), F.lit(2))
    psm = F.concat(part("<P>", "<S>"), middle, part("<S>", "<M>"))
    spm = F.concat(part("<P>", "<M>"), middle, part("<S>", "<P>"))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
