"""How far the sources of a language differ in their words, on run-length columns.

Every source is a column of counts over the vocabulary of its language. Most words
are rare, so most counts equal their neighbours once the vocabulary is put in a
fitting order. The audit therefore compares runs, not single words:

1. Words with the same counts in all sources become one entry with a multiplicity.
2. Entries are sorted by their counts and cut into blocks. Within a block each
   source's column is kept as runs of equal counts.
3. The run borders of two sources are put together. Between two borders both are
   constant, so their divergence is computed once and multiplied by the number of
   words there.

All arithmetic is in whole numbers, so results don't depend on how work is split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contigflow.llm.words import find_words, text_bytes
from contigflow.sources.workspace import saved

SCALE = 1_000_000_000
BLOCK = 8192
PIECE = 2 << 20  # counting a piece takes about 25 times its size in memory
LETTERS = np.zeros(256, np.uint8)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of batches that hold about PIECE bytes of text, or one row."""
    for batch in batches:
        _, offsets = text_bytes(batch.column("text"))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, count, documents) of each piece; a null term says that the group exists."""
    for batch in _pieces(batches):
        data, offsets = text_bytes(batch.column("text"))
        names: dict[tuple, int] = {}
        pairs = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
        group = np.array([names.setdefault(pair, len(names)) for pair in pairs])
        starts, ends, hashes = find_words(data, offsets, LETTERS)
        _, first, term = np.unique(hashes, return_index=True, return_inverse=True)
        some = len(first) + 1  # one more stands for no term
        row = np.searchsorted(offsets, starts, "right") - 1
        inside, times = np.unique(row * some + term, return_counts=True)
        keys, place = np.unique(group[inside // some] * some + inside % some, return_inverse=True)
        count, documents = np.bincount(place, times, len(keys)), np.bincount(place, minlength=len(keys))
        of, term = np.append(keys // some, np.arange(len(names))), np.append(keys % some, np.full(len(names), some - 1))
        words = [data[a:b].tobytes().lower() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        langs, sources = (pa.array([name[k] for name in names], pa.string()) for k in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [
                langs.take(pa.array(of)),
                sources.take(pa.array(of)),
                pa.array([*words, None], pa.binary()).cast(pa.string()).take(pa.array(term)),
                pa.array(np.append(count, np.zeros(len(names))).astype(np.int64)),
                pa.array(np.append(documents, np.zeros(len(names), np.int64))),
            ],
            ["lang", "source", "term", "count", "documents"],
        )


def _weights(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + SCALE * (count + 2) / (total + 2 * terms), rounded down.

    Long division, three digits at a time, keeps it exact in 64 bits.
    """
    whole = total + 2 * terms
    done, rest = np.divmod(counts + 2, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        done = done * 1000 + digits
    return done + 1


def _runs(places: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(starts, counts) of the runs of a column that is 0 except at `places`."""
    column = np.zeros(size, np.int64)
    column[places] = counts
    starts = np.append(0, np.flatnonzero(np.diff(column)) + 1)
    return starts, column[starts]


def _compare_sources(entries: pa.Table, groups: pa.Table) -> pa.Table:
    """(lang, a, b, value) of each pair of sources, summed over a block's words; 0 without words."""
    entries, groups = entries.sort_by("place").combine_chunks(), groups.sort_by("source")
    sources, totals = groups.column("source").to_pylist(), groups.column("total").to_pylist()
    size = entries.num_rows
    columns = []
    if size:
        before = np.append(0, np.cumsum(entries.column("words").to_numpy()))
        cells = entries.column("cells").combine_chunks()
        entry = np.repeat(np.arange(size), np.diff(cells.offsets.to_numpy()))
        cells = cells.flatten()
        of = pa.compute.index_in(cells.field("source"), pa.array(sources)).to_numpy()
        count, order = cells.field("count").to_numpy(), np.argsort(of, kind="stable")
        bounds = np.searchsorted(of[order], np.arange(len(sources) + 1))
        for k, total in enumerate(totals):
            own = order[bounds[k] : bounds[k + 1]]
            starts, counts = _runs(entry[own], count[own], size)
            columns.append((starts, _weights(counts, total, groups.column("terms")[0].as_py())))
    found = []
    for i, a in enumerate(sources):
        for j in range(i + 1, len(sources)):
            value = 0
            if size:
                (one, p), (other, q) = columns[i], columns[j]
                borders = np.union1d(one, other)
                p, q = p[np.searchsorted(one, borders, "right") - 1], q[np.searchsorted(other, borders, "right") - 1]
                length = np.diff(before[np.append(borders, size)])
                value = int(np.sum((p - q) * (p - q) // (p + q) * length))
            found.append((a, sources[j], value))
    a, b, value = zip(*found) if found else ((), (), ())
    lang = pa.array([groups.column("lang")[0].as_py()] * len(found), pa.string())
    return pa.table({"lang": lang, "a": pa.array(a, pa.string()), "b": pa.array(b, pa.string()), "value": pa.array(value, pa.int64())})


def _pair_values(vocabulary: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) of each source and each other one of its language."""
    entries = saved(vocabulary.groupBy("lang", "cells").agg(F.count(F.lit(1)).alias("words")), "entries")
    blocks = 1 + entries.count() // BLOCK
    sorted_entries = entries.repartitionByRange(blocks, "lang", "cells").sortWithinPartitions("lang", "cells")
    placed = saved(sorted_entries.withColumn("place", F.monotonically_increasing_id()), "sorted-entries")
    placed = placed.withColumn("block", F.shiftright("place", 33))
    used = groups.join(placed.select("lang", "block").distinct(), "lang", "left").withColumn("block", F.coalesce("block", F.lit(-1)))
    compared = placed.groupBy("lang", "block").cogroup(used.groupBy("lang", "block")).applyInArrow(
        _compare_sources, "lang string, a string, b string, value long"
    )
    summed = saved(compared.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")), "source-pairs")
    return summed.toDF("lang", "source", "item", "value").union(summed.select("lang", "b", "a", "value"))


def _term_values(vocabulary: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) of each word that a source uses more than its language does."""

    def weight(count: str, total: str) -> str:
        return f"1 + {SCALE} * cast({count} + 2 as decimal(29, 0)) div ({total} + 2 * terms)"

    used = vocabulary.select("lang", "term", "all", F.inline("cells")).join(groups, ["lang", "source"])
    weighed = used.select("lang", "source", "term", F.expr(weight("count", "total")).alias("p"), F.expr(weight("all", "lang_total")).alias("q"))
    return weighed.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))


def source_divergence(documents: DataFrame, least_documents: int = 10, most_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): for each source of a language, what sets it apart.

    Part `pair` ranks all other sources of the language by how much their words
    differ from this one's; part `term` gives the `most_terms` words that it uses
    most above the language as a whole. Words are runs of letters, A-Z in lower
    case, and of any other characters outside ASCII; those in fewer than
    `least_documents` documents of the language don't count. Equal values are
    ranked by item. Null text, lang and source read as empty. Every row counts,
    repeated ones as well. A source without words is compared like any other; a
    language with one source has no pairs. Other columns are ignored.
    """
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    pieces = texts.mapInArrow(_count_terms, "lang string, source string, term string, count long, documents long")
    counted = pieces.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    counted = saved(counted, "term-counts")
    words = counted.where("term is not null")
    usual = words.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("count").alias("all"))
    usual = saved(usual.where(F.col("documents") >= least_documents).drop("documents"), "usual-terms")
    cells = F.sort_array(F.collect_list(F.struct("source", "count"))).alias("cells")  # at most one for each source
    vocabulary = saved(words.join(usual, ["lang", "term"]).groupBy("lang", "term", "all").agg(cells), "vocabulary")
    langs = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("all").alias("lang_total"))
    totals = vocabulary.select("lang", F.inline("cells")).groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = counted.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = saved(groups.na.fill(0), "groups")
    parts = [("pair", _pair_values(vocabulary, groups)), ("term", _term_values(vocabulary, groups))]
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs, terms = (
        values.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank")) for part, values in parts
    )
    return pairs.union(terms.where(F.col("rank") <= most_terms))
