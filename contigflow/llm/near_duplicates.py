"""Exact Jaccard join of documents on word shingles, by pivots and Voronoi regions.

Whole documents are almost all at distance 1 from each other, so no document
can serve as a pivot for all. The join therefore goes from small pivots to
large ones:

1. The shingle space is cut into parts. Two sets that are similar enough differ
   in fewer shingles than there are parts, so they agree wholly on one part at
   least. Each part of a set is a pivot set, and documents with a pivot in
   common belong to one region. Everything else is proven to be unlinked.
2. A region that is too large for one task is split by documents drawn from it.
   What is linked with them is tied already and only has to meet the others. If
   these are many, each document goes to its nearest pivot, and also to every
   pivot that is at most twice the linking distance farther, so that by the
   triangle inequality each linked pair meets in a region. This repeats until
   regions are small.
3. In a task, the same split goes on in memory; what is left is compared pair by
   pair unless distances to the pivots rule the pair out or it is already tied.

Regions are only ways to find links: every link is tested on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contigflow.llm.tokens import close_tokenizer
from contigflow.llm.words import mix, shingle_hashes
from contigflow.llm.workers import tidy
from contigflow.operators.components import connected_components
from contigflow.sources.workspace import saved

SIZE_STEP = 1.35
LEAF = 64
PIVOTS = 8
BITS = 2048
CROWDED = 256
BLOCK = 4096
FILTER_WORDS = 1 << 20
LOAD = 4096
ROWS = 1024
AT_ONCE = 1 << 18
SURPLUS = 1 << 32

_LOW = np.uint64(0xFFFFFFFF)
_32 = np.uint64(32)


def _linked(shared, a, b, percent: int):
    """Whether sets of sizes a and b with `shared` common shingles are similar enough."""
    return 100 * shared >= percent * (a + b - shared)


def _size_classes(largest: int) -> np.ndarray:
    """Lower bounds of the classes of set sizes that are cut into equally many parts."""
    lows = [1]
    while lows[-1] <= largest:
        lows.append(max(lows[-1] + 1, int(lows[-1] * SIZE_STEP)))
    return np.array(lows)


def _parity(shingles: np.ndarray) -> np.ndarray:
    """BITS bits, each telling whether an odd number of shingles falls on it."""
    odd = np.bincount((shingles & np.uint64(BITS - 1)).astype(np.int64), minlength=BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _plausible(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sizes and parity bits allow a link: each shingle that two sets do not share turns one bit."""
    apart = np.bitwise_count(others ^ one).sum(axis=1, dtype=np.int64)
    alike = 100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size)
    return alike & (apart * (100 + percent) <= (sizes + size) * (100 - percent))


def _pivot_keys(shingles: np.ndarray, percent: int, lows: np.ndarray, fewest: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which any two similar enough sets share one at least, and the kind of each.

    A kind is a size class times SURPLUS, plus the number of that class's keys that
    the set can do without: it shares more of them than that with each linked set.

    In a class of sizes up to L, linked sets differ in at most
    2L(100-p)/(100+p) shingles; with more parts than that, some are equal. A set
    also uses the classes of the larger sets that it can be linked with. Empty
    parts tell nothing, so there are some parts to spare. A set in which even
    these are empty adds its lowest shingles, one more than it can lack in a
    partner; partners that are equal to it in empty parts only do the same.

    `fewest` leaves out the lowest keys of each class, as many as the set can do
    without. The highest key that two linked sets share stays in both of them.
    """
    n, keys, kinds, hole = len(shingles), [], [], False
    first, last = np.searchsorted(lows, [n, n * 100 // percent], "right") - 1
    low, high = (shingles & _LOW).astype(np.float64), (shingles >> _32).astype(np.float64)
    spread = mix(shingles) >> _32
    for size_class in range(first, last + 1):
        largest = int(lows[size_class + 1]) - 1
        apart = 2 * largest * (100 - percent) // (100 + percent)
        spare = 3 + apart // 10 if apart else 0
        parts = apart + 1 + spare
        part = (spread % np.uint64(parts)).astype(np.int64)
        sums = [np.bincount(part, half, parts).astype(np.uint64) for half in (low, high)]
        filled = (sums[0] + sums[1]) > 0
        own_apart = (n + min(largest, n * 100 // percent)) * (100 - percent) // (100 + percent)
        surplus = parts - 1 - own_apart - int(np.sum(~filled))
        hole |= surplus < 0
        found = mix(mix(sums[0] + (sums[1] << _32)) + np.uint64(size_class << 32) + np.arange(parts, dtype=np.uint64))[filled]
        keys.append(np.sort(found)[max(surplus, 0) :] if fewest else found)
        kinds.append(np.full(len(keys[-1]), size_class * SURPLUS + max(surplus, 0)))
    if hole:
        keys.append(mix(shingles[: n - -(-n * percent // 100) + 1]))
        kinds.append(np.zeros(len(keys[-1]), np.int64))
    return np.concatenate(keys), np.concatenate(kinds)


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each row's text, a few rows' hashes at a time."""
    column = batch.column("text")
    for start in range(0, len(column), 256):
        hashes, bounds = shingle_hashes(column.slice(start, 256), words)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(hashes[a:b])


def _size_documents(words: int):
    """Number of shingles, two checksums of them and their parity bits, for each document."""

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        close_tokenizer()
        for batch in (whole.slice(start, ROWS) for whole in batches for start in range(0, len(whole), ROWS)):
            sizes, marks, parity = [], [], []
            for shingles in _sets(batch, words):
                sizes.append(len(shingles))
                parity.append(_parity(shingles).tobytes())
                marks.append((int(shingles.sum()), int(mix(shingles).sum())) if len(shingles) else (0, 0))
            mark = np.array(marks, np.uint64).reshape(-1, 2).view(np.int64)
            ids = batch.column("doc_id").take(pa.array(np.arange(len(batch))))  # a copy, as the column itself keeps the texts in memory
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(mark[:, 0]), pa.array(mark[:, 1]), pa.array(parity, pa.binary())],
                ["doc_id", "n_shingles", "mark1", "mark2", "parity"],
            )

    return run


def _key_documents(words: int, percent: int, fewest: bool = False):
    """(doc_id, pivot, kind) of each document's pivots, as `_pivot_keys` gives them."""

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        close_tokenizer()
        lows = _size_classes(1 << 16)
        for batch in (whole.slice(start, ROWS) for whole in batches for start in range(0, len(whole), ROWS)):
            keys, kinds = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            counts = np.zeros(len(batch), np.int64)
            for row, shingles in enumerate(_sets(batch, words)):
                n = len(shingles)
                if n * 100 // percent >= lows[-2]:
                    lows = _size_classes(4 * n)
                if n:
                    found, kind = _pivot_keys(shingles, percent, lows, fewest)
                    keys.append(found)
                    kinds.append(kind)
                    counts[row] = len(found)
            docs = np.repeat(batch.column("doc_id").to_numpy(), counts)
            columns = [docs, np.concatenate(keys).view(np.int64), np.concatenate(kinds)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "pivot", "kind"])

    return run


def _meet(words: int, percent: int):
    """Tie documents that share a pivot within a batch; only one of them goes on with it."""

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _key_documents(words, percent, fewest=True)(batches):
            doc, key = (batch.column(c).to_numpy() for c in ("doc_id", "pivot"))
            order = np.argsort(key, kind="stable")
            key, doc = key[order], doc[order]
            first = np.ones(len(key), bool)
            first[1:] = key[1:] != key[:-1]
            tied = np.unique(np.stack((doc[~first], doc[np.flatnonzero(~first) - 1])), axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate((key[first], tied[0]))),
                    pa.array(np.concatenate((doc[first], tied[0]))),
                    pa.concat_arrays([pa.nulls(int(first.sum()), pa.int64()), pa.array(tied[1])]),
                ],
                ["pivot", "doc_id", "other"],
            )

    return run


class _Region:
    """Shingle sets of a region's documents, and which of them are tied so far."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.sizes = percent, np.array([len(s) for s in sets])
        self.bounds = np.cumsum([0, *self.sizes])
        known = np.concatenate(sets)
        known.sort()
        known = known[np.append(True, known[1:] != known[:-1])]
        self.tokens = np.empty(self.bounds[-1], np.int32)
        for start, own in zip(self.bounds, sets):
            self.tokens[start : start + len(own)] = np.searchsorted(known, own)
        self.seen = np.zeros(len(known), bool)
        self.label = np.arange(len(sets))
        self.parity = np.stack([_parity(s) for s in sets])

    def shared(self, doc: int, others: np.ndarray) -> np.ndarray:
        """Number of shingles that `doc` has in common with each of `others`, whose sets are read about AT_ONCE shingles at a time."""
        own = self.tokens[self.bounds[doc] : self.bounds[doc + 1]]
        self.seen[own] = True
        sizes = self.sizes[others]
        ends = np.cumsum(sizes)
        counts = np.empty(len(others), np.int64)
        first = 0
        while first < len(others):
            done = ends[first] - sizes[first]
            last = max(first + 1, int(np.searchsorted(ends, done + AT_ONCE, "right")))
            starts = ends[first:last] - sizes[first:last] - done
            at = np.arange(ends[last - 1] - done) + np.repeat(self.bounds[others[first:last]] - starts, sizes[first:last])
            counts[first:last] = np.add.reduceat(self.seen[self.tokens[at]], starts, dtype=np.int64)
            first = last
        self.seen[own] = False
        return counts

    def tie(self, doc: int, others: np.ndarray, shared: np.ndarray) -> None:
        hit = others[_linked(shared, self.sizes[doc], self.sizes[others], self.percent)]
        if len(hit):
            labels = np.unique(self.label[np.append(hit, doc)])
            self.label[np.isin(self.label, labels)] = labels[0]

    def distances(self, pivot: int, docs: np.ndarray) -> np.ndarray:
        shared = self.shared(pivot, docs)
        self.tie(pivot, docs, shared)
        return 1 - shared / (self.sizes[pivot] + self.sizes[docs] - shared)

    def join(self, docs: np.ndarray) -> None:
        """Tie all linked documents among `docs`."""
        far, reach = None, 1 - self.percent / 100 + 1e-9
        if len(docs) > LEAF:
            pivots = docs[np.linspace(0, len(docs) - 1, PIVOTS).astype(int)]
            far = np.stack([self.distances(p, docs) for p in pivots])
            if len(np.unique(self.label[docs])) == 1:
                return
            inside = far <= far.min(axis=0) + 2 * reach
            if inside.sum(axis=1).max() <= 0.7 * len(docs):
                for region in inside:
                    self.join(docs[region])
                return
        for i, doc in enumerate(docs):
            near = self.label[docs] != self.label[doc]
            near[:i] = False
            if far is not None:
                near &= np.all(np.abs(far - far[:, i : i + 1]) <= reach, axis=0)
            others = docs[near]
            others = others[_plausible(self.parity[doc], self.parity[others], self.sizes[doc], self.sizes[others], self.percent)]
            if len(others):
                self.tie(doc, others, self.shared(doc, others))


def _unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`label`, in which each row names a row of its group, after joining the groups of a[i] and b[i]."""
    while len(a):
        one, two = label[a], label[b]
        apart = one != two
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        np.minimum.at(label, np.maximum(one, two), np.minimum(one, two))
        while not np.array_equal(label, shorter := label[label]):
            label = shorter
    return label


def _plausible_ties(table: pa.Table, percent: int) -> pa.RecordBatch:
    """Ties among rows of equal `part`, which come in order of part and size, where parity bits allow a link."""
    part, sizes, ids = (table.column(c).to_numpy() for c in ("part", "n_shingles", "doc_id"))
    bits = np.frombuffer(b"".join(table.column("parity").to_pylist()), np.uint64).reshape(len(ids), -1)
    ids, doc = np.unique(ids, return_inverse=True)
    starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
    place = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(part))))
    label, row, step = np.arange(len(ids)), np.arange(len(part)), 1
    while len(row):
        row = row[row + step < len(part)]
        row = row[(place[row] == place[row + step]) & (100 * sizes[row] >= percent * sizes[row + step])]
        new = row[label[doc[row]] != label[doc[row + step]]]
        apart = np.bitwise_count(bits[new] ^ bits[new + step]).sum(axis=1, dtype=np.int64)
        new = new[apart * (100 + percent) <= (sizes[new] + sizes[new + step]) * (100 - percent)]
        label = _unite(label, doc[new], doc[new + step])
        if step & (step - 1) == 0:  # now and then, leave out the parts whose documents are all tied
            tied = label[doc]
            row = row[(np.minimum.reduceat(tied, starts) < np.maximum.reduceat(tied, starts))[place[row]]]
        step += 1
    tied = np.flatnonzero(label != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[label[tied]])], ["a", "b"])


def _tie_plausible(percent: int):
    """Ties in a stream of rows that is sorted by part; a part may go on in the next batch."""

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            part = batch.column("part").to_numpy()
            cut = int(np.argmax(part == part[-1]))
            if cut or (held and held[-1].column("part")[-1].as_py() != part[0]):
                yield _plausible_ties(pa.Table.from_batches([*held, batch.slice(0, cut)]), percent)
                held = []
            held.append(batch.slice(cut))
        if held:
            yield _plausible_ties(pa.Table.from_batches(held), percent)

    return run


def _in_block_pairs(rows: DataFrame, block_rows: int) -> DataFrame:
    """`rows`, which have `region` and its number of `rows`, once for each pair of blocks (low, high) of their region."""
    blocks = F.ceil(F.col("rows") / block_rows).cast("int")
    dealt = rows.withColumn("own", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})


def _telling_pivots(keyed: DataFrame) -> DataFrame:
    """(doc_id, region, rows) of the rarer common pivots in `keyed` (doc_id, region, kind); rows: how many documents have it.

    Similar documents have many pivots in common. Pivots of the same documents
    become one, so that these meet once and not once for each pivot.
    """
    pivot = Window.partitionBy("region")
    counted = keyed.withColumns({"rows": F.count(F.lit(1)).over(pivot), "holders": F.bit_xor(F.xxhash64("doc_id")).over(pivot)})
    common = F.row_number().over(Window.partitionBy("doc_id", "kind").orderBy(F.desc("rows"), "region"))
    rare = counted.where("rows > 1").repartition("doc_id").withColumn("place", common).where(F.col("place") > F.col("kind") % SURPLUS)
    return rare.select("doc_id", F.xxhash64("rows", "holders").alias("region"), "rows").distinct()


def _plausible_regions(regions: DataFrame, texts: DataFrame, sized: DataFrame, words: int, percent: int) -> DataFrame:
    """`regions` (doc_id, region), the crowded ones parted by what parity bits rule out.

    A passage that many documents share can tie unlike ones in a long chain. In a
    crowded region, each document first leaves out as many of its most common pivots
    as it can do without: whatever it is linked with still has a rarer one in common.
    Then only documents with a pivot in common are compared, and the bits of two
    documents tell for sure that they are not linked, without their texts.
    A pivot of very many documents is compared in pairs of blocks.
    """
    sizes = regions.groupBy("region").agg(F.count(F.lit(1)).alias("rows"))
    crowded = saved(sizes.where(F.col("rows") > CROWDED), "crowded-regions")
    listed = saved(regions.join(crowded.select("region"), "region").select("doc_id"), "crowded-documents")
    # The few others that come along share no pivot with these; they are left out at the end.
    keyed = only_likely(texts, listed).select("row.*").mapInArrow(_key_documents(words, percent), "doc_id long, region long, kind long")
    met = _in_block_pairs(_telling_pivots(keyed), BLOCK).where(f"low < high or rows <= {BLOCK}")
    parts = met.select("doc_id", F.xxhash64("region", "low", "high").alias("part"))
    rows = parts.join(sized.select("doc_id", "n_shingles", "parity"), "doc_id")
    ties = rows.repartition("part").sortWithinPartitions("part", "n_shingles").mapInArrow(_tie_plausible(percent), "a long, b long")
    parted = connected_components(ties).toDF("doc_id", "region").join(listed, "doc_id", "left_semi")
    return saved(regions.join(crowded, "region", "left_anti").select("doc_id", "region").union(parted), "plausible-regions")


def _join_region(words: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        docs = table.column("doc_id").to_numpy()
        region = _Region([s for batch in table.to_batches() for s in _sets(batch, words)], percent)
        region.join(np.arange(len(docs)))
        return pa.table({"a": docs, "b": docs[region.label]})

    return run


def _measure_region(words: int, percent: int):
    """Each document's place among its region's pivots, for a piece of the region.

    core: it is linked with the largest tied group of pivots. tie: the first pivot of
    that group, another pivot that it is linked with, or itself. cells: the pivots
    whose regions it belongs to. Pivots are sorted, so all pieces choose the same group.
    """

    def run(documents: pa.Table, pivots: pa.Table) -> pa.Table:
        pivots = pivots.sort_by("doc_id")
        sets = [s for t in (pivots, documents) for batch in t.to_batches() for s in _sets(batch, words)]
        region, k = _Region(sets, percent), len(pivots)
        docs, reach = np.arange(k, len(sets)), 1 - percent / 100 + 1e-9
        for pivot in range(k):
            region.distances(pivot, np.arange(k))
        main = region.label[:k] == np.bincount(region.label[:k]).argmax()
        shared = np.stack([region.shared(p, docs) for p in range(k)])
        both = region.sizes[:k, None] + region.sizes[docs] - shared
        linked, far = 100 * shared >= percent * both, 1 - shared / both
        of, row = np.nonzero((far <= far.min(axis=0) + 2 * reach).T)[::-1]
        ids, own = pivots.column("doc_id").to_numpy(), documents.column("doc_id").to_numpy()
        ties = np.where(linked[main].any(axis=0), ids[main][0], np.where(linked.any(axis=0), ids[linked.argmax(axis=0)], own))
        bounds = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=len(docs)))))
        more = {
            "core": pa.array(linked[main].any(axis=0)),
            "tie": pa.array(ties),
            "cells": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids[of])),
        }
        for name, column in more.items():
            documents = documents.append_column(name, column)
        return documents

    return run


def _small_regions(members: DataFrame, words: int, percent: int, most: int) -> tuple[DataFrame, list[DataFrame]]:
    """`members` (region, doc_id, text) in regions of about `most` rows, and links found on the way.

    A text of more than LOAD bytes counts as several rows, which bounds a task's memory.

    Documents that are linked with one group of tied pivots need no comparison
    among themselves. If few others remain, the former are dealt into blocks and
    the others join every block. Else the region is split around its pivots.
    Where all documents are about as far from each other, pivots cannot part
    them; then each pair of blocks becomes a region.
    """
    load = 1 + F.floor(F.octet_length("text") / LOAD)
    ties: list[DataFrame] = []
    done: list[DataFrame] = []
    while True:
        large = saved(members.groupBy("region").agg(F.sum(load).alias("rows")).where(F.col("rows") > most), "large-regions")
        if large.isEmpty():
            return _all([*done, members]), ties
        done.append(members.join(large, "region", "left_anti"))
        rest = members.join(large, "region")
        blocks = F.ceil(F.col("rows") * 2 / most).cast("int")
        block = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
        every = F.explode(F.sequence(F.lit(0), blocks - 1))
        drawn = [
            rest.groupBy("region", "rows").agg(F.min_by(F.struct("doc_id", "text"), F.xxhash64(F.lit(k), "doc_id")).alias("p"))
            for k in range(PIVOTS)
        ]
        pivots = saved(_all(drawn).select("region", "rows", "p.*").distinct(), "region-pivots").withColumn("block", every)
        measured = saved(
            rest.withColumn("block", block)
            .groupBy("region", "block")
            .cogroup(pivots.groupBy("region", "block"))
            .applyInArrow(
                _measure_region(words, percent),
                "region long, doc_id long, text string, rows long, block int, core boolean, tie long, cells array<long>",
            ),
            "measured-regions",
        )
        ties.append(measured.select(F.col("doc_id").alias("a"), F.col("tie").alias("b")))
        others = measured.groupBy("region").agg(F.sum(F.when(F.col("core"), 0).otherwise(load)).alias("others"), F.avg(F.size("cells")).alias("spread"))
        judged = measured.join(others, "region")
        dense = judged.where(F.col("others") <= most / 2)
        blocked = dense.where("core").unionByName(dense.where("not core").withColumn("block", every))
        done.append(blocked.where("others > 0").select(F.xxhash64("region", "block").alias("region"), "doc_id", "text"))
        loose = judged.where(F.col("others") > most / 2)
        paired = _in_block_pairs(loose.where(F.col("spread") > PIVOTS / 2), most // 2)
        done.append(paired.select(F.xxhash64("region", "low", "high").alias("region"), "doc_id", "text"))
        cells = loose.where(F.col("spread") <= PIVOTS / 2).withColumn("cell", F.explode("cells"))
        members = saved(cells.select(F.xxhash64("region", "cell").alias("region"), "doc_id", "text"), "regions")


def _marked(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """(doc_id, row, listed) as for `likely_listed`; an inner join leaves out the rows whose word of the bitmap is empty."""
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(64 * FILTER_WORDS))
    word, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    bitmap = ids.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row"))
    marked = rows.withColumn("word", word).join(F.broadcast(bitmap), "word", how)
    return marked.select("doc_id", "row", (F.getbit(F.coalesce("bits", F.lit(0).cast("long")), bit) == 1).alias("listed"))


def likely_listed(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, row, listed): each row of `documents` as a struct, and whether its doc_id may be among `ids`.

    listed is true for each row whose doc_id is in `ids` and false for most others. It
    keeps texts that a join would drop out of its shuffle. The ids' hashes are
    marked in a bitmap of FILTER_WORDS rows of 64 bits at most, however many ids
    there are, so it can always be broadcast.
    """
    return _marked(documents, ids, "left")


def only_likely(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, row) of the rows that `likely_listed` lists; most others are dropped before anything is made of them."""
    return _marked(documents, ids, "inner").where("listed").select("doc_id", "row")


def _without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of `documents` whose doc_id is not among `ids`; few others are shuffled. Rows without doc_id stay."""
    marked = likely_listed(documents, ids)
    doubtful = marked.where("listed").join(ids, "doc_id", "left_anti")
    return marked.where("not listed").select("row.*").union(doubtful.select("row.*"))


def _all(parts: list[DataFrame]) -> DataFrame:
    """All rows of tables with equal columns."""
    return parts[0] if len(parts) == 1 else parts[0].unionAll(_all(parts[1:]))


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, region_rows: int = 8192) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each document.

    Two documents are linked when their sets of `words`-word shingles have a
    Jaccard similarity of at least `percent` hundredths. component_id is the
    smallest doc_id reachable by links. Letters A-Z count as lower case; a text
    with fewer words is one shingle; null, empty and blank texts have no
    shingles and are linked with nothing. Rows that share a doc_id are one
    document and come back once per row. A row without doc_id is returned with
    its size and no component. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Pivots take more room than texts, so they are made anew where they are needed, not kept.
    sized = saved(texts.mapInArrow(_size_documents(words), "doc_id long, n_shingles long, mark1 long, mark2 long, parity binary"), "sizes")
    mark = ["n_shingles", "mark1", "mark2"]
    named = sized.where("doc_id is not null and n_shingles > 0")
    equal = named.groupBy(*mark).agg(F.min("doc_id").alias("doc"))
    copies = saved(named.join(equal, mark).where("doc_id <> doc").select(F.col("doc_id").alias("a"), F.col("doc").alias("b")), "copies")
    texts = texts.where("doc_id is not null")
    spared = copies.select(F.col("a").alias("doc_id")).distinct().join(equal.select(F.col("doc").alias("doc_id")), "doc_id", "left_anti")
    met = _without(texts, saved(spared, "spared-copies")).mapInArrow(_meet(words, percent), "pivot long, doc_id long, other long")
    before = F.lag("doc_id").over(Window.partitionBy("pivot").orderBy("doc_id"))
    regions = connected_components(met.select("doc_id", F.coalesce("other", before).alias("other")))
    regions = _plausible_regions(regions.toDF("doc_id", "region"), texts, named, words, percent)
    members = only_likely(texts, regions).join(regions, "doc_id")
    members, ties = _small_regions(saved(members.select("region", "doc_id", "row.text"), "members"), words, percent, region_rows)
    links = members.groupBy("region").applyInArrow(_join_region(words, percent), "a long, b long")
    for tie in ties:
        links = links.union(tie)
    found = connected_components(links.union(copies))
    return (
        sized.select("doc_id", "n_shingles")
        .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def one_of_each(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """`documents` with only the smallest doc_id of each group of near duplicates, all columns unchanged.

    Rows without doc_id stay.
    """
    groups = near_duplicates(documents, words, percent)
    dropped = saved(groups.where("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    return _without(documents, dropped)
