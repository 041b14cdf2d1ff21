"""Best-fit packing of documents into sequences by a grouping genetic algorithm.

Documents are dealt into blocks. Several islands evolve packings of each block:
a child takes over whole well-filled sequences of one parent, drops those of the
other that share a document with them, and puts the displaced documents where
they fit best. Then each island's best packing moves to the next island, and
evolution goes on. Sequences that stay loose in their blocks are packed once more
together. Only lengths take part; tokens are never moved.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contigflow.llm.token_files import read_definition
from contigflow.llm.tokens import opened
from contigflow.llm.workers import tidy
from contigflow.sources.workspace import saved

ISLANDS = 3
POPULATION = 6
CHILDREN = 24
TIGHT = 0.995


def _best_fit(sizes: list[int], items: np.ndarray, bins: list[int], loads: list[int], size: int) -> None:
    """Put `items`, in this order, into the fullest bin with room, or into a new one."""
    room: dict[int, list[int]] = {}
    open_rooms = 0
    for b, load in enumerate(loads):
        room.setdefault(size - load, []).append(b)
        open_rooms |= 1 << size - load
    for item in items.tolist():
        need = sizes[item]
        fitting = open_rooms >> need
        if fitting:
            left = need + (fitting & -fitting).bit_length() - 1
            b = room[left].pop()
            if not room[left]:
                open_rooms ^= 1 << left
        else:
            left, b = size, len(loads)
            loads.append(0)
        bins[item] = b
        loads[b] += need
        room.setdefault(left - need, []).append(b)
        open_rooms |= 1 << left - need


def _quality(sizes: np.ndarray, bins: np.ndarray, size: int) -> tuple[int, float]:
    """Fewer bins are better; of as many, unevenly filled ones, whose free space lies together."""
    loads = np.bincount(bins, sizes)
    return len(loads), -float(np.sum((loads / size) ** 2))


def _child(sizes: np.ndarray, as_list: list[int], one: np.ndarray, other: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    loads = np.bincount(other, sizes)
    good = (loads >= np.quantile(loads, rng.uniform(0.3, 0.8))) & (rng.random(len(loads)) < 0.7)
    taken = good[other]
    broken = np.zeros(one.max() + 1, bool)
    broken[one[taken]] = True
    displaced = ~taken & broken[one]
    bins = np.where(taken, other, one + len(loads))
    used, bins[~displaced] = np.unique(bins[~displaced], return_inverse=True)
    items = np.flatnonzero(displaced)
    items = items[np.argsort(-sizes[items] * rng.uniform(0.9, 1.1, len(items)))]
    placed = bins.tolist()
    _best_fit(as_list, items, placed, np.bincount(bins[~displaced], sizes[~displaced], len(used)).astype(int).tolist(), size)
    return np.array(placed)


def evolve(sizes: np.ndarray, size: int, elites: list[np.ndarray], seed: int) -> np.ndarray:
    """Bin of each item in the best packing found; it ends early once no packing can have fewer bins."""
    rng, as_list, least = np.random.default_rng(seed), sizes.tolist(), -(-int(sizes.sum()) // size)
    population = list(elites)
    while len(population) < POPULATION and not (population and population[-1].max() + 1 == least):
        bins, noise = [0] * len(sizes), 0.0 if not population else 0.1
        _best_fit(as_list, np.argsort(-sizes * rng.uniform(1 - noise, 1 + noise, len(sizes)), kind="stable"), bins, [], size)
        population.append(np.array(bins))
    population.sort(key=lambda bins: _quality(sizes, bins, size))
    for _ in range(CHILDREN):
        if population[0].max() + 1 == least:
            break
        one, other = rng.choice(len(population), 2, replace=False)
        population.append(_child(sizes, as_list, population[one], population[other], size, rng))
        population = sorted(population, key=lambda bins: _quality(sizes, bins, size))[:POPULATION]
    return population[0]


def _evolve_island(size: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block, island = (int(k) for k in key)
        rows = rows.sort_values(["elite", "row"])
        packings = [part["bin"].to_numpy() for _, part in rows.groupby("elite")]
        first = rows[rows["elite"] == rows["elite"].min()]
        sizes = first["length"].to_numpy()
        bins = evolve(sizes, size, [p for p in packings if p[0] >= 0], hash((block, island, len(packings))) & 0xFFFFFFFF)
        count, loose = _quality(sizes, bins, size)
        return pd.DataFrame(
            {"block": block, "island": island, "row": first["row"], "length": sizes, "bin": bins, "load": np.bincount(bins, sizes)[bins].astype(int), "bins": count, "loose": loose}
        )

    return run


def _pack_blocks(items: DataFrame, size: int, block_rows: int) -> DataFrame:
    """(row, length, sequence, load) of `items` (row, length)."""
    blocks = max(1, -(-items.count() // block_rows))
    schema = "block long, island long, row long, length long, bin long, load long, bins long, loose double"
    start = items.select(F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"), "row", "length", F.lit(-1).cast("long").alias("bin"))
    start = start.select("*", F.explode(F.array(*[F.lit(k).cast("long") for k in range(ISLANDS)])).alias("island"), F.lit(0).alias("elite"))
    grown = saved(start.groupBy("block", "island").applyInPandas(_evolve_island(size), schema), "islands")
    arrived = grown.select("block", "row", "length", "bin", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.lit(1).alias("elite"))
    stayed = grown.select("block", "row", "length", "bin", "island", F.lit(0).alias("elite"))
    final = saved(stayed.union(arrived).groupBy("block", "island").applyInPandas(_evolve_island(size), schema), "islands")
    best = final.groupBy("block").agg(F.min_by("island", F.struct("bins", "loose", "island")).alias("island"))
    return final.join(best, ["block", "island"], "left_semi").select("row", "length", (F.col("block") * (1 << 24) + F.col("bin")).alias("sequence"), "load")


def place_pieces(pieces: DataFrame, size: int, block_rows: int = 4000) -> DataFrame:
    """`pieces` with sequence_id and offset; needs unique `row` and `length` from 1 to `size`, keeps other columns.

    The offsets of a sequence's pieces leave no gaps.
    """
    full = pieces.where(F.col("length") == size).select("row", "length", (-F.col("row") - 1).alias("sequence_id"))
    once = saved(_pack_blocks(pieces.where(F.col("length") < size).select("row", "length"), size, block_rows), "packed")
    tight = F.col("load") >= TIGHT * size
    again = _pack_blocks(once.where(~tight).select("row", "length"), size, block_rows)
    first, second = (F.col("sequence") * 2 + k for k in (0, 1))
    placed = full.union(once.where(tight).select("row", "length", first)).union(again.select("row", "length", second))
    before = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("row")) - F.col("length")
    return pieces.join(placed.select("row", "sequence_id", before.alias("offset")), "row")


def _cut(definition: str, end_id: int, size: int, with_ids: bool):
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), opened(definition).encode(batch.column("text"))):
                data = np.append(ids, np.uint32(end_id)).astype("<u4").tobytes()
                for piece, start in enumerate(range(0, len(data) // 4, size)):
                    own = data[4 * start : 4 * (start + size)]
                    rows.append((doc, piece, start, len(own) // 4, zlib.crc32(own), own if with_ids else None))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            )

    return run


def pack_documents(documents: DataFrame, size: int = 4096, end_id: int = 1, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, ids, sequence_id, offset) of each piece.

    A document is its text's ids and `end_id`; only longer ones than `size` are
    cut. Null texts read as empty. ids, little-endian unsigned 32-bit integers,
    are null unless `with_ids`. Each row of `documents` is packed, repeated ones
    as well. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    pieces = texts.mapInArrow(_cut(read_definition(tokenizer), end_id, size, with_ids), schema)
    return place_pieces(saved(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces"), size).drop("row")


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids, doc_ids) of each sequence, from `pack_documents` with ids."""
    inside = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    joined = F.aggregate("inside", F.lit(b""), lambda done, piece: F.concat(done, piece["ids"]))
    return pieces.groupBy("sequence_id").agg(inside.alias("inside")).select("sequence_id", joined.alias("ids"), F.col("inside.doc_id").alias("doc_ids"))
