"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of the ring, and a row belongs to the first point
at or after its own position. No shard takes more than its even part of the
rows: what a full shard cannot take continues clockwise to the next point whose
shard has room. Counts are thus at most one apart, and adding a shard moves few
rows beyond those that it needs. The driver sees row counts per point only.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contigflow.sources.workspace import saved


def ring_points(shards: int, per_shard: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted positions of all virtual nodes, and the shard that each belongs to."""
    names = [f"{shard}/{copy}".encode() for shard in range(shards) for copy in range(per_shard)]
    at = np.array([int.from_bytes(hashlib.blake2b(name, digest_size=8).digest(), "big", signed=True) for name in names])
    order = np.argsort(at, kind="stable")
    return at[order], order // per_shard


def bounded_runs(counts: np.ndarray, owner: np.ndarray, shards: int) -> list[tuple[int, int, int]]:
    """(first row in ring order, shard, first slot) of runs that go to one shard.

    `counts` has the rows that belong to each point. A shard first takes rows of
    its own points, then what others could not take.
    """
    rows = int(counts.sum())
    room = np.full(shards, rows // shards)
    room[: rows % shards] += 1
    used, starts = np.zeros(shards, np.int64), np.concatenate(([0], np.cumsum(counts)))
    runs, over = [], []
    for point, shard in enumerate(owner):
        taken = min(int(counts[point]), int(room[shard] - used[shard]))
        if taken:
            runs.append((int(starts[point]), int(shard), int(used[shard])))
            used[shard] += taken
        if taken < counts[point]:
            over.append([point, int(starts[point]) + taken, int(counts[point]) - taken])
    for point, start, left in over:
        while left:
            point = (point + 1) % len(owner)
            shard = owner[point]
            if taken := min(left, int(room[shard] - used[shard])):
                runs.append((start, int(shard), int(used[shard])))
                used[shard] += taken
                start, left = start + taken, left - taken
    return sorted(runs)


def shard_rows(documents: DataFrame, shards: int = 40, points_per_shard: int = 128) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of each row.

    size is the text's length in UTF-8 bytes plus 16; a null text has no bytes.
    Slots number a shard's rows from 0 without gaps. A row's position depends on
    doc_id and text, so rows that repeat a doc_id, or have none, spread as well.
    Reruns agree except for the slots of wholly equal rows. Other columns are
    ignored.
    """
    at, owner = ring_points(shards, points_per_shard)

    @F.pandas_udf("int")
    def home(position: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(at, position.to_numpy()) % len(at))

    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = documents.select("doc_id", (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    rows = saved(rows.withColumn("position", F.xxhash64("doc_id", "text_crc32")).withColumn("point", home("position")), "ring-rows")
    counts = np.zeros(len(at), np.int64)
    for point, n in rows.groupBy("point").count().collect():  # one row for each virtual node
        counts[point] = n
    before = np.cumsum(counts) - counts
    start, shard, slot = np.array(bounded_runs(counts, owner, shards), np.int64).reshape(-1, 3).T

    @F.pandas_udf("shard int, slot long")
    def place(point: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = before[point.to_numpy()] + rank.to_numpy()
        run = np.searchsorted(start, row, "right") - 1
        return pd.DataFrame({"shard": shard[run], "slot": slot[run] + row - start[run]})

    rank = F.row_number().over(Window.partitionBy("point").orderBy("position", "doc_id", "size")) - 1
    return rows.withColumn("rank", rank).withColumn("p", place("point", "rank")).select("doc_id", "size", "text_crc32", "p.shard", "p.slot")
