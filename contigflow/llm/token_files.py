"""Token ids as compact files: frequency-ranked, in byte-aligned variable-length code.

Ids are numbered anew by how often they occur in the whole corpus, so that most
take one byte. Each number has one to four data bytes; a control byte holds the
lengths of four numbers, apart from the data. A table from control bytes to
lengths lets numpy decode a whole document at once. Documents are rows of Parquet
files in ascending doc_id order, so Spark commits and reads them in any store.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contigflow.llm.tokens import opened
from contigflow.sources.workspace import saved

#: Data bytes of the four numbers that a control byte describes.
LENGTHS = np.stack([(np.arange(256) >> shift & 3) + 1 for shift in (0, 2, 4, 6)], axis=1).astype(np.uint8)
COUNTED_AT_ONCE = 1 << 20


def encode_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """(control bytes, data bytes) of 32-bit numbers."""
    numbers = np.ascontiguousarray(numbers, "<u4")
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    fours = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    fours[: len(numbers)] = extra
    control = (fours.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    return control.tobytes(), numbers.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The `count` numbers that `encode_numbers` turned into these bytes."""
    length = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    start = np.cumsum(length, dtype=np.int64) - length
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    numbers = padded[start].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(length > k)
        numbers[longer] |= padded[start[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return numbers


def read_definition(tokenizer: str | None) -> str:
    """A tokenizer file's text; by default word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _counted(seen: np.ndarray, documents: list[np.ndarray]) -> np.ndarray:
    """`seen`, the number of times that each id occurred, with the ids of `documents` added."""
    if not documents:
        return seen
    times = np.bincount(np.concatenate(documents), minlength=len(seen))
    times[: len(seen)] += seen
    return times


def _tokenize(definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents' ids, then the number of times that each id occurred in the task."""
        names, seen = ["doc_id", "ids", "token", "times"], np.zeros(1 << 16, np.int64)
        uncounted, size = [], 0
        for batch in batches:
            found = []
            for ids in opened(definition).encode(batch.column("text")):
                ids = np.append(ids, np.uint32(end_id))
                uncounted.append(ids)
                size += len(ids)
                if size >= COUNTED_AT_ONCE:
                    seen, uncounted, size = _counted(seen, uncounted), [], 0
                found.append(zlib.compress(ids.astype("<u4").reshape(-1, 1).view(np.uint8).T.tobytes(), 1))
            none = pa.nulls(len(found), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary()), none, none], names)
        seen = _counted(seen, uncounted)
        token = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(token), pa.int64()), pa.nulls(len(token), pa.binary()), pa.array(token), pa.array(seen[token])], names
        )

    return run


def _raw_ids(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _encode(rank: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            coded, counts = [], []
            for packed in batch.column("ids").to_pylist():
                ids = _raw_ids(packed)
                coded.append(encode_numbers(rank[ids]))
                counts.append(len(ids))
            starts = start + np.cumsum([0, *counts])
            start = int(starts[-1])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.full(len(counts), part, np.int64)),
                    pa.array(starts[:-1].astype(np.int64)),
                    pa.array(counts, pa.int64()),
                    pa.array([control for control, _ in coded], pa.binary()),
                    pa.array([data for _, data in coded], pa.binary()),
                ],
                ["doc_id", "part", "part_start", "n_tokens", "control", "data"],
            )

    return run


def write_token_files(documents: DataFrame, path: str, end_id: int, tokenizer: str | None = None) -> None:
    """Write the ids of every whole text, each followed by `end_id`, to a new folder.

    `path`/documents holds a row for each document in ascending doc_id order, rows
    without doc_id first; `path`/ranks holds the id that each rank stands for.
    Null texts read as empty. Other columns are not written.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = saved(texts.mapInArrow(_tokenize(read_definition(tokenizer), end_id), "doc_id long, ids binary, token long, times long"), "token-ids")
    times = found.where("token is not null").groupBy("token").agg(F.sum("times").alias("times"))
    ranked = [r.token for r in times.orderBy(F.desc("times"), "token").collect()]  # no more rows than the vocabulary
    spark.createDataFrame(list(enumerate(ranked)), "rank long, token long").coalesce(1).write.parquet(f"{path}/ranks")
    rank = np.zeros(max(ranked, default=0) + 1, np.uint32)
    rank[ranked] = np.arange(len(ranked))
    rows = found.where("ids is not null").select("doc_id", "ids").orderBy("doc_id")
    rows.mapInArrow(
        _encode(rank), "doc_id long, part long, part_start long, n_tokens long, control binary, data binary"
    ).write.parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) from a folder of `write_token_files`.

    start is the number of ids of all documents before; ids are little-endian
    unsigned 32-bit integers.
    """
    ranks = spark.read.parquet(f"{path}/ranks").toPandas()
    token = np.zeros(len(ranks), np.uint32)
    token[ranks["rank"]] = ranks["token"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*(batch.column(c).to_pylist() for c in ("control", "data", "n_tokens")))
            ids = [token[decode_numbers(*row)].astype("<u4").tobytes() for row in columns]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(ids, pa.binary())], [*batch.schema.names[:4], "ids"])

    rows = spark.read.parquet(f"{path}/documents")
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("all"))
    before = F.sum("all").over(Window.orderBy("part")) - F.col("all")  # one row for each file
    ids = rows.select("doc_id", "part", "part_start", "n_tokens", "control", "data").mapInArrow(
        decode, "doc_id long, part long, part_start long, n_tokens long, ids binary"
    )
    return ids.join(F.broadcast(parts.select("part", before.alias("before"))), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )
