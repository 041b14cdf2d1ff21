"""Near-duplicate embeddings by NN-descent.

Equal vectors are tied first; one of them stands for all. Each vector then keeps
a short list of its nearest neighbours. Lists start from random hyperplane cells
and improve by joining neighbours of neighbours. Links of at least the wanted
cosine tie vectors into components. A vector whose list is full of links may have
more than the list holds. Such vectors search on among themselves, with lists that
leave out what they are tied to already, until no list is full of links. The links
of a component are then counted block by block. An audit compares sampled vectors
with all others; while too many links are missed, the search goes on from new cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contigflow.operators.components import connected_components
from contigflow.sources.workspace import saved

NEIGHBOURS = 8
CELL = 256
BLOCK = 1024
TREES = 5
AUDITED = 256


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, unit) of each vector that can be compared, scaled to length 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, units = [], []
            for vec, values in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
                v = np.array(values.values.to_numpy(zero_copy_only=False), np.float64) if values.is_valid else np.zeros(1)
                top = np.max(np.abs(v), initial=0)
                if np.isfinite(top) and top > 0:
                    v = v / top
                    ids.append(vec)
                    units.append((v / np.sqrt(v @ v)).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(units, pa.binary())], ["vec_id", "unit"])

    vectors = embeddings.where("vec_id is not null").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    units = vectors.mapInArrow(run, "vec_id long, unit binary").groupBy("vec_id").agg(F.min("unit").alias("unit"))
    return saved(units, "unit-vectors")


def _cells(bits: int, width: int, seed: int):
    """Add each vector's cell in TREES sets of random hyperplanes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(seed).standard_normal((TREES, width, bits))
        for batch in batches:
            if len(batch):
                side = np.einsum("nd,tdb->tnb", _matrix(batch.column("unit")), planes) > 0
                cell = (side << np.arange(bits)).sum(axis=2)
                for tree in range(TREES):
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.array(np.full(len(batch), tree)), pa.array(cell[tree])], [*batch.schema.names, "tree", "cell"]
                    )

    return run


def _nearest(table: pa.Table) -> pa.Table:
    """The nearest neighbours of each vector of a group within the group, without those of its own component."""
    ids, of, units = table.column("vec_id").to_numpy(), table.column("component").to_numpy(), _matrix(table.column("unit"))
    near, k = units @ units.T, min(NEIGHBOURS, len(ids) - 1)
    near[of[:, None] == of] = -2
    top = np.argpartition(-near, k - 1, axis=1)[:, :k] if k else np.empty((len(ids), 0), int)
    cosine = np.take_along_axis(near, top, axis=1).ravel()
    a, b = np.repeat(ids, k), ids[top.ravel()]
    least = table.column("least").to_numpy() if "least" in table.column_names else np.full(len(ids), -2.0)
    better = cosine > np.repeat(least, k)  # only what improves a list
    return pa.table({"a": a[better], "b": b[better], "cosine": cosine[better]})


def _shortened(pairs: DataFrame) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    return saved(pairs.groupBy("a", "b").agg(F.max("cosine").alias("cosine")).withColumn("rank", rank).where(F.col("rank") <= NEIGHBOURS), "neighbours")


def _first_lists(units: DataFrame, count: int, width: int, seed: int) -> DataFrame:
    """Neighbour lists from hyperplane cells; a crowded cell is dealt into groups, differently for each tree."""
    bits = max(1, int(np.ceil(np.log2(max(2, count / CELL)))))
    placed = units.mapInArrow(_cells(bits, width, seed), "vec_id long, unit binary, component long, tree long, cell long")
    sizes = placed.groupBy("tree", "cell").count()
    part = F.pmod(F.xxhash64("vec_id", "tree", F.lit(seed)), F.ceil(F.col("count") / (4 * CELL)))
    dealt = placed.join(sizes, ["tree", "cell"]).select("vec_id", "unit", "component", "tree", "cell", part.alias("part"))
    return _shortened(dealt.groupBy("tree", "cell", "part").applyInArrow(_nearest, "a long, b long, cosine double"))


def _descend(lists: DataFrame, units: DataFrame) -> DataFrame:
    """One round: whoever shares a neighbour is compared."""
    back = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("cosine"), "a"))
    reverse = lists.withColumn("back", back).where(F.col("back") <= NEIGHBOURS).select(F.col("b").alias("hub"), F.col("a").alias("vec_id"))
    members = lists.select(F.col("a").alias("hub"), F.col("b").alias("vec_id")).union(reverse).distinct()
    least = lists.groupBy(F.col("a").alias("vec_id")).agg(F.when(F.count("b") < NEIGHBOURS, -2.0).otherwise(F.min("cosine")).alias("least"))
    carried = units.join(least, "vec_id", "left").select("vec_id", "unit", "component", F.coalesce("least", F.lit(-2.0)).alias("least"))
    found = members.join(carried, "vec_id").groupBy("hub").applyInArrow(_nearest, "a long, b long, cosine double")
    return _shortened(lists.select("a", "b", "cosine").union(found))


def _count_links(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        ids, copies, units = table.column("vec_id").to_numpy(), table.column("copies").to_numpy(), _matrix(table.column("unit"))
        own, first, second = (table.column(c).to_numpy() for c in ("own", "low", "high"))
        here, there = own == first, own == second
        linked = units[here] @ units[there].T >= threshold
        if first[0] == second[0]:
            np.fill_diagonal(linked, False)
            return pa.table({"vec_id": ids, "n_links": linked @ copies})
        return pa.table({"vec_id": np.concatenate((ids[here], ids[there])), "n_links": np.concatenate((linked @ copies[there], copies[here] @ linked))})

    return run


def _all_links(tied: DataFrame, threshold: float) -> DataFrame:
    """(vec_id, n_links): links of each vector with unequal ones of its component, compared in pairs of blocks."""
    sizes = tied.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    dealt = tied.join(sizes, "component").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    pairs = dealt.select("component", "low", "high", "own", "vec_id", "copies", "unit").groupBy("component", "low", "high")
    return pairs.applyInArrow(_count_links(threshold), "vec_id long, n_links long").groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))


def _audit(tied: DataFrame, threshold: float, after: int) -> tuple[float, DataFrame | None, int]:
    """Recall of a sample, the links that it misses, and where the sample ends.

    The sample is what follows `after` in a random order, so that no vector is
    audited twice. Recall is the mean, over sampled vectors with links, of the
    share of links that stay within the component. If no vector is left to audit,
    all links are known. One missed link is returned for each vector and component.
    """
    placed = tied.select("vec_id", "unit", "component", F.xxhash64("vec_id").alias("place"))
    sample = placed.where(F.col("place") > after).orderBy("place").limit(AUDITED).toArrow()
    if not len(sample):
        return 1.0, None, after
    ids, of, units = sample.column("vec_id").to_numpy(), sample.column("component").to_numpy(), _matrix(sample.column("unit"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vec, component = batch.column("vec_id").to_numpy(), batch.column("component").to_numpy()
                linked = (units @ _matrix(batch.column("unit")).T >= threshold) & (ids[:, None] != vec)
                missed = linked & (of[:, None] != component)
                q, row = np.nonzero(missed)
                one = np.unique(np.stack((q, component[row])), axis=1, return_index=True)[1]
                none = np.zeros(len(one), int)
                columns = [np.append(ids, ids[q[one]]), np.append(linked.sum(axis=1), none), np.append(missed.sum(axis=1), none)]
                other = pa.concat_arrays([pa.nulls(len(ids), pa.int64()), pa.array(vec[row[one]])])
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), other], ["a", "links", "missed", "b"])

    found = saved(tied.mapInArrow(run, "a long, links long, missed long, b long"), "audit")
    each = found.groupBy("a").agg(F.sum("links").alias("links"), F.sum("missed").alias("missed")).where("links > 0")
    recall = each.agg(F.avg(1 - F.col("missed") / F.col("links"))).first()[0]
    return 1.0 if recall is None else recall, found.where("b is not null").select("a", "b"), sample.column("place")[-1].as_py()


def _with_components(vectors: DataFrame, groups: DataFrame) -> DataFrame:
    found = vectors.join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    return saved(found.withColumn("component", F.coalesce("component", "vec_id")), "tied-vectors")


def _ties(tied: DataFrame, width: int, threshold: float, rounds: int, seed: int) -> DataFrame:
    """(node, component) of the vectors that are tied after one search from new cells.

    `tied` has the components so far. A link that is missing in both its vectors'
    lists for want of room joins two vectors with full lists, so only these
    search on. Each time they do, components merge.
    """
    groups, searching = tied.where("component <> vec_id").select(F.col("vec_id").alias("node"), "component"), tied.select("vec_id", "unit", "component")
    while count := searching.count():
        lists = _first_lists(searching, count, width, seed)
        for _ in range(rounds):
            lists = _descend(lists, searching)
        links = lists.where(F.col("cosine") >= threshold)
        groups = connected_components(groups.union(links.select("a", "b")))
        full = links.where(F.col("rank") == NEIGHBOURS).select(F.col("a").alias("vec_id"))
        searching = searching.select("vec_id", "unit").join(full, "vec_id").join(groups.withColumnRenamed("node", "vec_id"), "vec_id")
        searching = saved(searching, "full-lists")
    return groups


def embedding_duplicates(embeddings: DataFrame, threshold: float = 0.9, recall: float = 0.98, rounds: int = 2, restarts: int = 6) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of each row.

    Vectors are linked when their cosine, in double precision, is at least
    `threshold`; none below it is. component_id is the smallest vec_id reachable
    by links, and the vector with that id is kept. Vectors that are null, empty or
    zero, or hold null or non-finite values, or differ in length from most, are
    linked with nothing. Rows that share a vec_id are one vector. Rows without
    vec_id have no component and are not kept. If the audit finds less than
    `recall` of the links, the search starts again from new cells, up to
    `restarts` times, keeping all links found; each search is audited with other
    vectors. A RuntimeError tells that the last one still finds too few.
    """
    units = unit_vectors(embeddings)
    shapes = units.groupBy(F.length("unit").alias("bytes")).count().orderBy(F.desc("count"), "bytes").first()
    width = shapes["bytes"] // 8 if shapes else 1
    units = units.where(F.length("unit") == width * 8)
    distinct = saved(units.groupBy("unit").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    tied = distinct.withColumn("component", F.col("vec_id"))
    audited = -(1 << 63)
    for start in range(restarts + 1):
        groups = _ties(tied, width, threshold, rounds, seed=start)
        tied = _with_components(distinct, groups)
        reached, links, audited = _audit(tied, threshold, audited)
        if reached >= recall:
            break
        tied = _with_components(distinct, connected_components(groups.union(links)))
    else:
        raise RuntimeError(f"the search finds {reached:.3f} of the links after {restarts} restarts, less than {recall}; allow more rounds or restarts")
    several = tied.groupBy("component").count().where("count > 1")
    links = _all_links(tied.join(several, "component", "left_semi"), threshold)
    linked = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    group = saved(tied.join(links, "vec_id", "left").select("vec_id", "unit", "copies", "component", linked.alias("n_links")), "linked-vectors")
    copied = group.where("copies > 1").select("unit", "component", "n_links")
    group = group.where("copies = 1").select("vec_id", "component", "n_links").union(units.join(copied, "unit").select("vec_id", "component", "n_links"))
    vec = F.col("vec_id")
    return (
        embeddings.select(vec.cast("long").alias("vec_id"))
        .join(group, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == vec, F.lit(False)))
    )
