"""Mixing sources to target weights by weighted sampling without replacement.

Sources share a word budget by their weights. A source whose target exceeds its
size is used in complete epochs first. For the rest, each document draws an
exponential key divided by its quality weight; documents enter in ascending key
order until the budget is reached, so better documents come earlier and none is
drawn twice. The order within a source is never sorted as a whole: keys fall
into narrow ranges, whose sums show the one range where the budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contigflow.sources.workspace import saved

WORD = r"[^\x20\x09-\x0D]+"
MARKS = r"[#$%&*|<>{}\\^~=_@]"
RANGES_PER_OCTAVE = 256


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def plain_text_weight(text: Column, size: Column) -> Column:
    """Quality weight from 0.1 to 1, less for a text with many marks that prose does not use."""
    marks = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(MARKS))
    return F.greatest(F.lit(0.1), 1 - marks / (size + 1))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """`sizes` (source, source_size) with each source's target in words.

    Weights repeat over the sources in code point order, null last. Together the
    targets are `share` times all words; none exceeds `most` times its source's
    size, and what a source cannot take goes to the others by weight.
    """
    order = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(order, F.lit(len(weights))).cast("int") + 1)
    limited = sizes.withColumns({"weight": weight, "limit": F.col("source_size") * float(most)})
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    spent = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * float(share) - spent) / left
    return limited.withColumn("level", level).select(
        "source", "source_size", F.least("limit", F.max("level").over(everything) * F.col("weight")).alias("target")
    )


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2,
    quality: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) of each row; `taken` counts words, repeats included.

    A document is taken whole for each complete epoch and once more if it is
    selected. The last document of a source is taken or not, whichever ends nearer
    to the target, so none is ever cut. Sizes count words, null texts have none, and
    null is a source of its own. `quality` is a positive weight; a null one
    counts as 1. Draws depend on seed, doc_id and size only, so reruns agree.
    Other columns are ignored.
    """
    size = word_count(F.col("text"))
    sized = documents.select("doc_id", "source", "text", size.alias("size"))
    drawn = sized.select(
        "doc_id", "source", "size", (plain_text_weight(F.col("text"), F.col("size")) if quality is None else quality).alias("quality")
    )
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 12) + 0.5) / float(1 << 52)
    key = -F.log(uniform) / F.coalesce("quality", F.lit(1.0))
    keyed = drawn.withColumn("key", key).withColumn("range", F.floor(F.log2("key") * RANGES_PER_OCTAVE))
    keyed = saved(keyed.select("doc_id", "source", "size", "key", "range"), "mixing-keys")

    ranges = saved(keyed.groupBy("source", "range").agg(F.sum("size").alias("words")), "mixing-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = targets.withColumn("epochs", epochs).withColumn(
        "rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    )
    before = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
    last = ranges.withColumn("before", before).alias("r").join(
        targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")) & (F.col("before") <= F.col("rest"))
    )
    last = last.groupBy("t.source", "source_size", "target", "epochs", "rest").agg(F.max_by(F.struct("range", "before"), "range").alias("end"))
    plan = last.select(F.col("source").alias("of"), "source_size", "target", "epochs", F.col("rest") - F.col("end.before"), "end.range").toDF(
        "of", "source_size", "target", "epochs", "gap", "end"
    )

    planned = keyed.join(plan, F.col("source").eqNullSafe(F.col("of")))
    columns = ["doc_id", "source", "size", "source_size", "target"]
    whole = planned.where("range <> end").select(*columns, F.col("size") * (F.col("epochs") + (F.col("range") < F.col("end")).cast("long")))
    so_far = F.sum("size").over(
        Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("size")
    edge = planned.where("range = end").withColumn("selected", (2 * so_far + F.col("size") <= 2 * F.col("gap")).cast("long"))
    edge = edge.select(*columns, F.col("size") * (F.col("epochs") + F.col("selected")))
    return whole.union(edge).toDF(*columns, "taken")


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of `documents` as often as it is taken, all columns unchanged.

    Rows that share doc_id, source and size are drawn alike: all of them come as
    often as the one that is taken most.
    """
    taken = mix_sources(documents, **options).where("taken > 0")
    taken = taken.groupBy("doc_id", "source", "size").agg(F.expr("cast(max(taken) div size as int)").alias("times"))
    rows = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    same = rows["doc_id"].eqNullSafe(taken["doc_id"]) & rows["source"].eqNullSafe(taken["source"]) & (rows["size"] == taken["size"])
    return rows.join(taken, same).select("row", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("row.*")
