"""Exact deduplication by recipes of content-defined chunks.

A text without white space is cut where its own characters match a pattern, so
equal texts are cut alike. Each chunk gets a 64-bit identifier, which is verified
over all chunks of the table to stand for one content. A document's recipe is its
ordered list of identifiers; documents with equal recipes are copies. The text
is read once, and only recipes are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contigflow.llm.near_duplicates import likely_listed
from contigflow.sources.workspace import saved

SPACES = r"[\x20\x09-\x0D]+"
CHUNK = r"(?s).{256,4095}?[a-dA-D0-3][n-qN-Q6-9]|.{1,4096}"


def copy_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256, n_chars) of each row.

    Texts are equal when they are identical without white space (space, tab to
    carriage return); null reads as empty, and empty texts are equal. Of equal
    texts the row with the most code points stays, then the one with the
    smallest doc_id; of rows that are the same in both, one. A missing doc_id
    comes last. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bare = documents.select("doc_id", F.length(text).alias("n_chars"), F.regexp_replace(text, SPACES, "").alias("bare"))
    chunks = F.regexp_extract_all("bare", F.lit(CHUNK), F.lit(0))
    recipes = saved(
        bare.select(
            "doc_id",
            "n_chars",
            F.sha2("bare", 256).alias("text_sha256"),
            F.transform(chunks, lambda c: F.struct(F.xxhash64(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("proof"))).alias("chunks"),
        ).withColumn("row", F.monotonically_increasing_id()),
        "recipes",
    )
    used = recipes.select("text_sha256", F.explode("chunks").alias("c")).select("text_sha256", "c.id", "c.proof")
    unclear = used.groupBy("id").agg(F.min("proof").alias("a"), F.max("proof").alias("b")).where("a <> b")
    unsafe = used.join(unclear, "id", "left_semi").select("text_sha256").distinct().withColumn("exact", F.col("text_sha256"))
    named = recipes.join(unsafe, "text_sha256", "left").select(
        "doc_id", "n_chars", "text_sha256", "row", F.coalesce("exact", F.lit("")).alias("exact"), F.col("chunks.id").alias("recipe")
    )
    rank = F.struct("n_chars", (-F.col("doc_id") - 1).alias("order"), (-F.col("row")).alias("row"))
    # Written before the join, so that adaptive execution can split a large group there.
    groups = saved(named.groupBy("recipe", "exact").agg(F.max(rank).alias("best"), F.count(F.lit(1)).alias("group_size")), "copy-groups")
    return named.join(groups, ["recipe", "exact"]).select(
        "doc_id",
        (-F.col("best.order") - 1).alias("keep_id"),
        "group_size",
        (F.col("row") == -F.col("best.row")).alias("kept"),
        "text_sha256",
        "n_chars",
    )


def without_copies(documents: DataFrame) -> DataFrame:
    """`documents` with one row of each group of equal texts, all columns unchanged.

    Only rows that may have a copy are looked up; all others pass without a shuffle.
    """
    name = ["doc_id", "n_chars", "text_sha256"]
    groups = saved(copy_groups(documents).where("group_size > 1").select(F.col("doc_id").cast("long").alias("doc_id"), *name[1:], "kept"), "copies")
    marked = likely_listed(documents, groups)
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    doubtful = marked.where("listed").withColumns({"n_chars": F.length(text), "text_sha256": F.sha2(F.regexp_replace(text, SPACES, ""), 256)})
    kept = groups.groupBy(*name).agg(F.bool_or("kept").alias("kept")).select(*[F.col(c).alias(f"of_{c}") for c in name], "kept")
    same = doubtful["doc_id"].eqNullSafe(kept["of_doc_id"]) & (F.col("n_chars") == F.col("of_n_chars")) & (F.col("text_sha256") == F.col("of_text_sha256"))
    found = doubtful.join(kept, same, "left")
    single = found.where("kept is null").select("row.*")
    stays = found.where("kept").dropDuplicates(name).select("row.*")
    return marked.where("not listed").select("row.*").union(single).union(stays)
