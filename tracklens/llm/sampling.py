"""Splits by id and bounded training samples."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.llm.frames import n_shards

#: Into how many passages the sample of a long text is cut.
PASSAGES = 8


def id_remainder(modulus: int, doc_id: str = "doc_id") -> Column:
    """The id's text hashed to 0..modulus-1, to split documents; null for a null id."""
    return F.crc32(F.col(doc_id).cast("string")) % modulus


def passages_of(text: Column, max_chars: int) -> Column:
    """A text of at most ``max_chars``, or as many characters from evenly spread passages of a longer one."""
    size = max_chars // PASSAGES
    start = lambda k: (F.floor((F.length(text) - size) * k / (PASSAGES - 1)) + 1).cast("int")
    spread = F.array_join(F.array(*[F.substring(text, start(k), F.lit(size)) for k in range(PASSAGES)]), "\n")
    return F.when(F.length(text) > max_chars, spread).otherwise(text)


def sample_texts(docs: DataFrame, labels: DataFrame, rows: int, max_chars: int) -> pa.Table:
    """Texts with their label for at most ``rows`` ids of ``labels`` (doc_id, label).

    Labels take turns, so a rare one is not crowded out. Of each, the ids with the smallest
    hashes are taken, so the sample is the same each time. Long texts give passages of
    ``max_chars`` in all, which bounds what the driver holds.
    """
    # First within parts of each label, so that no task has all ids of a frequent one.
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(n_shards(docs.sparkSession)))
    ranked = labels
    for group in (["label", part], ["label"]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        ranked = ranked.withColumn("turn", F.row_number().over(order)).filter(F.col("turn") <= rows)
    chosen = ranked.orderBy("turn", "label").limit(rows).drop("turn")
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter("text IS NOT NULL")
    found = found.withColumn("text", passages_of(F.col("text"), max_chars)).orderBy("doc_id", "text")
    return found.select("text", F.col("label").cast("string").alias("label")).toArrow()
