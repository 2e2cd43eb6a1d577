"""Mix sources of documents to target weights, spread over output shards.

Each source gets a share of the mix by its weight, but at most a given number of
passes over it.  A source's documents lie in blocks, and the mix takes its blocks
pass after pass, in random order, until the target is met.  A splitting tree
deals the blocks taken to the output shards: each node hands half of its blocks,
drawn without replacement, to either side, so the number of each source's blocks
in a shard follows the multivariate hypergeometric distribution and the totals
are exact.  Documents are then shuffled within their shard.

Random order comes from hashes of ids, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracescope.session import cut_lineage

WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the input, and most passes over a source.
SHARE = 1.5
PASSES = 2
#: About so many blocks hold the whole input.
BLOCKS = 2**14
#: Output shards are 2 to this power; words of a shard that are written to one file on average.
LEVELS, FILE = 4, 2**21


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights=WEIGHTS, share: float = SHARE, passes: int = PASSES) -> DataFrame:
    """For each source its size, and the words that the mix should take from it.

    Sources in the order of their names, null last, have the weights in turn.
    Raising a common level, each gets level * weight until it meets its limit of
    ``passes`` times its size; sources sorted by limit / weight meet it in order.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    listed = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()
    rising = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before, after = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    levels = (sources
              .withColumn("weight", F.get(listed, (F.row_number().over(turn) - 1) % len(weights)))
              .withColumn("limit", (passes * F.col("source_size")).cast("double"))
              .withColumn("fills_at", F.col("limit") / F.col("weight"))
              .withColumn("wanted", share * F.sum("source_size").over(everything))
              .withColumn("level", (F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                          / F.sum("weight").over(after)))
    level = F.min(F.when(F.col("level") < F.col("fills_at"), F.struct("fills_at", "level"))).over(everything)
    return levels.withColumn("level", level["level"]).select(
        "source", "source_size", F.when(F.col("level").isNull(), F.col("limit")).otherwise(
            F.least("limit", F.col("level") * F.col("weight"))).alias("target"))


def take(docs: DataFrame, **how) -> DataFrame:
    """``docs`` with size, source_size, target, taken and the block each document lies in.

    ``docs`` needs doc_id, source and text or, if it has been counted before, size
    in place of text.  ``taken`` counts a document's words as often as the mix
    takes them; the last document of a source may be taken in part, so each
    source meets its target to the word.  Null texts have size 0.
    """
    sized = docs if "size" in docs.columns else docs.withColumn("size", word_count(F.col("text")))
    targets = source_targets(sized, **how)
    # A source's share of the blocks follows its size.
    targets = targets.withColumn("blocks", F.greatest(F.lit(1), F.ceil(
        BLOCKS * F.col("source_size") / F.greatest(F.sum("source_size").over(Window.partitionBy()), F.lit(1)))))
    rows = sized.join(targets.withColumnRenamed("source", "_source"),
                      F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks"))).drop("blocks")
    shuffled = Window.partitionBy("source").orderBy(F.xxhash64("block", "source"), "block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("words")).withColumn(
        "earlier", F.coalesce(F.sum("words").over(shuffled), F.lit(0))).drop("words")
    rows = rows.join(blocks.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "earlier"),
                     (F.col("block") == F.col("_block")) & F.col("source").eqNullSafe(F.col("_source")))
    within = Window.partitionBy("source", "block").orderBy(F.xxhash64("doc_id", F.lit(2)), "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    start = F.col("earlier") + F.coalesce(F.sum("size").over(within), F.lit(0))
    full = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.round(F.col("target") - full * F.col("source_size")).cast("long")
    partly = F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    return rows.withColumn("taken", (full * F.col("size") + partly).cast("long")).drop("_source", "_block", "earlier")


def deal_blocks(passes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``passes`` (source, block, pass) with the output shard that a splitting tree deals each to."""
    dealt = passes.withColumn("shard", F.lit(0))
    for level in range(levels):
        drawn = Window.partitionBy("shard").orderBy(F.xxhash64("source", "block", "pass", F.lit(level)),
                                                    "source", "block", "pass")
        half = F.count(F.lit(1)).over(Window.partitionBy("shard")) / 2
        dealt = dealt.withColumn("_right", (F.row_number().over(drawn) > half).cast("int")).select(
            "source", "block", "pass", (2 * F.col("shard") + F.col("_right")).alias("shard"))
    return dealt


def received(docs: DataFrame, levels: int = LEVELS, **how) -> DataFrame:
    """``take`` of ``docs``, with ``taken`` as the output shards receive it, and ``shards``.

    ``shards`` lists the shard of each pass in which a document is taken.  What
    counts are the blocks that the splitting tree dealt: words of a block that no
    shard has received are not taken.
    """
    plan = cut_lineage(take(docs, **how))
    wanted = F.ceil(F.col("taken") / F.greatest("size", F.lit(1)))
    blocks = plan.where("taken > 0").select("source", "block", F.explode(F.sequence(F.lit(1).cast("long"), wanted)).alias(
        "pass")).distinct()
    dealt = deal_blocks(blocks, levels).groupBy(F.col("source").alias("_source"), F.col("block").alias("_block")).agg(
        F.collect_list(F.struct("pass", "shard")).alias("_dealt"))
    rows = plan.join(dealt, (F.col("block") == F.col("_block")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    own = F.filter(F.sort_array(F.coalesce("_dealt", F.array())), lambda d: d["pass"] <= wanted)
    words = F.aggregate(own, F.lit(0).cast("long"), lambda total, d: total + F.least(
        F.col("size"), F.col("taken") - (d["pass"] - 1) * F.col("size")))
    return rows.withColumns({"taken": words, "shards": F.transform(own, lambda d: d["shard"])}).drop(
        "_source", "_block", "_dealt")


def mixed_documents(docs: DataFrame, levels: int = LEVELS, **how) -> DataFrame:
    """The mix itself: whole documents, repeated as often as taken, shuffled within output shards.

    A document taken in part is written whole if at least half of it is taken.
    Documents without words are not part of a mix.  The columns are those of
    ``docs``, whatever their names.  Rows that repeat a doc_id are copies of one
    document and count as one each.
    """
    plan = cut_lineage(take(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), **how))
    copies = plan.where("size > 0").withColumn("copies", F.round(F.col("taken") / F.col("size")).cast("int"))
    each = copies.where("copies > 0").select(
        "doc_id", "source", "size", "block", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("pass"))
    shards = deal_blocks(each.select("source", "block", "pass").distinct(), levels)
    placed = each.alias("e").join(shards.alias("s"), F.expr(
        "e.block = s.block and e.pass = s.pass and e.source <=> s.source")).select(
        F.struct("e.doc_id", "e.source", "e.size", "e.pass", "s.shard").alias("_placed")).distinct()
    rows = docs.select(F.struct("*").alias("_doc")).join(placed, (
        F.col("_doc.doc_id").eqNullSafe(F.col("_placed.doc_id")) & F.col("_doc.source").eqNullSafe(F.col("_placed.source"))
        & (word_count(F.col("_doc.text")) == F.col("_placed.size"))))
    place = F.xxhash64("_placed.doc_id", "_placed.pass", F.lit(3))
    # A large shard's documents go to several files, by the remainder of their place.
    words = plan.agg(F.sum("taken")).first()[0] or 0
    part = F.struct("_placed.shard", F.pmod(place, F.lit(words // (FILE * 2**levels) + 1)).alias("file"))
    return (rows.withColumn("_part", part).withColumn("_place", place)
            .repartition("_part").sortWithinPartitions("_part", "_place").select("_doc.*"))
