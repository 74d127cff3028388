"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the word budget in proportion to its weight.  A
source whose share exceeds ``max_epochs`` times its own size is clamped there,
and the excess is shared out among the others by weight, until no source is
above its cap.  A source then repeats whole as often as it fits in its target;
the remaining fraction is a seeded sample of its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.tables import BROADCAST_ROWS, GAP, WORD, written
from shelfmark.operators.keys import number_rows

#: Documents of a source are ordered by hash in this many blocks; only one block per source is ever
#: sorted, so the largest task of a source grows with its rows over this number.
BLOCKS = 65_536


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    marks = F.regexp_replace(F.coalesce(text, F.lit("")), f"{WORD}+({GAP})?+", "x")
    return F.length(F.regexp_replace(marks, f"^{GAP}", "")).cast("long")


def repeating_weights(sources: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Weights for (source): by code point, null last, the values of ``cycle`` over and over."""
    ordered = number_rows(
        sources.select("source", F.col("source").isNull().alias("_last")).distinct(),
        ["_last", "source"],
        "_rank",
    )
    values = F.array(*[F.lit(float(w)) for w in cycle])
    return ordered.select("source", F.get(values, F.pmod(F.col("_rank") - 1, F.lit(len(cycle))).cast("int")).alias("weight"))


def water_fill(sources: DataFrame, max_epochs: float, budget: float | None = None) -> DataFrame:
    """``target`` words for (source, source_size, weight).

    ``budget`` defaults to the size of all sources.  When all caps together
    stay below the budget, every source with a weight gets its cap.  Each round
    clamps at least one source more or ends, and brings one row to the driver.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    if budget is None:
        budget = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level, clamped = 0.0, -1
    while True:
        over = cap <= F.col("weight") * F.lit(level)
        now = sources.agg(
            F.count_if(over).alias("n"),
            F.coalesce(F.sum(F.when(over, cap)), F.lit(0.0)).alias("fixed"),
            F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0)).alias("open"),
        ).first()
        if now["n"] == clamped or not now["open"]:
            break
        level, clamped = (budget - now["fixed"]) / now["open"], now["n"]
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def _placed(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with the place of each row in its source's order: a hash, and the block it falls into."""
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    return docs.withColumn("_draw", draw).withColumn("_block", F.pmod("_draw", F.lit(BLOCKS)).cast("int"))


def _plan(docs: DataFrame, weights: DataFrame | None, max_epochs: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """The sizes of all documents, and how much of each source the mix takes.

    A source (as ``_source``) gives whole ``copies`` of all its documents and
    one more of those in the blocks before ``_cut``; ``_rest`` words are still
    due in that block.
    """
    sized = written(_placed(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), seed), "mix-sizes")
    blocks = written(sized.groupBy("source", "_block").agg(F.sum("size").alias("_block_size")), "mix-blocks")
    sources = blocks.groupBy("source").agg(F.sum("_block_size").alias("source_size"))
    weights = repeating_weights(sources) if weights is None else weights
    weighed = sources.join(
        weights.select(F.col("source").alias("_source"), "weight"), F.col("source").eqNullSafe(F.col("_source")), "left"
    )
    shares = written(weighed.select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")), "mix-sources")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    targets = water_fill(shares, max_epochs).select(F.col("source").alias("_source"), "source_size", "target", whole.alias("copies"))

    before = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    due = F.floor("target") - F.col("copies") * F.col("source_size") - F.coalesce("_before", F.lit(0))
    cut = (
        blocks.withColumn("_before", F.sum("_block_size").over(before))
        .join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_due", due)
        .filter("_due < _block_size")
        .groupBy("_source")
        .agg(F.min(F.struct("_block", "_due")).alias("_at"))
    )
    named = cut.select(F.col("_source").alias("_named"), "_at")
    plan = targets.join(named, F.col("_source").eqNullSafe(F.col("_named")), "left")
    return sized, written(plan.select("_source", "source_size", "target", "copies", F.coalesce("_at._block", F.lit(BLOCKS)).alias("_cut"), F.col("_at._due").alias("_rest")), "mix-plan")


def _taken(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``sized`` with the words that the mix takes of each document, repetitions included."""
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    within = Window.partitionBy("source", "_block").orderBy("_draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    # Only the block in which a source's target is met has to be put in order.
    cut = placed.filter("_block = _cut").withColumn("_part", F.col("_rest") - F.coalesce(F.sum("size").over(within), F.lit(0)))
    rest = placed.filter("_block != _cut").withColumn("_part", F.when(F.col("_block") < F.col("_cut"), F.col("size")).otherwise(0))
    part = F.greatest(F.lit(0), F.least("_part", "size"))
    return cut.unionByName(rest).withColumn("taken", (F.col("copies") * F.col("size") + part).cast("long"))


def mix(docs: DataFrame, weights: DataFrame | None = None, max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """How many words the mix takes from every document of ``docs`` (doc_id, source, text).

    ``weights`` holds (source, weight), one row per source; without it sources
    weigh 1, 2, 3, repeating.  Returns doc_id, source, size, source_size,
    target, copies (whole repetitions) and taken.  ``taken`` is copies * size
    plus what the fractional repetition takes: within a source, documents are
    taken in an order drawn by ``seed`` until the target is met, so at most one
    document per source is taken in part.  The sum over a source is its target,
    rounded down to whole words.

    Null text has no words, a null source is a source of its own, empty
    sources get target 0, and an empty table gives no rows.  Rows that repeat a
    doc_id are documents of their own.  A source that ``weights`` lacks gets
    nothing.  Other columns are ignored; the same rows and seed give the same
    mix.
    """
    return _taken(*_plan(docs, weights, max_epochs, seed)).select("doc_id", "source", "size", "source_size", "target", "copies", "taken")


def repeat_documents(docs: DataFrame, weights: DataFrame | None = None, max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """``docs`` as ``mix`` takes them: a row per repetition, with the columns of ``docs``.

    Documents stay whole: one that the mix takes in part is repeated once more
    if that comes closer to the target than leaving it.  Documents of which
    nothing is taken are left out, and rows that share a doc_id and a source
    are repeated alike where they meet the target.

    Texts aren't shuffled: a document's source and its place in the order say
    how often it comes.  Only for the block in which a source's target is met
    the documents are listed.
    """
    sized, plan = _plan(docs, weights, max_epochs, seed)
    last = _taken(sized, plan).filter("_block = _cut AND 2 * (taken - copies * size) > size").select("doc_id", "source").distinct()
    last = written(last.select(F.col("doc_id").alias("_last_id"), F.col("source").alias("_last_source"), F.lit(1).alias("_last")), "mix-last-documents")
    last, plan = (F.broadcast(t) if t.count() <= BROADCAST_ROWS else t for t in (last, plan.select("_source", "copies", "_cut")))
    has_words = F.coalesce(F.col("text").rlike(WORD), F.lit(False))
    rows = _placed(docs.filter(has_words).select("doc_id", "source", F.struct(*docs.columns).alias("_row")), seed)
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    rows = rows.join(last, F.col("doc_id").eqNullSafe(F.col("_last_id")) & F.col("source").eqNullSafe(F.col("_last_source")), "left")
    once_more = F.when(F.col("_block") < F.col("_cut"), 1).when(F.col("_block") == F.col("_cut"), F.coalesce("_last", F.lit(0))).otherwise(0)
    times = (F.col("copies") + once_more).cast("int")
    return rows.withColumn("_times", times).filter("_times > 0").select("_row", F.explode(F.sequence(F.lit(1), "_times")).alias("_copy")).select("_row.*")
