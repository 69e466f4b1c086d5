"""Mixing sources to target weights by Pareto order sampling of whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm.rows import WORD, row_hash
from playledger.session import materialise

#: Bins that the sampling order of a source is cut into; only the bin at the cut is sorted.
ORDER_BINS = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_copies: int) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    All sizes together are shared out by weight; a source never gets more than
    ``max_copies`` times its size, and what is left goes to the others by
    weight.  Sources sorted by how early they reach that limit need one running
    sum, so no round of sharing is repeated.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    rows = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    rows = rows.withColumn("most", F.col("source_size") * float(max_copies)).withColumn("full_at", F.col("most") / F.col("weight"))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    all_rows = Window.partitionBy()
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(onwards))
    open_level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(all_rows)
    return rows.withColumn("target", F.least("most", F.coalesce(open_level * F.col("weight"), F.col("most")))).select(
        "source", "source_size", "target"
    )


def order_key(row: Column, share: Column, preference: Column, seed: int) -> Column:
    """Pareto order variable in (0, 1): random odds over inclusion odds, mapped back to a share.

    The random number is a hash of the row, so reruns and retried tasks agree.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), row), 11) + F.lit(0.5)) / float(1 << 53)
    ratio = uniform / (1 - uniform) / (share / (1 - share) * preference)
    return ratio / (1 + ratio)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 7,
) -> DataFrame:
    """Decide how many copies of each document a mix of the sources takes.

    Adds size (words), source_size, target, copies and taken (words) to the
    columns of ``docs``; columns of these names in ``docs`` are replaced.
    Weights go to the sources in order of their names, null last, repeating.

    A source that must give r times its words takes floor(r) whole copies of
    every document.  The rest is drawn: documents are ranked by their Pareto
    order variable and taken until the target is reached, then the one document
    whose size fits the remaining gap best is added if that brings the sum
    closer.  ``preference`` (a positive column) multiplies a document's inclusion
    odds.  By default it is the square root of the document's words, since longer
    texts show a model more context; the targets are met all the same.

    Null texts have size 0 and, like all texts without words, count nothing.
    Null sources form one source.  Copies of one row share one fate.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    liked = F.sqrt(F.greatest(size, F.lit(1))) if preference is None else F.coalesce(preference.cast("double"), F.lit(1.0))
    narrow = docs.select("source", size.alias("size"), row_hash().alias("row_hash"), liked.alias("liked"))
    narrow = materialise(narrow, "document_sizes")

    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # The smallest float error must not turn an exact number of copies into one more draw.
    whole = F.floor(rate + 1e-9)
    plan = source_targets(sizes, weights, max_copies).withColumn("whole", whole)
    plan = plan.withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
    plan = materialise(plan.withColumn("share", F.col("rest") / F.greatest("source_size", F.lit(1))), "source_plan")

    drawn = (F.col("rest") > 0) & (F.col("whole") < max_copies)
    p = plan.where(drawn).select(F.col("source").alias("of"), "rest", "share")
    ranked = narrow.where("size > 0").join(p, F.col("source").eqNullSafe(F.col("of")))
    ranked = ranked.withColumn("key", order_key(F.col("row_hash"), F.col("share"), F.col("liked"), seed)).withColumn("bin", F.floor(F.col("key") * ORDER_BINS))
    ranked = materialise(ranked.select("of", "rest", "size", "row_hash", "key", "bin"), "sampling_order")

    running = Window.partitionBy("of").orderBy("bin")
    bins = ranked.groupBy("of", "rest", "bin").agg(F.sum("size").alias("words"))
    bins = bins.withColumn("until", F.sum("words").over(running))
    cut_bin = bins.where(F.col("until") > F.col("rest")).groupBy("of").agg(F.min_by(F.struct("bin", (F.col("until") - F.col("words")).alias("before")), "bin").alias("cut"))
    cut_bin = materialise(cut_bin.select(F.col("of").alias("cut_of"), "cut.bin", "cut.before"), "cut_bins")
    at_cut = ranked.alias("r").join(cut_bin.alias("c"), F.col("of").eqNullSafe(F.col("cut_of")) & (F.col("r.bin") == F.col("c.bin")))
    within = Window.partitionBy("of").orderBy("key").rangeBetween(Window.unboundedPreceding, 0)
    at_cut = at_cut.withColumn("until", F.col("before") + F.sum("size").over(within))
    fits = F.col("until") <= F.col("rest")
    cuts = at_cut.groupBy("of").agg(
        F.min("before").alias("before"),
        F.max(F.when(fits, F.col("until"))).alias("reached"),
        F.coalesce(F.max(F.when(fits, F.col("key"))), F.min("c.bin") / float(ORDER_BINS)).alias("last_key"),
    )
    cuts = materialise(cuts.select(F.col("of").alias("cut_of"), F.coalesce("reached", "before").alias("reached"), "last_key"), "cuts")

    gap = F.col("rest") - F.col("reached")
    off = F.abs(F.col("size") - gap)
    closing = (
        ranked.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")))
        .where((F.col("key") > F.col("last_key")) & (off < gap))
        .groupBy("of")
        .agg(F.min(F.struct(off.alias("off"), F.col("key"), F.col("row_hash"))).alias("best"))
        .select(F.col("of").alias("closing_of"), F.col("best.row_hash").alias("closing_hash"))
    )
    same = lambda name: F.col("source").eqNullSafe(F.col(name))
    final = (
        plan.join(cuts, same("cut_of"), "left")
        .join(closing, same("closing_of"), "left")
        .select(
            F.struct(
                "source_size", "target", "whole", "share", "closing_hash",
                # Without a cut, a source with a rest takes each document once more.
                F.when(drawn, F.coalesce("last_key", F.lit(1.0))).otherwise(-1.0).alias("last_key"),
            ).alias("__plan"),
            F.col("source").alias("__source"),
        )
    )
    final = materialise(final, "mixing_plan")

    added = ["size", "source_size", "target", "copies", "taken"]
    keyed = docs.select("*", F.struct(row_hash().alias("row_hash"), size.alias("size"), liked.alias("liked")).alias("__row"))
    joined = keyed.join(final, F.col("source").eqNullSafe(F.col("__source")), "left")
    share = F.col("__plan.share")
    key = order_key(F.col("__row.row_hash"), share, F.col("__row.liked"), seed)
    drawn_here = (F.col("__plan.last_key") >= 0) & (share > 0) & (F.col("__row.size") > 0)
    closing = F.coalesce(F.col("__row.row_hash") == F.col("__plan.closing_hash"), F.lit(False))
    chosen = F.when(drawn_here, (key <= F.col("__plan.last_key")) | closing)
    copies = (F.col("__plan.whole") + F.coalesce(chosen, F.lit(False)).cast("long")).cast("int")
    return joined.select(
        *[F.col(c) for c in docs.columns if c.lower() not in added],
        F.col("__row.size").alias("size"),
        F.col("__plan.source_size").alias("source_size"),
        F.col("__plan.target").alias("target"),
        copies.alias("copies"),
        (copies * F.col("__row.size")).alias("taken"),
    )


def repeat_documents(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the given columns."""
    taken = mixed.where("copies > 0").select(*columns, F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("__copy"))
    return taken.drop("__copy")
