"""Mixing sources to target weights by capped water-filling.

Every source gets its weight's share of the mix but at most a fixed number of
passes over its documents; what it cannot take goes to the others by weight
until none is above. A target is met by whole passes and a last fractional
one: in a seeded order of its own, each source gives documents up to the exact
word where the target is reached, so at most one document of it is cut.

That order is never sorted as a whole. A hash deals documents into slots, sums
per slot show in which slot the cut falls, and only this slot is ordered.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from carestar.session import ensure_checkpoint_dir

#: Words as runs of anything but ASCII white space, with the space before them.
_WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 4096
_PLAN = {"source": pa.string(), "source_size": pa.int64(), "target": pa.float64(), "passes": pa.int64(), "cut": pa.int64()}


def words_in(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def cycle_3_1_2(position: int) -> float:
    """Weights 3, 1, 2 in turn."""
    return (3.0, 1.0, 2.0)[position % 3]


def water_fill(sizes: list[int], weights: list[float], total: float, most_passes: float) -> list[float]:
    """Targets that share `total` by weight, none above most_passes times its size."""
    targets = [0.0] * len(sizes)
    open_, rest = set(range(len(sizes))), min(total, most_passes * sum(sizes))
    while open_:
        unit = rest / sum(weights[k] for k in open_)
        full = {k for k in open_ if unit * weights[k] > most_passes * sizes[k]}
        for k in full or open_:
            targets[k] = most_passes * sizes[k] if full else unit * weights[k]
        rest -= sum(targets[k] for k in full)
        open_ = open_ - full if full else set()
    return targets


def plan_mix(docs: DataFrame, weight: Callable[[int], float] = cycle_3_1_2, share: float = 1.5,
             most_passes: float = 2.0, seed: int = 7) -> DataFrame:
    """Every document, as struct `doc`, with size, source_size, target, passes and part.

    The mix takes a document `passes` times whole and then its first `part`
    words. Sources (one row each on the driver) are ordered by code point, NULL
    last, and weight(position) is their weight; together they get `share` times
    all words. Texts without words take no part but stay in the result, as do
    repeated rows; any further columns are carried along.
    """
    spark = docs.sparkSession
    hashed = F.xxhash64(F.lit(seed), "doc_id", "source")
    sized = docs.select(F.struct("*").alias("doc"), F.col("source").alias("source"), words_in(F.col("text")).alias("size"),
                        hashed.alias("order"), F.pmod(hashed, F.lit(SLOTS)).alias("slot"))
    ensure_checkpoint_dir(spark)
    slots = sized.groupBy("source", "slot").agg(F.sum("size").alias("n")).checkpoint()
    sources = sorted(slots.groupBy("source").agg(F.sum("n").alias("n")).collect(), key=lambda r: (r.source is None, r.source))
    targets = water_fill([r.n for r in sources], [weight(k) for k in range(len(sources))],
                         share * sum(r.n for r in sources), most_passes)
    plan = []
    for (source, n), target in zip(sources, targets):
        passes = int(target // n) if n else 0
        plan.append((source, n, target, passes, round(target - passes * n)))
    # One row per source. As an Arrow table it needs no Python workers on the executors.
    columns = [pa.array(c, t) for c, t in zip(list(zip(*plan)) or [()] * len(_PLAN), _PLAN.values())]
    plan = F.broadcast(spark.createDataFrame(pa.Table.from_arrays(columns, list(_PLAN))))

    running = F.sum("n").over(Window.partitionBy("source").orderBy("slot"))
    reached = slots.select("source", F.col("slot").alias("cut_slot"), (running - F.col("n")).alias("before"), "n").alias("s").join(
        plan.alias("p"), F.expr("s.source <=> p.source AND before < cut AND cut <= before + n")).select("p.*", "cut_slot", "before")
    rest = plan.where("cut = 0").select("*", F.lit(-1).alias("cut_slot"), F.lit(0).alias("before"))
    plan = F.broadcast(reached.unionByName(rest).withColumnRenamed("source", "of"))  # still one row per source

    dealt = sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
    kept = ("doc", "size", "source_size", "target", "passes")
    even = dealt.where("slot != cut_slot").select(*kept, F.when(F.expr("slot < cut_slot"), F.col("size")).otherwise(0).alias("part"))
    in_order = Window.partitionBy("source").orderBy("order", "doc.doc_id", "size", "doc.text")
    earlier = F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    left = F.greatest(F.lit(0), F.col("cut") - F.col("before") - earlier)
    return even.unionByName(dealt.where("slot = cut_slot").select(*kept, F.least("size", left).alias("part")))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: a row for each copy it takes, with the columns of docs; the last may be cut after a word.

    Texts that are NULL or without words add nothing and are left out.
    """
    start = F.array_join(F.slice(F.regexp_extract_all(F.col("doc.text"), F.lit(r"[\x20\x09-\x0D]*" + _WORD), F.lit(0)),
                                 F.lit(1), F.col("part").cast("int")), "")
    copies = plan_mix(docs, **settings).where("size > 0").withColumn(
        "copy", F.explode(F.expr("filter(sequence(1L, passes + 1), k -> k <= passes OR part > 0)")))
    text = F.when(F.expr("copy > passes AND part < size"), start).otherwise(F.col("doc.text"))
    return copies.select(*[text.alias("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
