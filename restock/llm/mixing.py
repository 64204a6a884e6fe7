"""Mix sources to target weights in equal blocks of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.llm.shared import ROW, SPACE_CLASS, materialize, numbered

#: Words in a block. Every source ends within about one block of its target.
BLOCK = 128
#: Words of a source that one shard holds on average.
SHARD = 2_000_000
WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(f"[^{SPACE_CLASS}]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, share: float, most: float, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, target) from one row per source (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn and share ``share``
    times all words by weight. A target stops at ``most`` times its source, and what is
    over goes to the others by weight. Sorted by size for each unit of weight, the sources
    that stop come first, so running sums find the level at which the rest stay below.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*map(F.lit, weights)), turn + 1)
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    level = (
        (share * F.sum("source_size").over(everything) - (F.sum("cap").over(by_cap) - F.col("cap")))
        / (F.sum("weight").over(everything) - (F.sum("weight").over(by_cap) - F.col("weight")))
    )
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", most * F.col("source_size"))
        .withColumn("level", level)
        .withColumn("free", F.col("cap") > F.col("weight") * F.col("level"))
        # The first source that stays below its cap sets the level for all after it.
        .withColumn("level", F.min(F.when(F.col("free"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)["level"])
        .select("source", "source_size", F.least("cap", F.coalesce(F.col("weight") * F.col("level"), "cap")).cast("double").alias("target"))
    )


def apportion(parts: DataFrame, group: list[str], by: str, votes: str, seats: str, name: str) -> DataFrame:
    """Sainte-Lague seats for each row of ``parts``: the highest quotients votes / (2 n + 1) win.

    ``seats`` is the number for the whole group of a row. Rounding votes / divisor gives the
    exact result for nearly that many seats; the highest next quotients, or the lowest that
    won, settle the difference. No row can gain or lose more than its share of half the
    rows, plus one, so few quotients are listed however many seats there are. Of equal
    quotients the first by the column ``by`` wins, and sums are taken in its order, so the
    result depends on the values alone.
    """
    whole = Window.partitionBy(*group)
    in_order = whole.orderBy(by).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    base = materialize(
        parts.withColumn("__part", F.monotonically_increasing_id())
        .withColumn("__votes", F.sum(votes).over(in_order))
        .withColumn("__first", F.when(F.col("__votes") > 0, F.floor(F.col(votes) * F.col(seats) / F.col("__votes") + 0.5)).otherwise(0).cast("bigint"))
        .withColumn("__open", F.when(F.col("__votes") > 0, F.col(seats) - F.sum("__first").over(whole)).otherwise(0))
        .withColumn("__reach", F.when(F.col("__votes") > 0, F.ceil(F.count("*").over(whole) * F.col(votes) / (2 * F.col("__votes"))) + 1).otherwise(0)),
        "apportioned",
    )
    gain = F.col("__open") > 0
    steps = F.sequence(F.lit(0).cast("bigint"), F.col("__reach"))
    n = F.when(gain, F.col("__first") + F.col("step")).otherwise(F.col("__first") - 1 - F.col("step"))
    rank = F.row_number().over(whole.orderBy(F.when(gain, -F.col("quotient")).otherwise(F.col("quotient")), by, "step"))
    moved = (
        base.where((F.col("__open") != 0) & (F.col(votes) > 0))
        .withColumn("step", F.explode(steps))
        .withColumn("quotient", F.col(votes) / (2 * n + 1))
        .where(n >= 0)
        .withColumn("rank", rank)
        .where(F.col("rank") <= F.abs("__open"))
        .groupBy("__part")
        .agg(F.sum(F.signum("__open")).cast("bigint").alias("moved"))
    )
    return base.join(moved, "__part", "left").withColumn(name, F.col("__first") + F.coalesce("moved", F.lit(0))).select(*parts.columns, name)


def mix(
    docs: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[float, ...] = WEIGHTS, block: int = BLOCK, shard: int = SHARD, seed: int = 7
) -> DataFrame:
    """One row per row of ``docs``: row number, doc_id, size, source_size, target, taken.

    All words of a source, its documents in an order drawn by ``seed``, are cut into blocks.
    Blocks are dealt to sources, then to the shards of each source, by the highest quotients;
    a shard takes all its blocks as often as its quota allows and then the first ones
    of its drawn order. ``taken`` counts the words of a document in taken blocks, repeats
    included, and is never over ``most`` (a whole number) times its size. Null and wordless
    texts have size 0 and are never taken; a null source is a source of its own.
    Shards grow in number with a source, so none is bound to one task.
    """
    number = F.col(ROW) if ROW in docs.columns else F.monotonically_increasing_id()
    sized = materialize(
        docs.select(
            number.alias(ROW),
            "doc_id",
            F.col("source").cast("string").alias("source"),
            word_count(F.col("text")).alias("size"),
            # By what a document holds, not by where it is stored.
            F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).alias("drawn"),
        ),
        "sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.orderBy("source").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    targets = source_targets(totals, share, most, weights).withColumn("seats", F.round(F.sum("target").over(everything) / block).cast("bigint"))
    quotas = materialize(
        apportion(targets, [], "source", "target", "seats", "quota").withColumn("shards", F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / shard).cast("bigint")), "quotas"
    )

    same = sized["source"].eqNullSafe(quotas["source"])
    placed = sized.join(quotas, same).select(
        ROW, "doc_id", sized["source"], "size", "source_size", "target", "quota", "drawn", F.pmod("drawn", "shards").alias("shard")
    )
    shards = placed.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"), F.first("quota").alias("quota"))
    dealt = apportion(shards, ["source"], "shard", "shard_size", "quota", "blocks").select(F.col("source").alias("of"), F.col("shard").alias("at"), "shard_size", "blocks")

    # Whole passes over the shard, then the words up to the end of the last block taken.
    end = F.sum("size").over(Window.partitionBy("source", "shard").orderBy("drawn", ROW).rowsBetween(Window.unboundedPreceding, 0))
    budget = F.least(F.col("blocks") * block, (F.col("shard_size") * most).cast("bigint"))
    passes = F.when(F.col("shard_size") > 0, F.floor(budget / F.col("shard_size"))).otherwise(0)
    part = F.greatest(F.lit(0), F.least("size", budget - passes * F.col("shard_size") - (F.col("end") - F.col("size"))))
    return (
        placed.withColumn("end", end)
        .join(dealt, placed["source"].eqNullSafe(dealt["of"]) & (placed["shard"] == dealt["at"]))
        .select(ROW, "doc_id", "size", "source_size", "target", (passes * F.col("size") + part).cast("bigint").alias("taken"))
    )


def take_mix(docs: DataFrame, **options: float) -> DataFrame:
    """``docs`` as the mix takes them: rows with ``taken`` words, and none that it leaves out."""
    rows = numbered(docs)
    taken = mix(rows, **options).where("taken > 0").select(ROW, F.col("taken").alias("__taken"))
    kept = rows.join(taken, ROW).drop(ROW)
    return kept.withColumn("taken", F.col("__taken")).drop("__taken")
