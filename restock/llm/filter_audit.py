"""How the quality filters of a corpus overlap: what each removes, alone and in any order."""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.llm.shared import ROW, SPACE_CLASS, materialize, numbered


def usual_failures() -> dict[str, Column]:
    """Conditions on ``text``, its ``words`` and its ``distinct`` number of words, by filter name.

    A: under 50 words; B: under 65 distinct words in 100; C: over 5 capitals in 100
    characters; D: signs of markup or code.
    """
    text, words = F.col("text"), F.col("words")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": words < 50,
        "B": 100 * F.col("distinct") < 65 * words,
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def later_copies(rows: DataFrame) -> DataFrame:
    """Rows (``ROW``, doc_id, text) whose text a row of a smaller doc_id also has.

    Only texts whose hash repeats are moved. Copies meet one row for each text, its
    smallest doc_id, so a text that a third of all rows share makes no large group.
    """
    hashed = rows.withColumn("hash", F.xxhash64("text"))
    again = materialize(hashed.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "repeated-hashes")
    copies = hashed.join(again, "hash", "left_semi")
    # As a table of its own, so that Spark can split the copies of a frequent text in the join.
    firsts = materialize(copies.groupBy("hash", "text").agg(F.min("doc_id").alias("first")), "first-copies").alias("firsts")
    same = (F.col("copies.hash") == F.col("firsts.hash")) & (F.col("copies.text") == F.col("firsts.text"))
    return copies.alias("copies").join(firsts, same & (F.col("first") < F.col("copies.doc_id")), "left_semi").select(ROW)


def failed_filters(docs: DataFrame, failures: dict[str, Column], repeated: str) -> DataFrame:
    """(``ROW``, doc_id, part, bits) for each row: bit i is set if it fails the i-th filter, ``repeated`` last."""
    texts = numbered(docs).select(
        ROW, "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part")
    )
    found = F.filter(F.split("text", f"[{SPACE_CLASS}]+"), lambda word: word != "")
    split = texts.withColumn("found", found).withColumns({"words": F.size("found"), "distinct": F.size(F.array_distinct("found"))})
    bits = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures.values())), F.lit(0))
    marks = split.select(ROW, "doc_id", "part", bits.alias("bits"))
    copies = later_copies(texts.select(ROW, "doc_id", "text")).select(
        ROW, F.lit(None).cast(marks.schema["doc_id"].dataType).alias("doc_id"), F.lit(None).cast("string").alias("part"), F.lit(1 << len(failures)).alias("bits")
    )
    return marks.unionByName(copies).groupBy(ROW).agg(F.max("doc_id").alias("doc_id"), F.max("part").alias("part"), F.bit_or("bits").alias("bits"))


def audit(docs: DataFrame, labels: DataFrame, failures: dict[str, Column] | None = None, repeated: str = "E") -> DataFrame:
    """One row for each source, order of the filters and step in it.

    Columns: part (the source, empty for null), filter_order, step, and counts of documents
    of the part at that step: kept (left after it), removed (by it), redundant (it fails
    them too, but an earlier filter removed them), unique_fails (only it fails them),
    good_lost and toxic_lost (removed by it though labelled of quality, or labelled toxic),
    and shapley (what the filter removes, summed over all orders).

    ``failures`` maps the name of each filter to its condition for failing, by default
    :func:`usual_failures`; the filter ``repeated`` fails texts that a smaller doc_id has
    too, whether that document was removed or not. A null text counts as empty. A document
    without a label, or with a null one, is neither good nor toxic; of repeated labels any 1 counts. Rows
    of equal or null doc_id are documents of their own, and never smaller than each other.
    An empty table has no parts. Further columns play no part.
    """
    failures = usual_failures() if failures is None else failures
    names = [*failures, repeated]
    marks = failed_filters(docs, failures, repeated)
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    # At most one combination for each set of filters, so the list of a part stays short.
    combinations = (
        marks.join(known, "doc_id", "left")
        .groupBy("part", "bits")
        .agg(F.count("*").alias("n"), F.sum(F.coalesce("good", F.lit(0))).alias("good"), F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic"))
        .groupBy("part")
        .agg(F.collect_list(F.struct("bits", "n", "good", "toxic")).alias("sets"))
    )

    steps = []
    for order in permutations(range(len(names))):
        earlier = 0
        for step, i in enumerate(order, 1):
            steps.append({"filter_order": "".join(names[j] for j in order), "step": step, "own": 1 << i, "earlier": earlier})
            earlier |= 1 << i
    plan = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,earlier:int>>")

    own, earlier = F.col("own"), F.col("earlier")

    def total(column: str, chosen: Callable[[Column], Column]) -> Column:
        return F.aggregate("sets", F.lit(0).cast("bigint"), lambda total, s: total + F.when(chosen(s["bits"]), s[column]).otherwise(0))

    def fails(bits: Column) -> Column:
        return bits.bitwiseAND(own) != 0

    def gone(bits: Column) -> Column:
        return bits.bitwiseAND(earlier) != 0

    def here(bits: Column) -> Column:
        return fails(bits) & ~gone(bits)

    # Of the filters that fail a document, each comes first in an equal share of all orders.
    share = F.aggregate(
        "sets",
        F.lit(0).cast("bigint"),
        lambda total, s: total + F.when(fails(s["bits"]), s["n"] * F.floor(F.lit(factorial(len(names))) / F.bit_count(s["bits"]))).otherwise(0),
    )
    return combinations.select("part", "sets", F.inline(plan)).select(
        "part",
        "filter_order",
        "step",
        total("n", lambda bits: ~fails(bits) & ~gone(bits)).alias("kept"),
        total("n", here).alias("removed"),
        total("n", lambda bits: fails(bits) & gone(bits)).alias("redundant"),
        total("n", lambda bits: bits == own).alias("unique_fails"),
        total("good", here).alias("good_lost"),
        total("toxic", here).alias("toxic_lost"),
        share.alias("shapley"),
    )


#: The same audit with the usual filters, for tables documents and labels.
FILTER_AUDIT_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), firsts AS (
  SELECT text, min(doc_id) AS first FROM texts GROUP BY text
), known AS (
  SELECT doc_id, coalesce(bool_or(quality = 1), false) AS good, coalesce(bool_or(toxic = 1), false) AS toxic FROM labels GROUP BY doc_id
), failed AS (
  SELECT part, coalesce(good, false) AS good, coalesce(toxic, false) AS toxic,
         CASE WHEN len(words) < 50 THEN 'A' ELSE '' END
         || CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' ELSE '' END
         || CASE WHEN 100 * (length(text) - length(regexp_replace(text, '[A-Z]', '', 'g'))) > 5 * length(text) THEN 'C' ELSE '' END
         || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
         || CASE WHEN first < texts.doc_id THEN 'E' ELSE '' END AS fails
  FROM texts JOIN firsts USING (text) LEFT JOIN known ON known.doc_id = texts.doc_id
), sets AS (
  SELECT part, fails, count(*) AS n, count_if(good) AS good, count_if(toxic) AS toxic FROM failed GROUP BY ALL
), names AS (
  SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS name
), orders AS (
  SELECT a.name || b.name || c.name || d.name || e.name AS filter_order
  FROM names a, names b, names c, names d, names e
  WHERE len(list_distinct([a.name, b.name, c.name, d.name, e.name])) = 5
), steps AS (
  SELECT filter_order, step::int AS step, filter_order[step] AS own, filter_order[:step - 1] AS earlier FROM orders, range(1, 6) r(step)
), seen AS (
  SELECT *, contains(fails, own) AS own_fails, len(translate(fails, earlier, '')) < len(fails) AS gone FROM sets, steps
), counted AS (
  SELECT part, filter_order, step, own,
         sum(n) FILTER (NOT own_fails AND NOT gone) AS kept,
         sum(n) FILTER (own_fails AND NOT gone) AS removed,
         sum(n) FILTER (own_fails AND gone) AS redundant,
         sum(n) FILTER (fails = own) AS unique_fails,
         sum(good) FILTER (own_fails AND NOT gone) AS good_lost,
         sum(toxic) FILTER (own_fails AND NOT gone) AS toxic_lost
  FROM seen GROUP BY ALL
)
SELECT part, filter_order, step, coalesce(kept, 0)::bigint AS kept, coalesce(removed, 0)::bigint AS removed,
       coalesce(redundant, 0)::bigint AS redundant, coalesce(unique_fails, 0)::bigint AS unique_fails,
       coalesce(good_lost, 0)::bigint AS good_lost, coalesce(toxic_lost, 0)::bigint AS toxic_lost,
       coalesce(sum(removed) OVER (PARTITION BY part, own), 0)::bigint AS shapley
FROM counted
"""
