"""How far the sources of a language differ in the words they use.

Word counts come from an index that is built in one pass: each task counts the terms of its
documents in memory, and whenever the table of counts is full it gives them out as a run
sorted by term and starts anew. The shuffle deals the runs by hash and merges them. Pairs of
sources are then compared without a row for each pair and term: most terms are absent from
most sources, so every pair starts from the distance it would have with no term at all, and
a pass over the terms corrects it where a source has one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.llm.shared import materialize
from restock.session import ship_package

#: Documents of a language that must have a term for it to be kept.
LEAST_DOCUMENTS = 30
#: Added to every count, so that no term has share 0; shares are whole parts of ``SCALE``.
PRIOR, SCALE = 5, 1_000_000_000
#: Terms listed for each source.
LISTED = 50
#: Terms that a task holds in memory, over all its sources, before it gives out a run.
HELD = 400_000
#: Numbers in an array that a task compares at once.
CELLS = 1 << 21
#: Bytes of a text that are split into words at once.
PIECE = 1 << 20
#: Letters in lower case, bytes beyond ASCII as they are, a space for everything else.
SIGNS = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))


def terms_of(text: bytes, piece: int = PIECE) -> Iterator[list[bytes]]:
    """Runs of ASCII letters and signs beyond ASCII, A-Z lower-cased, a piece of the text at a time."""
    at = 0
    signs = text.translate(SIGNS)
    while at < len(signs):
        end = signs.find(b" ", at + piece)
        end = len(signs) if end < 0 else end
        yield signs[at:end].split()
        at = end


def term_runs(docs: DataFrame, held: int = HELD) -> DataFrame:
    """(lang, source, term, count, docs) as sorted runs; a term may be in several of them.

    Each group of lang and source also has rows of an empty term, so that it is known even
    if none of its documents has a term.
    """
    ship_package(docs.sparkSession)
    names = ["lang", "source", "term", "count", "docs"]

    def run_of(counts: dict[tuple[str, str], Counter], holders: dict[tuple[str, str], Counter]) -> Iterator[pa.RecordBatch]:
        parts = []
        for (lang, source), terms in counts.items():
            size = len(terms)
            having = holders[lang, source]
            columns = [pa.array(list(terms), pa.string()), pa.array(terms.values(), pa.int64()), pa.array([having[t] for t in terms], pa.int64())]
            parts.append(pa.table([pa.repeat(lang, size), pa.repeat(source, size), *columns], names))
        if parts:
            yield from pa.concat_tables(parts).sort_by("term").combine_chunks().to_batches(1 << 16)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, holders, size = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms, own = counts[lang, source], {b""}
                before = len(terms)
                terms[b""] += 0
                for words in terms_of(text):
                    terms.update(words)
                    own.update(words)
                holders[lang, source].update(own)
                size += len(terms) - before
                if size >= held:
                    yield from run_of(counts, holders)
                    counts, holders, size = defaultdict(Counter), defaultdict(Counter), 0
        yield from run_of(counts, holders)

    filled = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("lang", "source", "text")]
    source = docs.select(filled[0].alias("lang"), filled[1].alias("source"), filled[2].cast("binary").alias("text"))
    return source.mapInArrow(index, "lang string, source string, term string, count bigint, docs bigint")


def share(count: Column, size: Column, terms: Column) -> Column:
    """1 and the smoothed share of ``count`` in ``size``, rounded down, in parts of ``SCALE``."""
    top = F.lit(SCALE).cast("decimal(10,0)") * (count + PRIOR).cast("decimal(20,0)")
    return 1 + F.call_function("div", top, (size + PRIOR * terms).cast("decimal(20,0)")).cast("bigint")


def _corrections(postings: DataFrame, absent: dict[str, np.ndarray]) -> DataFrame:
    """(lang, a, b, twice): what terms add to the distance of sources a and b, doubled, in parts.

    ``postings`` has one row for each term and block of sources: lang, block, first (place of
    the block's first source), rows (sources in a block) and the term's (place, p).
    ``absent`` has the share of a missing term for each source of a language.
    """

    def add(total: np.ndarray, first: int, level: np.ndarray, lists: pa.ListArray) -> None:
        step = max(1, CELLS // len(level))
        for at in range(0, len(lists), step):
            part = lists[at : at + step]
            term = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy(zero_copy_only=False))
            flat = part.flatten()
            place, p = (flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            shares = np.tile(level, (len(part), 1))
            shares[term, place] = p
            here = np.zeros(shares.shape, bool)
            here[term, place] = True
            for i in np.unique(place[(place >= first) & (place < first + len(total))]):
                has = here[:, i]
                change = np.abs(shares[has, i, None] - shares[has]) - np.abs(level[i] - level)
                # Where both sources have the term, each of the two corrects by half.
                total[i - first] += (change * (2 - here[has])).sum(axis=0)

    def result(lang: str, first: int, total: np.ndarray) -> pa.RecordBatch:
        a, b = np.nonzero(total)
        columns = [pa.repeat(lang, len(a)), pa.array(a + first, pa.int32()), pa.array(b, pa.int32()), pa.array(total[a, b], pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "a", "b", "twice"])

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, total = None, None
        for batch in batches:
            langs, firsts, rows = (batch.column(i).to_pylist() for i in range(3))
            keys = list(zip(langs, firsts))
            at = 0
            while at < len(keys):
                end = at + 1
                while end < len(keys) and keys[end] == keys[at]:
                    end += 1
                if keys[at] != now:
                    if now:
                        yield result(*now, total)
                    now = keys[at]
                    total = np.zeros((min(rows[at], len(absent[now[0]]) - now[1]), len(absent[now[0]])), np.int64)
                add(total, now[1], absent[now[0]], batch.column(3)[at:end])
                at = end
        if now:
            yield result(*now, total)

    ordered = postings.select("lang", "first", "rows", "postings").sortWithinPartitions("lang", "first")
    return ordered.mapInArrow(correct, "lang string, a int, b int, twice bigint")


def divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, listed: int = LISTED, held: int = HELD) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Columns: lang, source, part, item, value, rank. Only terms in at least
    ``least_documents`` documents of a language count there. Part ``pair`` has a row for each
    other source of the language, with the sum over those terms of the difference in
    :func:`share`, the furthest first. Part ``term`` has up to ``listed`` terms that the source
    uses more than the language as a whole, with the difference, the largest first. Equal
    values stand by item. All sums are exact.

    A null text, lang or source counts as empty. A source without terms is compared like any
    other; where a language keeps no term, all distances are 0. An empty table gives an empty
    result, and further columns play no part. The result has a row for each pair of sources, so
    a number for each source, but nothing for each term or document, is held by the driver.
    """
    counts = materialize(
        term_runs(docs, held).groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")), "term-counts"
    )
    words = counts.where("term <> ''")
    kept = materialize(
        words.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("everywhere")).where(F.col("docs") >= least_documents).drop("docs"),
        "kept-terms",
    )
    used = materialize(words.select("lang", "source", "term", "count").join(kept, ["lang", "term"]), "used-terms")

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("everywhere").alias("lang_size"))
    sizes = used.groupBy("lang", "source").agg(F.sum("count").alias("size"))
    by_name = Window.partitionBy("lang").orderBy("source")
    groups = materialize(
        counts.where("term = ''").select("lang", "source")
        .join(langs, "lang", "left")
        .join(sizes, ["lang", "source"], "left")
        .fillna(0, ["terms", "lang_size", "size"])
        .withColumn("absent", F.when(F.col("terms") > 0, share(F.lit(0), F.col("size"), F.col("terms"))).otherwise(0))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("rows", F.greatest(F.lit(1), F.floor(CELLS / F.count("*").over(Window.partitionBy("lang")))).cast("int")),
        "sources",
    )
    absent: dict[str, list[int]] = defaultdict(list)
    for row in groups.select("lang", "absent", "place").orderBy("lang", "place").collect():
        absent[row["lang"]].append(row["absent"])

    shares = used.join(groups, ["lang", "source"]).withColumns({
        "p": share(F.col("count"), F.col("size"), F.col("terms")),
        "q": share(F.col("everywhere"), F.col("lang_size"), F.col("terms")),
    })
    more = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marking = more.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= listed)

    postings = shares.groupBy("lang", "term", "rows").agg(F.collect_list(F.struct("place", "p")).alias("postings"))
    blocks = F.array_distinct(F.transform("postings", lambda posting: posting["place"] - posting["place"] % F.col("rows")))
    found = _corrections(postings.withColumn("first", F.explode(blocks)), {lang: np.array(level) for lang, level in absent.items()})
    twice = found.unionByName(found.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "twice")).groupBy("lang", "a", "b").agg(F.sum("twice").alias("twice"))
    twice = materialize(twice, "distance-corrections")

    others = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other"), F.col("place").alias("b"))
    start = F.col("terms") * F.abs(F.col("absent") - F.col("other"))
    pairs = (
        groups.withColumnRenamed("place", "a")
        .join(others, "lang")
        .where("a <> b")
        .join(twice, ["lang", "a", "b"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", (start + F.coalesce(F.col("twice") / 2, F.lit(0)).cast("bigint")).alias("value"))
        .withColumn("rank", F.row_number().over(order))
    )
    return pairs.unionByName(marking)


#: The same result with the usual parameters, for table documents.
SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
  SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents
), kept AS (
  SELECT lang, term FROM (SELECT lang, unnest(list_distinct(terms)) AS term FROM texts) GROUP BY ALL HAVING count(*) >= 30
), counts AS (
  SELECT lang, source, term, count(*) AS n FROM (SELECT lang, source, unnest(terms) AS term FROM texts) SEMI JOIN kept USING (lang, term) GROUP BY ALL
), groups AS (
  SELECT DISTINCT lang, source, false AS whole FROM texts UNION ALL SELECT DISTINCT lang, NULL, true FROM texts
), every AS (
  SELECT g.lang, g.source, whole, k.term, coalesce(sum(c.n), 0)::hugeint AS n
  FROM groups g JOIN kept k ON k.lang = g.lang
  LEFT JOIN counts c ON c.lang = g.lang AND c.term = k.term AND (whole OR c.source = g.source)
  GROUP BY ALL
), shares AS (
  SELECT *, 1 + (1000000000::hugeint * (n + 5)) // (sum(n) OVER w + 5 * count(*) OVER w)::hugeint AS p
  FROM every WINDOW w AS (PARTITION BY lang, source, whole)
), found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0)::bigint AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source AND NOT a.whole AND NOT b.whole
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY ALL
  UNION ALL
  SELECT x.lang, x.source, 'term', x.term, (x.p - y.p)::bigint
  FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term AND NOT x.whole AND y.whole
  WHERE x.n > 0 AND x.p > y.p
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::int AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""
