"""Find and remove benchmark passages in training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.llm.shared import ROW, keep_rows, materialize, numbered

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letters and digits of ASCII, and every character beyond it.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
#: Benchmark windows above this many bytes are joined by shuffling instead of broadcasting.
BROADCAST_BYTES = 64 << 20


def words_of(text: Column) -> Column:
    """The words of a text as written; none for a null text."""
    return F.coalesce(F.regexp_extract_all(text.cast("string"), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _joined(words: Column, at: Column, count: int) -> Column:
    """``count`` words from place ``at``. Reads only these: to slice the list would copy it whole each time."""
    return F.concat_ws(" ", *(F.get(words, at - 1 + i) for i in range(count)))


def _grams(words: Column, starts: Column, length: int, gram: int) -> Column:
    """(at, length, hash) of ``gram`` words from each of ``starts``, the same for any case of letters."""

    def place(at: Column) -> Column:
        mark = F.xxhash64(F.upper(_joined(words, at, gram)))
        return F.struct(at.alias("at"), F.lit(length).alias("length"), mark.alias("gram"))

    return F.transform(starts, place)


def _range(start: Column, stop: Column, step: int = 1) -> Column:
    """The numbers from ``start`` to ``stop``, none where ``stop`` is smaller."""
    return F.when(start <= stop, F.sequence(start, stop, F.lit(step))).otherwise(F.array().cast("array<int>"))


def _windows(words: Column, window: int) -> Column:
    """Windows of ``window`` words, or one with all words if there are fewer."""
    whole = F.when(F.size(words) > 0, F.array(F.array_join(words, " "))).otherwise(F.array().cast("array<string>"))
    several = F.transform(_range(F.lit(1), F.size(words) - window + 1), lambda i: _joined(words, i, window))
    return F.when(F.size(words) >= window, several).otherwise(whole)


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per row of ``docs``: doc_id, row number, n_words, hits, items.

    ``hits`` holds (start, length) of every window of ``window`` successive words, A-Z
    lower-cased, that also occurs in a benchmark item (item_id, text); a shorter item is
    one window. ``items`` has the ids of those items as sorted strings. Null texts and
    texts without words have no hits, nor do items without words; an empty benchmark
    marks nothing. Columns other than doc_id, text and item_id play no part.

    Each window covers one whole half-length gram that starts at a multiple of the stride,
    so only those grams of a document are hashed and looked up; the few that are known
    lead to whole windows, which are then compared as text.
    """
    lower = F.translate("text", UPPER, LOWER)
    windows = materialize(
        benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(lower).alias("words"))
        .select("item", F.explode(_windows(F.col("words"), window)).alias("window"))
        .groupBy("window")
        .agg(F.sort_array(F.collect_set("item")).alias("window_items"))
        .withColumn("length", F.size(F.split("window", " "))),
        "benchmark-windows",
    )
    size = windows.agg(F.sum(F.length("window") + F.size("window_items") * 16)).first()[0] or 0
    small = F.broadcast if size <= BROADCAST_BYTES else lambda table: table
    lengths = sorted(row[0] for row in windows.select("length").distinct().collect())  # at most `window` numbers

    # For windows of L words: grams of g words, one every L - g + 1 words.
    plan = [(length, (length + 1) // 2, length - (length + 1) // 2 + 1) for length in lengths]
    parts = F.split("window", " ")
    grams = [
        windows.where(F.col("length") == length).select(
            F.explode(_grams(parts, _range(F.lit(1), F.lit(stride)), length, gram)).alias("place")
        ).select("place.gram", "place.length")
        for length, gram, stride in plan
    ]
    known = grams[0] if grams else windows.select(F.lit(0).cast("bigint").alias("gram"), "length").limit(0)
    for more in grams[1:]:
        known = known.unionByName(more)

    words = words_of(F.col("text"))
    places = F.array().cast("array<struct<at:int,length:int,gram:bigint>>")
    for length, gram, stride in plan:
        places = F.concat(places, _grams(F.col("words"), _range(F.lit(1), F.size("words") - gram + 1, stride), length, gram))
    # Grams travel with row numbers alone; the few that are known then go back to their texts.
    rows = docs if ROW in docs.columns else numbered(docs)
    split = rows.select(ROW, "doc_id", words.alias("words"))
    met = (
        split.select(ROW, F.explode(places).alias("place"))
        .select(ROW, "place.*")
        .join(small(known.distinct()), ["gram", "length"])
        .groupBy(ROW)
        .agg(F.collect_set(F.struct("at", "length")).alias("met"))
    )
    itself = F.array(F.struct(F.lit(0).alias("at"), F.lit(0).alias("length")))
    scanned = (
        split.join(materialize(met, "known-grams"), ROW, "left")
        .select(ROW, "doc_id", "words", F.explode(F.concat(itself, F.coalesce("met", F.array().cast("array<struct<at:int,length:int>>")))).alias("place"))
        .select(ROW, "doc_id", "words", "place.*")
    )
    words = F.col("words")
    stride = F.col("length") - F.floor((F.col("length") + 1) / 2).cast("int") + 1

    def window_at(i: Column) -> Column:
        texts = [F.when(F.col("length") == length, _joined(words, i, length)) for length in lengths]
        return F.struct(i.alias("start"), F.translate(F.coalesce(*texts, F.lit(None).cast("string")), UPPER, LOWER).alias("window"))

    first, last = F.greatest(F.lit(1), F.col("at") - stride + 1), F.least(F.col("at"), F.size(words) - F.col("length") + 1)
    starts = F.transform(_range(first, last), window_at)
    itself = F.array(F.struct(F.lit(0).alias("start"), F.lit(None).cast("string").alias("window")))
    hits = (
        scanned.select(ROW, "doc_id", F.size(words).alias("n_words"), "length", F.explode(F.when(F.col("at") == 0, itself).otherwise(starts)).alias("try"))
        .select(ROW, "doc_id", "n_words", "length", "try.*")
        .join(small(windows.select("window", "window_items")), "window", "left")
        .where("start = 0 or window_items is not null")
    )
    hit = F.when(F.col("start") > 0, F.struct("start", "length"))
    return hits.groupBy(ROW, "doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.collect_set(hit)).alias("hits"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("window_items")))).alias("items"),
    )


def hit_words(hits: Column) -> Column:
    """Number of words that the sorted (start, length) windows cover."""
    step = F.aggregate(
        hits,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda acc, hit: F.struct(
            (acc["n"] + F.greatest(F.lit(0), hit["start"] + hit["length"] - F.greatest(hit["start"], acc["upto"]))).alias("n"),
            F.greatest(acc["upto"], hit["start"] + hit["length"]).alias("upto"),
        ),
    )
    return step["n"]


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that contain a benchmark window."""
    rows = numbered(docs)
    return keep_rows(rows, find_leaks(rows, benchmark, window).where(F.size("hits") == 0))


def remove_spans(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with the words of benchmark windows cut out of their texts.

    What stands between two removed words goes too; other text stays as it is.
    """
    rows = numbered(docs)
    leaks = find_leaks(rows, benchmark, window).where(F.size("hits") > 0).select(ROW, F.col("hits").alias("__hits"))
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    gaps = F.split("text", WORD, -1)

    def inside(i: Column) -> Column:
        return F.exists("__hits", lambda h: (i >= h["start"]) & (i < h["start"] + h["length"]))

    # Each word with what follows it, so that the text is split once and not for every word.
    after = F.slice(gaps, F.lit(2), F.size(gaps) - 1)
    pieces = F.transform(
        F.arrays_zip(words.alias("word"), after.alias("gap")),
        lambda pair, i: F.when(inside(i + 1), F.lit("")).otherwise(F.concat(pair["word"], pair["gap"])),
    )
    cut = F.when(F.col("__hits").isNull(), F.col("text")).otherwise(F.concat(F.get(gaps, F.lit(0)), F.array_join(pieces, "")))
    return rows.join(leaks, ROW, "left").withColumn("text", cut).select(docs.columns)
