"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.components import connected, near_links
from restock.llm.shared import ROW, keep_rows, materialize, numbered
from restock.session import ship_package

SEED = 42
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of ``text``: a bit is 1 if over half the hashes set it.

    Words are runs without ASCII white space, A-Z lower-cased. A text of fewer words than
    ``shingle`` is one shingle; without words, or null, the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    count = max(1, len(words) - shingle + 1)
    spans = zip(ends[:count], ends[min(shingle, len(words)) :])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start : end - 1], SEED) for start, end in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, BLOCK):
        block = hashes[at : at + BLOCK]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id of any type, fp bigint) for each row of ``docs``, over whole texts."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(text.as_py(), shingle) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    source = docs.select("doc_id", F.col("text").cast("string"))
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, fp bigint")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, blocks: int | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, fp, component_id.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    component_id is the smallest document id reachable over links (null only if every
    id of the group is null). Null, empty and wordless texts share fingerprint 0.
    Equal fingerprints are reduced to one before any join, so copies cost nothing, and a
    text that a third of all rows share is no hot key. Only doc_id and text are read;
    further columns, whatever their names, play no part.
    """
    marks = materialize(fingerprints(docs, shingle), "fingerprints")
    firsts = materialize(marks.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected(near_links(firsts.select("fp"), distance, blocks))
    linked = firsts.join(groups, firsts["fp"] == groups["node"])
    lowest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    moved = linked.join(lowest, "root").select("fp", "component_id")
    names = materialize(
        firsts.join(moved, "fp", "left").select("fp", F.coalesce("component_id", "first").alias("component_id")), "components"
    )
    return marks.join(names, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the first as stored."""
    rows = numbered(docs)
    groups = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"), shingle, distance)
    return keep_rows(rows, groups.where("doc_id = component_id").withColumnRenamed("doc_id", ROW))
