"""Near fingerprints by pigeonhole blocks, and connected groups of links.

Two 64-bit fingerprints that differ in at most ``d`` bits agree on at least ``b - d``
of any ``b`` blocks of bits. Every choice of ``b - d`` blocks is one join key, so each
near pair meets under some key and no pair is missed.

Groups of near copies make large buckets. A bucket is never expanded into its pairs:
its members are sorted next to each other, one pass removes everything reachable
from a first member, and only links to that member leave the task. A bucket above
``TILE`` fingerprints is dealt in tiles, each a pair of bounded parts, over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.shared import materialize
from restock.session import ship_package

TILE = 4096
#: Fingerprints of one key up to which all links are given, and up to which all are compared.
SHORT, MEDIUM = 16, 64
BITS = 64
#: Rows that may be broadcast: three bigint columns, under 3 MB.
BROADCAST_ROWS = 100_000


def block_masks(distance: int, blocks: int) -> list[int]:
    """Signed 64-bit masks, one for each choice of ``blocks - distance`` blocks."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    block = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:])]
    masks = [sum(block[i] for i in chosen) for chosen in combinations(range(blocks), blocks - distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def choose_blocks(count: int, distance: int) -> int:
    """The fewest blocks whose keys hold about 32 unrelated fingerprints at most.

    To compare that many costs less than the further keys that smaller groups need.
    """
    blocks = distance + 1
    while BITS * (blocks - distance) / blocks < log2(max(count, 2)) - 5 and blocks < 2 * distance + 2:
        blocks += 1
    return blocks


def stars(fps: np.ndarray, distance: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links from the first member of each connected group within ``fps`` to the others."""
    left, right, unseen = [], [], fps
    while len(unseen) > 1:
        root, unseen = unseen[0], unseen[1:]
        frontier = [root]
        while frontier and len(unseen):
            near = np.bitwise_count(unseen ^ frontier.pop()) <= distance
            if near.any():
                found, unseen = unseen[near], unseen[~near]
                left.append(np.full(len(found), root))
                right.append(found)
                frontier.extend(found)
    return left, right


def link_sorted(keys: np.ndarray, fps: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of equal key that keep each key's groups connected.

    ``keys`` is sorted. Runs of up to ``MEDIUM`` are compared at once for all keys. Of these,
    short ones give their links; the others, where any are near, and long ones go group by group.
    """
    left, right = [], []
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    sizes = np.diff(np.r_[starts, len(keys)])
    run = np.repeat(np.arange(len(sizes)), sizes)
    by_group = sizes > MEDIUM
    compared = np.repeat(~by_group, sizes)
    for step in range(1, int(sizes[~by_group].max(initial=0))):
        near = np.flatnonzero((keys[step:] == keys[:-step]) & compared[step:] & (np.bitwise_count(fps[step:] ^ fps[:-step]) <= distance))
        short = sizes[run[near]] <= SHORT
        by_group[run[near[~short]]] = True
        left.append(fps[near[short]])
        right.append(fps[near[short] + step])
    for start, size in zip(starts[by_group], sizes[by_group]):
        more_left, more_right = stars(fps[start : start + size], distance)
        left += more_left
        right += more_right
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def deal_large(keyed: DataFrame, member: str, tile: int = TILE) -> DataFrame:
    """``keyed`` (key and more), with keys of over ``tile`` rows dealt over several new keys.

    Rows fall into parts by the hash of ``member``, and each pair of parts gets a key, so
    any two rows of a key still meet, in groups of about 2 x ``tile`` rows at most.
    """
    large = materialize(
        keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > tile).select("key", F.ceil(F.col("n") / tile).alias("parts")), "large-keys"
    )
    rows = large.count()
    if not rows:
        return keyed
    part = F.pmod(F.xxhash64(member), F.col("parts"))
    tiles = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1), lambda other: F.xxhash64("key", F.least(part, other), F.greatest(part, other)))
    dealt = keyed.join(F.broadcast(large) if rows <= BROADCAST_ROWS else large, "key", "left")
    keys = F.explode(F.when(F.col("parts").isNull(), F.array("key")).otherwise(tiles)).alias("key")
    return dealt.select(*(c for c in keyed.columns if c != "key"), keys)


def near_links(fps: DataFrame, distance: int, blocks: int | None = None) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``fps`` (column fp) as all
    links of at most ``distance`` differing bits do."""
    masks = block_masks(distance, blocks or choose_blocks(fps.count(), distance))
    keyed = fps.select(
        "fp", F.explode(F.array(*(F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)))).alias("key")
    )
    return links_by_key(keyed, distance)


def links_by_key(keyed: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect the fingerprints of each key of ``keyed`` (fp, key) as all
    links of at most ``distance`` differing bits within it do."""
    ship_package(keyed.sparkSession)
    keyed = deal_large(keyed, "fp")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, fps = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.r_[keys, batch.column(0).to_numpy()]
            fps = np.r_[fps, batch.column(1).to_numpy().view(np.uint64)]
            cut = np.searchsorted(keys, keys[-1])  # the last key may go on in the next batch
            yield _links(*link_sorted(keys[:cut], fps[:cut], distance))
            keys, fps = keys[cut:], fps[cut:]
        yield _links(*link_sorted(keys, fps, distance))

    ordered = keyed.select("key", "fp").repartition("key").sortWithinPartitions("key", "fp")
    return ordered.mapInArrow(link, "a bigint, b bigint")


def _links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the group's smallest node.

    Alternates two steps until nothing changes: each node links its larger neighbours to
    its smallest one, then its smaller neighbours. The number of rounds grows with the
    logarithm of the longest chain, and every round is written to the shared folder.
    """
    stars = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == state:
            break
        state = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _to_smallest(large)
        stars = materialize(
            small.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(small.select("a", F.col("low").alias("b"))).where("a <> b").distinct(),
            "links",
        )
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _to_smallest(links: DataFrame) -> DataFrame:
    """``links`` with the smallest of a node and its neighbours as ``low``."""
    low = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return links.join(low, "a")
