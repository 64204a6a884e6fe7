"""Drop lines that repeat, exactly or nearly, anywhere in a corpus."""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterator
from functools import cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.components import connected, deal_large, stars
from restock.llm.shared import ROW, materialize, numbered
from restock.session import ship_package

#: Most blocks of a line's fingerprint.
BLOCKS = 6
#: Differing bits up to which lines with a common block are compared, and edit similarity from which they are equal.
DISTANCE = 22
SIMILARITY = 0.8
#: Fingerprints of one block up to which those of many blocks are compared at once.
SMALL = 64
TILE = 2048
GRAMS = 1021
SPACE, LINE_END, ZERO = map(ord, " \n0")
#: Texts that are normalised together, for arrays that stay in a processor's cache.
TOGETHER = 64
#: Factors of the first 64 signs of a word in its hash; they repeat after that.
FACTORS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


@cache
def _normal_signs() -> np.ndarray:
    """What each code point counts as: lower case, or a space for marks and white space."""
    every = "".join(map(chr, range(sys.maxunicode + 1)))
    signs = np.frombuffer(every.replace("İ", "i").lower().encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    for run in re.finditer(r"(?:[^\w\n]|_)+", every):
        signs[slice(*run.span())] = SPACE
    return signs


@cache
def _digits() -> np.ndarray:
    """Whether each code point is a digit."""
    digits = np.zeros(sys.maxunicode + 1, bool)
    for run in re.finditer(r"\d+", "".join(map(chr, range(sys.maxunicode + 1)))):
        digits[slice(*run.span())] = True
    return digits


def normal_lines(text: str) -> np.ndarray:
    """Code points of ``text`` with each line reduced to its lower-cased words, with single
    spaces between them."""
    signs = _normal_signs()[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    space = signs == SPACE
    again = space.copy()  # a space at the start of a line or after another one
    again[1:] &= space[:-1] | (signs[:-1] == LINE_END)
    signs = signs[~again]
    last = signs == SPACE
    last[:-1] &= signs[1:] == LINE_END
    return signs[~last]


def as_lines(signs: np.ndarray) -> list[str]:
    return signs.tobytes().decode("utf-32-le").split("\n")


def number_free(signs: np.ndarray) -> np.ndarray:
    """``signs`` of :func:`normal_lines` with 0 for any number, so that lines meet whatever
    their numbers are. Lines that are over a quarter digits keep them: they are only
    similar if some of their numbers agree."""
    digit, ends = _digits()[signs], signs == LINE_END
    line = np.cumsum(ends) - ends
    digit &= (4 * np.bincount(line, digit) <= np.bincount(line, ~ends))[line]
    again = digit.copy()
    again[:1] = False
    again[1:] &= digit[:-1]
    return np.where(digit, np.uint32(ZERO), signs)[~again]


def _spread(hashes: np.ndarray) -> np.ndarray:
    """Spread every sign over all bits."""
    for _ in range(2):
        hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def word_hashes(signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all lines, and where those of each line that has any begin."""
    apart = (signs == SPACE) | (signs == LINE_END)
    starts = np.flatnonzero(~apart & np.r_[True, apart[:-1]]) if len(signs) else np.zeros(0, int)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    place = np.arange(starts[0], len(signs)) - np.repeat(starts, np.diff(np.r_[starts, len(signs)]))
    hashes = np.add.reduceat(np.where(apart, 0, signs)[starts[0] :] * FACTORS[place & 63], starts - starts[0])
    line = np.cumsum(signs == LINE_END)[starts]
    return _spread(hashes), np.flatnonzero(np.r_[True, line[1:] != line[:-1]])


def pair_hashes(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Hashes of each word with the next one of its line, the last one with nothing.

    The fingerprint of a whole line is made of them, as long lines are alike in their most
    common single words.
    """
    following = np.r_[hashes[1:], np.zeros(min(1, len(hashes)), np.uint64)]
    following[np.r_[begins[1:], len(hashes)][: len(begins)] - 1] = 0
    return _spread(hashes * np.uint64(3) + following * FACTORS[0])


def line_prints(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """SimHash of each run of word hashes; the runs start at ``begins``.

    Each bit has a counter of one byte, eight to a machine word, so words are first counted
    in pieces that fit a byte, then the pieces of a run are summed.
    """
    if not len(begins):
        return np.zeros(0, np.uint64)
    sizes = np.diff(np.r_[begins, len(hashes)])
    runs = -(-sizes // 255)
    first = np.cumsum(runs) - runs
    within = np.arange(runs.sum()) - np.repeat(first, runs)
    bits = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    counts = np.add.reduceat(bits, np.repeat(begins, runs) + 255 * within, axis=0).view(np.uint8)
    ones = np.add.reduceat(counts, first, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > sizes[:, None], axis=1).view(np.uint64)[:, 0]


def _ragged(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of ``sizes`` in a row: the run of each member, and its place in it."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - (np.cumsum(sizes) - sizes)[run]


def line_blocks(hashes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The blocks of the fingerprints of all lines of :func:`word_hashes`, and their number for each line.

    A block is the SimHash of a few words, in their order, in one place, so an edit changes only the block it
    falls into: lines with fewer edits than blocks have one in common. Half of the places are
    counted from the start of a line and half from its end, so that added or missing words
    do not move them all.
    """
    words = np.diff(np.r_[begins, len(hashes)])
    size = np.select([words < 4, words < 6, words < 30], [1, 2, 3], 5)
    blocks = np.minimum(words // size, BLOCKS)
    apart = size << np.log2(np.maximum(words // np.maximum(blocks * size, 1), 1)).astype(int)
    line, i = _ragged(blocks)
    start = np.where(2 * i < blocks[line], i * apart[line], words[line] - (blocks[line] - i - 1) * apart[line] - size[line])
    block, word = _ragged(size[line])
    placed = _spread(hashes[(begins[line] + start)[block] + word] + FACTORS[word])
    return line_prints(placed, np.cumsum(size[line]) - size[line]), blocks


def near_groups(keys: np.ndarray, fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first, member) for the members of each group of near fingerprints within one key.

    ``keys`` is sorted, and so are the fingerprints of each key. The first is a member too.
    """
    sizes = np.diff(np.r_[np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]), len(keys)]) if len(keys) else np.zeros(0, int)
    small = np.repeat(sizes <= SMALL, sizes)
    left, right = [np.zeros(0, int)], [np.zeros(0, int)]
    for step in range(1, int(sizes[sizes <= SMALL].max(initial=0))):
        near = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:] & (np.bitwise_count(fps[step:] ^ fps[:-step]) <= DISTANCE))
        left.append(near)
        right.append(near + step)
    a, b = np.concatenate(left), np.concatenate(right)
    root = np.arange(len(keys))
    while (root[a] != root[b]).any():
        lower = np.minimum(root[a], root[b])
        np.minimum.at(root, a, lower)
        np.minimum.at(root, b, lower)
        root = root[root]
    linked = np.unique(np.r_[a, b])
    firsts, members = [fps[root[linked]]], [fps[linked]]
    ends = np.cumsum(sizes)
    for start, end in zip((ends - sizes)[sizes > SMALL], ends[sizes > SMALL]):
        first, member = stars(fps[start:end], DISTANCE)
        roots = [each[:1] for each in first]
        firsts += first + roots
        members += member + roots
    return np.concatenate(firsts), np.concatenate(members)


def edit_distance(a: str, b: str, most: float = math.inf) -> float:
    """Levenshtein distance, a column of the table at a time in the bits of one integer.

    Where it is above ``most``, some number above ``most`` that is no larger.
    """
    start = len(commonprefix([a, b]))
    a, b = a[start:], b[start:]
    end = len(commonprefix([a[::-1], b[::-1]]))
    a, b = a[: len(a) - end], b[: len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, sign in enumerate(a):
        places[sign] = places.get(sign, 0) | 1 << i
    every, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, distance = every, 0, len(a)
    for rest, sign in zip(range(len(b), 0, -1), b):
        if distance - rest > most:
            return distance - rest
        equal = places.get(sign, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right = down | (every & ~(diagonal | up))
        left = up & diagonal
        distance += bool(right & last) - bool(left & last)
        right = right << 1 & every | 1
        left = left << 1 & every
        up = left | (every & ~(diagonal | right))
        down = right & diagonal
    return distance


#: Words of either line to pass over where two lines differ, the shortest ways first.
WAYS = sorted(((i, j) for i in range(4) for j in range(4) if i or j), key=lambda way: (max(way), sum(way)))


def most_edits(a: str, b: str) -> int:
    """An upper bound of :func:`edit_distance`, by one walk over the words of both lines."""
    left, right = a.split(" "), b.split(" ")
    i = j = edits = 0
    while i < len(left) and j < len(right):
        if left[i] == right[j]:
            i, j = i + 1, j + 1
            continue
        ways = ((x, y) for x, y in WAYS if i + x < len(left) and j + y < len(right) and left[i + x] == right[j + y])
        x, y = next(ways, (1, 1))
        edits += max(sum(map(len, left[i : i + x])) + x, sum(map(len, right[j : j + y])) + y)
        i, j = i + x, j + y
    return edits + max(sum(map(len, left[i:])) + len(left) - i, sum(map(len, right[j:])) + len(right) - j)


def similar(a: str, b: str, least: float) -> bool:
    """Whether the edit similarity is ``least`` or more; most near lines show it word by word."""
    longer = max(len(a), len(b))
    most = (1 - least) * longer
    return min(len(a), len(b)) >= least * longer and (most_edits(a, b) <= most or edit_distance(a, b, most) <= most)


def gram_counts(text: str) -> np.ndarray:
    """How often runs of three signs occur in ``text``, by a hash of ``GRAMS`` values."""
    signs = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    return np.bincount((signs[:-2] * 961 + signs[1:-1] * 31 + signs[2:]) % GRAMS, minlength=GRAMS)


def _same_lines(ids: list[bytes], fps: np.ndarray, texts: list[str], least: float) -> Iterator[tuple[bytes, bytes]]:
    """Links from the first line of each connected group to its others.

    An edit changes three runs of three signs at most, so lines with too few in common are
    passed over without a look at their order.
    """
    grams = np.stack([gram_counts(text) for text in texts])
    unseen, sizes = np.arange(len(ids)), np.array([len(text) for text in texts])
    while len(unseen) > 1:
        root, unseen = unseen[0], unseen[1:]
        frontier = [root]
        while frontier and len(unseen):
            at = frontier.pop()
            near = np.bitwise_count(fps[unseen] ^ fps[at]) <= DISTANCE
            longer = np.maximum(sizes[unseen], sizes[at])
            near &= np.minimum(sizes[unseen], sizes[at]) >= least * longer
            common = np.minimum(grams[unseen[near]], grams[at]).sum(axis=1)
            near[near] = longer[near] - 2 - common <= 3 * (1 - least) * longer[near] + 1e-6
            near[near] = [similar(texts[at], texts[i], least) for i in unseen[near]]
            frontier.extend(unseen[near])
            yield from ((ids[root], ids[i]) for i in unseen[near])
            unseen = unseen[~near]


def _lines(docs: DataFrame) -> DataFrame:
    """(row number, doc_id, line, digest, fp, blocks, norm) for each line with a letter or digit."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                texts = [text or "" for text in batch.column(2)[at : at + TOGETHER].to_pylist()]
                signs = normal_lines("\n".join(texts))
                norms = pa.array(as_lines(signs))
                sizes = np.array([text.count("\n") + 1 for text in texts])
                rows = np.repeat(np.arange(at, at + len(texts)), sizes)
                places = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                worded = np.flatnonzero(pc.binary_length(norms))
                if len(worded):
                    norms = norms.take(worded)
                    digests = [xxhash.xxh3_128_digest(norm) for norm in norms.to_pylist()]
                    hashes, begins = word_hashes(number_free(signs))
                    blocks, counts = line_blocks(hashes, begins)
                    blocks = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(blocks.view(np.int64)))
                    prints = pa.array(line_prints(pair_hashes(hashes, begins), begins).view(np.int64))
                    columns = [pa.array(places[worded], pa.int32()), pa.array(digests, pa.binary()), prints, blocks, norms]
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(rows[worded]), batch.column(1).take(rows[worded]), *columns], names)

    names = [ROW, "doc_id", "line", "digest", "fp", "blocks", "norm"]
    source = docs.select(ROW, F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return source.mapInArrow(split, f"{ROW} {source.schema[ROW].dataType.simpleString()}, doc_id bigint, line int, digest binary, fp bigint, blocks array<bigint>, norm string")


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(row number, doc_id, n_lines, dropped) for each row of ``docs``.

    Lines are the same if their normalised words, numbers included, are, or if their edit
    similarity is at least ``similarity``. Similar lines are looked for among those that share
    a block of their fingerprints (:func:`line_blocks`) and whose SimHash over all word pairs
    differs in at most ``DISTANCE`` bits. Lines with edits in every block are missed.
    Of each connected group one line stays: that of the smallest doc_id (null last), then
    row, then place. ``dropped`` lists the places of the others, from 0. Lines without
    letters or digits always stay; null and empty texts have none to drop. ``docs`` needs
    doc_id and text.

    Only lines that have a near neighbour are compared, in groups of bounded size.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs if ROW in docs.columns else numbered(docs)
    lines = materialize(_lines(rows), "lines")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW, "line")
    distinct = materialize(
        lines.groupBy("digest").agg(F.min(place).alias("first"), F.min("fp").alias("fp"), F.count("*").alias("n")), "distinct-lines"
    )

    # Fingerprints that meet under a block, in the group of the first; several texts can share one.
    met = _met(lines.select("fp", "blocks").distinct().select("fp", F.explode("blocks").alias("key")))
    shared = distinct.groupBy("fp").agg(F.count("*").alias("texts")).where("texts > 1").select(F.col("fp").alias("key"), "fp")
    groups = materialize(met.unionByName(shared).distinct(), "near-fingerprints")
    near = distinct.join(groups, "fp").select("key", "digest", "fp", f"first.{ROW}", "first.line")
    dealt = deal_large(near, "digest", TILE)
    candidates = lines.select(ROW, "line", "norm").join(dealt, [ROW, "line"]).select("key", "digest", "fp", "norm")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            left = table if left is None else pa.concat_tables([left, table])
            keys = left.column(0).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield _verified(left.slice(0, cut), similarity)
            left = left.slice(cut)
        if left is not None:
            yield _verified(left, similarity)

    links = candidates.repartition("key").sortWithinPartitions("key", "fp", "digest").mapInArrow(verify, "a binary, b binary")
    same = connected(links)

    grouped = distinct.where("n > 1").select("digest").unionByName(same.select(F.col("node").alias("digest"))).distinct()
    keyed = grouped.join(same, grouped["digest"] == same["node"], "left").select("digest", F.coalesce("root", "digest").alias("root"))
    firsts = distinct.join(keyed, "digest")
    keep = firsts.groupBy("root").agg(F.min("first").alias("keep"))
    again = materialize(firsts.join(keep, "root").select("digest", f"keep.{ROW}", "keep.line").toDF("digest", "keep_row", "keep_line"), "repeated-lines")
    out = lines.select(ROW, "line", "digest").join(again, "digest").where((F.col(ROW) != F.col("keep_row")) | (F.col("line") != F.col("keep_line")))
    dropped = out.groupBy(ROW).agg(F.sort_array(F.collect_list("line")).alias("dropped"))
    sizes = rows.select(ROW, "doc_id", F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1, F.lit(0)).alias("n_lines"))
    return sizes.join(dropped, ROW, "left").select(ROW, "doc_id", "n_lines", F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))


def _met(keyed: DataFrame) -> DataFrame:
    """(key, fp): ``fp`` is near a fingerprint of the group named ``key`` under a key of ``keyed`` (fp, key)."""

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, fps = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            if batch.num_rows:
                keys = np.r_[keys, batch.column(0).to_numpy()]
                fps = np.r_[fps, batch.column(1).to_numpy().view(np.uint64)]
                cut = np.searchsorted(keys, keys[-1])  # the last key may go on in the next batch
                yield _pairs(*near_groups(keys[:cut], fps[:cut]))
                keys, fps = keys[cut:], fps[cut:]
        yield _pairs(*near_groups(keys, fps))

    dealt = deal_large(keyed, "fp").select("key", "fp")
    return dealt.repartition("key").sortWithinPartitions("key", "fp").mapInArrow(group, "key bigint, fp bigint")


def _pairs(firsts: np.ndarray, members: np.ndarray) -> pa.RecordBatch:
    table = pa.table({"key": firsts.view(np.int64), "fp": members.view(np.int64)}).group_by(["key", "fp"]).aggregate([])
    return pa.RecordBatch.from_arrays([table[name].combine_chunks() for name in ("key", "fp")], ["key", "fp"])


def _verified(table: pa.Table, similarity: float) -> pa.RecordBatch:
    keys = table.column(0).to_numpy()
    fps = table.column(2).to_numpy().view(np.uint64)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else []
    pairs = []
    for start, end in zip(starts, [*starts[1:], len(keys)]):
        if end - start > 1:
            group = table.slice(start, end - start)
            pairs += _same_lines(group.column(1).to_pylist(), fps[start:end], group.column(3).to_pylist(), similarity)
    return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.binary()) for i in (0, 1)], ["a", "b"])


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with repeated lines cut from their texts; a text may become empty."""
    rows = numbered(docs)
    dropped = repeated_lines(rows, similarity).where(F.size("dropped") > 0).select(ROW, F.col("dropped").alias("__dropped"))
    left = F.filter(F.transform(F.split("text", "\n", -1), lambda line, i: F.when(~F.array_contains("__dropped", i), line)), lambda line: line.isNotNull())
    text = F.when(F.col("__dropped").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return rows.join(dropped, ROW, "left").withColumn("text", text).select(docs.columns)
