"""Exact, near and line duplicates against plain comparisons of all rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from restock.llm import components, exact_dedup, line_dedup, simhash
from restock.llm.shared import ROW


def squeezed(text):
    return "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")


@pytest.mark.parametrize("counters", [2, 1024])
def test_exact_duplicates(docs, rows, counters):
    groups = defaultdict(list)
    for row in rows:
        groups[squeezed(row["text"])].append(row)
    expected = Counter()
    for text, group in groups.items():
        best = min(group, key=lambda r: (-len(r["text"] or ""), r["doc_id"] is None, r["doc_id"] or 0))
        digest = hashlib.sha256(text.encode()).digest()
        expected.update((r["doc_id"], best["doc_id"], len(group), digest) for r in group)
    found = exact_dedup.exact_duplicates(docs, counters).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], bytes(r["digest"])) for r in found) == expected
    assert Counter(bytes(r["digest"]) for r in found if r["kept"]) == Counter({digest: 1 for *_, digest in expected})
    kept = exact_dedup.drop_exact_duplicates(docs, counters)
    assert kept.columns == docs.columns
    assert Counter(squeezed(r["text"]) for r in kept.collect()) == Counter({text: 1 for text in groups})


def test_frequent_digests_are_found_and_bounded(spark):
    rng = random.Random(1)
    values = [b"hot"] * 4000 + [b"warm"] * 1500 + [str(rng.random()).encode() for _ in range(5000)]
    rng.shuffle(values)
    found = exact_dedup.frequent_digests(spark.createDataFrame([(v,) for v in values], "digest binary").repartition(7), 16).collect()
    assert {b"hot", b"warm"} <= {bytes(r["digest"]) for r in found}
    assert len(found) <= 16


def plain_fingerprint(text, shingle=4):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def roots(nodes, linked):
    """The smallest node reachable from each node, by comparing all of them."""
    root = {}
    for start in sorted(nodes):
        if start in root:
            continue
        todo = [start]
        while todo:
            at = todo.pop()
            if at not in root:
                root[at] = start
                todo += [n for n in nodes if n not in root and linked(at, n)]
    return root


def test_near_duplicates(docs, rows):
    fps = [plain_fingerprint(r["text"]) for r in rows]
    root = roots(set(fps), lambda a, b: (a ^ b).bit_count() <= 4)
    lowest = {}
    for row, fp in zip(rows, fps):
        if row["doc_id"] is not None:
            lowest[root[fp]] = min(row["doc_id"], lowest.get(root[fp], row["doc_id"]))
    expected = Counter((r["doc_id"], fp, lowest.get(root[fp])) for r, fp in zip(rows, fps))
    found = simhash.near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["fp"] % (1 << 64), r["component_id"]) for r in found) == expected
    assert len(root) > len(set(root.values()))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(root[plain_fingerprint(r["text"])] for r in kept.collect()) == Counter(set(root.values()))


@pytest.mark.parametrize("blocks", [5, 6, 7])
def test_dense_groups_in_tiles_stay_connected(spark, monkeypatch, blocks):
    monkeypatch.setattr(components, "deal_large", lambda keyed, member, deal=components.deal_large: deal(keyed, member, 20))
    rng = random.Random(3)
    bases = [rng.getrandbits(64) for _ in range(4)]
    fps = {base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 7))) for base in bases for _ in range(150)}
    signed = [fp - (1 << 64) if fp >> 63 else fp for fp in fps]
    links = components.near_links(spark.createDataFrame([(fp,) for fp in signed], "fp bigint"), 4, blocks)
    found = {r["node"]: r["root"] for r in components.connected(links).collect()}
    expected = roots(set(signed), lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 4)
    assert {fp: found.get(fp, fp) for fp in signed} == expected
    assert links.count() < 60 * len(fps)


def test_long_chains_are_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(500, 500), (700, 600)], "a bigint, b bigint")
    found = {r["node"]: r["root"] for r in components.connected(links).collect()}
    assert found == {**dict.fromkeys(range(301), 0), 600: 600, 700: 600}


def test_edit_distance():
    rng = random.Random(2)
    for _ in range(300):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randint(0, 90))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        assert line_dedup.edit_distance(a, b) == row[-1]
        most = rng.randint(0, 60)
        bounded = line_dedup.edit_distance(a, b, most)
        assert bounded == row[-1] or most < bounded < row[-1]


def test_most_edits_is_an_upper_bound():
    rng = random.Random(5)
    for _ in range(500):
        words = ["".join(rng.choice("ab") for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(1, 12))]
        other = [w for w in words if rng.random() > 0.1] + ["b"] * rng.randint(0, 2)
        a, b = " ".join(words), " ".join(other)
        assert line_dedup.edit_distance(a, b) <= line_dedup.most_edits(a, b)
        for least in (0.5, 0.8):
            longer = max(len(a), len(b))
            assert line_dedup.similar(a, b, least) == (line_dedup.edit_distance(a, b) <= (1 - least) * longer)
    assert line_dedup.most_edits("one two three four", "one three four") == 4


def plain_normal(line: str) -> str:
    return " ".join(re.sub(r"[^\w\s]+|_", " ", line.lower()).split())


def test_normal_lines():
    texts = ["", "\n", " A  b\t\n\n--\nx_1,234 56", "Él dijo: «¡No!»\r\nÜBER\u2028 straße 12345", "0 00 000\n 7", "end \n", "漢字 ４２ ok"]
    rng = random.Random(4)
    texts += ["".join(rng.choice("aB 0 7\n.-_é\t") for _ in range(40)) for _ in range(200)]
    whole = line_dedup.as_lines(line_dedup.normal_lines("\n".join(texts)))
    assert whole == [plain_normal(line) for text in texts for line in text.split("\n")]


def test_line_prints():
    lines = ["a", "", "b a", "a b", " ".join("x" * 700), "x " * 300, "a b c " * 300]

    def made(make, text):
        hashes, begins = line_dedup.word_hashes(line_dedup.number_free(line_dedup.normal_lines(text)))
        return make(hashes, begins)

    def whole(hashes, begins):
        return line_dedup.line_prints(line_dedup.pair_hashes(hashes, begins), begins)

    prints = made(whole, "\n".join(lines))
    assert len(prints) == 6 and prints[1] != prints[2] and prints[3] == prints[4] != prints[0]
    for make in (whole, lambda *made: line_dedup.line_blocks(*made)[0]):
        assert np.concatenate([made(make, line) for line in lines]).tolist() == made(make, "\n".join(lines)).tolist()


@pytest.mark.parametrize("least, most", [(4, 7), (8, 15), (16, 30), (31, 60), (61, 400)])
def test_edited_lines_still_meet(least, most):
    """Nine in ten lines with a word replaced, or with 15% of them, are found by brute force and by blocks."""
    rng = random.Random(least)

    def marks(line):
        hashes, begins = line_dedup.word_hashes(line_dedup.normal_lines(line))
        return set(line_dedup.line_blocks(hashes, begins)[0].tolist()), int(line_dedup.line_prints(line_dedup.pair_hashes(hashes, begins), begins)[0])

    for share in (0, 0.15):
        tried = met = 0
        while tried < 300:
            words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(least, most))]
            other = list(words)
            for at in rng.sample(range(len(words)), max(1, round(share * len(words)))):
                other[at] = "".join(rng.choice("klmnop") for _ in range(rng.randint(1, 9)))
            if not line_dedup.similar(" ".join(words), " ".join(other), 0.8):
                continue
            (blocks, fp), (other_blocks, other_fp) = marks(" ".join(words)), marks(" ".join(other))
            tried += 1
            met += bool(blocks & other_blocks) and (fp ^ other_fp).bit_count() <= line_dedup.DISTANCE
        assert met >= 0.9 * tried, (share, met)


def test_near_groups_are_those_of_each_key():
    rng = random.Random(6)
    rows = set()
    for key, size in enumerate([1, 2, 5, 30, 64, 65, 200]):
        bases = [rng.getrandbits(64) for _ in range(max(1, size // 5))]
        rows |= {(key, rng.choice(bases) ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 12)))) for _ in range(size)}
    rows = sorted(rows)
    expected = set()
    for key in range(7):
        root = roots({fp for k, fp in rows if k == key}, lambda a, b: (a ^ b).bit_count() <= line_dedup.DISTANCE)
        large = Counter(root.values())
        expected |= {(first, fp) for fp, first in root.items() if large[first] > 1}
    found = line_dedup.near_groups(np.array([k for k, _ in rows]), np.array([fp for _, fp in rows], np.uint64))
    assert set(zip(*(side.tolist() for side in found))) == expected


def test_number_free():
    lines = ["", "page 12 of the report 3", "2019 41 7", "1987 3 900", "a", "", "٤٢ words in one line"]
    free = line_dedup.as_lines(line_dedup.number_free(line_dedup.normal_lines("\n".join(lines))))
    assert free == ["", "page 0 of the report 0", "2019 41 7", "1987 3 900", "a", "", "0 words in one line"]


def test_repeated_lines(spark):
    rng = random.Random(9)
    base = [" ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(rng.randint(12, 50))) for _ in range(30)]
    near = [line.replace(line.split()[3], "zz", 1) for line in base[:15]]
    pool = base + near + ["", "---", "Page 7", "page 12!", "2019 41 7", "1987 3 900", "2019 | 41 | 7", base[0].upper()]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randint(1, 8))) for _ in range(60)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, line string").repartition(4)

    norms = {plain_normal(line) for text in texts for line in (text or "").split("\n")} - {""}
    root = roots(norms, lambda a, b: line_dedup.similar(a, b, 0.8))
    assert root["2019 41 7"] != root["1987 3 900"]
    assert len(set(root.values())) < len(root)
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        expected[i] = []
        for place, line in enumerate((text or "").split("\n")):
            if norm := plain_normal(line):
                if root[norm] in seen:
                    expected[i].append(place)
                seen.add(root[norm])
    found = line_dedup.repeated_lines(docs).collect()
    assert {r["doc_id"]: r["dropped"] for r in found} == expected
    assert {r["doc_id"]: r["n_lines"] for r in found} == {i: 0 if t is None else t.count("\n") + 1 for i, t in enumerate(texts)}
    cut = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert cut == {
        i: text and "\n".join(line for place, line in enumerate(text.split("\n")) if place not in expected[i]) for i, text in enumerate(texts)
    }


def test_empty_tables(no_docs):
    assert exact_dedup.exact_duplicates(no_docs).count() == 0
    assert simhash.near_duplicates(no_docs).count() == 0
    assert line_dedup.repeated_lines(no_docs).count() == 0
    assert simhash.drop_near_duplicates(no_docs).columns == no_docs.columns
    assert ROW not in exact_dedup.drop_exact_duplicates(no_docs).columns


def test_fingerprint_of_many_blocks(monkeypatch):
    text = " ".join(map(str, range(500)))
    whole = simhash.fingerprint(text, 4)
    monkeypatch.setattr(simhash, "BLOCK", 7)
    assert simhash.fingerprint(text, 4) == whole == plain_fingerprint(text)
    assert isinstance(np.uint64(whole), np.uint64)
