"""Benchmark leaks, personal data, mixes and languages against plain Python."""

import random
import re
from collections import Counter

import pytest

from restock.llm import decontaminate, language, mixing, pii

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def leaks(text, items, window=10):
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        known = plain_words(item_text)
        size = min(window, len(known))
        windows = {tuple(known[i : i + size]) for i in range(len(known) - size + 1)} if known else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def items(texts):
    long = texts[-1].split()
    return [
        (10, " ".join(long[100:140])),
        (9, "made up " + " ".join(long[120:131]).upper() + " end"),
        (8, " ".join(long[29_985:])),
        (7, "ÄÖ éé"),
        (6, "Éé"),
        (5, "äö éé"),
        (4, None),
        (3, "?!"),
        (2, "42"),
        (10, "a B c"),
        (1, texts[5]),
    ]


@pytest.mark.parametrize("broadcast", [decontaminate.BROADCAST_BYTES, 0])
def test_leaks(spark, monkeypatch, docs, rows, items, broadcast):
    monkeypatch.setattr(decontaminate, "BROADCAST_BYTES", broadcast)
    bench = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id bigint, text string, hits string")
    found = decontaminate.find_leaks(docs, bench).withColumn("n_hit", decontaminate.hit_words(decontaminate.F.col("hits"))).collect()
    expected = Counter((r["doc_id"], *map(str, leaks(r["text"], items))) for r in rows)
    assert Counter((r["doc_id"], str(r["n_words"]), str(r["n_hit"]), str(r["items"])) for r in found) == expected
    clean = decontaminate.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns
    assert Counter(r["text"] for r in clean.collect()) == Counter(r["text"] for r in rows if not leaks(r["text"], items)[1])
    cut = decontaminate.remove_spans(docs.where("doc_id is not null"), bench).collect()
    assert sum(len(plain_words(r["text"])) for r in cut) == sum(n - hit for n, hit, _ in (leaks(r["text"], items) for r in rows if r["doc_id"] is not None))


def test_leaks_with_empty_tables(spark, docs, no_docs, items):
    empty = spark.createDataFrame([], "item_id bigint, text string")
    assert decontaminate.find_leaks(docs, empty).where("size(hits) > 0 or size(items) > 0").count() == 0
    assert decontaminate.find_leaks(docs, empty).count() == docs.count()
    assert decontaminate.find_leaks(no_docs, spark.createDataFrame(items, "item_id bigint, text string")).count() == 0


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def personal(text):
    found = []
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((kind, m.start(), m.end()))
    return found


def made_up_texts():
    """Texts made up for the test from parts of addresses and numbers; none belongs to anyone."""
    rng = random.Random(4)
    parts = [
        "a.b@c.d", "x@y", "@", "é\U0001f600", "mail ", "%d@e-f.gg.h", ".", "..", "10.0.0.1", "010.256.1.1", "1.2.3.4.5.6.7.8", "0000255.1.1.1",
        "4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111", "+49 (30) 1234-5678", "+1 ", "+", "-", " ", "\n", "call 030 1234 5678", "7",
        "GB82 WEST 1234 5698 7654 32", "GB82 WEST 1234 5698 7654 33", "DE89370400440532013000", "(", ")",
    ]  # a few parts are valid by their checksums only
    return ["".join(rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(600)] + [None, "", "a" * 60_000, "1" * 60_000, "1 " * 30_000, "a@" + "b." * 30_000]


def test_personal_data(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, spans string").repartition(8)
    found = {r["doc_id"]: r["spans"] for r in pii.find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        assert [(s["kind"], s["start"], s["end"]) for s in found[i] if s["kind"] in BASE] == personal(text), text
        assert all(0 <= s["score"] <= 1 for s in found[i])
    more = {(s["kind"], texts[i][s["start"] : s["end"]]) for i, spans in found.items() for s in spans if s["kind"] not in BASE}
    assert ("iban", "GB82 WEST 1234 5698 7654 32") in more
    assert ("iban", "GB82 WEST 1234 5698 7654 33") not in more
    assert ("local_phone", "030 1234 5678") in more


def test_masked_text(spark):
    text = "mail a@b.cc or call +49 30 1234567, 10.0.0.1"  # made up for the test
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    masked = pii.find_personal_data(docs).join(docs, "doc_id").select(pii.masked(pii.F.col("text"), pii.F.col("spans"))).first()[0]
    assert masked == "mail [email] or call [phone], [ip]"


def targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, free, target = 1.5 * sum(sizes.values()), set(sizes), {}
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > 2 * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        for s in over:
            target[s] = 2.0 * sizes[s]
        left -= sum(target[s] for s in over)
        free -= over
    return target


@pytest.mark.parametrize("shard", [2_000_000, 500])
def test_mix(docs, rows, shard):
    counts = [len((r["text"] or "").split(" ")) if r["text"] and not re.search(r"[\t-\r]|^ | $|  ", r["text"]) else len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in rows]
    sizes = Counter()
    for r, n in zip(rows, counts):
        sizes[r["source"]] += n
    expected = targets(sizes)
    found = mixing.mix(docs, shard=shard).collect()
    assert Counter((r["doc_id"], r["size"], r["source_size"], round(r["target"], 3)) for r in found) == Counter(
        (r["doc_id"], n, sizes[r["source"]], round(expected[r["source"]], 3)) for r, n in zip(rows, counts)
    )
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in found)
    by_target = Counter()
    for r in found:
        by_target[r["source_size"], round(r["target"], 3)] += r["taken"]
    for (size, target), taken in by_target.items():
        same = sum(sizes[s] == size for s in sizes)
        assert abs(taken - same * target) <= same * 1.5 * mixing.BLOCK
    assert Counter(map(tuple, mixing.mix(docs, shard=shard).drop("__row_number").collect())) == Counter(tuple(r)[1:] for r in found)


def test_mix_does_not_depend_on_how_rows_are_stored(docs):
    texts = docs.where("doc_id is not null")
    taken = [Counter(map(tuple, mixing.mix(texts.repartition(n, "source"), shard=500).select("doc_id", "size", "taken").collect())) for n in (1, 4, 8)]
    assert taken[0] == taken[1] == taken[2]


def test_highest_quotients_win(spark):
    rng = random.Random(6)
    parts = [(g, i, rng.choice([0, 1, 7, 50, 50, 900, 10_000]) * 1.0, g * 37) for g in range(12) for i in range(rng.randint(1, 25))]
    found = mixing.apportion(spark.createDataFrame(parts, "g int, i int, votes double, seats bigint").repartition(3), ["g"], "i", "votes", "seats", "won").collect()
    for g in range(12):
        group = [r for r in found if r["g"] == g]
        if not any(r["votes"] for r in group):
            assert not any(r["won"] for r in group)
            continue
        assert sum(r["won"] for r in group) == g * 37
        # No seat would have gone elsewhere: the lowest quotient that won is not below the highest that lost.
        won = min((r["votes"] / (2 * r["won"] - 1) for r in group if r["won"]), default=float("inf"))
        assert won >= max(r["votes"] / (2 * r["won"] + 1) for r in group) - 1e-9


def test_mix_of_nothing(spark, no_docs):
    assert mixing.mix(no_docs).count() == 0
    blank = spark.createDataFrame([(1, None, None), (2, " ", "a")], "doc_id bigint, text string, source string")
    assert {r["taken"] for r in mixing.mix(blank).collect()} == {0}
    assert mixing.take_mix(blank).count() == 0


def test_languages(spark):
    """Four made-up languages of syllables; texts that were not learned from are told apart."""
    rng = random.Random(8)
    syllables = {"en": ["th", "er", "on", "an", "re"], "de": ["ch", "er", "ei", "en", "sch"], "fr": ["ou", "ai", "é", "en", "que"], "es": ["os", "ci", "ó", "en", "que"]}
    rows = [(i, " ".join("".join(rng.choices(parts, k=3)) for _ in range(30)), lang, "x") for i, (lang, parts) in enumerate(list(syllables.items()) * 60)]
    odd = [(900, None, "en", "x"), (901, "", "de", "x"), (902, "12 !? ½ ² Ⅷ", None, "x"), (903, rows[0][1] * 400, None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string, score string").repartition(4)
    model = language.train(docs.where("doc_id % 5 <> 0"))
    found = {r["doc_id"]: r["found"] for r in docs.select("doc_id", language.predicted(docs["text"], model).alias("found")).collect()}
    tested = [r for r in rows if r[0] % 5 == 0]
    assert sum(found[i]["lang"] == lang for i, _, lang, _ in tested) >= 0.95 * len(tested)
    assert [found[i]["lang"] for i in (900, 901, 902, 903)] == ["und", "und", "und", rows[0][2]]
    assert all(0 <= f["score"] <= 1 for f in found.values())
    kept = language.keep_languages(docs, model)
    assert kept.columns == docs.columns
    assert kept.count() == len(rows) + 1


def test_languages_without_labels(spark, no_docs):
    docs = spark.createDataFrame([(1, "word")], "doc_id bigint, text string")
    assert docs.select(language.predicted(docs["text"], language.train(no_docs)).alias("f")).first()["f"]["lang"] == "und"
    mixed = spark.createDataFrame([(1, "word"), (2, "½ 7"), (3, None), (4, "字")], "doc_id bigint, text string")
    assert [r["doc_id"] for r in language.keep_languages(mixed, language.train(no_docs)).collect()] == [1, 4]
    one = language.train(spark.createDataFrame([(1, "word", "en")], "doc_id bigint, text string, lang string"))
    assert docs.select(language.predicted(docs["text"], one).alias("f")).first()["f"]["lang"] == "en"
