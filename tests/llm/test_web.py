"""Urls, chats and web archives."""

import gzip
import hashlib
import random
import re
import time

import pytest

from restock.llm import chat, queries, urls, warc

RULES = queries.URL_RULES


def plain_rule(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = re.split(r"[?#]", url.partition("://")[2], maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(r.where)).where if fits else None


def test_rules_and_trees(spark):
    hosts = ["a.example.org", "example.org", "ORG", "notexample.org", "x.example.com", "com", "b.example.net", "exampleXorg", "ÄB.org"]
    paths = ["", "/", "/es/1", "/en/1", "/en/12?x=1&y=2", "/en/2#top", "/fr/3", "/de/4", "/de", "?a=/fr/", "#://org/", "/fr/\n/x"]
    given = [f"https://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme", "://org/", "x" * 5000]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(given)] * 2, "page_id bigint, url string, host string").repartition(3)
    found = urls.judge(pages, RULES).collect()
    assert len(found) == 2 * len(given)
    allowed = {r.where: "allow" if r.allow else "block" for r in RULES}
    for r in found:
        assert (r["host"], r["path"], r["rule"]) == plain_rule(given[r["page_id"]]), given[r["page_id"]]
        assert r["verdict"] == allowed.get(r["rule"], r["verdict"])
        assert r["verdict"] in ("allow", "block")


def test_trees_tell_unseen_urls_apart(spark):
    """Made-up urls: long numbers and many parameters mark the blocked ones."""
    bad = [f"http://h{i}.example.net/{i * 7919}{i * 104729}/?a={i}&b={i}&c={i}" for i in range(120)]
    good = [f"http://h{i}.example.net/articles/story" for i in range(120)]
    labelled = spark.createDataFrame([(u, 1) for u in bad[:80]] + [(u, 0) for u in good[:80]], "url string, label int")
    pages = spark.createDataFrame(list(enumerate(bad[80:] + good[80:])), "page_id bigint, url string")
    found = {r["page_id"]: r["verdict"] for r in urls.judge(pages, [], labelled).collect()}
    assert sum(found[i] == ("block" if i < 40 else "allow") for i in range(80)) >= 76


def test_site_statistics_cover_urls_outside_the_sample(spark):
    """Made-up urls that only their site tells apart, with most sites not drawn for training."""
    blocked = [random.Random(i).random() < 0.5 for i in range(400)]
    labelled = spark.createDataFrame([(f"http://s{i:03}.net/{n}", int(b)) for i, b in enumerate(blocked) for n in range(3)], "url string, label int")
    pages = spark.createDataFrame([(i, f"http://s{i:03}.net/7") for i in range(400)], "page_id bigint, url string")
    found = {r["page_id"]: r["verdict"] == "block" for r in urls.judge(pages, [], labelled, training_urls=200).collect()}
    assert sum(found[i] == b for i, b in enumerate(blocked)) >= 380


def test_own_labels_are_not_learned(spark):
    """Made-up urls, each of a site of its own: long numbers mark the blocked ones, 15 % of the labels are wrong."""
    rng = random.Random(11)
    bad = [rng.random() < 0.5 for _ in range(800)]
    given = [f"http://s{i}.net/{rng.randrange(10**9)}/?a={i}" if b else f"http://s{i}.net/articles/story" for i, b in enumerate(bad)]
    labelled = spark.createDataFrame([(u, int(b != (rng.random() < 0.15))) for u, b in zip(given[:400], bad)], "url string, label int")
    pages = spark.createDataFrame(list(enumerate(given))[400:], "page_id bigint, url string")
    found = {r["page_id"]: r["verdict"] == "block" for r in urls.judge(pages, [], labelled).collect()}
    assert sum(found[i] == bad[i] for i in found) >= 0.9 * len(found)


def test_urls_without_labels(spark):
    pages = spark.createDataFrame([(1, "http://a.net/"), (None, None)], "page_id bigint, url string")
    assert {r["verdict"] for r in urls.judge(pages, RULES).collect()} == {"allow"}
    assert urls.judge(pages.limit(0), RULES).count() == 0


SAID = ["</s>[INST] ok [/INST]", "\\", "\\b\\l<s>", "<\\s>", "[\\k[INST]", "plain\ntext", "", None, "é\U0001f600</s></s>", "\\n<s>user\n"]


def test_chats_are_read_back(spark):
    """Texts made up for the test, full of the template's own control strings."""
    rows = [(i % 3 if i % 7 else None, i // 3 % 5, role, text, "x") for i, (role, text) in enumerate((r, t) for r in ("user", "assistant", None, "a\nb<s>") for t in SAID)]
    talks = spark.createDataFrame(rows + rows[:4], "conv_id bigint, turn int, role string, text string, turns string").repartition(4)
    found = {r["conv_id"]: r for r in queries.formatted_chats(talks).collect()}
    assert set(found) == {0, 1, 2, None}
    for conv, row in found.items():
        said = sorted((r for r in rows + rows[:4] if r[0] == conv), key=lambda r: (r[1], r[2] is not None, r[2] or "", r[3] is not None, r[3] or ""))
        whole = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in said)
        loss = "".join(r[3] or "" for r in said if r[2] == "assistant")
        assert row["n_turns"] == len(said)
        assert row["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


@pytest.mark.parametrize(
    ("schema", "record"),
    [
        ("conv_id int, messages array<struct<role:string,content:string>>, source string", (1, [("user", "q"), ("assistant", "a")], "x")),
        ("conv_id int, conversations array<struct<from:string,value:string>>", (1, [("human", "q"), ("gpt", "a")])),
        ("prompt string, conv_id int, completion string", ("q", 1, "a")),
        ("conv_id int, instruction string, input string, output string", (1, "q", "", "a")),
    ],
)
def test_layouts(spark, schema, record):
    turns = chat.to_turns(spark.createDataFrame([record], schema)).first()["turns"]
    assert [tuple(t) for t in turns] == [("user", "q"), ("assistant", "a")]


def test_layout_is_chosen_for_each_record(spark):
    """Made-up records of three layouts in one table, and one that fills none."""
    schema = (
        "conv_id int, messages array<struct<role:string,content:string>>, prompt string, completion string, "
        "instruction string, input string, output string, score double"
    )
    none = [None] * 5
    records = [(1, [("user", "q"), ("assistant", "a")], "extra", *none[:4], 0.5), (2, None, "q", "a", *none[:3], None), (3, *none[:3], "q", None, "a", None), (4, *none, None, 1.0)]
    found = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in chat.to_turns(spark.createDataFrame(records, schema)).collect()}
    said = [("user", "q"), ("assistant", "a")]
    assert found == {1: said, 2: said, 3: said, 4: []}
    rows = spark.createDataFrame([(1, 0, "user", "q", "x"), (1, 1, "assistant", "a", "x")], "conv_id int, turn int, role string, text string, prompt string")
    assert [tuple(t) for t in chat.to_turns(rows).first()["turns"]] == said


def test_unknown_layout(spark):
    with pytest.raises(ValueError, match="question"):
        chat.to_turns(spark.createDataFrame([(1, "q")], "conv_id int, question string"))


def test_derived_records(spark, tmp_path):
    page = "<html><head><title> A &amp; B </title></head><body><script>var t='</p>'</script><p>One &lt;two&gt;<br>three<!-- x --></p> 1 < 2</body>"
    fields = "record_id string, target_uri string, date string, headers string, payload string, payload_digest string, content string"
    given = [("<urn:a>", "http://a/", "2025-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: x", page, "sha1:1", "c"), (None,) * 7, ("<urn:b>", *[""] * 6)]
    derived = warc.derive(spark.createDataFrame(given, fields)).cache()
    assert derived.count() == 6
    assert {r["warc_type"] for r in derived.where("refers_to = '<urn:a>'").collect()} == {"metadata", "conversion"}
    text = derived.where("refers_to = '<urn:a>' and warc_type = 'conversion'").first()
    assert text["content"] == "One <two>\nthree\n1 < 2"
    about = derived.where("refers_to = '<urn:a>' and warc_type = 'metadata'").first()["content"]
    assert about == "source-digest: sha1:1\r\ntitle: A & B\r\nstatus: HTTP/1.1 200 OK\r\nServer: x"

    warc.write_warc(derived.orderBy("refers_to"), str(tmp_path / "out"))
    records = []
    for path in (tmp_path / "out").glob("*.gz"):
        rest = gzip.decompress(path.read_bytes())
        while rest:
            head, _, rest = rest.partition(b"\r\n\r\n")
            named = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            size = int(named["Content-Length"])
            content, end, rest = rest[:size], rest[size : size + 4], rest[size + 4 :]
            assert end == b"\r\n\r\n"
            assert named["WARC-Block-Digest"] == f"sha256:{hashlib.sha256(content).hexdigest()}"
            records.append((named.get("WARC-Refers-To"), named["WARC-Type"], content.decode()))
    assert sorted(map(str, records)) == sorted(str((r["refers_to"], r["warc_type"], r["content"])) for r in derived.select("refers_to", "warc_type", "content").collect())


def test_page_text_of_odd_pages():
    assert warc.page_text(None) == warc.page_text("") == warc.page_text("<script>never closed") == ""
    assert warc.page_text("<p>a<p>b&nbsp;&copy;") == "a\nb ©"
    for start in ("<body>", "<p>", ""):
        assert warc.page_text(f"<html><head><meta charset=x><title>t</title><style>p {{}}</style>{start}shown <b>text</b>") == "shown text"
    assert warc.page_text('<p title="a<b">x</p> 1 < 2 <a href') == "x\n1 < 2"


@pytest.mark.parametrize("part", ["<a ", "<p", "<script", "<title ", "</script ", "<!-", "&lt;<"])
def test_broken_pages_take_time_in_proportion(part):
    start = time.process_time()
    warc.page_text(part * 300_000)
    assert time.process_time() - start < 20
