"""Audits of filters and sources against SQL over the same tables."""

import random

import duckdb
import pytest

from restock.llm import filter_audit, source_divergence
from restock.llm.filter_audit import FILTER_AUDIT_SQL
from restock.llm.source_divergence import SOURCE_DIVERGENCE_SQL
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def tables(spark, rows):
    """DuckDB tables of the made-up documents, and of made-up labels with nulls and repeats."""
    rng = random.Random(3)
    labels = [(rng.choice([None, *range(110)]), rng.choice([0, 1, None]), rng.choice([0, 0, 1, None])) for _ in range(90)]
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id bigint, text varchar, lang varchar, source varchar)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?, ?)", [(r["doc_id"], r["text"], r["lang"], r["source"]) for r in rows])
    con.execute("CREATE TABLE labels (doc_id bigint, quality int, toxic int)")
    con.executemany("INSERT INTO labels VALUES (?, ?, ?)", labels)
    return con, spark.createDataFrame([(*row, "x") for row in labels], "doc_id bigint, quality int, toxic int, part string")


def test_filter_audit(docs, tables):
    con, labels = tables
    assert_same_rows(filter_audit.audit(docs, labels), con, FILTER_AUDIT_SQL)


def test_later_copies(spark):
    texts = ["a", "b", "a", "a", "c", "b", "a"]
    ids = [5, 1, 3, None, 4, 1, 3]
    rows = spark.createDataFrame([(i, *pair) for i, pair in enumerate(zip(ids, texts))], "__row_number int, doc_id int, text string")
    assert [r[0] for r in filter_audit.later_copies(rows).collect()] == [0]


def test_filter_audit_of_nothing(no_docs, tables):
    assert filter_audit.audit(no_docs, tables[1]).count() == 0


@pytest.fixture(scope="module")
def talk(spark):
    """Made-up documents of few words, so that many terms are kept, from sources of uneven size."""
    rng = random.Random(7)
    words = ["a", "B", "é", "É", "the", "The", "x1y", "straße", "漢字", "of", "and", "rare"]
    sources = [None, "", "s1", "s2", "s2", "big", "big", "big", "big"]
    rows = [(rng.choice([None, "en", "de"]), rng.choice(sources), " ".join(rng.choices(words[: rng.randint(1, 12)], k=rng.randint(1, 30)))) for _ in range(400)]
    rows += [("fr", "one", "a"), ("fr", "two", None), ("en", "silent", "12 !"), ("en", "silent", None)]
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (lang varchar, source varchar, text varchar)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?)", rows)
    return con, spark.createDataFrame([(*row, "x") for row in rows], "lang string, source string, text string, term string").repartition(5)


@pytest.mark.parametrize(("held", "cells"), [(400_000, 1 << 21), (5, 7)])
def test_source_divergence(monkeypatch, talk, held, cells):
    """Also with runs and blocks of sources so small that there are many of each."""
    monkeypatch.setattr(source_divergence, "CELLS", cells)
    con, docs = talk
    assert_same_rows(source_divergence.divergence(docs, held=held), con, SOURCE_DIVERGENCE_SQL)


def test_source_divergence_of_nothing(no_docs):
    assert source_divergence.divergence(no_docs).count() == 0


def test_terms_of_pieces():
    text = "One two-THREE4four, é É!  \x00end".encode()
    expected = ["one", "two", "three", "four", "é", "É", "end"]
    for piece in (1, 2, 5, 1000):
        assert [term.decode() for terms in source_divergence.terms_of(text, piece) for term in terms] == expected
    assert list(source_divergence.terms_of(b"")) == []
