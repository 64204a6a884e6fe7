"""Metadata and plain-text records derived from archived web responses."""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.session import ship_package

# Parts of a page that are no text, then tags that end a line, then any other tag. The head is
# left out element by element, as its end tag may be missing. A tag without an end stops at the
# next one, so that broken pages of any length take time in proportion.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b[^<>]*>?.*?(?:</\1\s*>|\Z)", re.S | re.I)
BREAK = re.compile(r"</?(?:p|br|div|li|ul|ol|tr|table|h[1-6]|section|article|header|footer|nav|blockquote|pre)\b[^<>]*>?", re.I)
TAG = re.compile(r"<[a-z/!?][^<>]*>?", re.I)
GAPS = re.compile(r"[^\S\n]+")
LINES = re.compile(r" ?\n[ \n]*")


def page_text(page: str | None) -> str:
    """Visible text of an HTML page, a line for each block; empty for null."""
    text = TAG.sub("", BREAK.sub("\n", HIDDEN.sub("", page or "")))
    return LINES.sub("\n", GAPS.sub(" ", html.unescape(text))).strip()


def _record_id(kind: str) -> Column:
    """A name-based id, so that a second run gives each record the same one."""
    mark = F.md5(F.concat(F.lit(f"{kind}:"), F.coalesce("record_id", F.lit(""))))
    parts = [F.substring(mark, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def derive(responses: DataFrame) -> DataFrame:
    """Two rows for each row of ``responses``: a metadata and a conversion record.

    ``responses`` has record_id, target_uri, date, headers (the HTTP header block), payload
    (text of the page) and payload_digest. Each derived record names its response in
    refers_to and keeps target_uri and date. The metadata record holds the response's
    status line, headers and digest and the page's title, one ``name: value`` a line; the
    conversion record holds the text of the page. block_digest and length are those of the
    content. Null fields count as empty, and a page without text has an empty conversion
    record. A response that appears twice gives equal records twice. No rows are shuffled.
    """
    ship_package(responses.sparkSession)

    @F.pandas_udf("string")
    def converted(pages: pd.Series) -> pd.Series:
        return pages.map(page_text)

    def filled(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(""))

    title = F.regexp_replace(converted(F.regexp_extract(filled("payload"), r"(?is)<title[^<>]*>([^<]*)", 1)), r"\s+", " ")
    lines = F.concat_ws(
        "\r\n",
        F.concat(F.lit("source-digest: "), filled("payload_digest")),
        F.concat(F.lit("title: "), title),
        F.regexp_replace(F.trim(filled("headers")), r"(?m)^(?=HTTP/)", "status: "),
    )

    def record(kind: str, media: str, content: Column) -> Column:
        return F.struct(_record_id(kind).alias("record_id"), F.lit(kind).alias("warc_type"), F.lit(media).alias("content_type"), content.alias("content"))

    both = F.array(record("metadata", "application/warc-fields", lines), record("conversion", "text/plain", converted("payload")))
    content = F.col("derived.content")
    return responses.select(
        F.col("record_id").alias("refers_to"), "target_uri", F.col("date"), F.col("payload_digest").alias("source_digest"), F.explode(both).alias("derived")
    ).select(
        "derived.record_id",
        "derived.warc_type",
        "refers_to",
        "target_uri",
        "date",
        "source_digest",
        "derived.content_type",
        F.octet_length(content).alias("length"),
        F.concat(F.lit("sha256:"), F.sha2(content, 256)).alias("block_digest"),
        content.alias("content"),
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as gzip-compressed WARC files, one for each partition."""
    fields = {
        "WARC-Type": "warc_type",
        "WARC-Record-ID": "record_id",
        "WARC-Refers-To": "refers_to",
        "WARC-Target-URI": "target_uri",
        "WARC-Date": "date",
        "WARC-Block-Digest": "block_digest",
        "Content-Type": "content_type",
        "Content-Length": "length",
    }
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *(F.concat(F.lit(f"{name}: "), F.col(column).cast("string")) for name, column in fields.items()))
    # Two line ends close each record; the text writer puts them after every row.
    records.select(F.concat(head, F.lit("\r\n\r\n"), "content")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
