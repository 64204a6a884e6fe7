"""Allow or block urls: by rules where one fits, else by trees learned from labelled urls."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.llm.shared import hashed_share, materialize

#: Labelled urls that the trees are fitted on at most (on average; drawn by hash).
TRAINING_URLS = 20_000
LEXICAL = ("length", "host_length", "labels", "depth", "digits", "entropy", "params", "query_length", "hyphens", "longest")
SUFFIX = ("suffix_share", "suffix_blocked", "site_share", "site_blocked")


@dataclass(frozen=True)
class Rule:
    """Allow or block a host, its subdomains, and paths below one path."""

    where: str
    allow: bool

    @property
    def host(self) -> str:
        return self.where.partition("/")[0]

    @property
    def path(self) -> str:
        return self.where[len(self.host) :]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, or null."""
    ruled = [
        F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path), r.where)
        for r in sorted(rules, key=lambda r: (-len(r.where), r.where))
    ]
    return F.coalesce(*ruled, F.lit(None).cast("string"))


def _count(text: Column, sign: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, sign, F.lit("")))


def _entropy(text: Column) -> Column:
    """Bits for each character, by the frequencies of the text itself."""

    def share(sign: Column) -> Column:
        return _count(text, sign) / F.length(text)

    signs = F.filter(F.array_distinct(F.split(text, "")), lambda c: c != "")
    return F.aggregate(signs, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))


def lexical(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with the features that need no other url."""
    url = F.coalesce("url", F.lit(""))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return urls.withColumns({
        "length": F.length(url),
        "host_length": F.length("host"),
        "labels": _count(F.col("host"), F.lit(".")) + 1,
        "depth": _count(F.col("path"), F.lit("/")),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": F.when(url != "", _entropy(url)).otherwise(0.0),
        "params": F.when(query != "", _count(query, F.lit("&")) + 1).otherwise(0),
        "query_length": F.length(query),
        "hyphens": _count(F.col("host"), F.lit("-")),
        "longest": F.array_max(F.transform(F.split("host", r"\."), lambda part: F.length(part))),
        "suffix": F.substring_index("host", ".", -1),
        "site": F.substring_index("host", ".", -2),
    })


#: Groups of labelled urls; a url learns from the statistics of the other groups.
FOLDS = 4


def _fold(url: Column) -> Column:
    return F.pmod(F.xxhash64(url, F.lit("fold")), F.lit(FOLDS)).cast("int")


def _suffix_statistics(labelled: DataFrame, column: str) -> DataFrame:
    """Number of labelled urls, and of blocked ones, for each suffix: in all, then by fold."""
    found = labelled.withColumn("fold", _fold(F.col("url"))).groupBy(column).agg(
        F.array(F.count("*"), *(F.count_if(F.col("fold") == i) for i in range(FOLDS))).alias(f"{column}_urls"),
        F.array(F.sum("label"), *(F.sum(F.when(F.col("fold") == i, F.col("label")).otherwise(0.0)) for i in range(FOLDS))).alias(f"{column}_bad"),
    )
    return materialize(found, f"{column}-labels")


def judge(pages: DataFrame, rules: list[Rule], labelled: DataFrame | None = None, training_urls: int = TRAINING_URLS) -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule, verdict, risk.

    A url that a rule fits takes the rule's verdict. The others are blocked where
    gradient-boosted trees put their risk at a half or more. The trees learn from
    ``labelled`` (url, label 1 for blocked), by default the urls that the rules decide; if
    those are all of one kind, or none, that verdict, or allow, holds for the rest. A url
    that is null or has no ``://`` has an empty host and path and is judged like others.
    Only page_id and url are read.
    """

    def parsed(urls: DataFrame) -> DataFrame:
        return urls.withColumn("url", F.col("url").cast("string")).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})

    allowed = [r.where for r in rules if r.allow]
    ruled = parsed(pages.select("page_id", "url")).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        known = ruled.where(F.col("rule").isNotNull()).select("url", "host", "path", (~F.col("rule").isin(allowed)).cast("double").alias("label"))
    else:
        known = parsed(labelled.select("url", F.col("label").cast("double").alias("label")))

    count, rate = known.agg(F.count("*"), F.avg("label")).first()
    sample = materialize(lexical(known.where(hashed_share(F.col("url")) < training_urls / max(count, 1))), "labelled-urls")
    kinds = [row[0] for row in sample.select("label").distinct().collect()]  # at most 0 and 1
    if len(kinds) < 2:
        scored = ruled.withColumn("risk", F.lit(kinds[0] if kinds else 0.0))
    else:
        statistics = [_suffix_statistics(lexical(known), column) for column in ("suffix", "site")]

        def complete(urls: DataFrame, learning: bool = False) -> DataFrame:
            """All features. A url to learn from must not see its own label in the statistics,
            so it gets those of the other folds. Shares of blocked urls are smoothed by their mean."""
            for table, column in zip(statistics, ("suffix", "site")):
                urls = urls.join(table, column, "left")
                n, bad = (
                    F.coalesce(F.col(name)[0] - (F.get(name, _fold(F.col("url")) + 1) if learning else F.lit(0)), F.lit(0))
                    for name in (f"{column}_urls", f"{column}_bad")
                )
                urls = urls.withColumns({f"{column}_share": n / count, f"{column}_blocked": (bad + 5 * rate) / (n + 5)})
            return VectorAssembler(inputCols=[*LEXICAL, *SUFFIX], outputCol="features").transform(urls)

        trees = GBTClassifier(labelCol="label", maxDepth=4, maxIter=12, stepSize=0.3, seed=7)
        model = trees.fit(complete(sample, learning=True).select("label", "features"))
        scored = model.transform(complete(lexical(ruled))).withColumn("risk", vector_to_array("probability")[1])
    blocked = F.when(F.col("rule").isNull(), F.col("risk") >= 0.5).otherwise(~F.col("rule").isin(allowed))
    return scored.select("page_id", "host", "path", "rule", F.when(blocked, "block").otherwise("allow").alias("verdict"), "risk")
