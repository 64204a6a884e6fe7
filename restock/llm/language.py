"""Language of a text: first its family, then the language within the family."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.llm.shared import hashed_share
from restock.session import ship_package

# Families of closely related languages, by ISO 639-1 code; any other language is in "other".
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
}
UNKNOWN = "und"
#: Documents that separators are fitted on at most (on average; drawn by hash, as many of each language).
TRAINING_DOCUMENTS = 6_000
BITS = 11
BLOCK = 1 << 20


def has_letter(text: str | None) -> bool:
    """Whether any sign is a letter; number signs such as ½ are none."""
    return any(map(str.isalpha, text or ""))


def family(lang: str) -> str:
    return next((name for name, langs in FAMILIES.items() if lang in langs), "other")


def trigrams(text: str) -> np.ndarray:
    """Hashed frequencies of the byte trigrams of the lower-cased text, of length 1."""
    raw = f"  {text.lower()}  ".encode()
    counts = np.zeros(1 << BITS)
    for at in range(0, len(raw) - 2, BLOCK):
        b = np.frombuffer(raw[at : at + BLOCK + 2], np.uint8).astype(np.uint32)
        code = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(32 - BITS)
        counts += np.bincount(code, minlength=1 << BITS)
    return counts / np.linalg.norm(counts)


@dataclass(frozen=True)
class Duel:
    """A separating plane; its positive side is ``yes``."""

    yes: str
    no: str
    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class LanguageModel:
    """One-versus-one separators: between families, and between the languages of each."""

    languages: dict[str, list[str]]
    families: list[Duel]
    within: dict[str, list[Duel]]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score from 0 to 1; ``und`` and 0 without a letter or a model."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        marks = trigrams(text)
        group, sure = _decide(sorted(self.languages), self.families, marks)
        lang, surer = _decide(self.languages[group], self.within[group], marks)
        return lang, sure * surer


def _decide(names: list[str], duels: list[Duel], marks: np.ndarray) -> tuple[str, float]:
    """The name that wins most duels (then by the sum of its chances), and its mean chance."""
    wins = dict.fromkeys(names, 0.0)
    chances = dict.fromkeys(names, 0.0)
    for duel in duels:
        chance = 1 / (1 + exp(-max(-30.0, min(30.0, 2 * (duel.weights @ marks + duel.bias)))))
        wins[duel.yes if chance >= 0.5 else duel.no] += 1
        chances[duel.yes] += chance
        chances[duel.no] += 1 - chance
    best = max(names, key=lambda name: (wins[name], chances[name], name))
    return best, chances[best] / max(1, len(names) - 1)


def separating_plane(marks: np.ndarray, side: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights, bias last, of a linear support vector machine; ``side`` is 1 or -1 for each row.

    Accelerated gradient steps on the mean squared hinge loss, both sides weighted alike.
    Rows of ``marks`` have length 1, which bounds the curvature and so sets the step.
    """
    rows = np.c_[marks, np.ones(len(marks))]
    share = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum()))
    plane = ahead = np.zeros(rows.shape[1])
    for step in range(steps):
        slack = np.maximum(0, 1 - side * (rows @ ahead))
        moved = ahead - (penalty * ahead - 2 * (share * side * slack) @ rows) / (4 + penalty)
        ahead = moved + step / (step + 3) * (moved - plane)
        plane = moved
    return plane


def train(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Separators learned from the text and lang of ``docs``; rows where one is null are left out.

    Every language value is learned. Each separator is fitted in a task of its own, on at
    most ``documents`` texts. The number of languages is small; their names and counts, and
    the fitted planes, are all that comes back to the driver. Only doc_id, text and lang are
    read. An empty table gives a model that knows no language and predicts ``und``.
    """
    ship_package(docs.sparkSession)
    labelled = docs.select("doc_id", F.col("text").cast("string"), "lang").where("text is not null and lang is not null")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages: dict[str, list[str]] = {}
    for lang in sorted(counts):
        languages.setdefault(family(lang), []).append(lang)
    if len(counts) < 2:
        return LanguageModel(languages, [], {name: [] for name in languages})

    # Every duel is (group, yes, no); between families the group is empty.
    duels = [("", yes, no) for yes, no in combinations(sorted(languages), 2)]
    duels += [(name, yes, no) for name, langs in languages.items() for yes, no in combinations(langs, 2)]
    entered = {lang: [i for i, (group, *sides) in enumerate(duels) if (lang if group else family(lang)) in sides] for lang in counts}

    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(trigrams)

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        duel = int(sample["duel"].iloc[0])
        group, yes, _ = duels[duel]
        side = np.array([1.0 if (lang if group else family(lang)) == yes else -1.0 for lang in sample["lang"]])
        return pd.DataFrame({"duel": [duel], "plane": [separating_plane(np.stack(sample["marks"]), side)]})

    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, documents / len(counts) / n)))
    places = F.create_map(*(x for lang, ids in entered.items() for x in (F.lit(lang), F.array(*map(F.lit, ids)))))
    drawn = labelled.where(hashed_share(F.col("doc_id")) < share[F.col("lang")]).select("lang", features("text").alias("marks"))
    planes = drawn.select("lang", "marks", F.explode(places[F.col("lang")]).alias("duel")).groupBy("duel").applyInPandas(fit, "duel int, plane array<double>")
    families: list[Duel] = []
    within: dict[str, list[Duel]] = {name: [] for name in languages}
    for row in planes.collect():
        group, yes, no = duels[row["duel"]]
        (within[group] if group else families).append(Duel(yes, no, np.array(row["plane"][:-1]), row["plane"][-1]))
    return LanguageModel(languages, families, within)


def predicted(text: Column, model: LanguageModel) -> Column:
    """struct(lang, score) for each whole text."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang", "score"])

    return predict(text.cast("string"))


def keep_languages(docs: DataFrame, model: LanguageModel, least_score: float = 0.0) -> DataFrame:
    """``docs`` without those in no language: no letters, or a score below ``least_score``.

    A model that was trained without any labelled text can reject only those without letters.
    """
    if not model.languages:

        @F.pandas_udf("boolean")
        def lettered(texts: pd.Series) -> pd.Series:
            return texts.map(has_letter).astype(bool)

        return docs.where(lettered(F.col("text").cast("string")))
    found = docs.withColumn("__language", predicted(F.col("text"), model))
    return found.where((F.col("__language.lang") != UNKNOWN) & (F.col("__language.score") >= least_score)).select(docs.columns)
