"""Personal data in texts: patterns propose, checksums confirm, context adjusts the score."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns never give characters back where that could not lead to another match, and a
# match can only start where a run of its characters starts. So their time grows with the
# length of a text, even where it is one endless run of letters or digits.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
LOCAL_PHONE = r"(?<![+0-9.-])\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])"

#: Characters before a match in which context words count.
CONTEXT = 40
ACCEPTED = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    """Whether the digits of ``match`` pass the Luhn check."""
    number = F.transform(F.split(F.reverse(_digits(match)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(number, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod97(match: Column) -> Column:
    """Whether an account number passes the mod-97 check (letters count as 10 to 35)."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")
    values = F.transform(F.filter(turned, lambda c: c != ""), lambda c: F.ascii(c) - F.when(c >= "A", 55).otherwise(48))
    return F.aggregate(values, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def _card(match: Column) -> Column:
    return F.length(_digits(match)).between(16, 19) & luhn(match)


def _address(match: Column) -> Column:
    return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: what proposes it, what confirms it, what speaks for it."""

    name: str
    pattern: str
    #: What any text with a match contains; spares most texts the search.
    needs: str
    confirmed: Callable[[Column], Column]
    #: Score of a confirmed match, and what context words add to it.
    score: float
    context: str
    bonus: float = 0.2


KINDS = (
    Kind("email", EMAIL, "@", lambda m: F.lit(True), 0.8, "mail|contact|write"),
    Kind("ip", IP, ".", _address, 0.6, "ip|address|host|server"),
    Kind("card", CARD, "", _card, 0.8, "card|visa|credit|payment"),
    Kind("phone", PHONE, "+", lambda m: F.length(_digits(m)).between(8, 15), 0.7, "phone|tel|call|mobile|fax"),
    Kind("iban", IBAN, "", mod97, 0.8, "iban|account|bank"),
    # Plain groups of digits are a phone number only next to a word that says so.
    Kind("local_phone", LOCAL_PHONE, "", lambda m: F.lit(True), 0.3, "phone|tel|call|mobile|fax", 0.4),
)

SPAN = "struct<kind:string,start:int,end:int,score:double>"


def _spans(text: Column, kind: Kind) -> Column:
    """Accepted matches of one kind, from what stands between the matches and the matches."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), matches.alias("match"))
    none = F.array().cast(f"array<{SPAN}>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        near = F.right(pair["gap"], F.lit(CONTEXT)).rlike(rf"(?i)\b(?:{kind.context})")
        score = F.lit(kind.score) + F.when(near, F.lit(kind.bonus)).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score")).cast(SPAN)
        good = pair["match"].isNotNull() & kind.confirmed(pair["match"]) & (score >= ACCEPTED)
        return F.struct(end.alias("at"), F.when(good, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), step)["found"]
    return F.when(text.contains(kind.needs) & text.rlike(kind.pattern), found).otherwise(none)


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """(doc_id, spans) for each row of ``docs``, over whole texts, without a shuffle.

    A span has kind, start and end (code points, end exclusive) and score; spans stand by
    kind in the order of ``kinds``, then by start. Matches of a kind are the leftmost ones
    that do not overlap; one that its check refuses is dropped. Null and empty texts have
    no spans. Only doc_id and text are read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", text.alias("text")).select("doc_id", F.concat(*(_spans(F.col("text"), kind) for kind in kinds)).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the first."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        piece = F.concat(state["out"], F.substr(text, state["at"] + 1, span["start"] - state["at"]), F.lit("["), span["kind"], F.lit("]"))
        fresh = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(fresh, piece).otherwise(state["out"]).alias("out"))

    done = F.aggregate(ordered, start, step)
    return F.concat(done["out"], F.substr(text, done["at"] + 1))


def listed(spans: Column, names: tuple[str, ...] | None = None) -> Column:
    """Spans as ``kind:start:end``, comma-joined; only kinds in ``names`` if given."""
    chosen = spans if names is None else F.filter(spans, lambda s: reduce(lambda a, b: a | b, (s["kind"] == n for n in names)))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
