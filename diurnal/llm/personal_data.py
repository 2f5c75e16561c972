"""Personal data in texts, found with Spark's own expressions.

A regular expression per kind proposes spans. Validators confirm them: number
ranges for IP addresses, Luhn for card numbers, ISO 7064 mod 97-10 for IBANs,
digit counts for phone numbers. Words around a span raise its score, and
contrary words just before it lower it; both hold on through an unbroken list.
Kinds that are only likely in context, such as social security numbers, need
that support.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Code points before and after a span in which context words count, and the
#: other matches on either side that they may lie beyond. Matches of the kinds
#: that need support are long enough for these to fill the context.
CONTEXT, BEYOND = 40, 4
#: What a supporting or a contrary context word adds to a score.
SUPPORT, DOUBT = 0.3, -0.3
#: Array elements summed at once, which keeps running sums near linear.
BLOCK = 256


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a cheap test that a text must pass to be searched at all.
    ``always`` keeps confirmed spans whatever their score; other kinds need
    ``MIN_SCORE``.
    """

    name: str
    pattern: str
    hint: Callable[[Column], Column]
    score: float
    context: str
    valid: Callable[[Column], Column] = lambda _: F.lit(True)
    always: bool = True


MIN_SCORE = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _has_digit(text: Column) -> Column:
    return text.rlike("[0-9]")


def _ip_range(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


def _card_number(match: Column) -> Column:
    return F.length(_digits(match)).between(13, 19) & F.call_function("luhn_check", _digits(match))


def iban_checksum(match: Column) -> Column:
    """True if the number, its first four characters moved to the end and
    letters read as 10 to 35, leaves 1 when divided by 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.length(plain).between(15, 34) & (F.aggregate(F.split(turned, ""), F.lit(0), add) == 1)


#: Possessive repeats and the starting conditions keep every search linear; the
#: matches are those of the plain expressions in the comments.
KINDS = (
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: text.contains("@"), 0.9, "mail|contact|write|reach",
    ),
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    Kind(
        "ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _has_digit, 0.6, r"\bip\b|address|host|server", _ip_range,
    ),
    # [0-9]([\x20-]?[0-9])+
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _has_digit, 0.8, "card|visa|credit|payment", _card_number),
    # \+[0-9][\x20().0-9-]+[0-9]
    Kind(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: text.contains("+"), 0.7, "phone|call|tel|fax|mobile",
        lambda match: F.length(_digits(match)).between(9, 15),
    ),
    Kind(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}\b", _has_digit, 0.9, "iban|account|bank|transfer", iban_checksum, False,
    ),
    Kind(
        "ssn", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", lambda text: text.rlike("[0-9]-[0-9]"), 0.3, "ssn|social|security|tax", always=False,
    ),
    Kind(
        "secret", r"\bAKIA[0-9A-Z]{16}\b|\b(?:password|passwd|secret|token|api[_-]?key)\x20?[=:]\x20?\"?[^\s\"]{8,}",
        lambda text: text.rlike("AKIA|[=:]"), 0.8, "key|login|secret", always=False,
    ),
)
#: The kinds whose confirmed spans always count.
BASE_KINDS = tuple(kind.name for kind in KINDS if kind.always)
#: Context words that speak against personal data: versions, articles, orders.
CONTRARY = r"version|release|isbn|order|invoice|section"

SPAN = "struct<kind:string,start:bigint,end:bigint,score:double>"


def _before(numbers: Column) -> Column:
    """For each element the sum of those before it; meant for short arrays."""
    start = F.struct(F.lit(0).cast("bigint").alias("total"), F.array().cast("array<bigint>").alias("sums"))

    def add(state: Column, number: Column) -> Column:
        return F.struct((state["total"] + number).alias("total"), F.concat(state["sums"], F.array(state["total"])).alias("sums"))

    return F.aggregate(numbers, start, add, lambda state: state["sums"])


def running_sums(numbers: Column) -> Column:
    """For each element of an array of any length the sum of those before it."""
    last = F.floor(F.size(numbers) / BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(numbers, i * BLOCK + 1, BLOCK))
    totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("bigint"), lambda x, y: x + y))
    return F.flatten(F.zip_with(blocks, _before(totals), lambda b, s: F.transform(_before(b), lambda x: x + s)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def _held(own: Column, gaps: Column) -> Column:
    """For each match ``s`` if ``own`` is true for it or for an earlier one of
    the same list, that is with no letter or digit between; one text for all."""
    marks = F.zip_with(own, gaps, lambda o, gap: F.when(o, "s").when(gap.rlike(r"[\p{L}\p{N}]"), "b").otherwise("c"))
    return F.regexp_replace(F.array_join(marks, ""), r"(?:(?<=s)|(?!^)\G)c", "s")


def find_spans(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind in code points, ends exclusive, in order.

    The text is split at the matches; lengths of pieces and matches give the
    positions.
    """
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    cut = F.struct(matches.alias("matches"), F.split(text, kind.pattern, -1).alias("pieces"))
    pairs = _once(cut, lambda c: _in_context(c["matches"], c["pieces"], kind))
    return F.when(kind.hint(text), _once(pairs, lambda p: _scored(p, kind))).otherwise(F.array().cast(f"array<{SPAN}>"))


def _in_context(matches: Column, pieces: Column, kind: Kind) -> Column:
    """Each match with the gap before it and whether context supports or doubts it."""
    gaps = F.slice(pieces, F.lit(1), F.size(matches))
    # Each match with the gap before it and with the one after it, as far as context goes.
    ends = F.zip_with(gaps, matches, lambda gap, match: F.right(F.concat(gap, match), F.lit(CONTEXT)))
    begins = F.zip_with(matches, F.slice(pieces, F.lit(2), F.size(matches)), lambda match, gap: F.left(F.concat(match, gap), F.lit(CONTEXT)))
    parts = F.struct(
        gaps.alias("gaps"), F.slice(pieces, F.lit(2), F.size(matches)).alias("next"), ends.alias("ends"), begins.alias("begins"),
    )

    def marks(p: Column) -> Column:
        def supported(gap: Column, i: Column) -> Column:
            first = F.greatest(F.lit(0), i - BEYOND)
            before = F.right(F.concat(F.array_join(F.slice(p["ends"], first + 1, i - first), ""), gap), F.lit(CONTEXT))
            after = F.left(F.concat(F.get(p["next"], i), F.array_join(F.slice(p["begins"], i + 2, F.lit(BEYOND)), "")), F.lit(CONTEXT))
            return F.lower(F.concat_ws("\n", before, after)).rlike(kind.context)

        doubted = F.transform(p["gaps"], lambda gap: F.lower(F.right(gap, F.lit(CONTEXT))).rlike(CONTRARY))
        return F.struct(_held(F.transform(p["gaps"], supported), p["gaps"]).alias("support"), _held(doubted, p["gaps"]).alias("doubt"))

    held = _once(parts, lambda p: _once(marks(p), lambda m: F.arrays_zip(F.split(m["support"], "").alias("support"), F.split(m["doubt"], "").alias("doubt"))))
    pairs = F.zip_with(matches, gaps, lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")))
    joined = F.zip_with(pairs, held, lambda pair, h: F.struct(
        pair["match"].alias("match"), pair["gap"].alias("gap"), (h["support"] == "s").alias("support"), (h["doubt"] == "s").alias("doubt"),
    ))
    return F.slice(joined, F.lit(1), F.size(matches))


def _scored(pairs: Column, kind: Kind) -> Column:
    """The confirmed spans among the matches of a text."""
    lengths = F.transform(pairs, lambda p: (F.length(p["gap"]) + F.length(p["match"])).cast("bigint"))

    def span(pair: Column, before: Column) -> Column:
        score = F.lit(kind.score) + F.when(pair["support"], SUPPORT).otherwise(0.0)
        score = score + F.when(pair["doubt"], DOUBT).otherwise(0.0)
        start = before + F.length(pair["gap"])
        return F.struct(
            F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(pair["match"])).alias("end"),
            F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.round(score, 2))).alias("score"), kind.valid(pair["match"]).alias("valid"),
        )

    found = F.filter(F.zip_with(pairs, running_sums(lengths), span), lambda s: s["valid"])
    if not kind.always:
        found = F.filter(found, lambda s: s["score"] >= MIN_SCORE)
    return F.transform(found, lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", "score")]))


def personal_data(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """``docs`` with the array column ``spans`` (kind, start, end, score), by
    kind as listed in ``KINDS``, then by start. A null or empty text has an
    empty array. An existing column named ``spans`` is replaced."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn(spans, F.concat(*[find_spans(whole, kind) for kind in KINDS]))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets, such as
    ``[EMAIL]``. Of overlapping spans the first one's name covers them all. A
    null text stays null."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("out"))

    def add(state: Column, span: Column) -> Column:
        gap = F.substr(text, state["at"].cast("int") + 1, (span["start"] - state["at"]).cast("int"))
        more = F.array(gap, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], more)).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    def close(state: Column) -> Column:
        return F.concat(F.array_join(state["out"], ""), F.substr(text, state["at"].cast("int") + 1))

    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, add, close)).otherwise(text)
