"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.spans import joined, tagged, with_spans
from tessera.llm.text import packed
from tessera.session import read_table

#: Characters on each side of a span in which context words count.
CONTEXT = 48


@dataclass(frozen=True)
class Kind:
    """How spans of one kind are proposed and weighed.

    ``score`` is what a confirmed span has by itself; a word that matches ``context`` near
    it, on either side, adds ``lift``. Every match contains something that matches ``needs``.
    """

    name: str
    pattern: str
    score: float
    context: str
    needs: str = "[0-9]"
    lift: float = 0.4


#: Countries by the length of their IBANs, blanks not counted.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
# The length fixes where a match ends, so words and numbers that follow an IBAN stay out of it.
IBAN = r"\b(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(
    rf"(?:{countries.replace(' ', '|')})(?:\x20?+[A-Z0-9]){{{length - 2}}}" for length, countries in IBAN_LENGTHS.items()
) + ")(?![A-Za-z0-9])"

# Possessive quantifiers keep the matcher from recursing or retrying in long runs of digits or
# letters. A match begins where its run of characters does, or where the last match ended.
#: Kinds that are always reported once their checks hold.
BASE_KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9,
         r"(?i)\b(mail|e-mail|contact|write)\b", needs="@"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.7, r"(?i)\b(ip|host|server|address)\b"),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", 0.8, r"(?i)\b(card|visa|mastercard|credit|payment)\b"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, r"(?i)\b(phone|tel|call|mobile|fax)\b", needs=r"\+"),
)
#: Kinds that need a checksum or a context word to reach the threshold.
MORE_KINDS = (
    Kind("iban", IBAN, 0.8, r"(?i)\b(iban|account|bank)\b"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, r"(?i)\b(ssn|social security)\b"),
    Kind("local_phone", r"(?<![0-9+(-])\(?[0-9]{3}\)?[\x20-][0-9]{3}-[0-9]{4}(?![0-9-])", 0.3,
         r"(?i)\b(phone|tel|call|mobile|fax)\b"),
)


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _mod97(hit: Column) -> Column:
    """Whether an IBAN leaves 1 when its rearranged digits are divided by 97 (letters count from A = 10)."""
    code = F.replace(hit, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(code, 5, 34), F.left(code, F.lit(4))), "")

    def step(rest: Column, c: Column) -> Column:
        value = F.ascii(c)
        return F.when(value >= 65, (rest * 100 + value - 55) % 97).otherwise((rest * 10 + value - 48) % 97)

    return F.aggregate(F.filter(turned, lambda c: c != ""), F.lit(0), step) == 1


def _confirmed(kind: str, span: Column) -> Column:
    hit = span["hit"]
    if kind == "ip":
        return hit.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.|$)){4}$")
    if kind == "card":
        return F.char_length(_digits(hit)).between(14, 19) & F.call_function("luhn_check", _digits(hit))
    if kind == "phone":
        return F.char_length(_digits(hit)).between(10, 15)
    return _mod97(hit) if kind == "iban" else F.lit(True)


def _score(kind: Kind, span: Column) -> Column:
    return kind.score + F.when(span["before"].rlike(kind.context) | span["after"].rlike(kind.context), kind.lift).otherwise(0.0)


def _free_and_likely(kind: Kind, threshold: float, span: Column) -> Column:
    taken = F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
    return (_score(kind, span) >= threshold) & ~taken


def _finding(kind: Kind, span: Column) -> Column:
    return F.struct(
        F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
        F.least(F.lit(1.0), _score(kind, span)).alias("score"),
    )


def personal_data(docs: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Every row of ``docs`` as struct ``doc`` with its base spans by kind and ``more`` spans.

    Base spans are kept once confirmed. Other kinds must reach ``threshold`` and may not overlap
    a base span. ``findings`` lists all of them with their scores. A NULL or empty text has
    none; repeated rows are scanned each by itself.
    """
    kinds = (*BASE_KINDS, *MORE_KINDS)
    rows = with_spans(packed(docs), {k.name: k.pattern for k in kinds}, CONTEXT, {k.name: k.needs for k in kinds}, _confirmed)
    rows = rows.withColumn("base", F.concat(*[tagged(k.name, i, F.col(k.name)) for i, k in enumerate(BASE_KINDS)]))
    rows = rows.withColumns({k.name: F.filter(
        k.name, partial(_free_and_likely, k, threshold)
    ) for k in MORE_KINDS})
    return rows.select(
        "*",
        F.concat(*[tagged(k.name, i, F.col(k.name)) for i, k in enumerate(kinds)]).alias("all"),
        F.concat(*[F.transform(k.name, partial(_finding, k)) for k in kinds]).alias("findings"),
    )


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return personal_data(docs).select(
        "doc.doc_id",
        *[F.size(k.name).cast("long").alias(f"n_{k.name}") for k in BASE_KINDS],
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(F.col("all")).alias("spans"),
    )
