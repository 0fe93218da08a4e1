"""Find personal data: patterns propose, checksums confirm, context adjusts the score.

Everything runs as column expressions in the scan of the texts; there is no
shuffle. Card numbers must pass the Luhn check and bank account numbers the
mod-97 check. A span's score starts at its kind's confidence and rises when a
word that announces such data stands shortly before it. Kinds that are weak on
their own, such as identity numbers, count only with such a word.

Nulls and repeats: a null text counts as empty and has no spans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songlytics.llm.spans import SpanRule, count_kind, find_spans, of_kinds, span_list
from songlytics.llm.tables import corpus_table

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.4
MIN_SCORE = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return value.rlike(rf"^{part}\.{part}\.{part}\.{part}$")


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


def _is_account(value: Column) -> Column:
    """Whether the mod-97 remainder of an international account number is 1."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        letter = c >= "A"
        return F.pmod(rest * F.when(letter, 100).otherwise(10) + F.ascii(c) - F.when(letter, 55).otherwise(48), F.lit(97))

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """A span rule with its confidence and the words that announce such data."""

    rule: SpanRule
    confidence: float
    context: str


#: Country codes of international account numbers by the length that the country has fixed.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}


def _account_pattern() -> str:
    """Account numbers of the length of their country, so that words and numbers after them stay outside.

    Codes without a known length take all that follows.
    """
    known = [f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\\x20?[A-Z0-9]){{{length - 4}}}+" for length, codes in ACCOUNT_LENGTHS.items()]
    codes = "|".join(ACCOUNT_LENGTHS.values()).replace(" ", "|")
    other = rf"(?!{codes})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}+"
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


# A match can only start where the last one ended or where its run of characters starts; trying
# no other place keeps the search linear in long runs and finds the same matches.
KINDS = [
    Kind(SpanRule("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
                  needs="@"), 0.9, "mail|contact|write"),
    Kind(SpanRule("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip, "."), 0.6, "ip|host|server|address"),
    # Digits follow on to the end of the match, so one of fewer than 16 need not be proposed.
    Kind(SpanRule("card", r"(?=[0-9](?:[\x20-]?[0-9]){15})[0-9](?:[\x20-]?[0-9])++", _is_card), 0.7, "card|visa|credit|pay"),
    Kind(SpanRule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, "+"), 0.6, "phone|call|tel|mobile|fax"),
    Kind(SpanRule("account", _account_pattern(), _is_account), 0.7, "iban|account|bank|transfer"),
    Kind(SpanRule("identity", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", needs="-"), 0.3, "ssn|social|security|identity"),
]
#: Kinds that count by their pattern and check alone.
BASE_KINDS = ["email", "ip", "card", "phone"]


def personal_data(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id and ``spans`` with kind, place, value and score, by kind and start."""
    rows = df.select(F.col(id_col).alias("row_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("body"))
    found = find_spans(rows, "body", [k.rule for k in KINDS], CONTEXT_CHARS)

    def scored(span: Column) -> Column:
        score = F.lit(0.0)
        for kind in KINDS:
            bonus = F.when(span["before"].rlike(rf"(?i)\b(?:{kind.context})"), CONTEXT_BONUS).otherwise(0.0)
            score = F.when(span["kind"] == kind.rule.kind, F.lit(kind.confidence) + bonus).otherwise(score)
        return span.dropFields("before").withField("score", F.least(score, F.lit(1.0)))

    spans = F.filter(F.transform("spans", scored), lambda s: s["score"] >= MIN_SCORE)
    return found.select(F.col("row_id").alias(id_col), spans.alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data(corpus_table(spark, data_dir, "documents"))
    spans = F.col("spans")
    return found.select(
        "doc_id", *[count_kind(spans, k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(span_list(of_kinds(spans, BASE_KINDS)), 256).alias("base_sha256"), span_list(spans).alias("spans"))
