"""Finds personal data: patterns propose, checksums confirm, context scores.

Emails, IP addresses, payment cards (Luhn) and phone numbers are always
reported. Bank account numbers (IBAN) need a valid mod-97 checksum, and plain
account numbers need a word such as "passport" or "account" near them.
Runs in Spark's own functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.spans import Kind, find_spans

BASE = ("email", "ip", "card", "phone")
MINIMUM_SCORE = 0.5

#: Words and phrases that make a nearby number more likely to be of the kind.
CONTEXT = {
    "email": "e-?mails?|contact|write to|mailto",
    "ip": "address|hosts?|server|login|client",
    "card": "cards?|visa|mastercard|credit|debit|payment",
    "phone": "(?:tele|cell)?phone|tel|call|mobile|fax|contact",
    "iban": "iban|bank|accounts?|transfer",
    # Not "on account of" or "accounts for".
    "account": "accounts?(?! (?:of|for))|passports?|customer (?:no|number|id)|social security|tax id|licen[cs]e no",
}

#: Length of an IBAN by country.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN_FORMS = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)


def _near(kind: str, around: Column) -> Column:
    return F.lower(around).rlike(rf"\b(?:{CONTEXT[kind]})\b")


def _scored(kind: str, valid: Column, around: Column, alone: float, near: float) -> Column:
    return F.when(valid, F.when(_near(kind, around), near).otherwise(alone))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _email(value: Column, around: Column) -> Column:
    return _scored("email", F.lit(True), around, 0.9, 1.0)


def _ip(value: Column, around: Column) -> Column:
    part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)"
    return _scored("ip", value.rlike(rf"^{part}(?:\.{part}){{3}}$"), around, 0.7, 0.9)


def _card(value: Column, around: Column) -> Column:
    valid = F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))
    return _scored("card", valid, around, 0.8, 1.0)


def _phone(value: Column, around: Column) -> Column:
    return _scored("phone", F.length(_digits(value)).between(9, 15), around, 0.6, 0.9)


def mod_97(iban: Column) -> Column:
    """Remainder of an account number, letters counting 10 to 35, country and check digits last."""
    moved = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(
        F.split(moved, ""),
        F.lit(0),
        lambda rest, c: F.when(c.rlike("^[0-9]$"), (rest * 10 + F.ascii(c) - 48) % 97)
        .when(c == "", rest)
        .otherwise((rest * 100 + F.ascii(c) - 55) % 97),
    )


def _iban(value: Column, around: Column) -> Column:
    plain = F.replace(value, F.lit(" "))
    return _scored("iban", mod_97(plain) == 1, around, 0.9, 1.0)


def _account(value: Column, around: Column) -> Column:
    return _scored("account", F.lit(True), around, 0.2, 0.7)


KINDS = [
    # (?<!..)|\G: a match starts where its run of characters does, or where the last match ended.
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _email,
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+", _ip),
    Kind("card", r"[0-9](?:[ -]?[0-9]){12,}+", _card),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _phone),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN_FORMS})(?![A-Za-z0-9])", _iban),
    Kind("account", r"(?<![A-Za-z0-9.+-])[0-9]{6,12}+(?![A-Za-z0-9-]|\.[0-9])", _account),
]


def find_personal_data(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """`docs`' `keep` columns and, per kind, an array of its scored spans.

    A span holds kind, start, end, value and score (0 to 1). Null and empty
    texts have no spans; repeated rows are each scanned.
    """
    return find_spans(docs, keep, text, KINDS, MINIMUM_SCORE)
