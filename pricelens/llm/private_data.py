"""Personal data in texts, found from anchors.

An Aho-Corasick automaton finds the few places where personal data can be:
at-signs, plus signs, digits, URL schemes and words that announce an account.
Around each anchor a local parser expands to the widest stretch the kind can
fill, and reads and validates the exact spans there.  A span never reaches
beyond its stretch, so this finds what a scan of the whole text would find.
Account numbers may stand anywhere after the first word that announces one.

Kinds: ``email``, ``ip`` (four parts up to 255), ``card`` (14 to 19 digits with
a valid Luhn checksum), ``phone`` (a plus sign and 10 to 15 digits), ``iban`` (a
valid bank account number, ISO 13616), ``login`` (``user:password@`` in a URL).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.common import documents, per_text, span_digest, span_text

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "login")

_DIGITS = "0123456789"
_ALNUM = _DIGITS + "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _small_parts(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def _digits(text: str) -> str:
    return "".join(c for c in text if c in _DIGITS)


def _card(text: str) -> bool:
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and luhn(digits)


def _iban(text: str) -> bool:
    plain = text.replace(" ", "").upper()
    if not 15 <= len(plain) <= 34:
        return False
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


#: Characters of an account number in each country, and the countries.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Groups of four with or without spaces, as long as the country asks; other countries may use any length."""
    known = [f"(?:{'|'.join(names.split())})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
             + f" ?[A-Z0-9]{{{length % 4}}}" * (length % 4 > 0) for length, names in IBAN_LENGTHS.items()]
    listed = "|".join(" ".join(IBAN_LENGTHS.values()).split())
    other = f"(?!{listed})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})\b"


class Parser:
    """Expands an anchor over ``allowed`` characters and keeps the valid matches in that stretch."""

    def __init__(self, kind: str, allowed: str, pattern: str, valid: Callable[[str], bool] = lambda text: True):
        self.kind, self.allowed, self.valid = kind, allowed, valid
        self.pattern = re.compile(pattern)
        self.right = re.compile(f"[{re.escape(allowed)}]*")

    def left(self, text: str, at: int, floor: int) -> int:
        """Where the stretch around ``at`` begins, not before ``floor``."""
        width = 64
        while at > floor:
            start = max(floor, at - width)
            rest = text[start:at].rstrip(self.allowed)
            if rest or start == floor:
                return start + len(rest)
            width *= 4
        return at

    def spans(self, text: str, at: int, floor: int) -> tuple[int, list[Span]]:
        """The end of the stretch around ``at``, and the spans in it."""
        end = self.right.match(text, at).end()
        found = self.pattern.finditer(text, self.left(text, at, floor), end)
        return end, [(self.kind, m.start(), m.end()) for m in found if self.valid(m.group())]


class AccountParser(Parser):
    """Reads all account numbers from the first cue to the end of the text, whatever stands between."""

    def spans(self, text: str, at: int, floor: int) -> tuple[int, list[Span]]:
        found = []
        while m := self.pattern.search(text, at):
            valid = self.valid(m.group())
            if valid:
                found.append((self.kind, m.start(), m.end()))
            at = m.end() if valid else m.start() + 1
        return len(text), found


class AddressParser(Parser):
    """Reads the domain after an at-sign, then expands to the left over the name.

    Stretches between at-signs are read once, so a long run of letters costs its length.
    """

    def spans(self, text: str, at: int, floor: int) -> tuple[int, list[Span]]:
        start, domain = self.left(text, at, floor), self.pattern.match(text, at)
        if start == at or not domain:
            return floor, []
        return domain.end(), [(self.kind, start, domain.end())]


EMAIL = AddressParser("email", _ALNUM + "._%+-", r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# Numbers are read from their first digit and never given back, or a long run of digits would take its length squared.
IP = Parser("ip", _DIGITS + ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _small_parts)
CARD = Parser("card", _DIGITS + " -", r"[0-9](?:[ -]?[0-9])+", _card)
PHONE = Parser("phone", _DIGITS + "+ ().-", r"\+[0-9][ ().0-9-]+[0-9]", lambda t: 10 <= len(_digits(t)) <= 15)
IBAN = AccountParser("iban", _ALNUM + " ", _iban_pattern(), _iban)
LOGIN = Parser("login", _ALNUM + "._~%!$&'*+,;=:@/-", r"(?<=://)[^\s:/@]+:[^\s:/@]+(?=@)")

#: What each anchor may be part of.  Account cues stand before the account number.
ANCHORS: dict[str, tuple[Parser, ...]] = (
    {"@": (EMAIL,), "+": (PHONE,), "://": (LOGIN,)}
    | dict.fromkeys(_DIGITS, (IP, CARD))
    | dict.fromkeys(("IBAN", "iban", "Iban", "account", "Account", "ACCOUNT", "Konto", "konto"), (IBAN,))
)


def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor, parsers in ANCHORS.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def finder() -> Callable[[str | None], list[Span]]:
    """A function that lists the spans of a text: kind, start, end (code points, end exclusive)."""
    automaton = _automaton()

    def find(text: str | None) -> list[Span]:
        spans: list[Span] = []
        done: dict[str, int] = {}
        for last, (length, parsers) in automaton.iter(text or ""):
            for parser in parsers:
                floor = done.get(parser.kind, 0)
                if last >= floor:
                    at = last + 1 if parser is IBAN else last + 1 - length
                    done[parser.kind], found = parser.spans(text, max(at, floor), floor)
                    spans += found
        return spans

    return find


def scanner() -> Callable[[str | None], tuple]:
    find = finder()

    def scan(text: str | None) -> tuple:
        spans = find(text)
        base = [s for s in spans if s[0] in BASE_KINDS]
        counts = [sum(s[0] == kind for s in base) for kind in BASE_KINDS]
        return (*counts, span_text(base, KINDS), span_text(spans, KINDS))

    return scan


def scan_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, a count per base kind, and ``base`` and ``spans`` as
    ``kind:start:end,...``.  Null and empty texts have none; other columns are ignored."""
    counts = ", ".join(f"n_{kind} bigint" for kind in BASE_KINDS)
    return docs.select(
        F.col(id_column).alias("doc_id"),
        per_text(scanner, f"struct<{counts}, base string, spans string>", text_column).alias("s"),
    ).select("doc_id", "s.*")


def masked(text: str | None, spans: list[Span]) -> str | None:
    """The text with each stretch covered by spans replaced by the kind of its first span, as ``[EMAIL]``."""
    if not spans:
        return text
    parts: list[str] = []
    end = 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            parts += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def _masker() -> Callable[[str | None], str | None]:
    find = finder()
    return lambda text: masked(text, find(text))


def mask_texts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with personal data masked; all rows, columns and other texts stay as they are."""
    return docs.withColumn(text_column, per_text(_masker, "string", text_column))


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = scan_texts(documents(spark, data_dir, "doc_id", "text"))
    return found.select("doc_id", *[f"n_{kind}" for kind in BASE_KINDS],
                        span_digest(F.col("base")).alias("base_sha256"), "spans")
