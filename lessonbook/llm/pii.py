"""Personal data in text: anchors found by one automaton, spans grown from them.

An Aho-Corasick automaton reports at-signs, address schemes, digits and cues
such as ``token`` in one pass. From each anchor a small parser reads outwards
to the bounds of what may be an email address, a number or a secret, and
checks it. Account, passport and social security numbers have parsers of their
own, since they are written in groups and often without a colon before them.
Text without anchors costs only that pass.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonbook.llm.batches import send_small_batches

#: Kinds every text is searched for by fixed rules, in the order that settles equal starts.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds added from cues: a password inside an address, and the value after a word like ``token``.
ADDED_KINDS = ("login", "secret")
SPANS = "array<struct<kind:string,start:int,end:int>>"

CUES = ("token", "secret", "password", "passwd", "api_key", "apikey", "access_key", "private_key", "iban", "ssn",
        "account number", "passport")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[0-9 ().+-]*")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+(?=@)")
VALUE = re.compile(r"""["']?\s*(?:[:=]|is)\s*["']?([^\s"',;]{8,})""")

#: What may stand between a cue and its number.
BETWEEN = re.compile(r"""["']?\s*(?:(?:number|no\.?|nr\.?)(?![A-Za-z])\s*)?((?:[:=#]|is\b)?)\s*["']?""", re.I)
SSN = re.compile(r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}(?![0-9A-Za-z])")
PASSPORT = re.compile(r"[A-Za-z]{0,3} ?[0-9](?:[ -]?[0-9]|[A-Za-z](?=[0-9A-Za-z]*[0-9])){4,10}[A-Za-z]?(?![0-9A-Za-z])")
ACCOUNT = re.compile(r"(?:[A-Za-z]{1,4}[ -]?)?[0-9](?:[ /.-]?[0-9]){4,29}(?![0-9A-Za-z])")
#: Length of an IBAN by country.
IBAN_LENGTHS = {entry[:2]: int(entry[2:]) for entry in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 "
    "ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 "
    "LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 "
    "PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 "
    "YE30").split()}


def _iban(text: str, start: int) -> int:
    """End of the IBAN that starts here, or 0: as long as its country has it, with a right checksum."""
    length = IBAN_LENGTHS.get(text[start:start + 2].upper(), 0)
    found = length and re.compile(rf"(?:[0-9A-Za-z][ \u00a0-]?){{{length - 1}}}[0-9A-Za-z](?![0-9A-Za-z])", re.A).match(text, start)
    if not found:
        return 0
    signs = re.sub("[ \u00a0-]", "", found[0])
    return found.end() if int("".join(str(int(c, 36)) for c in signs[4:] + signs[:4])) % 97 == 1 else 0


def _matched(pattern: re.Pattern) -> Callable[[str, int], int]:
    return lambda text, start: found.end() if (found := pattern.match(text, start)) else 0


#: Parsers of numbers by cue; each gives the end of the number that starts at a place, or 0.
PARSERS = {"iban": _iban, "ssn": _matched(SSN), "passport": _matched(PASSPORT), "account number": _matched(ACCOUNT)}
#: Cues whose numbers have no rule that tells wrong ones, so that any value after a colon counts too.
LOOSE = {"passport", "account number"}


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, "number")
    found.add_word("@", "email")
    found.add_word("://", "login")
    for cue in CUES:
        for word in (cue, cue.capitalize(), cue.title(), cue.upper()):
            found.add_word(word, cue if cue in PARSERS else "secret")
    found.make_automaton()
    return found


ANCHORS = _anchors()


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _numbers(text: str, start: int, end: int) -> list[tuple[int, str, int]]:
    """Addresses, cards and phones between two bounds that no number crosses."""
    spans = []
    for run in DOTTED.finditer(text, start, end):
        parts, at = run[0].split("."), run.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k:k + 4]
            size = len(".".join(four))
            if all(len(n := p.lstrip("0")) <= 3 and int(n or 0) <= 255 for p in four):
                spans.append((at, "ip", at + size))
            at += size + 1
    for run in CARD.finditer(text, start, end):
        digits = re.sub("[ -]", "", run[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((run.start(), "card", run.end()))
    for run in PHONE.finditer(text, start, end):
        if 9 <= sum(map(str.isdigit, run[0])) <= 15:
            spans.append((run.start(), "phone", run.end()))
    return spans


def _numbered(text: str, cue: str, end: int) -> tuple[int, int] | None:
    """Bounds of the number that belongs to the cue ending before ``end``; without a sign between, the cue is a word."""
    between = BETWEEN.match(text, end)
    start, before = between.end(), end - len(cue) - 1
    word = (before < 0 or not text[before].isalnum()) and start > end
    if (between[1] or word) and (stop := PARSERS[cue](text, start)):
        return start, stop
    if cue in LOOSE and (value := VALUE.match(text, end)) and any(map(str.isdigit, value[1])):
        return value.span(1)
    return None


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in ``text``, ends exclusive, in order of start and kind."""
    text = text or ""
    found: list[tuple[int, str, int]] = []
    email_end = numbers_end = secret_end = 0
    for last, kind in ANCHORS.iter(text):
        if kind == "number" and last >= numbers_end:
            numbers_end = NUMBERS.match(text, last).end()
            found += _numbers(text, last - (last > 0 and text[last - 1] == "+"), numbers_end)
        elif kind == "email":
            start = last
            while start > email_end and text[start - 1] in LOCAL:
                start -= 1
            if start < last and (domain := DOMAIN.match(text, last + 1)):
                email_end = domain.end()
                found.append((start, "email", email_end))
        elif kind == "login" and (user := LOGIN.match(text, last + 1)):
            found.append((user.start(), "login", user.end()))
        elif kind == "secret" and last >= secret_end and (value := VALUE.match(text, last + 1)):
            if any(map(str.isdigit, value[1])):
                secret_end = value.end(1)
                found.append((value.start(1), "secret", secret_end))
        elif kind in PARSERS and last >= secret_end and (bounds := _numbered(text, kind, last + 1)):
            secret_end = bounds[1]
            found.append((bounds[0], "secret", secret_end))
    order = {kind: k for k, kind in enumerate((*BASE_KINDS, *ADDED_KINDS))}
    return [(kind, start, end) for start, kind, end in sorted(found, key=lambda x: (x[0], order[x[1]]))]


def personal_data(text: Column | str) -> Column:
    """The spans of ``find_spans`` as an array of (kind, start, end); null text gives an empty array."""
    return F.udf(find_spans, SPANS, useArrow=True)(text)


def mask(text: str | None) -> str | None:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans count as one."""
    if text is None:
        return None
    parts, done = [], 0
    for kind, start, end in find_spans(text):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text`` and ``n_chars`` set to the new length.

    Rows and columns stay as they are otherwise, repeated rows and null texts included.
    """
    send_small_batches(docs.sparkSession)
    masked = docs.withColumn("text", F.udf(mask, "string", useArrow=True)("text"))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked
