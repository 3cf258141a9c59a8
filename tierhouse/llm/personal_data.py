"""Personal data found by growing spans from anchors.

One Aho-Corasick pass finds the anchors: at-signs, plus signs, digits, URL schemes and
the country codes that bank account numbers start with. From each, a small parser walks to the borders of the email address,
network address, card, phone or account number, and validates it: part ranges, digit
counts and check digits. No pattern ever runs over text without an anchor.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame

from tierhouse.llm.spans import Span, scan

#: Kinds that plain patterns define, in the order of results; then those the cues add.
PLAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PLAIN_KINDS, "login", "account")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: User name and password before the host of a URL.
LOGIN = re.compile(r"://([^\s/@:]+:[^\s/@]+)@")
#: Length of an international bank account number by the country that it starts with.
ACCOUNT_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29, "BY": 28,
    "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18,
    "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22,
    "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28, "NL": 18,
    "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24, "SC": 31,
    "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29,
    "VA": 22, "VG": 24, "XK": 20,
}
#: By length: letters and digits, in groups or not, with nothing of the kind right after them.
ACCOUNTS = {n: re.compile(rf"[A-Z]{{2}}[0-9]{{2}}(?:[\x20-]?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])") for n in set(ACCOUNT_LENGTHS.values())}


@lru_cache(1)
def _anchors() -> ahocorasick.Automaton:
    out = ahocorasick.Automaton()
    for word in [*"@+0123456789", "://", *ACCOUNT_LENGTHS]:
        out.add_word(word, word)
    out.make_automaton()
    return out


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """Every second digit from the right counts double, its digits added; the sum ends in 0."""
    doubled = [sum(divmod(2 * int(c), 10)) for c in number[-2::-2]]
    return (sum(doubled) + sum(map(int, number[-1::-2]))) % 10 == 0


def account_holds(number: str) -> bool:
    """The number with its first four characters last and letters as 10 to 35 leaves 1 by 97."""
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def find_in_text(text: str) -> list[Span]:
    """Spans by kind, then start. Per kind they don't overlap, and the leftmost wins;
    a match that fails its check still uses up its characters."""
    found: list[Span] = []
    used = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        used[kind] = end
        if valid:
            found.append((kind, start, end))

    for end, anchor in _anchors().iter(text):
        at = end - len(anchor) + 1
        if anchor == "@":
            start = at
            while start > used["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                take("email", start, m.end(), True)
        elif anchor == "+":
            if at >= used["phone"] and (m := PHONE.match(text, at)):
                take("phone", *m.span(), 9 <= len(digits(m[0])) <= 15)
        elif anchor == "://":
            if m := LOGIN.match(text, at):
                take("login", *m.span(1), True)
        elif anchor in ACCOUNT_LENGTHS:
            begins = at >= used["account"] and (at == 0 or not text[at - 1].isalnum())
            if begins and (m := ACCOUNTS[ACCOUNT_LENGTHS[anchor]].match(text, at)) and account_holds(re.sub("[ -]", "", m[0])):
                take("account", *m.span(), True)
        else:
            first = at == 0 or not "0" <= text[at - 1] <= "9"
            if first and at >= used["ip"] and (m := IP.match(text, at)):
                take("ip", *m.span(), all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups()))
            if at >= used["card"] and (m := CARD.match(text, at)):
                take("card", *m.span(), 13 <= len(number := digits(m[0])) <= 19 and luhn(number))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id`` and ``spans`` (kind, start, end in code points, end exclusive),
    ordered by kind, then start. Null and empty texts have none; other columns are ignored."""
    return scan(docs, find_in_text, id_col, text_col)
