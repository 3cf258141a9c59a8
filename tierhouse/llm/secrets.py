"""Scan for secrets: keyword automaton, anchored patterns, embedded checksums.

One Aho-Corasick pass over the lower-cased text finds every keyword. Only there does
a regular expression run, anchored at the keyword. Tokens that carry a checksum of
themselves are kept only if it holds. Runs of hexadecimal digits have no keyword; a
pattern that can only start at the head of a run finds them.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
import zlib
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame

from tierhouse.llm.spans import Span, scan

#: Kinds that plain patterns define, in the order of ties; then those the checks add.
PLAIN_KINDS = ("assign", "access", "hex")
KINDS = (*PLAIN_KINDS, "checked_token", "web_token", "private_key")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: Access tokens of code hosts and package registries: 30 random characters, then their CRC-32 in six base-62 digits.
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
WEB_TOKEN = re.compile(r"(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+")
TOKEN_RUN = re.compile(r"[A-Za-z0-9_-]*")
PRIVATE_KEY = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----(?:[A-Za-z0-9+/=\s:,]|-(?!----))*+-----END \1-----")
BASE_62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

KEYWORDS = {"password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign",
            "api_key": "assign", "akia": "access", "ghp_": "checked_token", "gho_": "checked_token", "ghu_": "checked_token",
            "ghs_": "checked_token", "ghr_": "checked_token", "npm_": "checked_token", "eyj": "web_token",
            "-----begin ": "private_key"}
PATTERNS = {"assign": ASSIGN, "access": ACCESS, "checked_token": CHECKED, "web_token": WEB_TOKEN, "private_key": PRIVATE_KEY}


@lru_cache(1)
def _automaton() -> ahocorasick.Automaton:
    out = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        out.add_word(word, (len(word) - 1, kind))
    out.make_automaton()
    return out


def base_62(number: int, width: int) -> str:
    out = ""
    for _ in range(width):
        number, digit = divmod(number, 62)
        out = BASE_62[digit] + out
    return out


def _is_json(part: str) -> bool:
    try:
        return isinstance(json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4))), dict)
    except (ValueError, binascii.Error, RecursionError):
        return False


VALID = {
    "assign": lambda m: len(m[2]) >= 6,
    "access": lambda m: len(m[0]) >= 20,
    "checked_token": lambda m: base_62(zlib.crc32(m[1].encode()), 6) == m[2],
    "web_token": lambda m: _is_json(m[1]),
    "private_key": lambda m: True,
}


def lowered(text: str) -> str:
    """A-Z in lower case; every character keeps its place."""
    return text.lower() if text.isascii() else text.encode().lower().decode()


def find_in_text(text: str) -> list[Span]:
    """Spans by start, then kind. Per kind they don't overlap, and the leftmost wins;
    a match that fails its check still uses up its characters."""
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    used = dict.fromkeys(PATTERNS, 0)
    for start, kind in sorted((end - back, kind) for end, (back, kind) in _automaton().iter(lowered(text))):
        if start < used[kind]:
            continue
        if kind == "web_token" and text[(end := TOKEN_RUN.match(text, start).end()):end + 1] != ".":
            used[kind] = end  # nor can any later start in this run lead to a dot
        elif m := PATTERNS[kind].match(text, start):
            used[kind] = m.end()
            if VALID[kind](m):
                found.append((kind, *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id`` and ``spans`` (kind, start, end in code points, end exclusive),
    ordered by start. Null and empty texts have none; other columns are ignored."""
    return scan(docs, find_in_text, id_col, text_col)
