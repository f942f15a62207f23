"""Replace personal data in texts by keyed pseudonyms of the same format.

Card numbers, phone numbers, bank accounts, social security numbers, network
addresses, dates, e-mail addresses and secrets are found by pattern and, where the format has a rule
(check digits, calendar, ranges), by that rule.  Each value is permuted within its
format by a Feistel network, so equal values get equal pseudonyms in every document
and different values never meet.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import ipaddress
import math
import re
import secrets
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import map_texts

KEY_CONF = "spark.retail_insight.pseudonym_key"
ROUNDS = 8

_NAME = rb"[\w.%+\-\x80-\xff]"
#: Kind and pattern, the more specific first; group ``v``, if there is one, is the part to replace.
PATTERNS = [
    ("secret", rb"(?i:token|secret|passwo?r?d|api[_-]?key|access[_-]?key)[\"']?\s{0,3}[:=]\s{0,3}(?:[\"'](?=[^\"'\s]{6,}[\"']))?"
               rb"(?P<v>(?<=[\"'])[^\"'\s]{6,}(?=[\"'])|[\w+/.\-]{8,})"),
    ("password", rb"(?i:passwo?r?d)[\"']?\s?[:=]\s?(?P<v>[A-Za-z]{8,})(?![\w ]*\w)"),
    ("bearer", rb"(?i:bearer)\s{1,3}(?P<v>[\w+/.\-~]{16,}=*)"),
    ("key", rb"(?<![\w\-])(?:AKIA|ASIA|gh[pousr]_|sk-|xox[abprs]-)(?P<v>[A-Za-z0-9_\-]{16,})(?![\w\-])"),
    ("email", rb"(?<!" + _NAME + rb")" + _NAME + rb"+@(?:[A-Za-z0-9\-]+\.)+[A-Za-z]{2,}"),
    ("iban", rb"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    ("ip", rb"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"),
    ("ipv6", rb"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])"),
    ("date", rb"(?<![\w/.\-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\w/\-]|\.\d)"),
    ("ssn", rb"(?<![\w\-])\d{3}-\d\d-\d{4}(?![\w\-])"),
    ("card", rb"(?<![\w\-])\d(?:[ \-]?\d){12,18}(?![\w\-])"),
    ("phone", rb"(?<!\w)(?:(?:\+\d{1,3}[ .\-]?)?\(\d{2,4}\) ?\d{3,4}[ .\-]\d{3,4}|\+\d{1,3}(?:[ .\-]?\d{2,4}){2,5}|\d{3}([.\-])\d{3}\1\d{4}"
              rb"|(?<!\d )0\d{2,4} \d{3,4} \d{3,4}(?! \d))(?!\w)"),
]
#: What forms say about a password instead of giving one.
_NOT_SECRET = {b"required", b"incorrect", b"protected", b"protection", b"forgotten", b"unchanged", b"recovery", b"optional", b"accepted", b"rejected"}
#: Kinds written in groups that other numbers or codes may stand beside: the whole series of groups, and one group.
SERIES = {"iban": (re.compile(rb"[A-Z0-9]+(?: [A-Z0-9]+)*(?!\w)"), re.compile(rb"[A-Z0-9]+")),
          "card": (re.compile(rb"\d+(?:[ \-]\d+)*(?![\w\-])"), re.compile(rb"\d+"))}
LONGEST = 42  # bytes of the longest card number or bank account with its blanks
#: Card numbers as they are usually printed.
_PRINTED = re.compile(rb"[2-6](?:\d{12,18}|\d{3}([ \-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5}))")
_PASSWORD = re.compile(rb"(?i)passw")
_FIRST_DAY = dt.date(1900, 1, 1).toordinal()
_DAYS = dt.date(2100, 1, 1).toordinal() - _FIRST_DAY


class Permuter:
    """Keyed permutations of ranges of whole numbers, and of values written in a fixed format."""

    def __init__(self, key: bytes):
        self.key = key

    def number(self, value: int, size: int, kind: str) -> int:
        """A permutation of ``range(size)``: Feistel rounds on two digits of base ~sqrt(size), repeated until in range."""
        if size < 2:
            return value
        left_size = math.isqrt(size - 1) + 1
        right_size = -(-size // left_size)
        width = left_size.bit_length() // 8 + 16
        while True:
            left, right = divmod(value, right_size)
            for k in range(ROUNDS):
                seen = right if k % 2 == 0 else left
                seed = b"%s|%s|%d|%d|%d" % (self.key, kind.encode(), size, k, seen)
                add = int.from_bytes(hashlib.shake_256(seed).digest(width))
                if k % 2 == 0:
                    left = (left + add) % left_size
                else:
                    right = (right + add) % right_size
            value = left * right_size + right
            if value < size:
                return value

    def characters(self, text: bytes, kind: str) -> bytes:
        """Permute the digits and ASCII letters; case, length and all other characters stay."""
        spans = [(48, 10) if 48 <= c <= 57 else (65, 26) if 65 <= c <= 90 else (97, 26) if 97 <= c <= 122 else None for c in text]
        if re.fullmatch(rb"[0-9a-f]+", text) and not text.isdigit():  # hexadecimal stays hexadecimal
            return b"%0*x" % (len(text), self.number(int(text, 16), 16 ** len(text), kind))
        value, size = 0, 1
        for c, span in zip(text, spans):
            if span:
                value, size = value * span[1] + c - span[0], size * span[1]
        value = self.number(value, size, kind + re.sub("[0-9]", "9", "".join("." if s is None else str(s[1]) for s in spans)))
        out = bytearray(text)
        for i in range(len(text) - 1, -1, -1):
            if spans[i]:
                value, digit = divmod(value, spans[i][1])
                out[i] = spans[i][0] + digit
        return bytes(out)


def check_digit(digits: bytes) -> int:
    """The last digit that makes a card number valid."""
    doubled = (sum(divmod(2 * (c - 48), 10)) if i % 2 == 0 else c - 48 for i, c in enumerate(reversed(digits)))
    return -sum(doubled) % 10


def _refill(form: bytes, digits: bytes) -> bytes:
    rest = iter(digits)
    return bytes(next(rest) if 48 <= c <= 57 else c for c in form)


def _card(value: bytes, permute: Permuter) -> bytes | None:
    digits = re.sub(rb"\D", b"", value)
    if check_digit(digits[:-1]) != digits[-1] - 48 or len(set(digits)) == 1:
        return None
    body = b"%0*d" % (len(digits) - 1, permute.number(int(digits[:-1]), 10 ** (len(digits) - 1), "card"))
    return _refill(value, body + b"%d" % check_digit(body))


def _iban(value: bytes, permute: Permuter) -> bytes | None:
    plain = value.replace(b" ", b"")
    rest = lambda body, country: int("".join(str(int(chr(c), 36)) for c in body + country + b"00"))
    if not 15 <= len(plain) <= 34 or 98 - rest(plain[4:], plain[:2]) % 97 != int(plain[2:4]):
        return None
    body = permute.characters(plain[4:], "iban") if not plain[4:].isdigit() else (
        b"%0*d" % (len(plain) - 4, permute.number(int(plain[4:]), 10 ** (len(plain) - 4), "iban")))
    made = iter(plain[:2] + b"%02d" % (98 - rest(body, plain[:2]) % 97) + body)
    return bytes(c if c == 32 else next(made) for c in value)


def _ip(value: bytes, permute: Permuter) -> bytes | None:
    parts = [int(x) for x in value.split(b".")]
    if max(parts) > 255:
        return None
    return b".".join(b"%d" % b for b in permute.number(int.from_bytes(parts), 1 << 32, "ip").to_bytes(4))


def _ipv6(value: bytes, permute: Permuter) -> bytes | None:
    """Every group keeps its length and its case, so a shortened address stays one."""
    try:
        ipaddress.IPv6Address(value.decode())
    except ValueError:
        return None
    digits = value.replace(b":", b"").lower()
    if not digits.strip(b"01"):  # the local and the unspecified address name nobody
        return None
    made = iter(b"%0*x" % (len(digits), permute.number(int(digits, 16), 16 ** len(digits), "ipv6")))
    made = bytes(c if c == 58 else next(made) for c in value)
    return made.upper() if re.search(rb"[A-F]", value) else made


def _date(value: bytes, permute: Permuter) -> bytes | None:
    form = {b"-": "%Y-%m-%d", b"/": "%d/%m/%Y", b".": "%d.%m.%Y"}[re.search(rb"\D", value)[0]]
    for layout in (form, "%m/%d/%Y") if "/" in form else (form,):
        try:
            day = dt.datetime.strptime(value.decode(), layout).date().toordinal() - _FIRST_DAY
        except ValueError:
            continue
        if 0 <= day < _DAYS:
            return dt.date.fromordinal(_FIRST_DAY + permute.number(day, _DAYS, "date")).strftime(layout).encode()
    return None


def _ssn(value: bytes, permute: Permuter) -> bytes | None:
    area, group, serial = map(int, value.split(b"-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    areas = [a for a in range(1, 900) if a != 666]
    number = permute.number((areas.index(area) * 99 + group - 1) * 9999 + serial - 1, len(areas) * 99 * 9999, "ssn")
    rest, serial = divmod(number, 9999)
    return b"%03d-%02d-%04d" % (areas[rest // 99], rest % 99 + 1, serial + 1)


def _phone(value: bytes, permute: Permuter) -> bytes | None:
    """The country code stays; equal numbers stay linked however they are punctuated."""
    digits = re.sub(rb"\D", b"", value)
    country = re.match(rb"\+(\d{1,3})[ .\-(]", value)
    kept = country[1] if country else b""
    body = digits[len(kept):]
    if not 7 <= len(digits) <= 15:
        return None
    return _refill(value, kept + b"%0*d" % (len(body), permute.number(int(body), 10 ** len(body), "phone")))


def _email(value: bytes, permute: Permuter) -> bytes:
    head, _, top = value.rpartition(b".")
    return permute.characters(head, "email") + b"." + top


def _secret(value: bytes, permute: Permuter) -> bytes | None:
    return permute.characters(value, "secret") if re.search(rb"\d", value) else None


def _password(value: bytes, permute: Permuter) -> bytes | None:
    return permute.characters(value, "secret") if value.lower().strip(b".") not in _NOT_SECRET else None


MAKERS: dict[str, Callable[[bytes, Permuter], bytes | None]] = {
    "secret": _secret, "password": _password, "bearer": _secret, "key": _secret, "ipv6": _ipv6, "email": _email, "iban": _iban, "ip": _ip, "date": _date, "ssn": _ssn, "card": _card, "phone": _phone}


def pseudonymise(docs: DataFrame, key: bytes, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Adds to ``row`` (the carried columns) ``clean`` (the text with pseudonyms), ``n_replaced`` and ``kinds``.

    Numbers that break their format's rule are no personal data and stay, as does
    all other text.  A null text stays null with nothing replaced.  The same ``key`` gives the same
    pseudonyms in every run; whoever holds it can undo them.  Repeated rows get the same answer each.
    """
    def make():
        permute = Permuter(key)
        rules = [(kind, re.compile(pattern)) for kind, pattern in PATTERNS]
        made = lru_cache(1 << 16)(lambda kind, value: MAKERS[kind](value, permute))

        def work(texts):
            return tuple(map(list, zip(*(_replace(t, rules, made) for t in texts))))

        return work

    return map_texts(docs, make, "clean string, n_replaced bigint, kinds array<string>", text, carry).select("row", "found.*")


def _replace(text: bytes | None, rules: list, made: Callable) -> tuple[str | None, int, list[str]]:
    if text is None:
        return None, 0, []
    has_digit, has_word = re.search(rb"\d", text) is not None, _PASSWORD.search(text) is not None
    spans: list[tuple[int, int, str, bytes]] = []
    free = bytearray(b"\x01") * (len(text) if has_digit or has_word or b"@" in text else 0)
    for kind, rule in rules:
        if b"@" not in text if kind == "email" else not has_word if kind == "password" else not has_digit:
            continue
        done = 0
        for match in rule.finditer(text):
            lo, hi = match.span("v" if "v" in rule.groupindex else 0)
            if lo < done:
                continue
            tries = [(lo, hi)]
            if kind in SERIES and (0 in free[lo:hi] or made(kind, text[lo:hi]) is None):
                done = SERIES[kind][0].match(text, lo).end()
                tries = _runs(text, lo, done, kind, rule)
            for lo, hi in tries:
                new = None if 0 in free[lo:hi] else made(kind, text[lo:hi])
                if new is not None:
                    spans.append((lo, hi, kind, new))
                    free[lo:hi] = bytes(hi - lo)
    out, at = [], 0
    for lo, hi, _, new in sorted(spans):
        out += [text[at:lo], new]
        at = hi
    return b"".join([*out, text[at:]]).decode("utf-8", "replace"), len(spans), sorted({s[2] for s in spans})


def _runs(text: bytes, lo: int, hi: int, kind: str, rule: re.Pattern) -> list[tuple[int, int]]:
    """Runs of whole groups in a series that have the format of ``kind``, the likeliest first.

    Cards are not printed in groups of one or two digits; without that bound, lists of small numbers would hold many by chance.
    """
    groups = [m.span() for m in SERIES[kind][1].finditer(text, lo, hi)]
    found = []
    for i, (a, _) in enumerate(groups):
        for start, b in groups[i:i + LONGEST]:
            if b - a > LONGEST or kind == "card" and b - start < 3:
                break
            if rule.fullmatch(text[a:b]):
                found.append((a, b))
    return sorted(found, key=lambda x: (not _PRINTED.fullmatch(text[x[0]:x[1]]), x[0] - x[1], x[0]))


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key from ``spark.retail_insight.pseudonym_key``, or a new random one for this run only."""
    return (spark.conf.get(KEY_CONF, None) or secrets.token_hex(32)).encode()


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced, and what was replaced."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pseudonymise(docs, pseudonym_key(spark), carry=["doc_id"]).select(
        "row.doc_id", F.col("clean").alias("text"), "n_replaced", F.array_join("kinds", ",").alias("kinds"))
