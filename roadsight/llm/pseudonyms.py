"""Replace personal data by pseudonyms of the same format.

Card numbers, bank accounts, phone and social-security numbers, IP addresses,
dates, e-mail addresses and access tokens are found by pattern and, where they
have one, by their check rule.  Each is read as a number within all values of
its format, and a keyed Feistel network permutes these numbers.  Equal values
get equal pseudonyms in all documents, different values different ones, and
the key's owner can restore them.
"""

from __future__ import annotations

import datetime
import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.llm.tables import documents

KEY_SETTING = "spark.roadsight.pseudonymKey"
ROUNDS = 8

_DAYS = datetime.date(1900, 1, 1).toordinal(), datetime.date(2100, 1, 1).toordinal()
_FOUND = re.compile(r"""
    (?P<token>(?i:token|secret|password|api[_-]?key)["']?\s*[=:]\s*["']?(?P<value>[0-9A-Za-z_-]{16,}))
  | (?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})
  | (?P<iban>\b[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b)
  | (?P<ip>(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d))
  | (?P<date>(?<![\w./-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}[./]\d{1,2}[./]\d{4})(?![\w/-]|\.\d))
  | (?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))
  | (?P<phone>(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\w)
            | (?<![\w(])\(\d{3}\)[ ]?\d{3}-\d{4}(?!\w) | (?<![\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-]))
  | (?P<card>(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]))
""", re.X)
_PERSONAL = re.compile(r"[0-9@]|(?i:token|secret|password|key)")
_ALPHABETS = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HEX = "0123456789abcdef"


def permute(value: int, size: int, key: bytes, kind: str, restore: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``: a balanced Feistel network, repeated until within range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    rounds = range(ROUNDS)[::-1] if restore else range(ROUNDS)

    def mixed(x: int, k: int) -> int:
        data = f"{kind}:{size}:{k}:{x}".encode()
        return int.from_bytes(hashlib.shake_128(key + data).digest(half // 8 + 1), "big") & mask

    while True:
        left, right = value >> half, value & mask
        for k in rounds:
            left, right = (right ^ mixed(left, k), left) if restore else (right, left ^ mixed(right, k))
        value = left << half | right
        if value < size:
            return value


def permute_text(text: str, key: bytes, kind: str, restore: bool = False, alphabets: tuple[str, ...] = _ALPHABETS) -> str:
    """Permute a text among all that have characters of the same alphabets in the same places."""
    sets = [next((s for s in alphabets if c in s), "") for c in text]
    value, size = 0, 1
    for c, chars in zip(text, sets, strict=True):
        if chars:
            value, size = value * len(chars) + chars.index(c), size * len(chars)
    if size == 1:
        return text
    value, new = permute(value, size, key, kind, restore), []
    for c, chars in zip(reversed(text), reversed(sets), strict=True):
        if chars:
            value, at = divmod(value, len(chars))
            c = chars[at]
        new.append(c)
    return "".join(reversed(new))


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _iban_rest(account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _like(pattern: str, chars: str) -> str:
    """``chars`` with the separators of ``pattern``."""
    rest = iter(chars)
    return "".join(next(rest) if c.isalnum() else c for c in pattern)


def _card(text: str, key: bytes, restore: bool) -> str:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1] or not digits.strip("0"):
        return text
    new = permute_text(digits[:-1], key, "card", restore)
    return _like(text, new + luhn_digit(new))


def _iban(text: str, key: bytes, restore: bool) -> str:
    account = text.replace(" ", "")
    if not 15 <= len(account) <= 34 or _iban_rest(account) != 1:
        return text
    new = permute_text(account[4:], key, "iban", restore)
    return _like(text, f"{account[:2]}{98 - _iban_rest(f'{account[:2]}00{new}'):02}{new}")


def _ip(text: str, key: bytes, restore: bool) -> str:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return text
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip", restore).to_bytes(4, "big")))


def _date(text: str, key: bytes, restore: bool) -> str:
    """Days are permuted within 1900 to 2099. With dots the day comes first, with slashes the month."""
    parts = [int(p) for p in re.split(r"\D", text)]
    order = (0, 1, 2) if "-" in text else (2, 1, 0) if "." in text else (2, 0, 1)
    try:
        day = datetime.date(*(parts[i] for i in order)).toordinal() - _DAYS[0]
    except ValueError:
        return text
    if not 0 <= day < _DAYS[1] - _DAYS[0]:
        return text
    new = datetime.date.fromordinal(permute(day, _DAYS[1] - _DAYS[0], key, "date", restore) + _DAYS[0])
    return new.strftime("%Y-%m-%d" if "-" in text else "%d.%m.%Y" if "." in text else "%m/%d/%Y")


def _email(text: str, key: bytes, restore: bool) -> str:
    name, _, ending = text.rpartition(".")
    return f"{permute_text(name, key, 'email', restore)}.{ending}"


def _phone(text: str, key: bytes, restore: bool) -> str:
    country = re.match(r"\+\d{1,3}(?=\D)|\+\d|", text)[0]
    return country + permute_text(text[len(country):], key, "phone", restore)


def _ssn(text: str, key: bytes, restore: bool) -> str:
    return permute_text(text, key, "ssn", restore)


_KINDS = {"card": _card, "iban": _iban, "ip": _ip, "date": _date, "email": _email, "phone": _phone, "ssn": _ssn}


def pseudonymise_text(text: str, key: bytes, restore: bool = False) -> tuple[str, list[str]]:
    """The text with pseudonyms (or, with ``restore``, the original values), and the kinds of what was replaced."""
    kinds: list[str] = []

    def replaced(found: re.Match) -> str:
        kind = found.lastgroup if found.lastgroup != "value" else "token"
        if kind == "token":
            value = found["value"]
            new = found[0][:-len(value)] + permute_text(
                value, key, "token", restore, (_HEX,) if set(value) <= set(_HEX) else _ALPHABETS)
        else:
            new = _KINDS[kind](found[0], key, restore)
        if new != found[0]:
            kinds.append(kind)
        return new

    return (_FOUND.sub(replaced, text), kinds) if _PERSONAL.search(text) else (text, kinds)


def pseudonymise(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """``doc_id, text, n_replaced, kinds`` for each row: its text with pseudonyms.

    Without ``key`` the setting ``spark.roadsight.pseudonymKey`` is used, and
    without that a random key: values are then linked within this result only.
    Numbers that fail their check rule (Luhn, IBAN, calendar) stay. A null text
    stays null; repeated rows get equal results; an empty table stays empty.
    """
    own = key or docs.sparkSession.conf.get(KEY_SETTING, "").encode() or os.urandom(32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                done = [(None, []) if t is None else pseudonymise_text(t, own) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([t for t, _ in done], pa.string()), pa.array([len(k) for _, k in done], pa.int32()),
                    pa.array([sorted(set(k)) for _, k in done], pa.list_(pa.string()))], names=["doc_id", "text", "n_replaced", "kinds"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, text string, n_replaced int, kinds array<string>")


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text of ``documents`` with its personal data replaced."""
    return pseudonymise(documents(spark, tables_dir))
