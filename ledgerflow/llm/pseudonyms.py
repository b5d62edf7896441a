"""Replaces personal numbers, addresses and dates by pseudonyms of the same format.

A value is first validated: issuers and check digits of card numbers, check digits of bank
accounts, ranges of network addresses and personal numbers, existing days. A phone number needs a
plus sign, an area code in brackets, customary groups or a word like "phone" before it, so rows of
years, prices and book numbers stay. Then a keyed Feistel network permutes it
among all values of its format, so equal values stay equal across documents, different ones
stay different, and no table of seen values is kept. Check digits are made right again, and a
date stays a date. Numbers that fail validation stay as they are.

Other numbers may stand right beside a card or phone number. So a match is also read without its
last groups, and from its later groups on, until a reading is valid.

Null texts stay null. Other columns stay, whatever their names.
"""

from __future__ import annotations

import hashlib
import re
import secrets
import sys
from collections.abc import Callable, Iterator
from datetime import date

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY_SETTING = "ledgerflow.pseudonym.key"
ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def permuted(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of the numbers below ``size``."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1

    def once(x: int) -> int:
        left, right = x >> half, x & mask
        for number in range(ROUNDS):
            told = f"{kind}/{size}/{number}/{right}".encode()
            mixed = int.from_bytes(hashlib.blake2b(told, key=key, digest_size=32).digest(), "big")
            left, right = right, left ^ (mixed & mask)
        return left << half | right

    # walk on while outside the format, so the result is a permutation of the format itself
    found = once(value)
    while found >= size:
        found = once(found)
    return found


def _spelt(value: int, alphabet: str, length: int) -> str:
    out = []
    for _ in range(length):
        value, digit = divmod(value, len(alphabet))
        out.append(alphabet[digit])
    return "".join(reversed(out))


def _permuted_text(text: str, alphabet: str, key: bytes, kind: str) -> str:
    value = 0
    for char in text:
        value = value * len(alphabet) + alphabet.index(char)
    return _spelt(permuted(value, len(alphabet) ** len(text), key, kind), alphabet, len(text))


DIGITS, SMALL, HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "0123456789abcdef"


def _refilled(shape: str, chars: str) -> str:
    """The digits of a shape replaced in order, all else kept."""
    source = iter(chars)
    return "".join(next(source) if c.isdigit() else c for c in shape)


def luhn_digit(digits: str) -> str:
    """The check digit that belongs after the given digits."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (2 - i % 2)
        total += value - 9 * (value > 9)
    return str(-total % 10)


#: First digits of card issuers.
ISSUERS = re.compile(r"3[0-9]|4|5[0-9]|6[0-9]|22[2-9]|2[3-6]|27[01]|2720")


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if (not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1]
            or not ISSUERS.match(digits)):
        return None
    # walk on to a number that an issuer could have given, so it is known as a card again
    body = _permuted_text(digits[:-1], DIGITS, key, "card")
    while not ISSUERS.match(body):
        body = _permuted_text(body, DIGITS, key, "card")
    return _refilled(text, body + luhn_digit(body))


def _book(text: str, key: bytes) -> str | None:
    """Book numbers stay."""
    digits = [int(c) for c in text if c.isdigit()]
    return text if sum(d * (1 + 2 * (i % 2)) for i, d in enumerate(digits)) % 10 == 0 else None


def _person(text: str, key: bytes) -> str | None:
    """Nine digits in three groups; some groups are never given out."""
    def given(digits: str) -> bool:
        return (digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00"
                and digits[5:] != "0000")

    digits = text.replace("-", "")
    if not given(digits):
        return None
    digits = _permuted_text(digits, DIGITS, key, "person")
    while not given(digits):
        digits = _permuted_text(digits, DIGITS, key, "person")
    return _refilled(text, digits)


def _account_checks(country: str, rest: str) -> str:
    number = int("".join(str(int(c, 36)) for c in rest + country + "00"))
    return f"{98 - number % 97:02d}"


def _account(text: str, key: bytes) -> str | None:
    compact = text.replace(" ", "")
    country, checks, rest = compact[:2], compact[2:4], compact[4:]
    if len(rest) < 11 or _account_checks(country, rest) != checks:
        return None
    digits = _permuted_text(re.sub(r"\D", "", rest), DIGITS, key, "account" + country)
    return _refilled(text, _account_checks(country, _refilled(rest, digits)) + digits)


def _network(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    value = permuted(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "network")
    return ".".join(map(str, value.to_bytes(4, "big")))


def _date(text: str, key: bytes) -> str | None:
    """Day before month, unless only month before day is a date; that stays so.

    Days up to 12 and later ones are permuted apart. So a date that can only be read in one order
    gets one that can only be read so too, and equal dates stay equal in every spelling.
    """
    numbers = re.split(r"\D", text)
    for order in ["Ymd"] if len(numbers[0]) == 4 else ["dmY", "mdY"]:
        told = dict(zip(order, map(int, numbers)))
        try:
            day = date(told["Y"], told["m"], told["d"])
        except ValueError:
            continue
        if not FIRST_DAY <= day.toordinal() <= LAST_DAY:
            return None
        late = day.day > 12
        while True:
            day = date.fromordinal(FIRST_DAY + permuted(
                day.toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date"))
            if (day.day > 12) == late:
                break
        width = min(map(len, numbers))
        new = {"Y": str(day.year), "m": f"{day.month:0{width}}", "d": f"{day.day:0{width}}"}
        return text[len(numbers[0])].join(new[part] for part in order)
    return None


def _phone(text: str, key: bytes) -> str | None:
    """The country code stays. Without a plus sign it takes nine digits."""
    country = re.match(r"\+\d{1,3}(?=\D)", text)
    start = country.end() if country else 0
    digits = re.sub(r"\D", "", text[start:])
    if not (7 if text[0] == "+" else 9) <= len(digits) <= 15:
        return None
    return text[:start] + _refilled(text[start:], _permuted_text(digits, DIGITS, key, "phone"))


def _address(text: str, key: bytes) -> str | None:
    """Letters of the mailbox name stay letters and digits stay digits; the host stays."""
    name, host = text.rsplit("@", 1)
    letters = re.sub(r"[^a-z]", "", name.lower())
    digits = re.sub(r"\D", "", name)
    # letters and digits are one value, so mailboxes that differ in either stay different
    size = 26 ** len(letters) * 10 ** len(digits)
    value = 0
    for char in letters:
        value = value * 26 + SMALL.index(char)
    value = permuted(value * 10 ** len(digits) + int(digits or 0), size, key, "address")
    high, low = divmod(value, 10 ** len(digits))
    new_letters = iter(_spelt(high, SMALL, len(letters)))
    new_digits = iter(_spelt(low, DIGITS, len(digits)))
    return "".join(next(new_digits) if c in DIGITS else next(new_letters)
                   if c.lower() in SMALL else c for c in name) + "@" + host


def _secret(text: str, key: bytes) -> str | None:
    if text.isdigit() or text.isalpha():
        return None
    return _permuted_text(text, HEX, key, "secret")


def _kept(text: str, key: bytes) -> str | None:
    return text


#: Numbers that only look like personal ones.
KEEPING = (_kept, _book)


def _card_rank(text: str) -> tuple[int, int]:
    """The usual length of the card's issuer comes first, then longer before shorter."""
    usual = 15 if text[:2] in ("34", "37") else 16 if text[0] in "245" else 0
    return int(len(re.sub(r"\D", "", text)) != usual), -len(text)


def _account_rank(text: str) -> tuple[int, int]:
    return 0, -len(text)


def _phone_rank(text: str) -> tuple[int, int]:
    """Nine digits that end in a group of four or more are a whole number; else longer first."""
    digits = re.sub(r"\D", "", re.sub(r"^\+\d{1,3}(?=\D)", "", text))
    whole = len(digits) >= 9 and re.search(r"\d{4}$", text)
    return (0, len(text)) if whole else (1, -len(text))


#: Kinds of several groups: what separates the groups, and which reading to try first.
GROUPED: dict[str, tuple[str, Callable[[str], tuple[int, int]]]] = {
    "account": (" ", _account_rank), "card": (" -", _card_rank), "phone": (" .", _phone_rank)}


def _readings(kind: str, text: str) -> list[str]:
    """The text, and for kinds of several groups also its beginnings, likeliest first."""
    if kind not in GROUPED:
        return [text]
    separators, rank = GROUPED[kind]
    return sorted([text, *(text[:i] for i, c in enumerate(text) if c in separators)], key=rank)


#: Words before a phone number.
PHONE_WORDS = ("phone|telephone|tel|mobile|cell|fax|call|whatsapp|telefon|handy|téléphone|tél|"
               "teléfono|móvil|телефон|тел")
#: Kind, what it looks like (the part named ``value``, if there is one), and what validates and replaces it; tried in this order.
KINDS: list[tuple[str, re.Pattern, Callable[[str, bytes], str | None]]] = [
    ("address", re.compile(r"(?<![\w.+-])[A-Za-z0-9][A-Za-z0-9._+-]{0,63}@"
                           r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", re.A), _address),
    ("secret", re.compile(r"(?<!\w)[0-9a-f]{32,128}(?!\w)", re.A), _secret),
    ("account", re.compile(r"(?<!\w)[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}"
                           r"(?: [A-Z0-9]{1,4})?)(?!\w)", re.A), _account),
    ("network", re.compile(r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)", re.A), _network),
    ("date", re.compile(r"(?<![\w.-])(?:\d{4}([-/.])\d\d?\1\d\d?|\d\d?([-/.])\d\d?\2\d{4})"
                        r"(?:(?=T\d\d)|(?![\w-]|\.\d))", re.A), _date),
    ("book", re.compile(r"(?<![\w+-])97[89](?:[ -]?\d){10}(?![\w-])", re.A), _book),
    ("card", re.compile(r"(?<![\w+])(?:\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}(?:\1\d{1,3})?"
                        r"|\d{6}\1\d{4,5}))(?!\w)", re.A), _card),
    # four groups of four with a wrong check digit are no phone number either
    ("mistyped card", re.compile(r"(?<![\w+])\d{4}([ -])\d{4}\1\d{4}\1\d{4}(?!\w)", re.A),
     _kept),
    # ten digits in the usual groups are a number of their own, whatever stands before them
    ("phone", re.compile(r"(?<![\w.+-])(?<!\+\d[ .-])(?<!\+\d\d[ .-])(?<!\+\d\d\d[ .-])"
                         r"(?:\+1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ ./-])\d{3}[ .-]\d{4}"
                         r"(?!\w|[-/]\d)", re.A), _phone),
    ("card in odd groups", re.compile(r"(?<![\w+])\d(?:[ -]?\d){12,18}(?!\w)", re.A), _card),
    ("person", re.compile(r"(?<![\w.+-])\d{3}-\d\d-\d{4}(?![\w-])", re.A), _person),
    ("phone", re.compile(r"(?<![\w.+-])\+\d[\d()/-]*(?:[ .][\d()/-]+){0,5}(?!\w)", re.A), _phone),
    # an area code in brackets, or one that starts with 0 before one or two longer groups
    ("phone", re.compile(r"(?<![\w.+-])(?:\d[ -]?)?\(\d{2,5}\)[ -]?\d[\d-]*(?:[ ][\d-]+){0,3}"
                         r"(?!\w)", re.A), _phone),
    ("phone", re.compile(r"(?<![\w.+-])0\d{1,4}[ /-](?:\d{3,4}[ -]\d{3,4}|\d{6,8})(?![\w-]|[ .]\d)",
                         re.A), _phone),
    ("phone", re.compile(rf"(?<!\w)(?:{PHONE_WORDS})\.?(?: (?:no\.?|number|is))?:? ?"
                         r"(?P<value>\(?\d[\d()/-]*(?:[ .][\d()/-]+){0,5})(?!\w)", re.I), _phone),
]


def pseudonymised(text: str, key: bytes) -> tuple[str, int]:
    """The text with pseudonyms, and how many values were replaced."""
    taken = bytearray(len(text))
    done: list[tuple[int, int, str]] = []
    for kind, pattern, replace in KINDS:
        found = pattern.search(text)
        value = "value" if "value" in pattern.groupindex else 0
        while found:
            start = found.start(value)
            at = start + 1 if kind in GROUPED else found.end()
            for told in _readings(kind, found[value]):
                end = start + len(told)
                new = None if taken.find(1, start, end) >= 0 else replace(told, key)
                if new is not None:
                    if replace not in KEEPING:
                        done.append((start, end, new))
                    taken[start:end] = b"\1" * (end - start)
                    at = end
                    break
            found = pattern.search(text, at)
    out, at = [], 0
    for start, end, new in sorted(done):
        out += [text[at:start], new]
        at = end
    return "".join([*out, text[at:]]), len(done)


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key in the session's settings; without one, a fresh key that links this result only."""
    told = spark.conf.get(KEY_SETTING, None)
    return hashlib.sha256(told.encode()).digest() if told else secrets.token_bytes(32)


def pseudonymise(documents: DataFrame, key: bytes, text_column: str = "text",
                 count_column: str | None = None) -> DataFrame:
    """The documents with pseudonyms in their text; ``count_column``: values replaced."""
    digit = re.compile("[0-9@]")
    columns = documents.columns
    numbered = documents.toDF(*(f"c{i}" for i in range(len(columns))))
    text = f"c{columns.index(text_column)}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found = [(t, 0) if t is None or not digit.search(t) else pseudonymised(t, key)
                         for t in part.column(text).to_pylist()]
                arrays = [pa.array([t for t, _ in found], pa.string()) if name == text
                          else part.column(name) for name in part.schema.names]
                yield pa.RecordBatch.from_arrays(
                    [*arrays, pa.array([n for _, n in found], pa.int64())],
                    [*part.schema.names, "replaced"])

    schema = numbered.withColumn("replaced", F.lit(0).cast("bigint")).schema
    changed = numbered.mapInArrow(run, schema)
    if count_column is None:
        return changed.drop("replaced").toDF(*columns)
    return changed.toDF(*columns, count_column)
