"""Replace personal numbers, dates and addresses by keyed pseudonyms.

Each value is checked, then permuted within its own format by a Feistel network
under a secret key: a card number becomes another number with a right check
digit, a date another date. The permutation is one to one, so equal values stay
equal across documents and different ones stay different, and no table of
values is kept. Who holds the key can permute back; without it the pseudonyms
say no more than the format.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ROUNDS = 10


def permuted(digits: list[int], radices: list[int], key: bytes, kind: str) -> list[int]:
    """Another list of digits below the same ``radices``, by a keyed permutation.

    Both halves are numbers; in turn, each is moved by a keyed function of the
    other, modulo the count of its values, which can be undone step by step.
    """
    middle = len(digits) // 2
    halves = [(digits[:middle], radices[:middle]), (digits[middle:], radices[middle:])]
    values, sizes = [], [prod(r) for _, r in halves]
    for own, bases in halves:
        value = 0
        for digit, base in zip(own, bases):
            value = value * base + digit
        values.append(value)
    for turn in range(ROUNDS):
        side = turn % 2
        seed = f"{kind} {sizes} {turn} {values[1 - side]}".encode()
        move = int.from_bytes(hashlib.blake2b(seed, key=key, digest_size=32).digest(), "big")
        values[side] = (values[side] + move) % sizes[side]
    out = []
    for value, (_, bases) in zip(values, halves):
        part = []
        for base in reversed(bases):
            value, digit = divmod(value, base)
            part.append(digit)
        out += part[::-1]
    return out


_ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]


def _characters(text: str, key: bytes, kind: str, alphabets: list[str] = _ALPHABETS,
                kept: int = 0) -> str:
    """Permute each letter and digit behind the first ``kept`` within its alphabet."""
    places = [(i, a) for i, c in enumerate(text) for a in alphabets if c in a][kept:]
    new = permuted([a.index(text[i]) for i, a in places], [len(a) for _, a in places], key, kind)
    out = list(text)
    for (i, a), digit in zip(places, new):
        out[i] = a[digit]
    return "".join(out)


def check_digit(digits: str) -> str:
    """The last digit that makes ``digits`` a number with a right Luhn sum."""
    total = sum(sum(divmod(int(d) * (2 if i % 2 == 0 else 1), 10))
                for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if check_digit(digits[:-1]) != digits[-1]:
        return None
    new = _characters(digits[:-1], key, "card", kept=1)
    new = iter(new + check_digit(new))
    return re.sub(r"\d", lambda _: next(new), text)


def _card_place(text: str, any_layout: bool) -> tuple[int, int] | None:
    """Where in a run of digit groups a number with a right check digit stands.

    A security code, an expiry date or another number can stand next to it, so
    shorter runs of whole groups are tried too, the longest first. These need the
    layout of a card, at least four digits in each group but the last: among
    small numbers, some run has a right check digit by chance.
    """
    groups = [m.span() for m in re.finditer(r"\d+", text)]
    runs = [(0, len(text))] if any_layout else []
    inner = []
    for i, (start, _) in enumerate(groups):
        n = 0
        for a, b in groups[i:]:
            n += b - a
            if 13 <= n <= 19:
                inner.append((-n, start, b))
            if b - a < 4:
                break
    runs += [(start, end) for _, start, end in sorted(inner)]
    for start, end in runs:
        digits = re.sub(r"\D", "", text[start:end])
        if check_digit(digits[:-1]) == digits[-1]:
            return start, end
    return None


# Country codes of one and two digits; all others have three.
_SHORT_CODES = re.compile(r"7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]")


def _abroad(text: str, key: bytes) -> str:
    """Numbers with a country code, which stays, as does a zero in brackets."""
    code = _SHORT_CODES.match(text, 1)
    new = _characters(text.replace("(0)", "()"), key, "abroad", ["0123456789"],
                      kept=len(code[0]) if code else 3)
    return new.replace("()", "(0)")


def _phone(text: str, key: bytes) -> str | None:
    """North American numbers. Area codes and exchanges in use start with 2 to 9;
    others stay among the others."""
    head, area, a, exchange, b, line = re.fullmatch(
        r"(\+?1?[ .-]?\(?)(\d{3})(\)?[ .-]?)(\d{3})([ .-]?)(\d{4})", text).groups()
    digits = [int(d) for d in area + exchange + line]
    low, radices = [0] * 10, [10] * 10
    for i in (0, 3):
        low[i], radices[i] = (2, 8) if digits[i] >= 2 else (0, 2)
    new = permuted([d - x for d, x in zip(digits, low)], radices, key, "phone")
    new = "".join(str(d + x) for d, x in zip(new, low))
    return f"{head}{new[:3]}{a}{new[3:6]}{b}{new[6:]}"


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permuted(parts, [256] * 4, key, "address")))


def _social(text: str, key: bytes) -> str | None:
    """US social security numbers; some areas, and groups of zeros, are never given out."""
    area, group, serial = text.split("-")
    if area in ("000", "666") or area[0] == "9" or group == "00" or serial == "0000":
        return None
    while True:  # stays within valid numbers, and one to one, by walking on to the next valid one
        area, group, serial = (text := _characters(text, key, "social")).split("-")
        if not (area in ("000", "666") or area[0] == "9" or group == "00" or serial == "0000"):
            return text


_FIRST_DAY = date(1900, 1, 1)
_DAYS = (date(2100, 1, 1) - _FIRST_DAY).days


def _moved_day(day: date, key: bytes, allowed: Callable[[date], bool] = lambda day: True) -> date | None:
    """Another day of the 20th or 21st century, the same for every way to write ``day``."""
    number = (day - _FIRST_DAY).days
    if not 0 <= number < _DAYS:
        return None
    while True:  # walks on to the next day that is allowed, which stays one to one
        high, low = permuted([*divmod(number, 256)], [-(-_DAYS // 256), 256], key, "date")
        number = high * 256 + low
        if number < _DAYS and allowed(new := _FIRST_DAY + timedelta(number)):
            return new


def _day(year: int, month: int, day: int) -> date | None:
    try:
        return date(year, month, day)
    except ValueError:
        return None


def _date(text: str, key: bytes) -> str | None:
    """ISO dates."""
    day = _day(*map(int, text.split("-")))
    new = day and _moved_day(day, key)
    return new and new.isoformat()


def _short_date(text: str, key: bytes) -> str | None:
    """Day, month and year; month first where no other reading is a date."""
    one, mark, other, _, year = re.split(r"(\D)", text)
    digits = "02" if len(one) == len(other) == 2 else ""
    if day := _day(int(year), int(other), int(one)):
        new = _moved_day(day, key)
        order = new and (new.day, new.month)
    else:
        day = _day(int(year), int(one), int(other))
        new = day and _moved_day(day, key, lambda d: d.day > 12)
        order = new and (new.month, new.day)
    return new and mark.join([*(format(n, digits) for n in order), str(new.year)])


_MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
           "October", "November", "December"]


def _long_date(text: str, key: bytes) -> str | None:
    """Dates with the month's name, whole or its first three letters."""
    name = re.search("[A-Za-z]{3,}", text)[0]
    number, year = re.findall(r"\d+", text)
    month = next(i for i, m in enumerate(_MONTHS, 1) if m.startswith(name))
    day = _day(int(year), month, int(number))
    new = day and _moved_day(day, key)
    if not new:
        return None
    month = _MONTHS[new.month - 1]
    parts = iter([str(new.day), str(new.year)])
    text = re.sub(r"\d+", lambda _: next(parts), text)
    return text.replace(name, month[:3] if len(name) == 3 and name != "May" else month)


def _account_remainder(text: str) -> int:
    """A bank account number modulo 97: its country and check digits count last."""
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def _account_end(text: str) -> int | None:
    """Where an international bank account number ends that ``text`` starts with.

    Words in capitals can follow it, so shorter runs of whole groups are tried too.
    """
    for end in sorted({m.end() for m in re.finditer(r"\w+", text)}, reverse=True):
        number = text[:end].replace(" ", "")
        if len(number) < 15:
            return None
        if len(number) <= 34 and _account_remainder(number) == 1:
            return end
    return None


def _account(text: str, key: bytes) -> str:
    """The country stays, the check digits are those of the new number."""
    number = text.replace(" ", "")
    new = _characters(number[4:], key, f"account {number[:2]}")
    check = 98 - _account_remainder(f"{number[:2]}00{new}")
    new = iter(f"{number[:2]}{check:02}{new}")
    return re.sub(r"\w", lambda _: next(new), text)


def _long_address(text: str, key: bytes) -> str | None:
    """IPv6 addresses behind their first 16 bits. Those with fewer than three groups
    are local ones, or no addresses at all."""
    try:
        whole = ipaddress.IPv6Address(text).exploded
    except ValueError:
        return None
    if len([g for g in text.split(":") if g]) < 3:
        return None
    new = _characters(whole, key, "long address", ["0123456789abcdef"], kept=4)
    return str(ipaddress.IPv6Address(new))


def _national(text: str, key: bytes) -> str:
    """Numbers with a trunk zero, which stays, as does the digit behind it."""
    return _characters(text, key, "national", ["0123456789"], kept=2)


def _mail(text: str, key: bytes) -> str:
    name, _, domain = text.rpartition("@")
    return f"{_characters(name, key, 'mail')}@{domain}"


def _secret(text: str, key: bytes) -> str:
    return _characters(text, key, "secret", ["0123456789abcdef"])


_MONTH = f"(?:{'|'.join(f'{m[:3]}(?:{m[3:]})?' for m in _MONTHS)})"
# Kinds of values: where they may stand, and how they are checked and permuted.
KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "mail": (r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _mail),
    "account": (r"(?<![0-9A-Za-z])[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
                _account),
    "secret": (r"(?<![0-9A-Za-z])[0-9a-f]{32,64}(?![0-9A-Za-z])", _secret),
    "date": (r"(?<![\d-])\d{4}-\d\d-\d\d(?![\d-])", _date),
    "short_date": (r"(?<![\d/.-])\d\d?(?P<mark>[/.-])\d\d?(?P=mark)\d{4}(?![\d/-]|\.\d)", _short_date),
    "long_date": (rf"(?<![0-9A-Za-z])(?:\d\d? {_MONTH}|{_MONTH} \d\d?),? \d{{4}}(?![0-9A-Za-z])", _long_date),
    "social": (r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])", _social),
    "address": (r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _address),
    "long_address": (r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])", _long_address),
    # French and Spanish numbers have nine digits behind the code; other lengths vary.
    "abroad": (r"(?<![\d+])\+(?:3[34](?:[ .-]?\(0\))?(?:[ .-]?\d){9}(?!\d)"
               r"|[2-9]\d(?:[ ./-]?(?:\(\d{1,5}\)|\d)){6,13}(?!\d))", _abroad),
    "phone": (r"(?<![\d+])(?:\+?1[ .-]?)?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)", _phone),
    "national": (r"(?<![\d+])0(?:[1-9](?:[ .-]\d\d){4}|\d{2,4}[ /-]\d{3,4} \d{3,4})(?!\d)", _national),
    "card": (r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)", _card),
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in KINDS.items()))
# Every value has one of these; most texts have none.
_WORTH_A_LOOK = re.compile(r"[@0-9]|::").search
_DIGITS = re.compile(r"\d+")


def pseudonymized(text: str, key: bytes) -> tuple[str, int]:
    """The text with every valid value replaced, and how many there were."""
    count = 0
    if not _WORTH_A_LOOK(text):
        return text, count
    parts, done, place, tried = [], 0, 0, 0
    while match := _ANY.search(text, place):
        kind, (start, end) = match.lastgroup, match.span()
        if kind == "card":
            found = _card_place(match[0], start >= tried)
            if found is None:  # another value can start at the next group
                tried = max(tried, end)
                place = _DIGITS.match(text, start).end()
                continue
            start, end = start + found[0], start + found[1]
        elif kind == "account":
            found = _account_end(match[0])
            if found is None:  # another value can start at its digits
                place = start + 2
                continue
            end = start + found
        place = end
        new = KINDS[kind][1](text[start:end], key)
        if new is not None:
            parts += [text[done:start], new]
            done, count = end, count + 1
    return "".join([*parts, text[done:]]), count


def with_pseudonyms(docs: DataFrame, key: bytes) -> DataFrame:
    """Every row of ``docs`` with personal values in ``text`` replaced.

    ``n_replaced`` counts them, in place of a column of that name. NULL texts
    stay NULL. A value can, with the odds of one in all values of its format,
    be its own pseudonym. ``key`` has 16 to 64 bytes.
    """
    if not 16 <= len(key) <= 64:
        raise ValueError("the key needs 16 to 64 bytes")
    docs = docs.drop("n_replaced")
    names = docs.columns

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(t, 0) if t is None else pseudonymized(t, key)
                     for t in batch.column("text").to_pylist()]
            columns = [pa.array([t for t, _ in found], pa.string()) if c == "text" else batch.column(c)
                       for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([n for _, n in found], pa.int64())],
                                             names=[*names, "n_replaced"])
    return docs.mapInArrow(replace, T.StructType([*docs.schema, T.StructField("n_replaced", T.LongType())]))
