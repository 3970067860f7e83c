"""Format-preserving pseudonyms for personal data in texts.

Numbers are replaced only if they are valid: a card number by its issuer and check digit, an
account number by its check digits, a date by the calendar.  A keyed Feistel network permutes
the values of a format, so a pseudonym has the same form and is valid too, different values never
meet, and equal values keep one pseudonym in all documents.
"""

from __future__ import annotations

import re
from datetime import date
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from civicstar.llm.feistel import encrypt_number

DIGITS, LETTERS, HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "0123456789abcdef"
ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
_FIRST_DAY = date(1900, 1, 1).toordinal()
_DAYS = date(2100, 1, 1).toordinal() - _FIRST_DAY
_EMAIL = re.compile(r"([^\W_][\w.+-]{0,63})(@[^\W_][\w-]*(?:\.[\w-]+)+)")
_NUMBERS = re.compile(r"""
    (?P<account> \b[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b )
  | (?P<date> (?<![\d./-]) (?: \d{4}-\d\d-\d\d | \d\d(?P<dot>[./-])\d\d(?P=dot)\d{4} ) (?![\d/-]|\.\d) )
  | (?P<address> (?<![\d.]) \d{1,3}(?:\.\d{1,3}){3} (?!\d|\.\d) )
  | (?P<phone> (?<![\w+]) (?: \+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}
                 | \(\d{3}\)[ ]?\d{3}[ .-]\d{4} | \d{3}(?P<gap>[.-])\d{3}(?P=gap)\d{4} ) (?!\d|-\d) )
  | (?P<social> (?<![\d-]) \d{3}-\d\d-\d{4} (?!\d|-\d) )
  | (?P<card> (?<![\d-]) \d(?:[ -]?\d){12,18} (?!\d|-\d) )
""", re.VERBOSE)
_SECRET = re.compile(r"""((?:token|secret|password|passwd|api[ _-]?key)["']?\s*[=:]\s*["']?)"""
                     r"([A-Za-z0-9+/_-]{12,})", re.IGNORECASE)


def check_digit(digits: str) -> str:
    """The digit that makes a card number valid."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (2 - i % 2)
        total += value - 9 * (value > 9)
    return str(-total % 10)


def account_remainder(account: str) -> int:
    """An account number modulo 97; 1 if its check digits are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


class Pseudonyms:
    """Replaces values under one key."""

    def __init__(self, key: bytes):
        self.key = key
        self.value = lru_cache(100_000)(self._value)

    def spell(self, text: str, alphabets: tuple[str, ...], label: str) -> str:
        """Permute a text's characters, each within its alphabet, as one number."""
        # Each character is lowered alone, as some become two; those are in no alphabet and stay.
        places = [(i, next((a for a in alphabets if c.lower() in a), None))
                  for i, c in enumerate(text)]
        places = [(i, a) for i, a in places if a]
        number, size = 0, 1
        for i, alphabet in places:
            number = number * len(alphabet) + alphabet.index(text[i].lower())
            size *= len(alphabet)
        number = encrypt_number(number, size, label.encode() + self.key)
        out = list(text)
        for i, alphabet in reversed(places):
            number, at = divmod(number, len(alphabet))
            out[i] = alphabet[at].upper() if text[i].isupper() or text.isupper() else alphabet[at]
        return "".join(out)

    def _value(self, kind: str, text: str) -> str:
        return getattr(self, kind)(text)

    def card(self, text: str) -> str:
        digits = re.sub(r"\D", "", text)
        issuer = re.match(r"4|5[1-5]|3[47]|3[068]|6|222[1-9]|22[3-9]|2[3-6]|27[01]|2720", digits)
        if not issuer or check_digit(digits[:-1]) != digits[-1]:
            return text
        body = digits[:4] + self.spell(digits[4:-1], (DIGITS,), "card")
        return _refill(text, body + check_digit(body))

    def account(self, text: str) -> str:
        plain = text.replace(" ", "")
        if not 15 <= len(plain) <= 34 or account_remainder(plain) != 1:
            return text
        body = self.spell(plain[4:], (DIGITS, LETTERS), "account" + plain[:2])
        check = 98 - account_remainder(f"{plain[:2]}00{body}")
        return _refill(text, f"{plain[:2]}{check:02d}{body}", " ")

    def social(self, text: str) -> str:
        area, group, serial = map(int, text.split("-"))
        if not (0 < area < 900 and area != 666 and group and serial):
            return text
        number = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
        number = encrypt_number(number, 898 * 99 * 9999, b"social" + self.key)
        number, serial = divmod(number, 9999)
        area, group = divmod(number, 99)
        return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"

    def address(self, text: str) -> str:
        parts = text.split(".")
        if any(int(p) > 255 or p != str(int(p)) for p in parts):
            return text
        number = encrypt_number(int.from_bytes(map(int, parts)), 1 << 32, b"address" + self.key)
        return ".".join(map(str, number.to_bytes(4)))

    def phone(self, text: str) -> str:
        country = re.match(r"\+\d+(?=[ .(-])|\+\d|", text)[0]
        return country + self.spell(text[len(country):], (DIGITS,), "phone")

    def date(self, text: str) -> str:
        a, b, c = re.split(r"[./-]", text)
        year_first = len(a) == 4
        day_first = not year_first and int(b) <= 12
        year, month, day = (a, b, c) if year_first else (c, b, a) if day_first else (c, a, b)
        try:
            number = date(int(year), int(month), int(day)).toordinal() - _FIRST_DAY
        except ValueError:
            return text
        if not 0 <= number < _DAYS:
            return text
        # Days above 12 stay above 12, so that a date has one pseudonym in all formats and none can be misread.
        while True:
            number = encrypt_number(number, _DAYS, b"date" + self.key)
            new = date.fromordinal(number + _FIRST_DAY)
            if (new.day > 12) == (int(day) > 12):
                break
        if year_first:
            return new.isoformat()
        return new.strftime(f"%d{text[2]}%m{text[2]}%Y" if day_first
                            else f"%m{text[2]}%d{text[2]}%Y")

    def email(self, text: str) -> str:
        return self.spell(text, (DIGITS, LETTERS, ACCENTED), "email")

    def secret(self, text: str) -> str:
        plain = set(text.lower()) <= set(HEX)
        return self.spell(text, (HEX,) if plain else (DIGITS, LETTERS), "secret")

    def replace(self, text: str) -> str:
        """The text with all personal data replaced."""
        if "@" in text:
            text = _EMAIL.sub(lambda m: self.value("email", m[1]) + m[2], text)
        text = _SECRET.sub(lambda m: m[1] + self.value("secret", m[2]), text)
        return _NUMBERS.sub(lambda m: self.value(m.lastgroup, m[0]), text)


def _refill(form: str, characters: str, gaps: str = " -") -> str:
    rest = iter(characters)
    return "".join(c if c in gaps else next(rest) for c in form)


def pseudonymise(docs: DataFrame, key: bytes, column: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``column`` replaced; all else stays as it is.

    Covers mail addresses (the name, not the host), card, account, phone and social security
    numbers, network addresses, full dates from 1900 to 2099, and passwords or tokens that are
    named as such.  Invalid numbers, null and empty texts are left alone.
    """
    def replace(batches):
        names = Pseudonyms(key)
        for batch in batches:
            at = batch.schema.get_field_index(column)
            texts = batch.column(at)
            hits = pc.match_substring_regex(texts, r"[0-9@]|(?i:token|secret|passw|key)")
            hits = pc.indices_nonzero(hits.fill_null(False)).to_pylist()
            if hits:
                new = pa.array([names.replace(texts[i].as_py()) for i in hits], texts.type)
                mask = pa.array(_marks(hits, len(texts)))
                batch = batch.set_column(at, batch.schema.field(at),
                                         pc.replace_with_mask(texts, mask, new))
            yield batch

    return docs.mapInArrow(replace, docs.schema)


def _marks(hits: list[int], size: int) -> list[bool]:
    marks = [False] * size
    for i in hits:
        marks[i] = True
    return marks
