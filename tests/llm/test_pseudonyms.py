"""Pseudonyms of any text at all.  All personal data here is made up for the test."""

import random
from datetime import date, timedelta

from civicstar.llm.pseudonyms import Pseudonyms

LETTERS = "aZ09é.ßİıŉẞK٤२²½ǅ😀-_+ ̇‍"


def test_any_text_can_be_replaced():
    names, rng = Pseudonyms(b"key"), random.Random(1)
    assert names.replace("İletişim@firma.com.tr").endswith("@firma.com.tr")
    for _ in range(20_000):
        word = "".join(rng.choice(LETTERS) for _ in range(rng.randrange(20)))
        form = rng.choice(("{0}@example.com", "a{0}@x.org", "password = {0}abcdefghijkl", "+4{0} 555 2{0}1 0199",
                           "4{0}092584840198885", "DE{0}89370400440532013000", "{0}.1.2.3", "1{0}-02-1984", "{0}"))
        names.replace(form.format(word))


def test_a_date_has_one_pseudonym_in_all_formats():
    names, seen = Pseudonyms(b"key"), set()
    for i in range(0, 70_000, 37):
        day = date(1900, 1, 1) + timedelta(i)
        new = date.fromisoformat(names.replace(day.isoformat()))
        seen.add(new)
        assert names.replace(day.strftime("%d.%m.%Y")) == new.strftime("%d.%m.%Y")
        if day.day > 12:
            assert names.replace(day.strftime("%m/%d/%Y")) == new.strftime("%m/%d/%Y")
    assert len(seen) == len(range(0, 70_000, 37))
