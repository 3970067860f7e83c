"""Deliveries in any order, with stops and repetitions, against a plain reading of the same files.

All deliveries are made up.
"""

import os
import random
import tempfile
from datetime import date
from decimal import Decimal

import pytest

from civicstar.streaming.deliveries import DeliveryStore
from civicstar.tables import Feed

FEED = Feed("gift", "gift", ("sub_id", "name", "transaction_amt"), "Made-up gifts")


def line(number, name="n", amount="1"):
    return f"{number}|{name}|{amount}"


FILES = {
    "2026-01-05/gift24_0.txt": [line(1), line(2), line(3), line(3, "again")],
    "2026-01-05/gift24_1.txt": [line(4), "short|line", "", line(3, "last")],
    "2026-01-05/gift26_0.txt": [line(1), line(1)],
    "2026-01-12/gift24_0.txt": [line(2, "n", "2.50"), line(5), "|no id|3"],
    "2026-01-12/gift26_0.txt": ["<html>", "no data here"],
    "2026-01-19/gift24_0.txt": [line(2, "new", "7"), line(4), line(5)],
    "2026-01-19/gift24_1.txt": [line(6)],
}


def usable():
    """Rows of each usable delivery: {cycle: {date: [(sub_id, name, amount, file, line)]}}."""
    found = {}
    for name, lines in FILES.items():
        rows = [(*(field or None for field in text.split("|")), f"deliveries/{name}", i + 1)
                for i, text in enumerate(lines) if text.count("|") == 2]
        if rows:
            found.setdefault("20" + name[15:17], {}).setdefault(date.fromisoformat(name[:10]), []).extend(rows)
    return found


def changes():
    found = set()
    for cycle, deliveries in usable().items():
        old = {}
        for day, rows in sorted(deliveries.items()):
            new = {row[0]: row[1:3] for row in sorted(rows, key=lambda r: r[3:]) if row[0]}
            for key in old.keys() | new.keys():
                a, b = old.get(key), new.get(key)
                names = tuple(c for c, x, y in zip(FEED.columns[1:], a or (), b or ()) if x != y)
                if a != b:
                    kind = "added" if a is None else "removed" if b is None else "changed"
                    found.add((cycle, day, key, kind, names, a and Decimal(a[1]), b and Decimal(b[1])))
            old = new
    return found


def land(root, names):
    for name in names:
        path = os.path.join(root, "deliveries", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write("\n".join(FILES[name]))


def check(store):
    expected = sorted((*row, cycle, max(deliveries)) for cycle, deliveries in usable().items()
                      for row in deliveries[max(deliveries)])
    assert sorted(map(tuple, store.current().collect())) == expected
    files = {r["source_file_name"][11:]: r for r in store.files().collect()}
    assert set(files) == set(FILES)
    assert files["2026-01-12/gift26_0.txt"]["status"] == "unusable"
    first = files["2026-01-05/gift24_1.txt"]
    assert (first["status"], first["rows"], first["malformed_lines"], first["empty_lines"]) == ("superseded", 2, 1, 1)


def test_stream_with_a_restart(spark):
    root = tempfile.mkdtemp(prefix="deliveries-")
    names = random.Random(4).sample(sorted(FILES), len(FILES))
    for part in (names[:3], names[3:]):
        land(root, part)
        store = DeliveryStore(spark, root, FEED, f"{root}/store", "raw.gifts")
        store.follow(f"{root}/progress", max_files_per_trigger=2).awaitTermination()
    check(store)
    found = store.changes().collect()
    assert {(*r[:4], tuple(r["changed_columns"]), *r[5:]) for r in found} == changes() and len(found) == len(changes())


@pytest.mark.parametrize("stopped_at", ["_register", "_publish"])
def test_batch_that_was_stopped_runs_again(spark, monkeypatch, stopped_at):
    root = tempfile.mkdtemp(prefix="deliveries-")
    land(root, FILES)
    names = [f"{root}/deliveries/{name}" for name in sorted(FILES, reverse=True)]
    store = DeliveryStore(spark, root, FEED, f"{root}/store", "raw.gifts")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(store, stopped_at, stop)
        with pytest.raises(KeyboardInterrupt):
            store.take_in(names[:4], 0)
    store.take_in(names[:4], 0)
    store.take_in(names[3:], 1)
    store.take_in(names[:2], 2)
    check(store)
