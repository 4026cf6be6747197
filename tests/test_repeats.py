"""Loans that repeat another with one field changed, against a comparison of all pairs."""

from __future__ import annotations

import datetime
import random

from lendscope.columns import LOAN_FIELDS
from lendscope.operators.repeats import suspected_repeats, with_lookalikes

SCHEMA = "loan_id bigint, application_ts timestamp, " + ", ".join(f"{c} bigint" for c in LOAN_FIELDS)
START = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)


def made_up_loans(n: int, values: int) -> list:
    """Invented loans; with few values per field, many are alike."""
    chance = random.Random(5)
    loans = []
    for i in range(n):
        fields = list(chance.choice(loans)[2:]) if loans and values < 10 else [chance.randrange(values) for _ in LOAN_FIELDS]
        for _ in range(chance.randrange(3) if values < 10 else 0):
            fields[chance.randrange(len(fields))] = chance.choice([None, *range(values)])
        loans.append((i, START + datetime.timedelta(days=chance.randrange(90)), *fields))
    return loans


def test_every_pair_with_one_field_changed_is_found(spark):
    loans = made_up_loans(150, 3)
    expected = set()
    for i, a in enumerate(loans):
        for b in loans[i + 1 :]:
            differing = [c for c, x, y in zip(LOAN_FIELDS, a[2:], b[2:]) if x != y]
            if len(differing) <= 1 and abs(a[1] - b[1]).days <= 30:
                expected.add((a[0], b[0], *(differing or [None])))
    found = [tuple(r) for r in suspected_repeats(spark.createDataFrame(loans, SCHEMA)).collect()]
    assert len(expected) > 50
    assert len(found) == len(expected) and set(found) == expected


def test_loans_unlike_all_others_are_left_out_before_fields_are_compared(spark):
    loans = made_up_loans(200, 1_000_000)
    twin = list(loans[7])
    twin[0], twin[5] = 1000, -1
    found = with_lookalikes(spark.createDataFrame([*loans, tuple(twin)], SCHEMA), 30)
    assert sorted(r["loan_id"] for r in found.collect()) == [7, 1000]
