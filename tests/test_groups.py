"""Groups of linked members."""

from __future__ import annotations

import random

from creditmart.operators.groups import linked_groups
from creditmart.plans.portfolio import persons


def test_groups_of_chains_and_stars(spark):
    r = random.Random(3)
    names = [f"{i:03}" for i in range(120)]
    r.shuffle(names)
    links = list(zip(names[:60], names[1:60])) + [(names[60], x) for x in names[61:100]] + [("x", "x")]  # a chain, a star, and a link to itself
    found = {x.member: x.first for x in linked_groups(spark.createDataFrame(links * 2, "a string, b string")).collect()}
    expected = {x: min(group) for group in (names[:60], names[60:100]) for x in group if x != min(group)}
    assert found == expected
    assert linked_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def test_persons_by_number_and_ssn(spark):
    """The numbers are made up for this test."""
    rows = [("b", "111-11-1111"), (" b ", None), ("a", "111-11-1111"), ("a", "222-22-2222"), ("c", "222-22-2222"), ("d", "222-22-2222\n"),
            ("e", "#F%$"), ("f", "#F%$"), (None, "111-11-1111"), ("A", None), ("c", "222-22-2222")]
    attributes = spark.createDataFrame(rows, "Customer_ID string, SSN string")
    found = {x.Customer_ID: x.person for x in persons(attributes.select("Customer_ID"), attributes).collect()}
    assert found == {"a": "a", "b": "a", " b ": "a", "c": "a", "d": "d", "e": "e", "f": "f", "A": "A"}
