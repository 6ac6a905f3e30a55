"""Removal of repeated passages against counting all windows, on texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from creditmart.llm.passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, counter string, place string, print string, kept string"


def expected(rows, size):
    words = [WORD.findall(text or "") for _, text in rows]
    counts = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    for (doc_id, _), own in zip(rows, words):
        removed = {j for i in range(len(own) - size + 1) if counts[tuple(own[i:i + size])] > 1 for j in range(i, i + size)}
        yield doc_id, len(own), len(removed), " ".join(w for j, w in enumerate(own) if j not in removed)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(9)
    prose = lambda n: [r.choice("abcdefgh") + r.choice("aeiou") + r.choice("xyz") for _ in range(n)]
    shared = [prose(n) for n in (4, 5, 6, 35, 60)]
    made = []
    for i in range(150):
        parts = [prose(r.randint(0, 50)), r.choice(shared), prose(r.randint(0, 50)), r.choice(shared), prose(r.randint(0, 3))]
        made.append((i, "\n ".join(" ".join(p) for p in parts)))
    made += [(200 + i, made[0][1]) for i in range(40)] + [made[1], (None, made[2][1]), (None, "no id " * 2), (None, " ".join(prose(90)))]
    made += [(300, None), (301, ""), (302, " \t\n"), (303, "a " * 500), (304, "a b " * 3), (305, "A b c d e"), (306, "a b c d e é f"),
             (307, " ".join(prose(40_000)))]
    return made


@pytest.mark.parametrize("size", [1, 2, 5, 35])
def test_all_repeated_windows_go(spark, rows, size):
    documents = spark.createDataFrame([(*r, "clash", "clash", "clash", "clash") for r in rows], SCHEMA).repartition(4)
    found = remove_repeated_passages(documents, size).collect()
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(map(tuple, found), key=key) == sorted(expected(rows, size), key=key)


def test_no_texts(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
