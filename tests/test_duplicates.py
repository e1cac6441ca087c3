"""Matching people in spite of typing errors, against comparing all pairs (made-up people)."""

from __future__ import annotations

import random

import pytest
from cooplens.plans import duplicates


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_pairs(people):
    return sorted((a, b) for a, n, d in people for b, m, e in people
                  if a < b and len(d) == len(e) and sum(x != y for x, y in zip(d, e)) <= 1 and edits(n, m) <= 2)


def _people():
    rng = random.Random(9)
    people = []
    for i in range(150):
        name = "".join(rng.choice("ABC ") for _ in range(rng.randrange(12)))
        people.append((f"{i:04d}", name, "00000000" if i % 3 == 0 else f"{rng.randrange(300):0{6 + i % 2}d}"))
    for i, (_, name, doc) in enumerate(rng.sample(people, 60)):
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", "X"]) + name[at + rng.randrange(2):]
        at = rng.randrange(len(doc))
        people.append((f"R{i:03d}", name, doc[:at] + str(rng.randrange(10)) + doc[at + 1:]))
    return people


@pytest.mark.parametrize("large_block", [200, 10])
def test_all_matches_are_found_with_a_shared_document(spark, large_block):
    people = _people()
    frame = spark.createDataFrame(people, "codigopersona string, nombre string, documento string")
    expected = plain_pairs(people)
    assert sorted(map(tuple, duplicates.matching_records(frame, large_block).collect())) == expected
    group = {c: c for c, _, _ in people}
    for _ in people:
        for a, b in expected:
            group[a] = group[b] = min(group[a], group[b])
    sizes = [*group.values()]
    got = duplicates.duplicate_members(frame, large_block).collect()
    assert sorted(map(tuple, got)) == sorted((c, g, sizes.count(g)) for c, g in group.items() if sizes.count(g) > 1)


def test_names_are_compared_without_accents_and_extra_blanks(spark):
    names = spark.createDataFrame([("  María  ñúñez ",), ("",), (None,)], "n string")
    assert [r[0] for r in names.select(duplicates.plain_name("n")).collect()] == ["MARIA NUNEZ", "", None]
