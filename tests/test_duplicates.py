"""Facilities registered twice: hand-worked entries, and pairs of names against all pairs. The names are
made up for the tests."""

import random

from padron import schemas
from padron.operators.links import linked_groups
from padron.plans import duplicates


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_comparable_text():
    assert duplicates.comparable("  CLÍNICA  \t Ñandú\n") == "clinica nandu"
    assert duplicates.comparable("é") == duplicates.comparable("É") == "e"
    assert duplicates.comparable(None) is duplicates.comparable(" ́ ") is None


def test_entries_match_in_place_and_almost_in_name(spark):
    entry = lambda i, name, address="Calle 1", place=(6, 7): (i, name, *place, "d", "l", address, None, None)
    rows = [entry(5, "Clínica San José"), entry(3, "CLINICA  san jose"), entry(3, "Clinica San Jse"), entry(3, "Clinica San Jse"),
            entry(9, "clinica sam josé i"), entry(10, "clinica san jose ii"), entry(11, "Clinica San Jose", "Calle 2"),
            entry(12, "Clinica San Jose", place=(6, 8)), entry(13, "Clinica San Jose", place=(6, None)), entry(14, None),
            entry(15, "  "), entry(16, "  "), entry(17, "Clinica San Jose", "calle 1 "), entry(20, "ab", "x"), entry(21, "cd", "x"),
            entry(22, "q", "x"), entry(23, "Clinica San Jose", None)]
    table = spark.createDataFrame(rows, schemas.HEALTH_FACILITIES)
    found = [tuple(r) for r in duplicates.facility_duplicate_candidates(table).collect()]
    names = {i: set() for i in (3, 5, 9, 10, 17)}
    for row in rows:
        if row[0] in names:
            names[row[0]].add(duplicates.comparable(row[1]))
    expected = {(a, b): min(distance(x, y) for x in names[a] for y in names[b]) for a in names for b in names if a < b}
    expected = {pair: n for pair, n in expected.items() if n <= 2} | {(20, 21): 2, (20, 22): 2, (21, 22): 2}
    assert {(a, b): n for a, b, n in found} == expected and len(found) == len(expected)
    assert duplicates.facility_duplicate_candidates(table.limit(0)).count() == 0
    assert all(n == 0 for *_, n in duplicates.facility_duplicate_candidates(table, 0).collect())


def test_names_alike_equals_all_pairs(spark):
    rng = random.Random(4)
    names = sorted({"".join(rng.choices("abñ ", k=rng.randint(1, 7))).strip() or "a" for _ in range(150)})
    table = spark.createDataFrame([(1, 1, "x", n) for n in names], "provincia_id int, departamento_id int, address string, name string")
    for most in (0, 1, 2, 3):
        found = {(r.name_a, r.name_b): r.changes for r in duplicates.names_alike(table, most).collect()}
        assert found == {(a, b): d for a in names for b in names if a <= b and (d := distance(a, b)) <= most}


def test_linked_groups_equal_a_plain_search(spark):
    rng = random.Random(7)
    pairs = [(k, k + 1) for k in range(100, 140)] + [(500, k) for k in range(501, 530)] + [(9, 9)]
    pairs += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    first = {x: x for pair in pairs for x in pair}
    for _ in first:
        for a, b in pairs:
            first[a] = first[b] = min(first[a], first[b])
    table = spark.createDataFrame(pairs, "a long, b long")
    linked = {x for a, b in pairs if a != b for x in (a, b)}
    rows = linked_groups(table, "a", "b").collect()
    assert len(rows) == len(linked) and dict(map(tuple, rows)) == {x: first[x] for x in linked}
    assert linked_groups(table.limit(0), "a", "b").count() == 0


def test_register_has_one_row_per_establishment(spark):
    icu = "Alto riesgo con terapia intensiva"
    entry = lambda i, name, place=6, origin=None, kind=None, address="Calle 1": (i, name, place, 7, "d", "l", address, origin, kind)
    rows = [entry(5, "Hospital abcdef"), entry(3, "Hospital abcd", kind=icu), entry(9, "Hospital abcdefgh", origin="Municipal"),
            entry(9, "Hospital abcdefgh", origin="Municipal"), entry(3, "x", 2), entry(3, "y", 2), entry(3, "z", 2), entry(3, "z", 2),
            entry(7, "Hospital abcd", None), entry(8, None, 10, kind=icu), entry(8, None, 2), entry(11, "Hospital abcd", address="Calle 2")]
    table = spark.createDataFrame(rows, schemas.HEALTH_FACILITIES)
    members = duplicates.establishments(table)
    assert dict(map(tuple, members.collect())) == {5: 3, 3: 3, 9: 3, 7: 7, 8: 8, 11: 11}
    found = [tuple(r) for r in duplicates.consolidated_register(table, members).collect()]
    assert found == [(3, 3, 8, 2, True, True), (7, 1, 1, None, False, False), (8, 1, 2, 2, False, True), (11, 1, 1, 6, False, False)]
