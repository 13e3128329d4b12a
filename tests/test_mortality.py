"""Life expectancy, ill-defined deaths and proposed categories, on rows small enough to work out by hand and
against plain Python. All counts are made up for the tests."""

import math
import os
from collections import Counter, defaultdict

import pytest

from padron import defaults, run, schemas
from padron.plans import deaths

BANDS = defaults.AGE_BAND_LABELS


def records(spark, rows):
    return spark.createDataFrame([(y, p, "x", code, None, sex, band, n) for y, p, code, sex, band, n in rows], schemas.DEATH_RECORDS)


def listed(spark, rows):
    return spark.createDataFrame(rows, schemas.CAUSE_CATEGORIES)


def expectancy(rates):
    """Mean age at death by adding up survivors in small steps."""
    step, alive, total, age = 0.01, 1.0, 0.0, 0.0
    while alive > 1e-9:
        rate = rates[sum(age >= edge - 1e-6 for edge in defaults.AGE_BAND_EDGES)]
        after = alive * math.exp(-rate * step)
        total, alive, age = total + (alive + after) / 2 * step, after, age + step
    return total


def test_redistribution_keeps_the_totals_of_the_given_tables(spark, medium_dir):
    totals = defaultdict(lambda: [0, 0])
    for r in run.ill_defined_deaths_redistributed(spark, medium_dir).collect():
        totals[r.anio, r.provincia_id][0] += r.registradas
        totals[r.anio, r.provincia_id][1] += r.estimadas
    assert totals and all(a == pytest.approx(b) for a, b in totals.values())


def propose(code, pairs):
    """The category by trying every listed code."""
    plain = lambda x: x.strip().upper()
    code, pairs = plain(code), {(plain(a), b) for a, b in pairs if a is not None and b is not None}
    near = lambda a: (a == code, len(os.path.commonprefix([a, code])))
    best = max(map(near, {a for a, _ in pairs}), default=(False, 0))
    if best == (False, 0):
        return None, None
    votes = Counter(b for a, b in pairs if near(a) == best)
    return min(votes, key=lambda b: (-votes[b], b)), code[:best[1]]
