"""Facilities that the registry probably holds twice, under different ids.

Two entries match when they lie in the same department at the same address and their names differ by
a few characters. Names are compared only if they share a part: a name cut into one part more than
the changes allowed keeps at least one part whole, at most that many places away. So a crowded address
costs rows in proportion to its names, and only names with a common part meet.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from padron import defaults
from padron.functions.columns import membership_flag
from padron.operators.links import linked_groups

# The text function runs on the executors; ship this module's code with it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PLACE = ["provincia_id", "departamento_id", "address"]


def comparable(text: str | None) -> str | None:
    """A text without accents, upper case and superfluous white space; null if nothing is left."""
    if text is None:
        return None
    plain = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return " ".join(plain.lower().split()) or None


@F.pandas_udf(StringType())
def comparable_text(texts: pd.Series) -> pd.Series:
    return texts.map(comparable, na_action="ignore")


def _part(name: Column, length: Column, number: Column, shift: Column, max_changes: int) -> Column:
    """The characters of ``name`` where part ``number`` of a name of ``length`` lies, moved by ``shift``."""
    border = lambda k: F.floor(k * length / (max_changes + 1)).cast("int")
    first = border(number) + shift
    size = border(number + 1) - border(number)
    inside = (first >= 0) & (first + size <= F.length(name))
    return F.when(inside, F.struct(length.cast("int").alias("length"), number.cast("int").alias("number"),
                                   F.substring(name, first + 1, size).alias("part")))


def names_alike(names: DataFrame, max_changes: int) -> DataFrame:
    """Pairs of names of one place, ``name_a <= name_b``, that differ by at most ``max_changes``
    insertions, deletions or replacements (``changes``). Equal names are a pair too."""
    name, size, numbers = F.col("name"), F.length("name"), F.sequence(F.lit(0), F.lit(max_changes))
    own = F.transform(numbers, lambda i: _part(name, size, i, F.lit(0), max_changes))
    shifts = F.sequence(F.lit(-max_changes), F.lit(max_changes))
    lengths = F.sequence(F.greatest(size - max_changes, F.lit(1)), size)
    looked_for = F.flatten(F.flatten(F.transform(lengths, lambda n: F.transform(
        numbers, lambda i: F.transform(shifts, lambda s: _part(name, n, i, s, max_changes))))))
    parts = names.select(*PLACE, F.col("name").alias("shorter"), F.explode(own).alias("part"))
    wanted = (names.select(*PLACE, F.col("name").alias("longer"), F.explode(F.array_distinct(looked_for)).alias("part"))
              .where("part is not null"))
    met = (parts.join(wanted, [*PLACE, "part"])
           .select(*PLACE, F.least("shorter", "longer").alias("name_a"), F.greatest("shorter", "longer").alias("name_b"))
           .distinct())
    return (met.withColumn("changes", F.levenshtein("name_a", "name_b", max_changes))
            .where("changes >= 0"))


def facility_duplicate_candidates(registry: DataFrame, max_changes: int = defaults.MAX_NAME_CHANGES) -> DataFrame:
    """Pairs of facility ids that probably stand for one establishment: ``id_a, id_b, cambios``.

    Entries match in jurisdiction, department and address, and in name but for ``max_changes``
    characters; case, accents and superfluous spaces make no difference. An entry that lacks one of the
    four matches nothing. ``cambios`` is the fewest changes among a pair's matching entries.
    """
    entries = (registry.select("provincia_id", "departamento_id", comparable_text("domicilio").alias("address"),
                               comparable_text("establecimiento_nombre").alias("name"),
                               F.col("establecimiento_id").alias("id"))
               .dropna().distinct())
    # Most addresses hold one facility and need no comparison of names.
    shared = entries.groupBy(*PLACE).agg(F.min("id").alias("_first"), F.max("id").alias("_last")).where("_first < _last")
    entries = entries.join(shared, PLACE, "left_semi")
    alike = names_alike(entries.select(*PLACE, "name").distinct(), max_changes)
    side = lambda x: entries.select(*PLACE, F.col("name").alias(f"name_{x}"), F.col("id").alias(f"_{x}"))
    return (alike.join(side("a"), [*PLACE, "name_a"]).join(side("b"), [*PLACE, "name_b"]).where("_a != _b")
            .groupBy(F.least("_a", "_b").alias("id_a"), F.greatest("_a", "_b").alias("id_b"))
            .agg(F.min("changes").cast("int").alias("cambios")))


def establishments(registry: DataFrame, max_changes: int = defaults.MAX_NAME_CHANGES) -> DataFrame:
    """``establecimiento_id, id``: the establishment that each facility id stands for, named by its smallest id.

    Ids that a chain of probable duplicates links stand for one establishment.
    """
    groups = linked_groups(facility_duplicate_candidates(registry, max_changes), "id_a", "id_b")
    ids = registry.select("establecimiento_id").distinct()
    return (ids.join(groups, ids["establecimiento_id"] == groups["member"], "left")
            .select("establecimiento_id", F.coalesce("first", "establecimiento_id").cast("bigint").alias("id")))


def consolidated_register(registry: DataFrame, members: DataFrame,
                          public_origins: Sequence[str] = defaults.PUBLIC_ORIGINS,
                          icu_types: Sequence[str] = defaults.ICU_TYPES) -> DataFrame:
    """The registry with one row per establishment: ``id, ids, filas, provincia_id, es_publico, terapia_intensiva``.

    ``members`` comes from ``establishments``. ``ids`` and ``filas`` count the facility ids and registry
    rows merged. The jurisdiction is the one on most of the distinct rows, the smallest among equals. An
    establishment is public, or has intensive care, if one of its rows says so.
    """
    flags = {"es_publico": membership_flag("origen_financiamiento", public_origins),
             "terapia_intensiva": membership_flag("tipologia_nombre", icu_types)}
    any_of = [F.bool_or(name).alias(name) for name in flags]
    per_id = (registry.groupBy(*registry.columns).agg(F.count("*").alias("filas")).withColumns(flags)
              .groupBy("establecimiento_id", "provincia_id")
              .agg(F.sum("filas").alias("filas"), F.count("*").alias("distinct"), *any_of))
    most = F.max(F.when(F.col("provincia_id").isNotNull(), F.struct("distinct", (-F.col("provincia_id")).alias("order"), "provincia_id")))
    merged = (per_id.join(members, "establecimiento_id").groupBy("id", "provincia_id")
              .agg(F.sum("filas").alias("filas"), F.sum("distinct").alias("distinct"), *any_of)
              .groupBy("id").agg(F.sum("filas").alias("filas"), most["provincia_id"].cast("int").alias("provincia_id"), *any_of))
    return (members.groupBy("id").agg(F.count("*").alias("ids")).join(merged, "id")
            .select("id", "ids", "filas", "provincia_id", *flags).orderBy("id"))
