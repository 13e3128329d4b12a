"""Reports that put the yearly population estimates under death counts: death rates of every year,
deaths above those expected, and a health profile of each jurisdiction.

Jurisdictions meet by id and age bands by their exact label. Both sides are summed to one row per
year, jurisdiction and band before they meet, so every join is between small aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron import defaults
from padron.functions.columns import band_values, membership_flag

ROW = ["anio", "provincia_id"]


def population_by_band(estimates: DataFrame) -> DataFrame:
    """Inhabitants of all zones together: ``anio, provincia_id, grupo_edad, habitantes``."""
    return (estimates.groupBy(*ROW, "grupo_edad")
            .agg(F.sum("habitantes").cast("bigint").alias("habitantes")))


def deaths_by_band(raw: DataFrame) -> DataFrame:
    """Every recorded death by residence: ``anio, provincia_id, grupo_edad, defunciones``; a null
    count adds nothing."""
    return (raw.groupBy("anio", F.col("jurisdiccion_de_residencia_id").alias("provincia_id"), "grupo_edad")
            .agg(F.coalesce(F.sum("cantidad"), F.lit(0)).cast("bigint").alias("defunciones")))


def _or_zero(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0).cast("bigint"))


def standard_shares(population: DataFrame, year: int) -> DataFrame:
    """Share of each inhabited age band in the whole population of ``year``, and the number of such
    bands: ``grupo_edad, _share, _bands``."""
    bands = (population.where(F.col("anio") == F.lit(year)).groupBy("grupo_edad")
             .agg(F.sum("habitantes").alias("_n")).where("_n > 0"))
    whole = Window.partitionBy()  # one row per age band
    return bands.select("grupo_edad", (F.col("_n") / F.sum("_n").over(whole)).alias("_share"),
                        F.count(F.lit(1)).over(whole).alias("_bands"))


def yearly_death_rates(population: DataFrame, deaths: DataFrame, standard_year: int = defaults.STANDARD_YEAR,
                       per: int = defaults.RATE_BASE) -> DataFrame:
    """Crude and age-adjusted deaths per ``per`` inhabitants for every year and jurisdiction.

    ``anio, provincia_id, habitantes, defunciones, tasa_bruta, tasa_ajustada``, for each year and
    jurisdiction with inhabitants. The adjusted rate weights each band's rate by its share in the
    population of ``standard_year``, the same weights for all rows, so years can be compared. It is
    null where a band with a share has no inhabitants. Deaths of unknown age enter the crude rate only.
    """
    by_band = (population.join(deaths, [*ROW, "grupo_edad"], "left")
               .join(standard_shares(population, standard_year), "grupo_edad", "left"))
    inhabited = F.col("habitantes") > 0
    rate = _or_zero("defunciones") * F.lit(float(per)) / F.col("habitantes")
    rows = (by_band.groupBy(*ROW)
            .agg(F.sum("habitantes").alias("habitantes"),
                 F.sum(F.when(inhabited, rate * F.col("_share"))).alias("_adjusted"),
                 F.count_if(inhabited & F.col("_share").isNotNull()).alias("_found"),
                 F.max("_bands").alias("_bands"))
            .where("habitantes > 0"))
    died = deaths.groupBy(*ROW).agg(F.sum("defunciones").alias("defunciones"))
    return (rows.join(died, ROW, "left")
            .select(*ROW, "habitantes", _or_zero("defunciones").alias("defunciones"),
                    (_or_zero("defunciones") * F.lit(float(per)) / F.col("habitantes")).alias("tasa_bruta"),
                    F.when(F.col("_found") == F.col("_bands"), F.col("_adjusted")).alias("tasa_ajustada"))
            .orderBy(*ROW))


def excess_deaths(population: DataFrame, deaths: DataFrame,
                  baseline_years: Sequence[int] = defaults.BASELINE_YEARS,
                  years: Sequence[int] = defaults.EXCESS_YEARS) -> DataFrame:
    """Deaths of ``years`` against those expected from the death rates by age of ``baseline_years``.

    ``anio, provincia_id, observadas, esperadas, exceso, razon``, for each year and jurisdiction with
    inhabitants. A band's baseline rate pools the deaths and the inhabitants of all baseline years. A
    band without inhabitants in those years has no rate, so a row that needs it has no expected deaths.
    Deaths of unknown age are left out on both sides.
    """
    known = deaths.join(population.select("grupo_edad").distinct(), "grupo_edad", "left_semi")
    place = ["provincia_id", "grupo_edad"]
    pooled = lambda frame, value: (frame.where(F.col("anio").isin(list(baseline_years)))
                                   .groupBy(*place).agg(F.sum(value).alias(value)))
    rates = (pooled(population, "habitantes").where("habitantes > 0").join(pooled(known, "defunciones"), place, "left")
             .select(*place, (_or_zero("defunciones") / F.col("habitantes")).alias("_rate")))
    expected = (population.where(F.col("anio").isin(list(years)) & (F.col("habitantes") > 0))
                .join(rates, place, "left").groupBy(*ROW)
                .agg(F.sum(F.col("_rate") * F.col("habitantes")).alias("_expected"),
                     F.count_if(F.col("_rate").isNull()).alias("_unknown")))
    observed = known.groupBy(*ROW).agg(F.sum("defunciones").alias("defunciones"))
    return (expected.join(observed, ROW, "left")
            .select(*ROW, _or_zero("defunciones").alias("observadas"),
                    F.when(F.col("_unknown") == 0, F.col("_expected")).alias("esperadas"))
            .select("*", F.round(F.col("observadas") - F.col("esperadas"), 3).alias("exceso"),
                    F.when(F.col("esperadas") > 0, F.col("observadas") / F.col("esperadas")).alias("razon"))
            .orderBy(*ROW))


def jurisdiction_health_profile(rates: DataFrame, census: DataFrame, registry: DataFrame,
                                year: int = max(defaults.CENSUS_YEARS), per: int = defaults.RATE_BASE,
                                covered: Sequence[str] = defaults.COVERED_LABELS,
                                icu_types: Sequence[str] = defaults.ICU_TYPES) -> DataFrame:
    """Coverage, intensive care and mortality of each jurisdiction side by side, for one year.

    ``provincia_id, habitantes, proporcion_sin_cobertura, establecimientos_uti, uti_por_100mil,
    tasa_ajustada``. ``rates`` are yearly death rates and ``registry`` the facility registry, in which a
    facility entered several times in one jurisdiction counts once.
    """
    flag = membership_flag("cobertura_medica", covered)
    uncovered = (census.where(F.col("anio") == F.lit(year)).groupBy(F.col("provincia").alias("provincia_id"))
                 .agg(F.sum("cantidad").alias("_all"), F.sum(F.when(~flag, F.col("cantidad"))).alias("_without"))
                 .select("provincia_id", F.when(F.col("_all") > 0, _or_zero("_without") / F.col("_all"))
                         .alias("proporcion_sin_cobertura")))
    icu = (registry.where(membership_flag("tipologia_nombre", icu_types))
           .select("provincia_id", "establecimiento_id").distinct()
           .groupBy("provincia_id").agg(F.count("establecimiento_id").alias("_icu")))
    return (rates.where(F.col("anio") == F.lit(year)).join(uncovered, "provincia_id", "left")
            .join(icu, "provincia_id", "left")
            .select("provincia_id", "habitantes", "proporcion_sin_cobertura",
                    _or_zero("_icu").alias("establecimientos_uti"),
                    (_or_zero("_icu") * F.lit(float(per)) / F.col("habitantes")).alias("uti_por_100mil"), "tasa_ajustada")
            .orderBy("provincia_id"))


def uncovered_between_censuses(population: DataFrame, census: DataFrame,
                               years: Sequence[int] = defaults.CENSUS_YEARS,
                               covered: Sequence[str] = defaults.COVERED_LABELS,
                               edges: Sequence[int] = defaults.AGE_BAND_EDGES,
                               bands: Sequence[str] = defaults.AGE_BAND_LABELS) -> DataFrame:
    """Inhabitants without health coverage for every year from one census to the other.

    ``anio, provincia_id, grupo_edad, habitantes, proporcion_sin_cobertura, sin_cobertura``. The
    censuses give the share without coverage per jurisdiction and age band, years in between lie on the
    straight line through both, and the yearly population turns shares into people. Both are null where
    a census that the year needs counted nobody.
    """
    first, last = years
    counted = lambda year, kind: F.sum(F.when((F.col("anio") == year) & kind, F.col("cantidad")).otherwise(0))
    without = ~membership_flag("cobertura_medica", covered)
    shares = (census.where(F.col("anio").isin(list(years)))
              .groupBy(F.col("provincia").alias("provincia_id"), band_values("edad", edges, bands).alias("grupo_edad"))
              .agg(*(F.try_divide(counted(year, without), counted(year, F.lit(True))).alias(name)
                     for year, name in ((first, "_before"), (last, "_after")))))
    passed = (F.col("anio") - first) / F.lit(float(last - first))
    share = (F.when(F.col("anio") == first, F.col("_before")).when(F.col("anio") == last, F.col("_after"))
             .otherwise(F.col("_before") + (F.col("_after") - F.col("_before")) * passed))
    return (population.where(F.col("anio").between(first, last)).join(shares, ["provincia_id", "grupo_edad"], "left")
            .select(*ROW, "grupo_edad", "habitantes", share.alias("proporcion_sin_cobertura"))
            .withColumn("sin_cobertura", F.col("habitantes") * F.col("proporcion_sin_cobertura"))
            .orderBy(*ROW, "grupo_edad"))
