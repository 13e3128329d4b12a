"""Rate reports that put the census population under other counts: the share of inhabitants
without health coverage, deaths per inhabitant (per jurisdiction, per age band and age
adjusted) and intensive-care facilities per inhabitant, per census year.

Both sides are summed to one row per year and jurisdiction (and age band) before they meet,
so every join here is between aggregates whose size is bounded by the grain, not the facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron import defaults
from padron.functions.columns import band_values, membership_flag


def _ratio(numerator: str, denominator: str, scale: float = 1.0) -> Column:
    """``numerator * scale / denominator`` as a double; null when the denominator is 0."""
    value = F.col(numerator).cast("double") * F.lit(scale) / F.col(denominator)
    return F.when(F.col(denominator) != F.lit(0), value)


def _names(provinces: DataFrame) -> DataFrame:
    return provinces.select(F.col("id").alias("provincia"), "nombre")


def _deaths_by_name(deaths: DataFrame, provinces: DataFrame, years: Sequence[int], **extra: str) -> DataFrame:
    """Deaths per year, jurisdiction name and further columns (``defunciones``). Summed by
    jurisdiction id first, so that only sums meet the names."""
    return (deaths.where(F.col("anio").isin(list(years)))
            .groupBy("anio", F.col("provincia_id").alias("provincia"),
                     *[F.col(column).alias(name) for name, column in extra.items()])
            .agg(F.sum("cantidad").alias("_defunciones"))
            .join(_names(provinces), "provincia", "inner")
            .groupBy("anio", "nombre", *extra)
            .agg(F.sum("_defunciones").cast("bigint").alias("defunciones")))


def _census_by_name(census: DataFrame, provinces: DataFrame, years: Sequence[int]) -> DataFrame:
    """Inhabitants per year and jurisdiction name (``habitantes``), every id of a name included."""
    return (census.where(F.col("anio").isin(list(years)))
            .groupBy("anio", "provincia").agg(F.sum("cantidad").alias("_habitantes"))
            .join(_names(provinces), "provincia", "inner")
            .groupBy("anio", "nombre").agg(F.sum("_habitantes").cast("bigint").alias("habitantes")))


def _none_is_zero(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0).cast("bigint")).alias(column)


def _census_by_band(census: DataFrame, years: Sequence[int], edges: Sequence[int],
                    bands: Sequence[str]) -> DataFrame:
    """Inhabitants per year, jurisdiction id and age band (``_habitantes``); ages outside
    every band are left out."""
    return (census.where(F.col("anio").isin(list(years)))
            .select("anio", "provincia", "cantidad",
                    band_values("edad", edges, bands).alias("Rango_etario"))
            .where(F.col("Rango_etario").isNotNull())
            .groupBy("anio", "provincia", "Rango_etario")
            .agg(F.sum("cantidad").alias("_habitantes")))


def coverage_share_by_province(census: DataFrame, provinces: DataFrame,
                               covered: Sequence[str] = defaults.COVERED_LABELS) -> DataFrame:
    """Inhabitants, inhabitants without coverage and their share per census year and
    jurisdiction name (``anio, nombre, habitantes, sin_cobertura,
    proporcion_sin_cobertura``), ordered by year and name.

    The census is summed per year, jurisdiction and coverage flag first; only those sums
    meet the jurisdiction names.
    """
    return _ordered(_coverage_share(census, provinces, covered, {}), ["anio", "nombre"])


def coverage_share_by_age_band(census: DataFrame, provinces: DataFrame,
                               covered: Sequence[str] = defaults.COVERED_LABELS,
                               edges: Sequence[int] = defaults.AGE_BAND_EDGES,
                               bands: Sequence[str] = defaults.AGE_BAND_LABELS) -> DataFrame:
    """The coverage share per census year, jurisdiction name and age band (``anio, nombre,
    Rango_etario, habitantes, sin_cobertura, proporcion_sin_cobertura``), ordered by year,
    name and band: which ages go without coverage, as a share rather than a count."""
    extra = {"Rango_etario": band_values("edad", edges, bands)}
    return _ordered(_coverage_share(census, provinces, covered, extra),
                    ["anio", "nombre", "Rango_etario"])


def coverage_share_change(census: DataFrame, provinces: DataFrame,
                          years: Sequence[int] = defaults.CENSUS_YEARS,
                          covered: Sequence[str] = defaults.COVERED_LABELS) -> DataFrame:
    """Share of inhabitants without coverage in the two census years per jurisdiction name
    and its change (``nombre, proporcion_sin_cobertura_<first>,
    proporcion_sin_cobertura_<second>, cambio``), largest rise first, then by name.

    The year filter passes below the sheet windows to the census scan; the pivot runs over
    one row per year and jurisdiction, so the census is flattened once.
    """
    first, second = years
    shares = _coverage_share(census.where(F.col("anio").isin(list(years))), provinces,
                             covered, {})

    def share_in(year: int) -> Column:
        return F.max(F.when(F.col("anio") == F.lit(year), F.col("proporcion_sin_cobertura")))

    before, after = (f"proporcion_sin_cobertura_{year}" for year in years)
    return (shares.groupBy("nombre")
            .agg(share_in(first).alias(before), share_in(second).alias(after))
            .withColumn("cambio", F.col(after) - F.col(before))
            .orderBy(F.desc_nulls_last("cambio"), F.asc_nulls_last("nombre")))


def _ordered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.orderBy(*[F.asc_nulls_last(key) for key in keys])


def _coverage_share(census: DataFrame, provinces: DataFrame, covered: Sequence[str],
                    extra: dict[str, Column]) -> DataFrame:
    # ``extra`` names further census expressions that split the year and jurisdiction.
    flagged = (census.groupBy("anio", "provincia",
                              *[column.alias(name) for name, column in extra.items()],
                              membership_flag("cobertura_medica", covered).alias("_cubierto"))
               .agg(F.sum("cantidad").alias("_cantidad")))
    rows = flagged.join(_names(provinces), "provincia", "inner")
    uncovered = F.when(~F.col("_cubierto"), F.col("_cantidad")).otherwise(F.lit(0))
    return (rows.groupBy("anio", "nombre", *extra)
            .agg(F.sum("_cantidad").cast("bigint").alias("habitantes"),
                 F.sum(uncovered).cast("bigint").alias("sin_cobertura"))
            .withColumn("proporcion_sin_cobertura", _ratio("sin_cobertura", "habitantes")))


def death_rate_by_province(deaths: DataFrame, census: DataFrame, provinces: DataFrame,
                           years: Sequence[int] = defaults.CENSUS_YEARS,
                           per: int = defaults.RATE_BASE) -> DataFrame:
    """Deaths per ``per`` inhabitants of the census, per census year and jurisdiction name
    (``anio, nombre, defunciones, habitantes, tasa``), ordered by year and name.

    ``deaths`` holds every recorded death once (``anio, provincia_id, grupo_edad,
    cantidad``). Each jurisdiction of the census has a row; without deaths it shows 0.
    """
    died = _deaths_by_name(deaths, provinces, years)
    return (_census_by_name(census, provinces, years).join(died, ["anio", "nombre"], "left")
            .select("anio", "nombre", _none_is_zero("defunciones"), "habitantes")
            .withColumn("tasa", _ratio("defunciones", "habitantes", float(per)))
            .orderBy(F.asc_nulls_last("anio"), F.asc_nulls_last("nombre")))


def death_rate_by_category(deaths: DataFrame, census: DataFrame, provinces: DataFrame,
                           years: Sequence[int] = defaults.CENSUS_YEARS,
                           per: int = defaults.RATE_BASE) -> DataFrame:
    """Deaths of the curated facts per ``per`` inhabitants per census year, jurisdiction name
    and cause category (``anio, nombre, categoria_defuncion, defunciones, habitantes,
    tasa``), ordered by year, name and category; a null category is a group of its own.

    The population is that of the whole jurisdiction name, whichever of its ids have deaths
    in the category. A jurisdiction needs both counts in the year.
    """
    died = _deaths_by_name(deaths, provinces, years, categoria_defuncion="categoria_defuncion")
    return (died.join(_census_by_name(census, provinces, years), ["anio", "nombre"], "inner")
            .select("anio", "nombre", "categoria_defuncion", "defunciones", "habitantes")
            .withColumn("tasa", _ratio("defunciones", "habitantes", float(per)))
            .orderBy(F.asc_nulls_last("anio"), F.asc_nulls_last("nombre"),
                     F.asc_nulls_last("categoria_defuncion")))


def icu_per_inhabitant(icu: DataFrame, census: DataFrame, provinces: DataFrame,
                       year: int = max(defaults.CENSUS_YEARS),
                       per: int = defaults.RATE_BASE) -> DataFrame:
    """Intensive-care facilities per ``per`` inhabitants, per jurisdiction name and funding
    label (``provincia, financiamiento, cantidad, anio_censo, habitantes, tasa``), ordered by
    name and label.

    ``icu`` is the intensive-care report (``provincia, financiamiento, cantidad``). The
    population is that of census ``year``, by default the later of the compared census
    years. Every row of the report stays; a jurisdiction without census count in that year
    has null population and rate. The year filter reaches the census sheets before they are
    flattened, so only that year's workbooks are processed.
    """
    population = (census.where(F.col("anio") == F.lit(year))
                  .groupBy("anio", "provincia")
                  .agg(F.sum("cantidad").alias("_habitantes"))
                  .join(_names(provinces), "provincia", "inner")
                  .groupBy(F.col("nombre").alias("provincia"))
                  .agg(F.max("anio").alias("anio_censo"),
                       F.sum("_habitantes").cast("bigint").alias("habitantes")))
    return (icu.join(population, "provincia", "left")
            .select("provincia", "financiamiento", "cantidad", "anio_censo", "habitantes",
                    _ratio("cantidad", "habitantes", float(per)).alias("tasa"))
            .orderBy(F.asc_nulls_last("provincia"), F.asc_nulls_last("financiamiento")))


def death_rate_by_age_band(deaths: DataFrame, census: DataFrame, provinces: DataFrame,
                           years: Sequence[int] = defaults.CENSUS_YEARS,
                           per: int = defaults.RATE_BASE,
                           edges: Sequence[int] = defaults.AGE_BAND_EDGES,
                           bands: Sequence[str] = defaults.AGE_BAND_LABELS) -> DataFrame:
    """Deaths per ``per`` inhabitants per census year, jurisdiction name and age band
    (``anio, nombre, Rango_etario, defunciones, habitantes, tasa``), ordered by year, name
    and band.

    ``deaths`` holds every recorded death once. The census ages are banded with the labels
    the death records use for their age groups, so the two meet on equal labels. Each band
    with inhabitants has a row, with 0 deaths if there are none; deaths of an unspecified or
    null age group have no band and are left out.
    """
    died = _deaths_by_name(deaths, provinces, years, Rango_etario="grupo_edad")
    living = (_census_by_band(census, years, edges, bands)
              .join(_names(provinces), "provincia", "inner")
              .groupBy("anio", "nombre", "Rango_etario")
              .agg(F.sum("_habitantes").cast("bigint").alias("habitantes")))
    return (living.join(died, ["anio", "nombre", "Rango_etario"], "left")
            .select("anio", "nombre", "Rango_etario", _none_is_zero("defunciones"), "habitantes")
            .withColumn("tasa", _ratio("defunciones", "habitantes", float(per)))
            .orderBy(F.asc_nulls_last("anio"), F.asc_nulls_last("nombre"),
                     F.asc_nulls_last("Rango_etario")))


def age_adjusted_death_rate(deaths: DataFrame, census: DataFrame, provinces: DataFrame,
                            years: Sequence[int] = defaults.CENSUS_YEARS,
                            per: int = defaults.RATE_BASE,
                            edges: Sequence[int] = defaults.AGE_BAND_EDGES,
                            bands: Sequence[str] = defaults.AGE_BAND_LABELS) -> DataFrame:
    """Crude and age-adjusted deaths per ``per`` inhabitants per census year and
    jurisdiction name (``anio, nombre, defunciones, habitantes, tasa_bruta,
    tasa_ajustada``), ordered by year and name.

    The adjusted rate is directly standardised: each age band's rate of the jurisdiction is
    weighted by that band's share of the whole census population of the year (every
    jurisdiction, ages in a band), so jurisdictions with older or younger populations can be
    compared. Bands are those of ``death_rate_by_age_band``: a band without deaths counts with
    its inhabitants and a rate of 0. The adjusted rate is rounded to 6 decimals.

    The weights come from windows over the census summed per year, jurisdiction and band,
    partitioned by year and band, so the census is flattened once and every window group is
    bounded by the number of jurisdictions.
    """
    weighted = _census_by_band(census, years, edges, bands).select(
        "*",
        F.sum("_habitantes").over(Window.partitionBy("anio", "Rango_etario")).alias("_banda"),
        F.sum("_habitantes").over(Window.partitionBy("anio")).alias("_total"))
    died = _deaths_by_name(deaths, provinces, years, Rango_etario="grupo_edad")
    per_band = (weighted.join(_names(provinces), "provincia", "inner")
                .groupBy("anio", "nombre", "Rango_etario")
                .agg(F.sum("_habitantes").alias("_habitantes"),
                     F.max("_banda").alias("_banda"), F.max("_total").alias("_total"))
                .join(died, ["anio", "nombre", "Rango_etario"], "left")
                .withColumn("_defunciones", _none_is_zero("defunciones")))
    band_rate = _ratio("_defunciones", "_habitantes") * _ratio("_banda", "_total")
    return (per_band.groupBy("anio", "nombre")
            .agg(F.sum("_defunciones").cast("bigint").alias("defunciones"),
                 F.sum("_habitantes").cast("bigint").alias("habitantes"),
                 F.sum(band_rate).alias("_ajustada"))
            .select("anio", "nombre", "defunciones", "habitantes",
                    _ratio("defunciones", "habitantes", float(per)).alias("tasa_bruta"),
                    F.round(F.col("_ajustada") * F.lit(float(per)), 6).alias("tasa_ajustada"))
            .orderBy(F.asc_nulls_last("anio"), F.asc_nulls_last("nombre")))


def coverage_change_decomposition(census: DataFrame, years: Sequence[int] = defaults.CENSUS_YEARS,
                                  covered: Sequence[str] = defaults.COVERED_LABELS,
                                  edges: Sequence[int] = defaults.AGE_BAND_EDGES,
                                  bands: Sequence[str] = defaults.AGE_BAND_LABELS) -> DataFrame:
    """Each jurisdiction's change in the uncovered share, split into a coverage and an ageing effect.

    ``provincia, sin_cobertura_<first>, sin_cobertura_<second>, efecto_cobertura, efecto_edad``, in
    percent and percentage points with 6 decimals, for jurisdictions with inhabitants in both years.
    The coverage effect is the change of each age band's uncovered share, weighted by the band's mean
    share of the population; the age effect is the reverse. Together they are the whole change. A band
    that is empty in one year takes its uncovered share from the other.
    """
    first, second = years
    flag = membership_flag("cobertura_medica", covered)
    count = lambda year, rows: F.coalesce(F.sum(F.when((F.col("anio") == F.lit(year)) & rows, F.col("cantidad"))), F.lit(0))
    by_band = (census.where(F.col("anio").isin([first, second]))
               .groupBy("provincia", band_values("edad", edges, bands).alias("_band"))
               .agg(*[count(year, rows).alias(f"{name}{k}") for k, year in enumerate(years)
                      for name, rows in (("_n", F.lit(True)), ("_without", ~flag))]))
    whole = Window.partitionBy("provincia")  # one row per age band
    shares = by_band.select(
        "provincia", *[F.sum(f"_n{k}").over(whole).alias(f"_all{k}") for k in (0, 1)],
        *[_ratio(f"_without{k}", f"_n{k}").alias(f"_own{k}") for k in (0, 1)], "_n0", "_n1").where(
            "_all0 > 0 and _all1 > 0 and _n0 + _n1 > 0")
    u0, u1 = F.coalesce("_own0", "_own1"), F.coalesce("_own1", "_own0")
    p0, p1 = F.col("_n0") / F.col("_all0"), F.col("_n1") / F.col("_all1")
    percent = lambda value, name: F.round(F.sum(value) * 100, 6).alias(name)
    return (shares.groupBy("provincia")
            .agg(percent(p0 * u0, f"sin_cobertura_{first}"), percent(p1 * u1, f"sin_cobertura_{second}"),
                 percent((u1 - u0) * (p0 + p1) / 2, "efecto_cobertura"),
                 percent((p1 - p0) * (u0 + u1) / 2, "efecto_edad"))
            .orderBy("provincia"))
