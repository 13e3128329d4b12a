"""Reference SQL (DuckDB dialect) stating what the rate reports return, over the raw tables
registered as views under their own names. The tests compare the Spark plans with them."""

from padron.plans.census_sql import CENSUS_STEPS
from padron.plans.deaths_sql import DEATH_STEPS
from padron.plans.facilities_sql import facility_steps

# Share of inhabitants without coverage per census year and jurisdiction name.
COVERAGE_SHARE_BY_PROVINCE = CENSUS_STEPS + """
, flagged AS (
    SELECT c.anio, p.nombre, c.cantidad,
           coalesce(c.cobertura_medica IN ('Obra social o prepaga (incluye PAMI)',
                                           'Programas o planes estatales de salud'), false)
               AS cubierto
    FROM census_table c JOIN death_provinces p ON c.provincia = p.id
), totals AS (
    SELECT anio, nombre, CAST(sum(cantidad) AS BIGINT) AS habitantes,
           CAST(sum(CASE WHEN NOT cubierto THEN cantidad ELSE 0 END) AS BIGINT) AS sin_cobertura
    FROM flagged GROUP BY anio, nombre
)
SELECT anio, nombre, habitantes, sin_cobertura,
       CASE WHEN habitantes <> 0 THEN CAST(sin_cobertura AS DOUBLE) * 1.0 / habitantes END
           AS proporcion_sin_cobertura
FROM totals ORDER BY anio, nombre
"""

# Inhabitants, inhabitants without coverage and their share per census year, jurisdiction
# name and age band.
COVERAGE_SHARE_BY_AGE_BAND = CENSUS_STEPS + """
, flagged AS (
    SELECT c.anio, p.nombre,
           CASE WHEN c.edad < 15 THEN '0 a 14'
                WHEN c.edad < 35 THEN '15 a 34'
                WHEN c.edad < 55 THEN '35 a 54'
                WHEN c.edad < 75 THEN '55 a 74'
                WHEN c.edad >= 75 THEN '75 o más' END AS Rango_etario,
           c.cantidad,
           coalesce(c.cobertura_medica IN ('Obra social o prepaga (incluye PAMI)',
                                           'Programas o planes estatales de salud'), false)
               AS cubierto
    FROM census_table c JOIN death_provinces p ON c.provincia = p.id
), totals AS (
    SELECT anio, nombre, Rango_etario, CAST(sum(cantidad) AS BIGINT) AS habitantes,
           CAST(sum(CASE WHEN NOT cubierto THEN cantidad ELSE 0 END) AS BIGINT) AS sin_cobertura
    FROM flagged GROUP BY anio, nombre, Rango_etario
)
SELECT anio, nombre, Rango_etario, habitantes, sin_cobertura,
       CASE WHEN habitantes <> 0 THEN CAST(sin_cobertura AS DOUBLE) * 1.0 / habitantes END
           AS proporcion_sin_cobertura
FROM totals ORDER BY anio, nombre, Rango_etario
"""

# Share of inhabitants without coverage in 2010 and 2022 per jurisdiction name, and its change.
COVERAGE_SHARE_CHANGE = CENSUS_STEPS + """
, flagged AS (
    SELECT c.anio, p.nombre, c.cantidad,
           coalesce(c.cobertura_medica IN ('Obra social o prepaga (incluye PAMI)',
                                           'Programas o planes estatales de salud'), false)
               AS cubierto
    FROM census_table c JOIN death_provinces p ON c.provincia = p.id
    WHERE c.anio IN (2010, 2022)
), totals AS (
    SELECT anio, nombre, CAST(sum(cantidad) AS BIGINT) AS habitantes,
           CAST(sum(CASE WHEN NOT cubierto THEN cantidad ELSE 0 END) AS BIGINT) AS sin_cobertura
    FROM flagged GROUP BY anio, nombre
), shares AS (
    SELECT anio, nombre,
           CASE WHEN habitantes <> 0 THEN CAST(sin_cobertura AS DOUBLE) * 1.0 / habitantes END
               AS proporcion
    FROM totals
), wide AS (
    SELECT nombre,
           max(CASE WHEN anio = 2010 THEN proporcion END) AS proporcion_sin_cobertura_2010,
           max(CASE WHEN anio = 2022 THEN proporcion END) AS proporcion_sin_cobertura_2022
    FROM shares GROUP BY nombre
)
SELECT nombre, proporcion_sin_cobertura_2010, proporcion_sin_cobertura_2022,
       proporcion_sin_cobertura_2022 - proporcion_sin_cobertura_2010 AS cambio
FROM wide ORDER BY cambio DESC NULLS LAST, nombre
"""

# Intensive-care facilities per 100,000 inhabitants of the 2022 census, per jurisdiction
# name and funding label; the facility steps continue the census steps' WITH list.
ICU_PER_INHABITANT = CENSUS_STEPS + ", " + facility_steps(True).strip().removeprefix("WITH") + """
, living_latest AS (
    SELECT p.nombre AS provincia, max(c.anio) AS anio_censo,
           CAST(sum(c.cantidad) AS BIGINT) AS habitantes
    FROM census_table c JOIN death_provinces p ON c.provincia = p.id
    WHERE c.anio = 2022
    GROUP BY p.nombre
)
SELECT i.provincia, i.financiamiento, i.cantidad, l.anio_censo, l.habitantes,
       CASE WHEN l.habitantes <> 0 THEN CAST(i.cantidad AS DOUBLE) * 100000.0 / l.habitantes END
           AS tasa
FROM icu i LEFT JOIN living_latest l ON l.provincia = i.provincia
ORDER BY i.provincia, i.financiamiento
"""
