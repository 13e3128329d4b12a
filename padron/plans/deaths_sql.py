"""Reference SQL (DuckDB dialect) stating what the mortality plans and audits return.

Each constant is one statement over the raw tables registered as views under their own
names (``death_records``, ``cause_categories``). The tests compare the Spark plans with them.
"""

DEATH_STEPS = """
WITH undescribed AS (
    SELECT DISTINCT cie10_causa_id AS codigo FROM death_records
    WHERE cie10_clasificacion IS NULL
), deaths AS (
    SELECT d.anio,
           CAST(CASE WHEN d.jurisdiccion_de_residencia_id = 98 THEN 99
                     ELSE d.jurisdiccion_de_residencia_id END AS INTEGER) AS provincia_id,
           CASE WHEN d.cie10_causa_id IN (SELECT codigo FROM undescribed) THEN 'A00'
                ELSE d.cie10_causa_id END AS codigo_defuncion,
           c.categorias AS categoria_defuncion,
           d.Sexo AS sexo, d.grupo_edad, d.cantidad
    FROM death_records d JOIN cause_categories c ON d.cie10_causa_id = c.codigo_def
), causes AS (
    SELECT DISTINCT cie10_causa_id AS codigo,
           CASE WHEN length(cie10_clasificacion) > 1 AND starts_with(cie10_clasificacion, '"')
                 AND ends_with(cie10_clasificacion, '"')
                THEN substring(cie10_clasificacion, 2, length(cie10_clasificacion) - 2)
                ELSE cie10_clasificacion END AS clasificacion
    FROM death_records WHERE cie10_clasificacion IS NOT NULL
    UNION ALL
    SELECT 'A00', 'Sin Información'
), series AS (
    SELECT anio, categoria_defuncion, CAST(sum(cantidad) AS BIGINT) AS cantidad
    FROM deaths GROUP BY anio, categoria_defuncion
), ranked AS (
    SELECT categoria_defuncion, CAST(max(cantidad) AS BIGINT) AS peak,
           CAST(row_number() OVER (ORDER BY max(cantidad) DESC NULLS LAST,
                                   categoria_defuncion ASC NULLS LAST) AS INTEGER) AS rank
    FROM series GROUP BY categoria_defuncion
), tiers AS (
    SELECT *, CAST(CASE WHEN rank <= floor(count(*) OVER () / 2) THEN 1 ELSE 2 END AS INTEGER)
           AS tier
    FROM ranked
), periods AS (
    SELECT c.clasificacion AS clasificacion_defuncion,
           CAST(coalesce(sum(d.cantidad) FILTER (WHERE d.anio = 2010), 0) AS BIGINT) AS def_2010,
           CAST(coalesce(sum(d.cantidad) FILTER (WHERE d.anio = 2022), 0) AS BIGINT) AS def_2022
    FROM deaths d JOIN causes c ON d.codigo_defuncion = c.codigo
    WHERE d.anio IN (2010, 2022)
    GROUP BY c.clasificacion
)
"""

BUILD_DEATHS = DEATH_STEPS + """
SELECT anio, provincia_id, codigo_defuncion, categoria_defuncion, sexo, grupo_edad, cantidad
FROM deaths
"""

BUILD_CAUSES = DEATH_STEPS + """
SELECT codigo, clasificacion FROM causes ORDER BY codigo, clasificacion
"""

PROVINCES_FROM_DEATHS = """
SELECT DISTINCT CAST(jurisdiccion_de_residencia_id AS INTEGER) AS id,
       CASE WHEN length(jurisdicion_residencia_nombre) > 1
             AND starts_with(jurisdicion_residencia_nombre, '"')
             AND ends_with(jurisdicion_residencia_nombre, '"')
            THEN substring(jurisdicion_residencia_nombre, 2,
                           length(jurisdicion_residencia_nombre) - 2)
            ELSE jurisdicion_residencia_nombre END AS nombre
FROM death_records WHERE jurisdiccion_de_residencia_id <> 98
ORDER BY id, nombre
"""

DEATHS_BY_CAUSE_PERIODS = DEATH_STEPS + """
SELECT clasificacion_defuncion, def_2010, def_2022 FROM periods
"""

CAUSE_CHANGE = DEATH_STEPS + """
SELECT clasificacion_defuncion, def_2010, def_2022,
       CAST(def_2022 - def_2010 AS BIGINT) AS diferencia
FROM periods ORDER BY diferencia DESC, clasificacion_defuncion
"""

DEATHS_BY_CATEGORY_YEAR = DEATH_STEPS + """
SELECT anio, categoria_defuncion, cantidad FROM series ORDER BY cantidad DESC
"""

CATEGORY_PEAK_RANK = DEATH_STEPS + """
SELECT categoria_defuncion, peak, rank FROM ranked
"""

CATEGORY_TIERS = DEATH_STEPS + """
SELECT categoria_defuncion, peak, rank, tier FROM tiers
"""

TIER_SERIES = DEATH_STEPS + """
SELECT s.anio, s.categoria_defuncion, s.cantidad
FROM series s JOIN tiers t ON s.categoria_defuncion IS NOT DISTINCT FROM t.categoria_defuncion
WHERE t.tier = 1
ORDER BY s.categoria_defuncion, s.anio
"""

DEATH_CATEGORY_COUNT = DEATH_STEPS + """
SELECT CAST(count(*) AS BIGINT) AS n FROM (SELECT DISTINCT categoria_defuncion FROM deaths)
"""

DEATH_SERIES_BY_TIER = DEATH_STEPS + """
SELECT s.anio, s.categoria_defuncion, s.cantidad, t.rank, t.tier
FROM series s JOIN tiers t ON s.categoria_defuncion IS NOT DISTINCT FROM t.categoria_defuncion
"""

UNDESCRIBED_CAUSE_CODES = """
SELECT cie10_causa_id AS codigo,
       CAST(count(*) FILTER (WHERE cie10_clasificacion IS NULL) AS BIGINT) AS filas_sin_descripcion,
       CAST(count(*) AS BIGINT) AS filas
FROM death_records GROUP BY cie10_causa_id
HAVING count(*) FILTER (WHERE cie10_clasificacion IS NULL) > 0
"""

QUOTED_VALUES = """
SELECT columna, valor, substring(valor, 2, length(valor) - 2) AS limpio,
       CAST(count(*) AS BIGINT) AS filas
FROM (
    SELECT 'nombre' AS columna, jurisdicion_residencia_nombre AS valor FROM death_records
    UNION ALL
    SELECT 'clasificacion', cie10_clasificacion FROM death_records
)
WHERE length(valor) > 1 AND starts_with(valor, '"') AND ends_with(valor, '"')
GROUP BY columna, valor
"""

UNCATEGORIZED_DEATH_CODES = """
SELECT cie10_causa_id AS codigo, CAST(count(*) AS BIGINT) AS filas,
       CAST(coalesce(sum(cantidad), 0) AS BIGINT) AS defunciones
FROM death_records d
WHERE NOT EXISTS (SELECT 1 FROM cause_categories c WHERE c.codigo_def = d.cie10_causa_id)
GROUP BY cie10_causa_id
"""

CAUSE_CODE_CONFLICTS = """
SELECT codigo_def, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(DISTINCT categorias) + max(CASE WHEN categorias IS NULL THEN 1 ELSE 0 END)
            AS BIGINT) AS categorias
FROM cause_categories GROUP BY codigo_def HAVING count(*) >= 2
"""

# Deaths per year, age group and sex of the curated facts.
DEATHS_BY_AGE_GROUP_AND_SEX = DEATH_STEPS + """
SELECT anio, grupo_edad, sexo, CAST(sum(cantidad) AS BIGINT) AS cantidad
FROM deaths GROUP BY anio, grupo_edad, sexo
ORDER BY anio, grupo_edad, sexo
"""

# Deaths per year and jurisdiction name of the curated facts.
DEATHS_BY_PROVINCE_YEAR = DEATH_STEPS + """
, names AS (
    SELECT DISTINCT CAST(jurisdiccion_de_residencia_id AS INTEGER) AS id,
           CASE WHEN length(jurisdicion_residencia_nombre) > 1
                 AND starts_with(jurisdicion_residencia_nombre, '"')
                 AND ends_with(jurisdicion_residencia_nombre, '"')
                THEN substring(jurisdicion_residencia_nombre, 2,
                               length(jurisdicion_residencia_nombre) - 2)
                ELSE jurisdicion_residencia_nombre END AS nombre
    FROM death_records WHERE jurisdiccion_de_residencia_id <> 98
)
SELECT d.anio, n.nombre, CAST(sum(d.cantidad) AS BIGINT) AS cantidad
FROM deaths d JOIN names n ON n.id = d.provincia_id
GROUP BY d.anio, n.nombre
ORDER BY anio, nombre
"""

# Deaths per year, jurisdiction name and cause category, with the category's share of the
# year's deaths in the jurisdiction.
DEATH_SHARE_BY_CATEGORY = DEATH_STEPS + """
, names AS (
    SELECT DISTINCT CAST(jurisdiccion_de_residencia_id AS INTEGER) AS id,
           CASE WHEN length(jurisdicion_residencia_nombre) > 1
                 AND starts_with(jurisdicion_residencia_nombre, '"')
                 AND ends_with(jurisdicion_residencia_nombre, '"')
                THEN substring(jurisdicion_residencia_nombre, 2,
                               length(jurisdicion_residencia_nombre) - 2)
                ELSE jurisdicion_residencia_nombre END AS nombre
    FROM death_records WHERE jurisdiccion_de_residencia_id <> 98
), counts AS (
    SELECT d.anio, n.nombre, d.categoria_defuncion, CAST(sum(d.cantidad) AS BIGINT) AS cantidad
    FROM deaths d JOIN names n ON n.id = d.provincia_id
    GROUP BY d.anio, n.nombre, d.categoria_defuncion
)
SELECT anio, nombre, categoria_defuncion, cantidad,
       CASE WHEN sum(cantidad) OVER (PARTITION BY anio, nombre) <> 0
            THEN CAST(cantidad AS DOUBLE) / sum(cantidad) OVER (PARTITION BY anio, nombre)
       END AS proporcion
FROM counts
ORDER BY anio, nombre, categoria_defuncion
"""
