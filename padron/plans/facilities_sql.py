"""Reference SQL (DuckDB dialect) stating what the facility plans and audits return.

Each constant is one statement over the raw tables registered as views under their own
names (``health_facilities``, ``death_records``). The tests compare the Spark plans with them.
"""

_PROVINCES = """
provinces AS (
    SELECT DISTINCT CAST(jurisdiccion_de_residencia_id AS INTEGER) AS id,
           CASE WHEN length(jurisdicion_residencia_nombre) > 1
                 AND starts_with(jurisdicion_residencia_nombre, '"')
                 AND ends_with(jurisdicion_residencia_nombre, '"')
                THEN substring(jurisdicion_residencia_nombre, 2,
                               length(jurisdicion_residencia_nombre) - 2)
                ELSE jurisdicion_residencia_nombre END AS nombre
    FROM death_records WHERE jurisdiccion_de_residencia_id <> 98
)"""


def facility_steps(padded: bool) -> str:
    key = ("lpad(CAST(provincia_id AS VARCHAR), 2, '0') || lpad(CAST(departamento_id AS VARCHAR), 3, '0')"
           if padded else "CAST(provincia_id AS VARCHAR) || CAST(departamento_id AS VARCHAR)")
    return f"""
WITH facilities AS (
    SELECT establecimiento_id AS id, establecimiento_nombre AS nombre,
           CASE WHEN provincia_id IS NULL OR departamento_id IS NULL THEN NULL
                ELSE {key} END AS id_departamento,
           coalesce(origen_financiamiento IN ('FFAA/Seguridad', 'Mixta', 'Municipal',
                    'Servicio Penitenciario Federal', 'Servicio Penitenciario Provincia',
                    'Universitario público'), false) AS es_publico,
           coalesce(tipologia_nombre IN ('Alto riesgo con terapia intensiva',
                    'Alto riesgo con terapia intensiva especializada'), false) AS terapia_intensiva
    FROM health_facilities
), departments AS (
    SELECT DISTINCT
           CASE WHEN provincia_id IS NULL OR departamento_id IS NULL THEN NULL
                ELSE {key} END AS id,
           CAST(provincia_id AS INTEGER) AS provincia_id, departamento_nombre AS nombre
    FROM health_facilities
    WHERE provincia_id IS NOT NULL AND departamento_id IS NOT NULL
), {_PROVINCES}, icu AS (
    SELECT p.nombre AS provincia,
           CASE WHEN f.es_publico THEN 'estatal' ELSE 'privado' END AS financiamiento,
           CAST(count(*) AS BIGINT) AS cantidad
    FROM facilities f
    JOIN departments d ON d.id = f.id_departamento
    JOIN provinces p ON p.id = d.provincia_id
    WHERE f.terapia_intensiva
    GROUP BY ALL
)
"""


BUILD_FACILITIES = facility_steps(True) + """
SELECT id, nombre, id_departamento, es_publico, terapia_intensiva FROM facilities
"""

BUILD_DEPARTMENTS = facility_steps(True) + """
SELECT id, provincia_id, nombre FROM departments ORDER BY provincia_id, id, nombre
"""

ICU_BY_FUNDING = facility_steps(True) + """
SELECT provincia, financiamiento, cantidad FROM icu ORDER BY provincia, financiamiento
"""

ICU_BY_FUNDING_UNPADDED_KEYS = facility_steps(False) + """
SELECT provincia, financiamiento, cantidad FROM icu ORDER BY provincia, financiamiento
"""

ICU_SELECTED_PROVINCES = facility_steps(True) + """
SELECT provincia, financiamiento, cantidad FROM icu
WHERE provincia IN ('Buenos Aires', 'Ciudad Autónoma de Buenos Aires', 'Santa Fe')
ORDER BY provincia, financiamiento
"""

ICU_FACILITIES_UNMATCHED = facility_steps(True) + """
SELECT f.id, f.nombre, f.id_departamento,
       CASE WHEN f.id_departamento IS NULL THEN 'sin_clave'
            WHEN NOT EXISTS (SELECT 1 FROM departments d WHERE d.id = f.id_departamento)
                THEN 'sin_departamento'
            ELSE 'sin_jurisdiccion' END AS motivo
FROM facilities f
WHERE f.terapia_intensiva
  AND NOT EXISTS (SELECT 1 FROM departments d JOIN provinces p ON p.id = d.provincia_id
                  WHERE d.id = f.id_departamento)
"""

DEPARTMENT_KEY_COLLISIONS = """
SELECT CAST(provincia_id AS VARCHAR) || CAST(departamento_id AS VARCHAR) AS clave,
       CAST(count(DISTINCT (provincia_id, departamento_id)) AS BIGINT) AS pares,
       CAST(count(*) AS BIGINT) AS facilidades
FROM health_facilities
WHERE provincia_id IS NOT NULL AND departamento_id IS NOT NULL
GROUP BY clave HAVING count(DISTINCT (provincia_id, departamento_id)) > 1
"""

DEPARTMENT_NAMES_WITH_SEVERAL_IDS = """
SELECT provincia_id, departamento_nombre AS nombre,
       CAST(count(DISTINCT departamento_id) AS BIGINT) AS ids
FROM health_facilities
WHERE provincia_id IS NOT NULL AND departamento_id IS NOT NULL
  AND departamento_nombre IS NOT NULL
GROUP BY provincia_id, departamento_nombre HAVING count(DISTINCT departamento_id) >= 2
"""

REPEATED_FACILITY_IDS = """
SELECT establecimiento_id, CAST(sum(n) AS BIGINT) AS filas, CAST(count(*) AS BIGINT) AS versiones
FROM (SELECT *, count(*) AS n FROM health_facilities GROUP BY ALL)
GROUP BY establecimiento_id HAVING sum(n) >= 2
"""

FUNDING_ORIGIN_INVENTORY = """
SELECT 'origen' AS campo, origen_financiamiento AS valor, CAST(count(*) AS BIGINT) AS filas,
       coalesce(origen_financiamiento IN ('FFAA/Seguridad', 'Mixta', 'Municipal',
                'Servicio Penitenciario Federal', 'Servicio Penitenciario Provincia',
                'Universitario público'), false) AS marcado
FROM health_facilities GROUP BY origen_financiamiento
UNION ALL
SELECT 'tipologia', tipologia_nombre, CAST(count(*) AS BIGINT),
       coalesce(tipologia_nombre IN ('Alto riesgo con terapia intensiva',
                'Alto riesgo con terapia intensiva especializada'), false)
FROM health_facilities GROUP BY tipologia_nombre
"""

# Facilities per jurisdiction name and department, with intensive-care and public counts.
FACILITIES_BY_DEPARTMENT = facility_steps(True) + """
SELECT p.nombre AS provincia, f.id_departamento, d.nombre AS departamento,
       CAST(count(*) AS BIGINT) AS establecimientos,
       CAST(sum(CASE WHEN f.terapia_intensiva THEN 1 ELSE 0 END) AS BIGINT) AS terapia_intensiva,
       CAST(sum(CASE WHEN f.es_publico THEN 1 ELSE 0 END) AS BIGINT) AS publicos
FROM facilities f
JOIN departments d ON d.id = f.id_departamento
JOIN provinces p ON p.id = d.provincia_id
GROUP BY p.nombre, f.id_departamento, d.nombre
ORDER BY provincia, id_departamento, departamento
"""
