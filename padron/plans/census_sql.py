"""Reference SQL (DuckDB dialect) stating what the census plans return.

Each constant is one statement over the raw tables registered as views under their own
names (``census_grid``, ``death_records``). The tests compare the Spark plans with them.
DuckDB lists are 1-based, so ``cells[2]`` here is cell 1 of the Spark plans.
"""

# Unicode white space for DuckDB's regular expressions.
_WS = r"[\s\p{Z}]"

# Shared steps: sections by an as-of join to the markers, terminators, block numbers, row
# kinds, first-section labels and the flattened rows.
CENSUS_STEPS = rf"""
WITH g AS (
    SELECT path, row_idx, cells
    FROM census_grid WHERE sheet_index = 0
), markers AS (
    SELECT path, row_idx AS section_row,
           CAST(regexp_extract_all(cells[2], '[^\s\p{{Z}}]+')[3] AS INTEGER) AS provincia,
           cells[3] AS nombre,
           CAST(row_number() OVER (PARTITION BY path ORDER BY row_idx) AS INTEGER) AS seq
    FROM g WHERE coalesce(contains(cells[2], 'AREA #'), false)
), sect AS (
    SELECT g.path, g.row_idx, g.cells, m.section_row, m.provincia, m.seq
    FROM g ASOF JOIN markers m ON g.path = m.path AND g.row_idx >= m.section_row
), term AS (
    SELECT *,
           NULLIF(regexp_extract(path, 'censo(\d{{4}})', 1), '')::INTEGER AS anio,
           coalesce(row_idx >= section_row + 4
               AND lower(regexp_replace(cells[3], '^{_WS}+|{_WS}+$', '', 'g')) = 'total',
               false) AS is_term
    FROM sect
), numbered AS (
    SELECT *,
           CASE WHEN anio = 2010 THEN 5 ELSE 3 END AS n_blocks,
           CAST(coalesce(count(*) FILTER (WHERE is_term) OVER (
               PARTITION BY path, section_row ORDER BY row_idx
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS block
    FROM term
), classified AS (
    SELECT n.*,
           CASE WHEN n.is_term THEN 'terminator'
                WHEN n.row_idx = n.section_row + 3 OR p.row_idx IS NOT NULL THEN 'label'
                ELSE 'data' END AS kind,
           n.row_idx >= n.section_row + 3 AS in_blocks
    FROM numbered n
    LEFT JOIN term p
      ON p.path = n.path AND p.section_row = n.section_row AND p.is_term
     AND p.row_idx = n.row_idx - 1
), kept AS (
    SELECT *, kind = 'data' AND in_blocks AND block < n_blocks AS keep FROM classified
), labels AS (
    SELECT path, block, anio, cells[2] AS cobertura_medica
    FROM kept
    WHERE seq = 1 AND kind = 'label' AND in_blocks AND block < n_blocks
), data_rows AS (
    SELECT k.path, k.row_idx, k.anio, k.provincia, k.block, k.cells, l.cobertura_medica
    FROM kept k LEFT JOIN labels l ON l.path = k.path AND l.block = k.block
    WHERE k.keep
), flat AS (
    SELECT path, row_idx, sexo, anio, provincia,
           CAST(trunc(CAST(trim(edad) AS DECIMAL(38, 6))) AS INTEGER) AS edad,
           cobertura_medica,
           CASE WHEN raw = '-' THEN 0
                ELSE CAST(trunc(CAST(trim(raw) AS DECIMAL(38, 6))) AS BIGINT) END AS cantidad
    FROM (
        SELECT path, row_idx, anio, provincia, cells[3] AS edad, cobertura_medica,
               'Varón' AS sexo, cells[4] AS raw FROM data_rows
        UNION ALL
        SELECT path, row_idx, anio, provincia, cells[3] AS edad, cobertura_medica,
               'Mujer' AS sexo, cells[5] AS raw FROM data_rows
    )
), census AS (
    SELECT anio, provincia, sexo, edad,
           CASE WHEN cobertura_medica IN ('Obra social (incluye PAMI)',
                                          'Prepaga a través de obra social',
                                          'Prepaga sólo por contratación voluntaria')
                THEN 'Obra social o prepaga (incluye PAMI)'
                ELSE cobertura_medica END AS cobertura_medica,
           cantidad
    FROM flat
), census_table AS (
    SELECT anio, provincia, sexo, edad, cobertura_medica, CAST(sum(cantidad) AS BIGINT) AS cantidad
    FROM census GROUP BY ALL
), death_provinces AS (
    SELECT DISTINCT CAST(jurisdiccion_de_residencia_id AS INTEGER) AS id,
           CASE WHEN length(jurisdicion_residencia_nombre) > 1
                 AND starts_with(jurisdicion_residencia_nombre, '"')
                 AND ends_with(jurisdicion_residencia_nombre, '"')
                THEN substring(jurisdicion_residencia_nombre, 2,
                               length(jurisdicion_residencia_nombre) - 2)
                ELSE jurisdicion_residencia_nombre END AS nombre
    FROM death_records WHERE jurisdiccion_de_residencia_id <> 98
), census_provinces AS (
    SELECT DISTINCT provincia AS id,
           CASE WHEN nombre = 'Caba' THEN 'Ciudad Autónoma de Buenos Aires' ELSE nombre END AS nombre
    FROM markers
), population AS (
    SELECT c.anio, p.nombre, CAST(sum(c.cantidad) AS BIGINT) AS cantidad_habitantes
    FROM census_table c JOIN death_provinces p ON c.provincia = p.id
    GROUP BY c.anio, p.nombre
)
"""

FLATTEN_CENSUS = CENSUS_STEPS + """
SELECT path, row_idx, sexo, anio, provincia, edad, cobertura_medica, cantidad FROM flat
"""

BUILD_CENSUS = CENSUS_STEPS + """
SELECT anio, provincia, sexo, edad, cobertura_medica, cantidad FROM census_table
"""

PROVINCES_FROM_CENSUS = CENSUS_STEPS + """
SELECT id, nombre FROM census_provinces
"""

CENSUS_SECTIONS = CENSUS_STEPS + """
SELECT path, section_row, provincia, nombre, seq FROM markers
"""

CENSUS_SECTION_ROWS = CENSUS_STEPS + """
SELECT path, row_idx, section_row, provincia FROM sect
"""

CENSUS_BLOCK_ROWS = CENSUS_STEPS + """
SELECT path, row_idx, provincia, block, kind, keep FROM kept WHERE in_blocks
"""

CENSUS_BLOCK_LABELS = CENSUS_STEPS + """
SELECT path, block, anio, cobertura_medica FROM labels
"""

CENSUS_TOTAL_ROW_CHECK = CENSUS_STEPS + """
, counted AS (
    SELECT path, section_row, provincia, block, kind = 'terminator' AS is_total,
           CASE WHEN cells[4] = '-' THEN 0
                ELSE CAST(trunc(CAST(trim(cells[4]) AS DECIMAL(38, 6))) AS BIGINT) END AS men,
           CASE WHEN cells[5] = '-' THEN 0
                ELSE CAST(trunc(CAST(trim(cells[5]) AS DECIMAL(38, 6))) AS BIGINT) END AS women
    FROM kept
    WHERE keep OR (kind = 'terminator' AND block < n_blocks)
), checked AS (
    SELECT path, provincia, block,
           CAST(max(men) FILTER (WHERE is_total) AS BIGINT) AS varones_total,
           CAST(sum(men) FILTER (WHERE NOT is_total) AS BIGINT) AS varones_suma,
           CAST(max(women) FILTER (WHERE is_total) AS BIGINT) AS mujeres_total,
           CAST(sum(women) FILTER (WHERE NOT is_total) AS BIGINT) AS mujeres_suma
    FROM counted GROUP BY path, section_row, provincia, block
    HAVING bool_or(is_total)
)
SELECT *, (varones_total IS NOT DISTINCT FROM varones_suma)
      AND (mujeres_total IS NOT DISTINCT FROM mujeres_suma) AS coincide
FROM checked
"""

CENSUS_LABEL_INVENTORY = CENSUS_STEPS + """
SELECT anio, block, cobertura_medica, count(DISTINCT path) AS workbooks,
       CASE WHEN cobertura_medica IN ('Obra social (incluye PAMI)',
                                      'Prepaga a través de obra social',
                                      'Prepaga sólo por contratación voluntaria')
            THEN 'Obra social o prepaga (incluye PAMI)'
            ELSE cobertura_medica END AS armonizado
FROM labels GROUP BY anio, block, cobertura_medica
"""

POPULATION_BY_PROVINCE = CENSUS_STEPS + """
SELECT anio, nombre, cantidad_habitantes FROM population
ORDER BY cantidad_habitantes, nombre, anio
"""

POPULATION_COMPARISON = CENSUS_STEPS + """
SELECT nombre,
       CAST(sum(cantidad_habitantes) FILTER (WHERE anio = 2010) AS BIGINT) AS habitantes_2010,
       CAST(sum(cantidad_habitantes) FILTER (WHERE anio = 2022) AS BIGINT) AS habitantes_2022
FROM population GROUP BY nombre ORDER BY nombre
"""

CENSUS_JURISDICTIONS_UNMATCHED = CENSUS_STEPS + """
SELECT anio, provincia, CAST(sum(cantidad) AS BIGINT) AS cantidad
FROM census_table
WHERE provincia NOT IN (SELECT id FROM death_provinces WHERE id IS NOT NULL)
GROUP BY anio, provincia
"""

JURISDICTION_NAMES_COMPARE = CENSUS_STEPS + """
SELECT coalesce(c.id, d.id) AS id, coalesce(c.nombre, d.nombre) AS nombre,
       c.id IS NOT NULL AS en_censo, d.id IS NOT NULL AS en_defunciones
FROM census_provinces c
FULL OUTER JOIN death_provinces d
  ON c.id = d.id AND c.nombre IS NOT DISTINCT FROM d.nombre
"""

# Inhabitants with and without coverage per census year, jurisdiction name and sex.
COVERAGE_BY_SEX = CENSUS_STEPS + """
, flagged AS (
    SELECT c.anio, p.nombre, c.sexo, c.cantidad,
           coalesce(c.cobertura_medica IN ('Obra social o prepaga (incluye PAMI)',
                                           'Programas o planes estatales de salud'), false)
               AS cubierto
    FROM census_table c JOIN death_provinces p ON c.provincia = p.id
)
SELECT anio, nombre, sexo,
       CAST(sum(CASE WHEN cubierto THEN cantidad ELSE 0 END) AS BIGINT) AS con_cobertura,
       CAST(sum(CASE WHEN NOT cubierto THEN cantidad ELSE 0 END) AS BIGINT) AS sin_cobertura
FROM flagged GROUP BY anio, nombre, sexo
ORDER BY anio, nombre, sexo
"""
