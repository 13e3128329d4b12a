"""Declared schemas of the raw inputs and of the curated tables.

Nothing is inferred: every reader and writer of this package takes one of these schemas.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


# Raw inputs ------------------------------------------------------------------------------------

CENSUS_GRID = _schema(
    ("path", StringType()),
    ("sheet", StringType()),
    ("sheet_index", IntegerType()),
    ("row_idx", LongType()),
    ("cells", ArrayType(StringType(), True)),
)

DEATH_RECORDS = _schema(
    ("anio", IntegerType()),
    ("jurisdiccion_de_residencia_id", IntegerType()),
    ("jurisdicion_residencia_nombre", StringType()),
    ("cie10_causa_id", StringType()),
    ("cie10_clasificacion", StringType()),
    ("Sexo", StringType()),
    ("grupo_edad", StringType()),
    ("cantidad", LongType()),
)

HEALTH_FACILITIES = _schema(
    ("establecimiento_id", LongType()),
    ("establecimiento_nombre", StringType()),
    ("provincia_id", IntegerType()),
    ("departamento_id", IntegerType()),
    ("departamento_nombre", StringType()),
    ("localidad_nombre", StringType()),
    ("domicilio", StringType()),
    ("origen_financiamiento", StringType()),
    ("tipologia_nombre", StringType()),
)

CAUSE_CATEGORIES = _schema(
    ("codigo_def", StringType()),
    ("categorias", StringType()),
)

POPULATION_ESTIMATES = _schema(
    ("zona_id", LongType()),
    ("anio", IntegerType()),
    ("provincia_id", IntegerType()),
    ("grupo_edad", StringType()),
    ("habitantes", LongType()),
)

RAW_TABLES = {
    "census_grid": CENSUS_GRID,
    "death_records": DEATH_RECORDS,
    "health_facilities": HEALTH_FACILITIES,
    "cause_categories": CAUSE_CATEGORIES,
    "population_estimates": POPULATION_ESTIMATES,
}

# Workbook files as the binary file source returns them, and decoded sheet rows.

BINARY_FILES = _schema(("path", StringType()), ("content", BinaryType()))

# Curated tables -------------------------------------------------------------------------------

FLAT_CENSUS = _schema(
    ("path", StringType()),
    ("row_idx", LongType()),
    ("sexo", StringType()),
    ("anio", IntegerType()),
    ("provincia", IntegerType()),
    ("edad", IntegerType()),
    ("cobertura_medica", StringType()),
    ("cantidad", LongType()),
)

CENSUS = _schema(
    ("anio", IntegerType()),
    ("provincia", IntegerType()),
    ("sexo", StringType()),
    ("edad", IntegerType()),
    ("cobertura_medica", StringType()),
    ("cantidad", LongType()),
)

FACILITIES = _schema(
    ("id", LongType()),
    ("nombre", StringType()),
    ("id_departamento", StringType()),
    ("es_publico", BooleanType()),
    ("terapia_intensiva", BooleanType()),
)

DEPARTMENTS = _schema(
    ("id", StringType()),
    ("provincia_id", IntegerType()),
    ("nombre", StringType()),
)

DEATHS = _schema(
    ("anio", IntegerType()),
    ("provincia_id", IntegerType()),
    ("codigo_defuncion", StringType()),
    ("categoria_defuncion", StringType()),
    ("sexo", StringType()),
    ("grupo_edad", StringType()),
    ("cantidad", LongType()),
)

CAUSES = _schema(("codigo", StringType()), ("clasificacion", StringType()))

PROVINCES = _schema(("id", IntegerType()), ("nombre", StringType()))

CURATED_TABLES = {
    "census": CENSUS,
    "facilities": FACILITIES,
    "departments": DEPARTMENTS,
    "deaths": DEATHS,
    "causes": CAUSES,
    "provinces": PROVINCES,
}
