"""Domain constants of the census, facility and mortality jobs.

Every value here is a default parameter of some function; callers can override any of them.
The spellings are those of the published source files and must stay exactly as written.
"""

# Census report sheets: text of a section marker in column 1, text of a block terminator in
# column 2 (compared after stripping white space and lower-casing) and the token for zero.
SECTION_MARKER = "AREA #"
BLOCK_TERMINATOR = "total"
ZERO_TOKEN = "-"

# A block's data rows start this many rows after its section marker.
DATA_OFFSET = 4

# Coverage blocks per jurisdiction section: by census year, and for any other year.
BLOCKS_BY_YEAR = {2010: 5}
DEFAULT_BLOCKS = 3

# The two sex columns of a coverage block, in column order (cells 3 and 4).
SEX_COLUMNS = ("Varón", "Mujer")

# Jurisdiction name alias used by the census sheets.
PROVINCE_ALIASES = {"Caba": "Ciudad Autónoma de Buenos Aires"}

# Older coverage labels merged into one harmonised label.
COVERAGE_MERGE = {
    "Obra social (incluye PAMI)": "Obra social o prepaga (incluye PAMI)",
    "Prepaga a través de obra social": "Obra social o prepaga (incluye PAMI)",
    "Prepaga sólo por contratación voluntaria": "Obra social o prepaga (incluye PAMI)",
}

# Coverage labels that count as covered.
COVERED_LABELS = (
    "Obra social o prepaga (incluye PAMI)",
    "Programas o planes estatales de salud",
)

# Age bands: upper bounds (exclusive) and labels, the last label for everything above.
AGE_BAND_EDGES = (15, 35, 55, 75)
AGE_BAND_LABELS = ("0 a 14", "15 a 34", "35 a 54", "55 a 74", "75 o más")

# Census years compared by the reports.
CENSUS_YEARS = (2010, 2022)

# Funding origins that count as public.
PUBLIC_ORIGINS = (
    "FFAA/Seguridad",
    "Mixta",
    "Municipal",
    "Servicio Penitenciario Federal",
    "Servicio Penitenciario Provincia",
    "Universitario público",
)

# Facility types that have an intensive-care unit.
ICU_TYPES = (
    "Alto riesgo con terapia intensiva",
    "Alto riesgo con terapia intensiva especializada",
)

# Funding labels of the intensive-care report: public, private.
FUNDING_LABELS = ("estatal", "privado")

# Department key: digits of the jurisdiction id and of the department id.
DEPARTMENT_KEY_WIDTHS = (2, 3)

# Unknown members: jurisdiction 98 is folded into 99; undescribed causes become A00.
UNKNOWN_JURISDICTION_FROM = 98
UNKNOWN_JURISDICTION = 99
UNKNOWN_CAUSE_CODE = "A00"
UNKNOWN_CAUSE_LABEL = "Sin Información"

# Jurisdictions of the selected intensive-care report.
SELECTED_PROVINCES = ("Buenos Aires", "Ciudad Autónoma de Buenos Aires", "Santa Fe")

# Years compared by the cause-change report.
DEATH_YEARS = (2010, 2022)

# Largest lookup, in rows, that may be broadcast to every task of a join with a fact table.
BROADCAST_MAX_ROWS = 1_000_000

# Inhabitants per which the death rate report counts deaths.
RATE_BASE = 100_000

# Year whose population, all jurisdictions together, weights the age bands of yearly death rates.
STANDARD_YEAR = 2010

# Years whose death rates give the expected deaths, and years compared with them.
BASELINE_YEARS = (2015, 2016, 2017, 2018, 2019)
EXCESS_YEARS = (2020, 2021, 2022)

# Changes of one character by which two names of one facility may differ.
MAX_NAME_CHANGES = 2

# First letter of the ICD-10 codes of ill-defined causes of death.
ILL_DEFINED_CHAPTER = "R"
