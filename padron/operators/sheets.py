"""Report-sheet structure as set-based operators.

A census coverage sheet is a positional grid: title rows, then one section per jurisdiction,
each opened by a marker row and made of coverage blocks (a label row, one data row per age and
a ``total`` terminator row). These operators recover that structure from rows of
``(path, sheet, sheet_index, row_idx, cells)`` without walking a cursor:

* one shuffle puts every row of a workbook in one partition (hash on ``path`` and the year
  read from it, which names the same groups and lets year filters pass below the windows);
* one window order, ``row_idx`` within the workbook, carries the latest marker downwards and
  counts the terminators above each row, so the rows are sorted once.

A window partition is one sheet, which the workbook format caps at 1,048,576 rows, so no
partition grows with the number of workbooks. Row numbers may have gaps (blank rows omitted)
and rows may arrive in any order; only ``row_idx`` values are compared.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron import defaults
from padron.functions.columns import (
    blocks_for_year,
    contains_text,
    normalize_text,
    token_as_int,
    year_from_path,
)


def cell(i: int) -> Column:
    """Cell ``i`` (0-based) of a grid row as text; null when blank or absent."""
    return F.get(F.col("cells"), i)


def _by_row() -> Window:
    # The year is a function of the path, so partitioning by both gives the same groups
    # while letting a filter on the year pass below the windows to the scan.
    return Window.partitionBy("path", "anio").orderBy("row_idx")


def first_sheet(grid: DataFrame, sheet_index: int = 0) -> DataFrame:
    """Rows of the tabulated sheet only (the first sheet of each workbook by default)."""
    return grid.where(F.col("sheet_index") == F.lit(sheet_index))


def spread_workbooks(grid: DataFrame, rows_per_task: int = 500_000) -> DataFrame:
    """The grid with each workbook in one partition, and about ``rows_per_task`` rows in each: the memory that
    sorting them takes does not grow with the number of workbooks. Counts the grid, so pass a stored one."""
    return grid.repartition(grid.count() // rows_per_task + 1, "path")


def section_markers(grid: DataFrame, marker: str = defaults.SECTION_MARKER,
                    sheet_index: int = 0) -> DataFrame:
    """One row per section marker: ``path, section_row, provincia, nombre, seq``.

    A marker is a row whose cell 1 contains ``marker`` (case-sensitive); its jurisdiction id
    is the third white-space token of that cell and its name is cell 2 as written. ``seq``
    numbers the sections of a workbook from 1 in row order. Markers are filtered before the
    shuffle, so only a few rows per workbook are exchanged.
    """
    markers = (first_sheet(grid, sheet_index)
               .where(contains_text(cell(1), marker))
               .select("path",
                       F.col("row_idx").alias("section_row"),
                       token_as_int(cell(1), 2).alias("provincia"),
                       cell(2).alias("nombre")))
    seq = F.row_number().over(Window.partitionBy("path").orderBy("section_row"))
    return markers.withColumn("seq", seq.cast("int"))


def annotate_sheet_rows(grid: DataFrame, marker: str = defaults.SECTION_MARKER,
                        terminator: str = defaults.BLOCK_TERMINATOR,
                        data_offset: int = defaults.DATA_OFFSET,
                        blocks_by_year: Mapping[int, int] = defaults.BLOCKS_BY_YEAR,
                        default_blocks: int = defaults.DEFAULT_BLOCKS,
                        sheet_index: int = 0) -> DataFrame:
    """Every row of the tabulated sheet at or below its workbook's first marker, annotated.

    Added columns:

    * ``section_row``, ``provincia``, ``seq``: the latest marker at or above the row;
    * ``anio`` (from the path) and ``n_blocks`` (blocks per section in that year);
    * ``in_blocks``: the row lies at or after the first label row, ``section_row + offset - 1``;
    * ``block``: terminators of the same section above the row;
    * ``kind``: ``terminator`` (cell 2 reads ``terminator`` once white space is stripped and
      case lowered, at or after ``section_row + offset``), ``label`` (the row before the
      first data row, or one past a terminator), else ``data``;
    * ``keep``: a data row of a block below ``n_blocks``;
    * ``label``: cell 1 of the first section's label row of the row's block.
    """
    upto = _by_row().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("path", "anio")

    rows = (first_sheet(grid, sheet_index)
            .select("path", "row_idx", "cells", year_from_path(F.col("path")).alias("anio"),
                    contains_text(cell(1), marker).alias("is_marker")))
    marker_info = F.struct(F.col("row_idx").alias("section_row"),
                           token_as_int(cell(1), 2).alias("provincia"))
    rows = rows.select(
        "*",
        F.last(F.when(F.col("is_marker"), marker_info), ignorenulls=True).over(upto)
        .alias("_section"),
        F.sum(F.col("is_marker").cast("int")).over(upto).cast("int").alias("seq"),
    )
    first_data = F.col("_section.section_row") + F.lit(data_offset)
    is_term = ((F.col("row_idx") >= first_data)
               & F.coalesce(normalize_text(cell(2)) == F.lit(terminator), F.lit(False)))
    rows = rows.where(F.col("_section").isNotNull()).select(
        "path", "row_idx", "cells", "anio", "seq",
        F.col("_section.section_row").alias("section_row"),
        F.col("_section.provincia").alias("provincia"),
        is_term.alias("is_term"),
    )
    # The same order as above, so neither of these windows sorts or moves the rows again. Terminators above
    # a row in its section are those above it in the sheet, less those above the section's marker.
    above = _by_row().rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        "*",
        F.coalesce(F.sum(F.col("is_term").cast("int")).over(above), F.lit(0)).alias("_terms_in_sheet"),
        F.last(F.when(F.col("is_term"), F.col("row_idx")), ignorenulls=True).over(above).alias("_last_term"),
    )
    at_marker = F.last(F.when(F.col("row_idx") == F.col("section_row"), F.col("_terms_in_sheet")), ignorenulls=True)
    rows = rows.select(
        "*", (F.col("_terms_in_sheet") - at_marker.over(upto)).alias("_terms_before"),
        F.when(F.col("_last_term") > F.col("section_row"), F.col("_last_term")).alias("_prev_term"))
    anio = F.col("anio")
    label_row = ((F.col("row_idx") == F.col("section_row") + F.lit(data_offset - 1))
                 | (F.col("_prev_term") == F.col("row_idx") - F.lit(1)))
    kind = (F.when(F.col("is_term"), F.lit("terminator"))
            .when(label_row, F.lit("label"))
            .otherwise(F.lit("data")))
    rows = rows.select(
        "path", "row_idx", "cells", "section_row", "provincia", "seq",
        anio.alias("anio"),
        blocks_for_year(anio, blocks_by_year, default_blocks).alias("n_blocks"),
        (F.col("row_idx") >= F.col("section_row") + F.lit(data_offset - 1)).alias("in_blocks"),
        F.col("_terms_before").cast("int").alias("block"),
        kind.alias("kind"),
    )
    rows = rows.withColumn(
        "keep", (F.col("kind") == F.lit("data")) & F.col("in_blocks")
        & (F.col("block") < F.col("n_blocks")))
    first_labels = F.collect_list(
        F.when((F.col("seq") == 1) & (F.col("kind") == F.lit("label")) & F.col("in_blocks")
               & (F.col("block") < F.col("n_blocks")),
               F.struct(F.col("block").alias("block"), cell(1).alias("label")))
    ).over(whole)
    label = F.get(F.filter(first_labels, lambda x: x["block"] == F.col("block")), 0)["label"]
    return rows.withColumn("label", label)


def section_rows(annotated: DataFrame) -> DataFrame:
    """Each annotated row with the marker it lies under: ``path, row_idx, section_row,
    provincia``."""
    return annotated.select("path", "row_idx", "section_row", "provincia")


def block_rows(annotated: DataFrame) -> DataFrame:
    """Rows from each section's first label row on, classified:
    ``path, row_idx, provincia, block, kind, keep``."""
    return (annotated.where(F.col("in_blocks"))
            .select("path", "row_idx", "provincia", "block", "kind", "keep"))


def block_labels(annotated: DataFrame) -> DataFrame:
    """Coverage label of each block, read from the label rows of the first section:
    ``path, block, anio, cobertura_medica``."""
    return (annotated
            .where((F.col("seq") == 1) & (F.col("kind") == F.lit("label"))
                   & F.col("in_blocks") & (F.col("block") < F.col("n_blocks")))
            .select("path", "block", "anio", cell(1).alias("cobertura_medica")))
