"""Workbook (.xlsx) files as a Spark source and sink.

Reading: the binary file source lists the files (any letter case of ``.xlsx``), and each file
is decoded whole, inside one task, by a small Python helper run through ``mapInArrow``
(``zipfile`` plus streaming XML parsing). A file is never split across tasks, so a task's
memory is bounded by one workbook, and the files of a folder are spread over all executors.

Writing: the rows of each workbook are grouped (``applyInArrow`` on ``path``), rendered to a
package and written by the executor that built it, through ``pyarrow.fs`` so the folder may be
local, HDFS or an object store. A workbook is bounded by the format's own limits (1,048,576
rows per sheet), so no group grows with the number of files.

Only what the census and registry sheets use is covered: shared and inline strings, numbers,
booleans, errors and formula strings, and sparse cell references.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from itertools import chain, islice
from xml.etree.ElementTree import iterparse
from xml.parsers import expat
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from padron.sources.files import SCHEME, all_files


# The decoders run on the executors; ship this module's code with them, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_NEEDS_ESCAPE = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f￾￿]|_(?=x[0-9A-Fa-f]{4}_)")

# Names of sheet elements as the parser gives them.
_ROW, _C, _V, _T, _RPH = (_MAIN[1:] + name for name in ("row", "c", "v", "t", "rPh"))
_PIECE, _ROWS = 1 << 18, 1 << 16
_OTHER_ENCODING = re.compile(rb"""encoding=["'](?!utf-8["'])""", re.IGNORECASE)


def _plain_cell(group: str) -> str:
    """Pattern of a cell that holds a shared string, a number or text without references; ``group`` opens the
    groups of column, type, value and inline text."""
    text = r"[^<>&\x00-\x08\x0b-\x1f\ufffe\uffff]"
    return (rf'<c r="{group}[A-Z]+)[0-9]+"(?: s="[0-9]+")?(?:/>|(?: t="{group}s|n|str)")?><v>{group}{text}*)</v></c>'
            rf'| t="inlineStr"><is><t(?: xml:space="preserve")?>{group}{text}+)</t></is></c>)')


_PLAIN_CELL = re.compile(_plain_cell("("))
_PLAIN_ROW = re.compile(rf'<row r="([0-9]+)"[^<>&/]*>((?:{_plain_cell("(?:")})*)</row>')
_CELLS = pa.list_(pa.string())

GRID_SCHEMA = "path string, sheet string, sheet_index int, row_idx bigint, cells array<string>"


# Decoding -------------------------------------------------------------------------------------

def _column_index(letters: str) -> int:
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


def _text_of(element) -> str:
    """Text of a shared or inline string: all runs, without phonetic hints."""
    if len(element) == 1 and element[0].tag == _MAIN + "t":
        return _unescape(element[0].text or "")
    parts = []
    for node in element.iter():
        if node.tag == _MAIN + "t" and node.text:
            parts.append(node.text)
        elif node.tag == _MAIN + "rPh":
            node.clear()
    return _unescape("".join(parts))


def _part(base: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join(posixpath.dirname(base), target))


def _rels(zf: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    rels_path = posixpath.join(posixpath.dirname(part), "_rels", posixpath.basename(part) + ".rels")
    if rels_path not in zf.namelist():
        return {}
    out = {}
    for _, node in iterparse(zf.open(rels_path)):
        if node.tag == _PKG_REL + "Relationship":
            out[node.get("Id")] = (node.get("Type", ""), _part(part, node.get("Target", "")))
    return out


def workbook_sheets(zf: zipfile.ZipFile) -> tuple[list[tuple[str, str]], list[str]]:
    """Sheets of a package in workbook order as ``(name, part)``, and its shared strings."""
    root = {t: p for t, p in _rels(zf, "").values()} if "_rels/.rels" in zf.namelist() else {}
    book = next((p for t, p in root.items() if t.endswith("/officeDocument")), "xl/workbook.xml")
    rels = _rels(zf, book)
    sheets = []
    for _, node in iterparse(zf.open(book)):
        if node.tag == _MAIN + "sheet":
            rid = node.get(_DOC_REL + "id")
            sheets.append((node.get("name"), rels[rid][1]))
    shared: list[str] = []
    strings_part = next((p for t, p in rels.values() if t.endswith("/sharedStrings")), None)
    if strings_part and strings_part in zf.namelist():
        for _, node in iterparse(zf.open(strings_part)):
            if node.tag == _MAIN + "si":
                shared.append(_text_of(node))
                node.clear()
    return sheets, shared


def _plain_cells(row: str, shared: Sequence[str], n_cols: int | None, columns: dict[str, int]) -> list[str | None]:
    """The cells of a row that ``_PLAIN_ROW`` matches; none if it holds no value. ``columns`` keeps the places
    of column letters."""
    cells: list[str | None] = []
    for letters, kind, value, text in _PLAIN_CELL.findall(row):
        if value or text:
            if letters not in columns:
                columns[letters] = _column_index(letters)
            col = columns[letters]
            if n_cols is not None and col >= n_cols:
                continue
            if col >= len(cells):
                cells.extend([None] * ((n_cols or col + 1) - len(cells)))
            cells[col] = shared[int(value)] if kind == "s" else _unescape(value or text)
    return cells


def sheet_rows(zf: zipfile.ZipFile, part: str, shared: Sequence[str],
               n_cols: int | None) -> Iterator[tuple[int, list[str | None]]]:
    """``(sheet row number, cells)`` for every row holding a value in its first ``n_cols``
    columns (all columns when ``None``); a blank cell is None, values are text as stored.

    Rows of plain cells, nearly all of a usual sheet, are matched by a pattern, which takes a fraction of the
    time of the XML parser. The parser reads everything else, in order."""
    found: list[tuple[int, list[str | None]]] = []
    columns: dict[str, int] = {}
    cells: list[str | None] = []
    row_number, col, kind, holder, value = 0, -1, "n", _V, None
    filled = reading = phonetic = False

    def start(name, attributes):
        nonlocal cells, row_number, col, kind, holder, value, filled, reading, phonetic
        if name == _C:
            if ref := attributes.get("r"):
                letters = ref.rstrip("0123456789")
                if letters not in columns:
                    columns[letters] = _column_index(letters)
                col = columns[letters]
            else:
                col += 1
            kind = attributes.get("t", "n")
            holder, value = (_T, "") if kind == "inlineStr" else (_V, None)
        elif name == holder:
            reading = not phonetic
        elif name == _ROW:
            row_number = int(attributes.get("r") or row_number + 1)
            cells, col, filled = [None] * (n_cols or 0), -1, False
        elif name == _RPH:
            phonetic = True

    def text(piece):
        nonlocal value
        if reading:
            value = piece if value is None else value + piece

    def end(name):
        nonlocal value, filled, reading, phonetic
        if name == holder:
            reading = False
        elif name == _C:
            if value is None or n_cols is not None and col >= n_cols:
                return
            if kind == "s":
                value = shared[int(value)]
            elif kind == "b":
                value = "TRUE" if value.strip() == "1" else "FALSE"
            else:
                value = _unescape(value)
            if col >= len(cells):
                cells.extend([None] * (col + 1 - len(cells)))
            cells[col], filled = value, True
        elif name == _ROW:
            if filled:
                found.append((row_number, cells))
        elif name == _RPH:
            phonetic = False

    parser = expat.ParserCreate(namespace_separator="}")
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, text

    def take(rows: str) -> bool:
        """Takes whole rows in. False after a comment or the like, in which the end of a row may not be one."""
        nonlocal row_number
        at = 0
        while at < len(rows):
            if row := _PLAIN_ROW.match(rows, at):
                row_number, at = int(row[1]), row.end()
                if own := _plain_cells(row[2], shared, n_cols, columns):
                    found.append((row_number, own))
            else:
                first, at = at, rows.index("</row>", at) + len("</row>")
                if "<!" in rows[first:at] or "<?" in rows[first:at]:
                    parser.Parse(rows[first:].encode())
                    return False
                parser.Parse(rows[first:at].encode())
        return True

    with zf.open(part) as stream:
        head, mark, first = stream.read(_PIECE).partition(b"<sheetData>")
        parser.Parse(head + mark)
        plain = (bool(mark) and f' xmlns="{_MAIN[1:-1]}"'.encode() in head and b"<!" not in head
                 and not _OTHER_ENCODING.search(head))
        rest = b""
        for piece in chain([first], iter(lambda: stream.read(_PIECE), b"")):
            rows, end, rest = (rest + piece).rpartition(b"</row>")
            if plain:
                plain = take((rows + end).decode())
            else:
                parser.Parse(rows + end + rest)
                rest = b""
            yield from found
            found.clear()
    parser.Parse(rest, True)


def relative_path(uri: str, root: str) -> str:
    """A file path as listed by Spark, relative to the folder ``root`` (each a path or URI).

    Both are plain text: ``#``, ``?`` and ``%`` in a name stand for themselves.
    """
    path, base = (SCHEME.sub("", x) for x in (uri, root.rstrip("/")))
    return path[len(base) + 1:] if path.startswith(base + "/") else path


def _packages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, zipfile.ZipFile]]:
    for batch in batches:
        for uri, content in zip(batch["path"], batch["content"]):
            with zipfile.ZipFile(io.BytesIO(content.as_py())) as zf:
                yield uri.as_py(), zf


def _decode_grid(batches: Iterator[pa.RecordBatch], root: str, n_cols: int | None,
                 first_sheet_only: bool) -> Iterator[pa.RecordBatch]:
    for uri, zf in _packages(batches):
        sheets, shared = workbook_sheets(zf)
        path = relative_path(uri, root)
        for index, (name, part) in enumerate(sheets[:1] if first_sheet_only else sheets):
            rows = sheet_rows(zf, part, shared, n_cols)
            while piece := list(islice(rows, _ROWS)):
                n = len(piece)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(path, n), pa.repeat(name, n), pa.repeat(pa.scalar(index, pa.int32()), n),
                     pa.array([number - 2 for number, _ in piece], pa.int64()),
                     pa.array([cells for _, cells in piece], _CELLS)],
                    names=["path", "sheet", "sheet_index", "row_idx", "cells"])


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``.xlsx`` file under ``folder`` (any letter case, sub-folders included) as
    ``path, content``, exactly once, whatever its name."""
    return all_files(spark, folder, ".xlsx")


def read_workbook_grid(spark: SparkSession, folder: str, n_cols: int | None = 5,
                       first_sheet_only: bool = True) -> DataFrame:
    """The sheets of every workbook under ``folder`` as a positional grid:
    ``path, sheet, sheet_index, row_idx, cells``.

    ``path`` is relative to ``folder``; ``row_idx`` is the sheet row number minus 2, so the
    first sheet row (a header, for table readers) is -1. Rows with no value in the first
    ``n_cols`` columns hold nothing and are absent.
    """
    def decode(batches):
        return _decode_grid(batches, folder, n_cols, first_sheet_only)

    return workbook_files(spark, folder).mapInArrow(decode, GRID_SCHEMA)


def _decode_table(batches: Iterator[pa.RecordBatch], columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
    for uri, zf in _packages(batches):
        sheets, shared = workbook_sheets(zf)
        rows = sheet_rows(zf, sheets[0][1], shared, None)
        header = next(rows, None)
        if header is None:
            continue
        names = header[1]
        missing = [c for c in columns if c not in names]
        if missing:
            raise ValueError(f"{uri}: no column named {missing}")
        picks = [names.index(c) for c in columns]
        while piece := list(islice(rows, _ROWS)):
            out = [[cells[i] if i < len(cells) else None for i in picks] for _, cells in piece]
            yield pa.RecordBatch.from_arrays([pa.array(out, _CELLS)], names=["cells"])


def read_workbook_table(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Rows of the first sheet of every workbook under ``folder`` whose first row names the
    columns (in any order). Columns are found by header name and cast to ``schema``; a
    numeric cell such as ``1.2E+13`` reads as an integer, an empty cell as null.
    """
    columns = [f.name for f in schema.fields]

    def decode(batches):
        return _decode_table(batches, columns)

    rows = workbook_files(spark, folder).mapInArrow(decode, "cells array<string>")
    picked = []
    for i, field in enumerate(schema.fields):
        text = F.get(F.col("cells"), i)
        if field.dataType.typeName() in ("long", "integer", "short", "byte"):
            value = text.cast("decimal(38,10)").cast(field.dataType)
        else:
            value = text.cast(field.dataType)
        picked.append(value.alias(field.name))
    return rows.select(*picked)


# Writing --------------------------------------------------------------------------------------

def _letters(index: int) -> str:
    out = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def _xml_text(text: str) -> str:
    text = _NEEDS_ESCAPE.sub(lambda m: f"_x{ord(m.group(0)):04X}_", text)
    return escape(text, {"\r": "&#13;", '"': "&quot;"})


def _value_xml(value, strings: str, shared: dict[str, int]) -> str:
    """A cell's XML after its reference."""
    if isinstance(value, bool):
        return f' t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f'><v>{value!r}</v></c>'
    text = str(value)
    if strings == "shared":
        return f' t="s"><v>{shared.setdefault(text, len(shared))}</v></c>'
    return f' t="inlineStr"><is><t xml:space="preserve">{_xml_text(text)}</t></is></c>'


def _rows_xml(numbers: pa.Array, columns: Sequence[pa.Array], strings: str, shared: dict[str, int]) -> str:
    """The rows of a sheet, given by column. Each distinct value of a column is rendered once."""
    fixed = lambda text: pa.scalar(text, pa.large_string())
    number = numbers.cast(pa.large_string())
    parts = [fixed('<row r="'), number, fixed('">')]
    for i, column in enumerate(columns):
        coded = column.dictionary_encode()
        made = pa.array([None if value is None or _is_nan(value) else _value_xml(value, strings, shared)
                         for value in coded.dictionary.to_pylist()], pa.large_string())
        cells = pc.binary_join_element_wise(fixed(f'<c r="{_letters(i)}'), number, fixed('"'), made.take(coded.indices), fixed(""))
        parts.append(pc.fill_null(cells, fixed("")))
    rows = pc.binary_join_element_wise(*parts, fixed("</row>"), fixed(""))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows), fixed(""))[0].as_py()


def render_workbook(sheets: Sequence[tuple[str, Sequence[tuple[int, Sequence]]]],
                    strings: str = "shared") -> bytes:
    """A minimal workbook package. ``sheets`` lists ``(name, rows)`` in order, each row a
    ``(sheet row number, values)`` pair; None leaves a cell empty, text is stored as shared
    (``strings="shared"``) or inline strings, numbers and booleans as such."""
    shared: dict[str, int] = {}
    bodies = []
    for name, rows in sheets:
        body = []
        for number, values in sorted(rows, key=lambda r: r[0]):
            cells = "".join(f'<c r="{_letters(i)}{number}"{_value_xml(v, strings, shared)}'
                            for i, v in enumerate(values) if v is not None and not _is_nan(v))
            body.append(f'<row r="{number}">{cells}</row>')
        bodies.append((name, "".join(body)))
    return _package(bodies, shared)


def _package(sheets: Sequence[tuple[str, str]], shared: dict[str, int]) -> bytes:
    """The workbook package of named sheets, given by the XML of their rows."""
    n = len(sheets)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as zf:
        overrides = "".join(
            f'<Override PartName="/xl/worksheets/sheet{i + 1}.xml" ContentType="application/'
            'vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>' for i in range(n))
        zf.writestr("[Content_Types].xml",
                    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                    '<Default Extension="xml" ContentType="application/xml"/>'
                    '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
                    '<Override PartName="/xl/sharedStrings.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sharedStrings+xml"/>'
                    f'{overrides}</Types>')
        zf.writestr("_rels/.rels",
                    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                    f'<Relationships xmlns="{_PKG_REL[1:-1]}">'
                    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
                    '</Relationships>')
        sheet_entries = "".join(
            f'<sheet name="{_xml_text(name)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
            for i, (name, _) in enumerate(sheets))
        zf.writestr("xl/workbook.xml",
                    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                    f'<workbook xmlns="{_MAIN[1:-1]}" xmlns:r="{_DOC_REL[1:-1]}">'
                    f'<sheets>{sheet_entries}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(n))
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                    f'<Relationships xmlns="{_PKG_REL[1:-1]}">{rels}'
                    f'<Relationship Id="rId{n + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings" Target="sharedStrings.xml"/>'
                    '</Relationships>')
        for i, (_, rows) in enumerate(sheets):
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml",
                        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                        f'<worksheet xmlns="{_MAIN[1:-1]}"><sheetData>{rows}</sheetData></worksheet>')
        items = "".join(f'<si><t xml:space="preserve">{_xml_text(s)}</t></si>' for s in shared)
        zf.writestr("xl/sharedStrings.xml",
                    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                    f'<sst xmlns="{_MAIN[1:-1]}" count="{len(shared)}" uniqueCount="{len(shared)}">'
                    f'{items}</sst>')
    return buf.getvalue()


def _is_nan(value) -> bool:
    return isinstance(value, float) and value != value


def _write_file(folder: str, relative: str, payload: bytes) -> None:
    from pyarrow import fs as pafs

    filesystem, base = pafs.FileSystem.from_uri(folder if "://" in folder else
                                               "file://" + posixpath.abspath(folder))
    target = posixpath.join(base, relative)
    filesystem.create_dir(posixpath.dirname(target), recursive=True)
    temporary = f"{target}.{id(payload):x}.tmp"
    with filesystem.open_output_stream(temporary) as out:
        out.write(payload)
    filesystem.move(temporary, target)


def _cell_columns(cells: pa.ListArray) -> list[pa.Array]:
    """Lists of any length as columns; null where a list is too short."""
    lengths, first = pc.list_value_length(cells), cells.offsets[:-1]
    return [cells.values.take(pc.if_else(pc.greater(lengths, i), pc.add(first, i), None))
            for i in range(pc.max(lengths).as_py() or 0)]


def write_workbooks(grid: DataFrame, folder: str, strings: str = "shared") -> int:
    """Writes one workbook per ``path`` of a grid (``path, sheet, sheet_index, row_idx,
    cells``) under ``folder``, each sheet at its ``sheet_index`` and each row at sheet row
    ``row_idx + 2``. Returns the number of files written."""
    def render(group: pa.Table) -> pa.Table:
        path = group["path"][0].as_py()
        group = group.sort_by("row_idx").combine_chunks()
        names = group.group_by(["sheet_index", "sheet"], use_threads=False).aggregate([]).to_pylist()
        shared: dict[str, int] = {}
        sheets = []
        for index, name in sorted((x["sheet_index"], x["sheet"]) for x in names):
            rows = group.filter(pc.and_(pc.equal(group["sheet_index"], index), pc.equal(group["sheet"], name))).combine_chunks()
            sheets.append((name, _rows_xml(pc.add(rows["row_idx"].chunk(0), 2), _cell_columns(rows["cells"].chunk(0)),
                                           strings, shared)))
        payload = _package(sheets, shared)
        _write_file(folder, path, payload)
        return pa.table({"path": [path], "bytes": [len(payload)]})

    return (grid.select("path", "sheet", "sheet_index", "row_idx", "cells")
            .groupBy("path").applyInArrow(render, "path string, bytes long")
            .count())


def write_table_workbooks(table: DataFrame, folder: str, files: int,
                          strings: str = "shared") -> int:
    """Writes a table as ``files`` workbooks under ``folder``: the first row of the first
    sheet names the columns, each later row holds one table row; null cells are left empty
    and numbers are stored as numeric cells. Returns the number of files written."""
    columns = table.columns
    # Rows are dealt round-robin by position, not by content, so repeated rows spread out.
    spread = table.withColumn("_file", F.pmod(F.monotonically_increasing_id(), F.lit(files)))

    def render(group: pa.Table) -> pa.Table:
        name = f"registro_{group['_file'][0].as_py():05d}.xlsx"
        body = group.combine_chunks()
        shared: dict[str, int] = {}
        rows = (_rows_xml(pa.array([1]), [pa.array([c]) for c in columns], strings, shared)
                + _rows_xml(pa.array(range(2, len(body) + 2)), [body[c].chunk(0) for c in columns], strings, shared))
        payload = _package([("Hoja1", rows)], shared)
        _write_file(folder, name, payload)
        return pa.table({"path": [name], "bytes": [len(payload)]})

    return spread.groupBy("_file").applyInArrow(render, "path string, bytes long").count()
