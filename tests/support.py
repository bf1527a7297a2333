"""Shared test helpers."""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
from pyspark.sql import DataFrame

from musterbook import statements
from musterbook.operators.skew import ROWS_PER_SLICE_SETTING

FORCE_SKEW_SETTINGS = {
    ROWS_PER_SLICE_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def precompute_test_results(request, compute: Callable) -> dict[str, Future]:
    """Call ``compute`` with the parameters of each selected test that uses the requesting fixture.

    Return futures keyed by test ID. Calls run concurrently because single-threaded planning dominates small queries.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            test.nodeid: pool.submit(compute, **test.callspec.params) for test in tests
        }


def get_file_mtimes(directory: str, pattern: str = "*") -> dict[Path, int]:
    """Return the modification time of each matching file under ``directory``, to detect which files a step changed."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob(pattern)
        if path.is_file()
    }


def get_plan_input_columns(df: DataFrame, operator_pattern: str) -> list[set[str]]:
    """Return the input columns of each physical plan operator whose name matches ``operator_pattern``."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    inputs = re.findall(
        rf"^\(\d+\) (?:{operator_pattern})\b.*\nInput \[\d+\]: (.*)", plan, re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in inputs]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats to nine significant digits."""
    actual = _to_multiset(actual)
    expected = _to_multiset(expected)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"
        )


def assert_matches_sql(actual: DataFrame, name: str, data_dir: str) -> None:
    expected = database(data_dir).sql(statements.build_statement(name))
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def query_sql_result(
    name: str, data_dir: str, query: str = "SELECT * FROM result"
) -> list[tuple]:
    """Run ``query`` with the named SQL statement as the ``result`` CTE and return its rows."""
    return (
        database(data_dir)
        .sql(f"WITH result AS ({statements.build_statement(name)}) {query}")
        .fetchall()
    )


def workbook(rows: Sequence[Sequence], shared: bool = True) -> bytes:
    """Build an XLSX file with ``rows`` in its first sheet, stored after a second sheet that readers must ignore."""
    shared_strings: list[str] = []

    def build_cell_xml(address: str, value) -> str:
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if isinstance(value, dt.datetime):
            return f'<c r="{address}" s="1"><v>{(value - dt.datetime(1899, 12, 30)) / dt.timedelta(days=1)}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{address}" s="2"><v>{value}</v></c>'
        text = '<t xml:space="preserve">' + escape(value, {"\r": "&#13;"}) + "</t>"
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    sheet_xml = ""
    for row_number, row in enumerate(rows, start=1):
        cells = (
            build_cell_xml(f"{chr(65 + i)}{row_number}", value)
            for i, value in enumerate(row)
            if value is not None
        )
        sheet_xml += f'<row r="{row_number}">{"".join(cells)}</row>'
    return workbook_from_xml(sheet_xml, "".join(shared_strings))


def workbook_from_xml(
    sheet_rows: str, shared_strings: str = "", book_settings: str = ""
) -> bytes:
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_uri = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        body = "".join(
            f'<Relationship Id="rId{n}" Type="{rels_uri}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets, start=1)
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{body}</Relationships>'

    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_uri}">{book_settings}<sheets>'
        '<sheet name="Export" sheetId="2" r:id="rId2"/><sheet name="Other" sheetId="1" r:id="rId1"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet {main_xmlns}><sheetData><row r="1"><c r="A1"><v>0</v></c></row>'
        "</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{sheet_rows}</sheetData></worksheet>",
        "xl/styles.xml": f'<styleSheet {main_xmlns}><numFmts><numFmt numFmtId="164" formatCode="[$-409]YYYY-MM-DD"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/><numFmt numFmtId="166" formatCode="h:mm"/>'
        '<numFmt numFmtId="167" formatCode="0\\d;yyyy"/></numFmts>'
        '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs><xf numFmtId="0"/><xf numFmtId="22"/>'
        '<xf numFmtId="2"/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="166"/><xf numFmtId="167"/>'
        "</cellXfs></styleSheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, text in parts.items():
            package.writestr(name, text)
    return buffer.getvalue()


def _to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )
