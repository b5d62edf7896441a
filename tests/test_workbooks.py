"""Workbook decoding, repair and loads on workbooks written by the test itself."""

import io
import zipfile
from datetime import datetime
from xml.sax.saxutils import escape

import pytest

from ledgerflow.plans import loads
from ledgerflow.sources import workbooks
from ledgerflow.sources.xlsx import repair_archive

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def col_letters(n):
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def workbook(rows, sheet="TDSheet", shared_name="xl/sharedStrings.xml"):
    """xlsx bytes for ``rows``: {row: {col: value}}; str goes to shared strings,
    ("inline", s) inline, ("rich", [runs]) rich shared, int a number cell."""
    shared, cells_xml = [], []
    for r in sorted(rows):
        cs = []
        for c in sorted(rows[r]):
            v, ref = rows[r][c], f"{col_letters(c)}{r}"
            if isinstance(v, tuple) and v[0] == "inline":
                cs.append(f'<c r="{ref}" t="inlineStr"><is><t>{v[1]}</t></is></c>')
            elif isinstance(v, tuple) and v[0] == "rich":
                shared.append("".join(f"<r><t>{t}</t></r>" for t in v[1]))
                cs.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            elif isinstance(v, str):
                shared.append(f'<t xml:space="preserve">{escape(v)}</t>')
                cs.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            else:
                cs.append(f'<c r="{ref}"><v>{v}</v></c>')
        cells_xml.append(f'<row r="{r}">{"".join(cs)}</row>')
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {REL}><sheets><sheet name="{sheet}" '
                                      f'sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="rId1" Type="worksheet" '
                   'Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet {NS}><sheetData>{"".join(cells_xml)}</sheetData></worksheet>')
        z.writestr(shared_name, f'<sst {NS}>{"".join(f"<si>{s}</si>" for s in shared)}</sst>')
    return out.getvalue()


def call_export(data_rows, named=8, spacers=(3,), misspelt=True):
    """A made-up call-log export: preamble with blank rows, header on row 8, spacer columns."""
    rows = {1: {1: "Журнал звонков"}, 3: {1: "Отбор:", 2: ("inline", "всё")}}
    cols = [c for c in range(1, named + len(spacers) + 1) if c not in spacers]
    rows[8] = {c: f"h{i}" for i, c in enumerate(cols)}
    for i, values in enumerate(data_rows):
        row = {c: v for c, v in zip(cols, values) if v is not None}
        for s in spacers:
            row[s] = 42
        rows[9 + i * 2] = row
    name = "xl/SharedStrings.xml" if misspelt else "xl/sharedStrings.xml"
    return workbook(rows, shared_name=name)


def files_df(spark, files):
    return spark.createDataFrame(
        [(p, datetime(2022, 1, 1), len(c or b""), c) for p, c in files],
        "path string, modification_time timestamp_ntz, length bigint, content binary")


# A made-up call row: link, importance, direction, rich-text description, topic, no comment,
# a zero-padded number and an amount written as text.
CALL = ["https://calls.invalid/1", "высокая", "да", ("rich", ["Жалоба ", "на доставку"]),
        "Доставка", None, "000123", "3 шт"]


def test_call_export_decoding_rules(spark):
    good = call_export([CALL, ["https://calls.invalid/2", "", "нет", "x", "T", "c", "000124", 5]])
    files = files_df(spark, [
        ("file:/l/calls/a/good.xlsx", good),
        ("file:/l/calls/a/good_temp.xlsx", good),
        ("file:/l/calls/a/~$good.xlsx", b"lock"),
        ("file:/l/calls/a/broken.xlsx", good[:100]),
        ("file:/l/calls/a/seven.xlsx", call_export([CALL[:7]], named=7)),
        ("file:/l/calls/a/nine.xlsx", call_export([CALL + ["x"]], named=9)),
        ("file:/l/calls/a/sheet.xlsx", workbook({8: {1: "a"}}, sheet="Other")),
    ])
    rows = sorted(loads.call_export_load(files).collect(), key=lambda r: r["index"])
    assert [(r.source_path, r["index"]) for r in rows] == [("file:/l/calls/a/good.xlsx", 0),
                                                       ("file:/l/calls/a/good.xlsx", 1)]
    first = rows[0]
    assert first.description == "Жалоба на доставку" and first.comment is None
    assert first.number == "000123" and first.product_amount == "3 шт"
    assert rows[1].product_amount == "5" and rows[1].importance is None
    quarantine = {r.path.rsplit("/", 1)[1]: (r.reason, r.named_columns)
                  for r in loads.call_export_quarantine(files).collect()}
    assert quarantine == {"broken.xlsx": ("not_a_workbook", None),
                          "seven.xlsx": ("wrong_width", 7), "nine.xlsx": ("wrong_width", 9),
                          "sheet.xlsx": ("missing_sheet", None)}
    typed = {r["index"]: r for r in loads.call_data_typed(loads.call_export_load(files)).collect()}
    assert typed[0].incoming is True and typed[1].incoming is False
    assert typed[0].product_amount is None and typed[1].product_amount == 5


def test_repair_laws(spark):
    damaged = call_export([CALL])
    fixed, renamed = repair_archive(damaged)
    assert renamed
    before, after = zipfile.ZipFile(io.BytesIO(damaged)), zipfile.ZipFile(io.BytesIO(fixed))
    names = [n if n != "xl/SharedStrings.xml" else "xl/sharedStrings.xml" for n in before.namelist()]
    assert after.namelist() == names
    assert all(before.read(a) == after.read(b) for a, b in zip(before.namelist(), names))
    again, renamed_again = repair_archive(fixed)
    assert not renamed_again and again == fixed
    out = {r.path: r for r in workbooks.workbook_repair(files_df(spark, [
        ("file:/x/a.xlsx", damaged), ("file:/x/b.xlsx", b"not a zip")])).collect()}
    assert out["file:/x/a.xlsx"].repaired and out["file:/x/a.xlsx"].error is None
    assert out["file:/x/b.xlsx"].content is None and out["file:/x/b.xlsx"].error


def test_sheet_cells_and_manifest(spark):
    files = files_df(spark, [("file:/p/2022-01-01/a.XLSX", workbook({2: {1: "x", 3: 7}})),
                             ("file:/p/2022-01-01/~$a.xlsx", b"lock")])
    cells = {(r.row, r.col): r.value for r in workbooks.workbook_sheet_cells(files).collect()}
    assert cells == {(2, 1): "x", (2, 3): "7"}
    manifest = workbooks.workbook_manifest(files, files.limit(0)).collect()
    assert [(m.folder, m.name) for m in manifest] == [("file:/p/2022-01-01", "a.XLSX")]


def test_partner_batches_gate(spark):
    # Made-up partner lists: batch b1 is clean; batch b2 gives one name two code rows.
    b1 = workbook({1: {1: "name", 2: "code"}, 2: {1: "Альфа", 2: "ЦБ-000001"},
                   3: {1: "Бета", 2: "ЦБ-000001"}, 4: {1: "Гамма"}}, sheet="Sheet1")
    b2 = workbook({1: {1: "name", 2: "code"}, 2: {1: "Дельта", 2: "00-000002"},
                   3: {1: "Дельта", 2: "00-000003"}}, sheet="Sheet1")
    files = files_df(spark, [("file:/p/b1/one.xlsx", b1), ("file:/p/b2/one.xlsx", b2),
                             ("file:/p/b2/~$one.xlsx", b"lock")])
    verdicts = {r.batch: r for r in loads.partner_batch_verdicts(files).collect()}
    assert verdicts["file:/p/b1"].accepted and verdicts["file:/p/b1"].rows == 3
    assert not verdicts["file:/p/b2"].accepted
    assert verdicts["file:/p/b2"].duplicate_names == ["Дельта"]
    loaded = loads.partner_dimension_load(files).collect()
    assert sorted((r["index"], r.partner, r.partner_code) for r in loaded) == [
        (0, "Альфа", "ЦБ-000001"), (1, "Бета", "ЦБ-000001"), (2, "Гамма", None)]


def test_row_index_restarts_per_file(spark):
    files = files_df(spark, [(f"file:/c/{n}.xlsx", call_export([CALL, CALL])) for n in "ab"])
    got = sorted((r.source_path, r["index"]) for r in loads.call_export_load(files).collect())
    assert [i for _, i in got] == [0, 1, 0, 1]


def test_csv_export_and_staged_rebuild(spark, tmp_path):
    import csv
    from ledgerflow.sinks.tables import csv_export, table_append, table_create, table_rebuild
    df = spark.createDataFrame([("b", " x "), ("a", 'say "hi"'), ("B", None)], "k string, v string")
    out = str(tmp_path / "report")
    csv_export(df, out, ["k"], single_file=True)
    part = next(p for p in (tmp_path / "report").iterdir() if p.name.endswith(".csv"))
    rows = list(csv.reader(part.open(encoding="utf-8")))
    assert rows[0] == ["k", "v"] and [r[0] for r in rows[1:]] == ["B", "a", "b"]
    assert rows[2][1] == 'say "hi"' and rows[3][1] == " x "
    table_create(spark, "rebuild_probe", "index BIGINT, partner_code STRING")
    table_append(spark.createDataFrame([(0, "P1"), (1, None)], "index bigint, partner_code string"),
                 "rebuild_probe")
    old = table_rebuild(spark, "rebuild_probe", properties={"ledgerflow.references": "x"})
    assert sorted(spark.table("rebuild_probe").collect()) == sorted(spark.table(old).collect())


def _land(tables, name, part, rows):
    """Writes landed-file rows as one more Parquet file of a table folder."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pathlib import Path
    folder = Path(tables, f"{name}.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    table = pa.table({
        "path": pa.array([r[0] for r in rows], pa.string()),
        "modification_time": pa.array([datetime(2022, 1, 1)] * len(rows), pa.timestamp("us")),
        "length": pa.array([len(r[1] or b"") for r in rows], pa.int64()),
        "content": pa.array([r[1] for r in rows], pa.binary()),
    })
    pq.write_table(table, folder / f"part-{part}.parquet")


def test_call_export_stream_loads_each_file_once(spark, tmp_path):
    from ledgerflow.streaming import landing
    tables = str(tmp_path / "tables")
    one = call_export([CALL, CALL])
    _land(tables, "call_exports", 0, [("file:/c/m1/a.xlsx", one), ("file:/c/m1/bad.xlsx", b"x")])
    first = landing.call_export_stream_load(spark, tables).collect()
    assert len(first) == 2
    # The same path lands again beside a new file: only the new file loads.
    _land(tables, "call_exports", 1, [("file:/c/m1/a.xlsx", one),
                                      ("file:/c/m2/b.xlsx", call_export([CALL]))])
    final = landing.call_export_stream_load(spark, tables).collect()
    assert sorted((r.source_path, r["index"]) for r in final) == [
        ("file:/c/m1/a.xlsx", 0), ("file:/c/m1/a.xlsx", 1), ("file:/c/m2/b.xlsx", 0)]


def test_partner_stream_judges_whole_batches_again(spark, tmp_path):
    from ledgerflow.streaming import landing
    tables = str(tmp_path / "tables")
    ok = workbook({1: {1: "n", 2: "c"}, 2: {1: "Альфа", 2: "1"}}, sheet="Sheet1")
    dup = workbook({1: {1: "n", 2: "c"}, 2: {1: "Бета", 2: "2"}, 3: {1: "Бета", 2: "3"}},
                   sheet="Sheet1")
    _land(tables, "partner_workbooks", 0, [("file:/p/2022-01/a.xlsx", ok)])
    other = workbook({1: {1: "n", 2: "c"}, 2: {1: "Гамма", 2: "4"}}, sheet="Sheet1")
    _land(tables, "partner_workbooks", 1, [("file:/p/2022-01/b.xlsx", other),
                                           ("file:/p/2022-02/a.xlsx", dup)])
    rows = landing.partner_batch_stream_load(spark, tables).collect()
    assert sorted((r.source_path, r["index"]) for r in rows) == [
        ("file:/p/2022-01/a.xlsx", 0), ("file:/p/2022-01/b.xlsx", 0)]
    again = landing.partner_batch_stream_load(spark, tables).collect()
    assert sorted(again) == sorted(rows)
    assert landing.partner_batch_late_files(spark, tables).collect() == []
    # A file landing in the judged first batch has the batch judged again, with all its files.
    late = workbook({1: {1: "n", 2: "c"}, 2: {1: "Дзета", 2: "9"}}, sheet="Sheet1")
    _land(tables, "partner_workbooks", 2, [("file:/p/2022-01/c.xlsx", late)])
    after = landing.partner_batch_stream_load(spark, tables).collect()
    assert sorted((r.source_path, r["index"]) for r in after) == [
        ("file:/p/2022-01/a.xlsx", 0), ("file:/p/2022-01/b.xlsx", 0),
        ("file:/p/2022-01/c.xlsx", 0)]
    assert [(r.batch, r.path, r.readable) for r in
            landing.partner_batch_late_files(spark, tables).collect()] == [
        ("file:/p/2022-01", "file:/p/2022-01/c.xlsx", True)]


def test_partner_stream_survives_small_triggers_old_dates_and_a_stop(spark, tmp_path):
    import os
    from ledgerflow.streaming import landing
    from ledgerflow.streaming.common import FILES_PER_TRIGGER_CONF, stream_dir
    tables = str(tmp_path / "tables")
    # Made-up partner lists, one name and code each.
    books = [workbook({1: {1: "n", 2: "c"}, 2: {1: f"name {i}", 2: str(i)}}, sheet="Sheet1")
             for i in range(4)]
    for i in range(3):
        _land(tables, "partner_workbooks", i, [(f"file:/p/one/{i}.xlsx", books[i])])
    spark.conf.set(FILES_PER_TRIGGER_CONF, "1")
    try:
        assert landing.partner_batch_stream_load(spark, tables).count() == 3
        # A file dated far back still counts.
        _land(tables, "partner_workbooks", 3, [("file:/p/two/3.xlsx", books[3])])
        old = tmp_path / "tables" / "partner_workbooks.parquet" / "part-3.parquet"
        os.utime(old, (1_000_000_000, 1_000_000_000))
        # Stop after a judgement's rows are written and before its verdict is.
        folder, write = stream_dir(spark, "partner_batch_stream_load", tables), landing.write_batch

        def stopping(df, to, batch_id):
            if to.endswith("/verdicts"):
                raise KeyboardInterrupt
            write(df, to, batch_id)
        landing.write_batch = stopping
        try:
            with pytest.raises(KeyboardInterrupt):
                landing.partner_batch_stream_load(spark, tables)
        finally:
            landing.write_batch = write
        assert landing.partner_stream_verdicts(spark, folder).count() == 1
        rows = landing.partner_batch_stream_load(spark, tables).collect()
        assert sorted(r.partner_code for r in rows) == ["0", "1", "2", "3"]
    finally:
        spark.conf.unset(FILES_PER_TRIGGER_CONF)


def test_export_replaces_earlier_output_only_when_complete(spark, tmp_path):
    from ledgerflow.sinks.tables import csv_export
    out = str(tmp_path / "report")
    csv_export(spark.range(3), out, ["id"])
    csv_export(spark.range(5), out, ["id"])
    assert spark.read.option("header", True).csv(out).count() == 5
    with pytest.raises(Exception):
        csv_export(spark.range(2).selectExpr("raise_error('no') as id"), out, [])
    assert spark.read.option("header", True).csv(out).count() == 5


def test_current_calls_keep_the_newest_version(spark):
    from ledgerflow.plans.loads import current_calls
    names = ["source_path", "index", "link", "importance", "incoming", "description", "topic",
             "comment", "number", "product_amount"]
    # Made-up calls: one exported twice, one without a link.
    rows = [("a", 0, "L1", "old", *[None] * 6), ("b", 4, "L1", None, *[None] * 6),
            ("a", 1, None, "x", *[None] * 6)]
    calls = spark.createDataFrame(rows, ", ".join(
        f"{n} {'bigint' if n == 'index' else 'string'}" for n in names))
    files = spark.createDataFrame([("a", datetime(2022, 1, 1)), ("b", datetime(2022, 1, 2))],
                                  "path string, modification_time timestamp_ntz")
    found = sorted((r.source_path, r["index"], r.importance, r.versions)
                   for r in current_calls(calls, files).collect())
    assert found == [("a", 1, "x", 1), ("b", 4, None, 2)]


def test_gate_loads_repeated_codes_and_names_without_code(spark):
    # Made-up partner list: one code under two names, and a name once with and once without a code.
    book = workbook({1: {1: "name", 2: "code"}, 2: {1: "Альфа", 2: "ЦБ-1"}, 3: {1: "Бета", 2: "ЦБ-1"},
                     4: {1: "Гамма", 2: "ЦБ-2"}, 5: {1: "Гамма"}, 6: {1: "Гамма "}},
                    sheet="Sheet1")
    files = files_df(spark, [("file:/p/b/one.xlsx", book)])
    verdict = loads.partner_batch_verdicts(files).collect()[0]
    assert verdict.accepted and verdict.duplicate_names == [] and verdict.rows == 5
    assert len(loads.partner_dimension_load(files).collect()) == 5


def test_loads_write_tables_and_rebuild_checks_keys(spark):
    from ledgerflow.plans.loads import run_call_export_load, run_partner_dimension_load
    from ledgerflow.plans.maintenance import rebuild_revenue_with_partner_key
    calls = files_df(spark, [("file:/c/w/a.xlsx", call_export([CALL, CALL])),
                             ("file:/c/w/bad.xlsx", b"nope")])
    rejected = run_call_export_load(spark, calls, "calls_probe", "calls_probe_quarantine")
    assert [r.reason for r in rejected.collect()] == ["not_a_workbook"]
    assert spark.table("calls_probe").columns[0] == "index"
    assert spark.table("calls_probe").columns[-1] == "source_path"
    assert spark.table("calls_probe").count() == 2
    assert spark.table("calls_probe_quarantine").count() == 1
    run_call_export_load(spark, calls, "calls_probe", "calls_probe_quarantine")
    assert spark.table("calls_probe").count() == 4

    book = workbook({1: {1: "name", 2: "code"}, 2: {1: "Альфа", 2: "P1"}}, sheet="Sheet1")
    sold = spark.createDataFrame([("P1", 1), ("P7", 2), (None, 3)], "partner_code string, n int")
    verdicts, orphans = run_partner_dimension_load(
        spark, files_df(spark, [("file:/p/b/x.xlsx", book)]), "partners_probe", sold)
    assert [r.partner_code for r in orphans.collect()] == ["P7"]
    assert [v.accepted for v in verdicts.collect()] == [True]
    assert [(r["index"], r.partner, r.partner_code) for r in
            spark.table("partners_probe").collect()] == [(0, "Альфа", "P1")]

    sales = spark.createDataFrame(
        [(0, "g", "2020-01-01", "W", "d", "P1", "1", "1.00"),
         (1, "g", "2020-01-01", "W", "d", None, "1", "1.00"),
         (2, "g", "2020-01-01", "W", "d", "P9", "1", "1.00")],
        "index bigint, id_guid string, date_sale string, warehouse string, registr string, "
        "partner_code string, count string, price_deal string")
    sales.write.saveAsTable("revenue_probe")
    orphans = rebuild_revenue_with_partner_key(spark, "revenue_probe", "partners_probe")
    assert [r.partner_code for r in orphans.collect()] == ["P9"]
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES revenue_probe").collect()}
    assert "ledgerflow.references" not in props
    sales.where("partner_code IS NULL OR partner_code = 'P1'").write.saveAsTable("revenue_probe2")
    assert rebuild_revenue_with_partner_key(spark, "revenue_probe2", "partners_probe").isEmpty()
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES revenue_probe2").collect()}
    assert props["ledgerflow.references"] == "partner_code->partners_probe.partner_code"
    assert spark.table("revenue_probe2").count() == 2


def test_corrupt_members_quarantine_only_their_file(spark):
    good = call_export([CALL])
    # Deliberately corrupted copies, made up for the test: a shared-string cell whose value is
    # not an index, and a damaged compressed sheet stream inside an otherwise valid archive.
    src = zipfile.ZipFile(io.BytesIO(call_export([CALL])))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for info in src.infolist():
            data = src.read(info.filename)
            if info.filename == "xl/worksheets/sheet1.xml":
                data = data.replace(b"<v>0</v>", b"<v>x9</v>", 1)
            z.writestr(info, data)
    bad_value = out.getvalue()
    raw = bytearray(good)
    at = raw.find(b"xl/worksheets/sheet1.xml") + 200
    raw[at:at + 40] = b"\x00" * 40
    files = files_df(spark, [("file:/c/a/good.xlsx", good), ("file:/c/a/value.xlsx", bad_value),
                             ("file:/c/a/stream.xlsx", bytes(raw))])
    loaded = {r.source_path for r in loads.call_export_load(files).collect()}
    assert "file:/c/a/good.xlsx" in loaded
    assert "file:/c/a/value.xlsx" not in loaded and "file:/c/a/stream.xlsx" not in loaded
    reasons = {r.path: r.reason for r in loads.call_export_quarantine(files).collect()}
    assert reasons["file:/c/a/value.xlsx"] == "not_a_workbook"
    assert reasons["file:/c/a/stream.xlsx"] == "not_a_workbook"
    assert workbooks.workbook_sheet_cells(files).count() > 0


def test_command_line_runs_jobs_to_tables_and_csv(spark, sf0001, tmp_path, capsys):
    from ledgerflow.__main__ import job_names, main
    assert "quarter_price_report" in job_names() and "bucket-by-product" not in job_names()
    assert main(["run", "price_table_scan", "--tables", sf0001, "--table", "cli_prices"]) == 0
    assert spark.table("cli_prices").count() == spark.read.parquet(
        f"{sf0001}/prices.parquet").count()
    out = str(tmp_path / "shares")
    assert main(["run", "project_share_report", "--tables", sf0001, "--csv", out,
                 "--order-by", "project,date,partner"]) == 0
    from ledgerflow import jobs
    written = spark.read.option("header", True).csv(out)
    assert written.columns == ["project", "date", "partner", "values", "pct_of_values"]
    assert written.count() == jobs.project_share_report(spark, sf0001).count()


def test_landing_folder_round_trip(spark, tmp_path):
    from ledgerflow.__main__ import main
    from ledgerflow.sources.workbooks import landed_files
    # Made-up partner lists landed as files in two batch folders, with an editor lock file.
    for batch, rows in (("2022-01", {2: {1: "Альфа", 2: "1"}}), ("2022-02", {2: {1: "Бета", 2: "2"}})):
        folder = tmp_path / "landing" / batch
        folder.mkdir(parents=True)
        (folder / "list.xlsx").write_bytes(workbook({1: {1: "n", 2: "c"}, **rows}, sheet="Sheet1"))
    (tmp_path / "landing" / "2022-01" / "~$list.xlsx").write_bytes(b"lock")
    files = landed_files(spark, str(tmp_path / "landing"))
    assert files.schema.simpleString() == (
        "struct<path:string,modification_time:timestamp_ntz,length:bigint,content:binary>")
    assert files.count() == 3
    rows = loads.partner_dimension_load(files).collect()
    assert sorted((r.partner, r.partner_code) for r in rows) == [("Альфа", "1"), ("Бета", "2")]
    assert main(["load-partners", "--landing", str(tmp_path / "landing"),
                 "--table", "landed_partners"]) == 0
    assert spark.table("landed_partners").count() == 2


def test_call_exports_streamed_from_landing_folder(spark, tmp_path):
    from ledgerflow.sources.workbooks import landing_stream
    from ledgerflow.streaming import landing
    work = str(tmp_path / "work")
    month = tmp_path / "landing" / "2022-01"
    month.mkdir(parents=True)
    (month / "a.xlsx").write_bytes(call_export([CALL, CALL]))
    landing.run_call_export_stream(landing_stream(spark, str(tmp_path / "landing")), work)
    (tmp_path / "landing" / "2022-02").mkdir()
    (tmp_path / "landing" / "2022-02" / "b.xlsx").write_bytes(call_export([CALL]))
    (tmp_path / "landing" / "2022-02" / "broken.xlsx").write_bytes(b"not a workbook")
    landing.run_call_export_stream(landing_stream(spark, str(tmp_path / "landing")), work)
    rows = spark.read.parquet(f"{work}/calls")
    assert sorted((r.source_path.rsplit("/", 2)[-2], r["index"]) for r in rows.collect()) == [
        ("2022-01", 0), ("2022-01", 1), ("2022-02", 0)]
    assert [r.reason for r in landing.call_stream_quarantine(spark, work).collect()] == [
        "not_a_workbook"]


def test_partner_rows_round_trip_through_workbooks(spark, sf001):
    partners = spark.read.parquet(f"{sf001}/partners.parquet").orderBy("index", "partner_code")
    rows = [(r.partner, r.partner_code) for r in partners.collect()]
    files, expected = [], []
    for start in range(0, len(rows), 100):
        chunk = rows[start:start + 100]
        path = f"file:/p/batch-{start // 200}/part-{start}.xlsx"
        sheet = {1: {1: "name", 2: "code"}}
        for i, (name, code) in enumerate(chunk):
            sheet[i + 2] = {c: v for c, v in ((1, name), (2, code)) if v not in (None, "")}
        files.append((path, workbook(sheet, sheet="Sheet1")))
        kept = [(n or None, c or None) for n, c in chunk if (n or c)]
        expected += [(path, i, n, c) for i, (n, c) in enumerate(kept)]
    decoded = decode_partners(spark, files)
    assert sorted(decoded) == sorted(expected)


def decode_partners(spark, files):
    from ledgerflow.sources.workbooks import PARTNER_COLUMNS, bind_columns, decode_partner_workbooks
    df = bind_columns(decode_partner_workbooks(files_df(spark, files)), PARTNER_COLUMNS)
    return [(r.source_path, r["index"], r.partner, r.partner_code) for r in df.collect()]


def test_publish_writes_job_tables(spark, sf0001):
    from ledgerflow import jobs
    from ledgerflow.__main__ import main
    assert main(["publish", "--tables", sf0001, "--jobs", "prices_typed,revenue_parse_failures",
                 "--prefix", "pub_"]) == 0
    for name in ("prices_typed", "revenue_parse_failures"):
        assert spark.table(f"pub_{name}").count() == getattr(jobs, name)(spark, sf0001).count()


def test_table_append_binds_by_name(spark):
    from ledgerflow.sinks.tables import table_append, table_create
    table_create(spark, "append_probe", "index BIGINT, partner STRING, partner_code STRING")
    table_append(spark.createDataFrame([("P1", 0)], "partner_code string, index bigint"),
                 "append_probe")
    assert [tuple(r) for r in spark.table("append_probe").collect()] == [(0, None, "P1")]
    with pytest.raises(ValueError):
        table_append(spark.createDataFrame([(1,)], "unknown bigint"), "append_probe")


def test_call_export_period_summary_against_load_and_quarantine(spark, sf001):
    from pyspark.sql import functions as F

    from ledgerflow import jobs
    from ledgerflow.sources.workbooks import folder_of, is_loadable
    got = {r.period: r for r in jobs.call_export_period_summary(spark, sf001).collect()}
    files = spark.read.parquet(f"{sf001}/call_exports.parquet").where(is_loadable("path"))
    per_folder = {r.f: r.n for r in files.groupBy(folder_of("path").alias("f"))
                  .agg(F.count(F.lit(1)).alias("n")).collect()}
    rejected = {}
    for r in jobs.call_export_quarantine(spark, sf001).collect():
        folder = r.path.rsplit("/", 1)[0]
        rejected[folder] = rejected.get(folder, 0) + 1
    loaded = (jobs.call_export_load(spark, sf001)
              .groupBy(folder_of("source_path").alias("f"))
              .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("link").alias("calls")))
    rows = {r.f: (r.rows, r.calls) for r in loaded.collect()}
    assert set(got) == set(per_folder)
    for period, r in got.items():
        assert r.files == per_folder[period]
        assert r.rejected_files == rejected.get(period, 0)
        assert r.accepted_files == r.files - r.rejected_files
        assert (r.rows, r.calls) == rows.get(period, (0, 0))


def test_export_report_writes_sorted_csv_with_display_headers(spark, sf0001, tmp_path):
    import csv

    from ledgerflow.__main__ import main
    out = str(tmp_path / "share")
    assert main(["export", "project_share_report", "--tables", sf0001, "--out", out,
                 "--single-file"]) == 0
    part = next(p for p in (tmp_path / "share").iterdir() if p.name.endswith(".csv"))
    rows = list(csv.reader(part.open(encoding="utf-8")))
    assert rows[0] == ["project", "date", "partner", "values", "% of values"]
    keys = [tuple(r[:3]) for r in rows[1:]]
    assert keys == sorted(keys, key=lambda k: tuple(s.encode("utf-8") for s in k))


def test_export_puts_the_matrix_total_row_last(spark, sf0001, tmp_path):
    import csv

    from ledgerflow.plans.exports import export_report
    out = export_report(spark, "quarter_daily_units_matrix", sf0001, str(tmp_path / "m"),
                        single_file=True)
    part = next(p for p in (tmp_path / "m").iterdir() if p.name.endswith(".csv"))
    rows = list(csv.reader(part.open(encoding="utf-8")))
    assert out.endswith("/m") and rows[0][:5] == ["partner", "warehouse", "name_nom",
                                                 "date_sale", "is_total"]
    assert [r[4] for r in rows[1:]].count("true") == 1 and rows[-1][4] == "true"
