"""Workbook sheets decoded on executors: banners, footers, sparse cells, string kinds and numbers."""

from __future__ import annotations

import pytest

from enrollment_lake.sources import workbook
from tests.support import spark_rows
from tests.xlsx_fixture import write_xlsx


def _book(path, title_row, rows, banner_rows=3):
    # Made-up workbook: an unrelated first sheet, banner rows (row 2 absent from
    # the XML), a header of accented titles, data rows and a footer note.
    body = {1: ["Ministério - planilha de teste"], 3: ["Tabela anexa"]}
    body[banner_rows + 1] = title_row
    n = banner_rows + 2
    for r in rows:
        body[n] = r
        n += 1
    body[n + 1] = ["Fonte: nota de rodapé"]
    write_xlsx(path, [("Notas", {1: ["nada aqui"]}), ("Dados", body)])


def test_sheet_is_read_with_banner_footer_and_sparse_cells(spark, scratch_dir):
    _book(
        f"{scratch_dir}/a.xlsx",
        ["Código da Região", ("inline", " Nome da Região "), "Nº (x)"],
        [
            [41, "Norte", None],
            [None, ("rich", ["Nor", "deste"]), ("inline", "x")],
            [None, None, None],
            [1.5, "NaN", 7],
        ],
    )
    df = workbook.scan_workbook(spark, f"{scratch_dir}/a.xlsx", "Dados", 3)
    assert df.columns == ["Cdigo_da_Regio", "Nome_da_Regio", "N_x"]
    assert sorted(spark_rows(df), key=repr) == sorted(
        [("41", "Norte", None), (None, "Nordeste", "x"), ("1.5", "NaN", "7")], key=repr
    )


def test_formula_and_boolean_cells_read_as_text(spark, scratch_dir):
    _book(f"{scratch_dir}/f.xlsx", ["Código", "Nome Etapa"], [[("formula", "A1&B1", "4141"), True]], banner_rows=6)
    df = workbook.scan_workbook(spark, f"{scratch_dir}/f.xlsx", "Dados", 6)
    assert spark_rows(df) == [("4141", "TRUE")]


def test_blank_cells_can_carry_a_marker(spark, scratch_dir):
    _book(f"{scratch_dir}/m.xlsx", ["Código", "Nome Etapa"], [["1", None], [None, "x"]], banner_rows=6)
    df = workbook.scan_workbook(spark, f"{scratch_dir}/m.xlsx", "Dados", 6, missing="NaN")
    assert sorted(spark_rows(df)) == [("1", "NaN"), ("NaN", "x")]


def test_several_workbooks_each_trimmed(spark, scratch_dir):
    for name, rows in [("a", [["1", "x"]]), ("b", [["2", "y"], ["3", "z"]])]:
        _book(f"{scratch_dir}/{name}.xlsx", ["Código", "Nome Etapa"], rows, banner_rows=6)
    df = workbook.scan_workbook(spark, scratch_dir, "Dados", 6)
    assert sorted(spark_rows(df)) == [("1", "x"), ("2", "y"), ("3", "z")]


def test_unknown_sheet_names_file_and_sheet(spark, scratch_dir):
    _book(f"{scratch_dir}/a.xlsx", ["Código"], [["1"]])
    with pytest.raises(Exception) as err:
        workbook.scan_workbook(spark, f"{scratch_dir}/a.xlsx", "Anexo99", 3).collect()
    assert "Anexo99" in str(err.value) and "a.xlsx" in str(err.value)


def test_stage_table_formats(spark, scratch_dir):
    from enrollment_lake.plans.lake_run import stage_table

    _book(f"{scratch_dir}/s.xlsx", ["Código", "Nome Etapa"], [[41, "Ensino Fundamental de 9 anos - 9º Ano"]], banner_rows=6)
    staged = stage_table(spark, f"{scratch_dir}/s.xlsx", f"{scratch_dir}/stage/s", "xlsx", "Dados", 6)
    assert spark_rows(staged) == [("41", "Ensino Fundamental de 9 anos - 9º Ano")]
    import os

    os.makedirs(f"{scratch_dir}/raw")
    with open(f"{scratch_dir}/raw/m.csv", "w", encoding="utf-8") as f:
        f.write("ID_ALUNO|NU_IDADE\nA|01\n")
    staged = stage_table(spark, f"{scratch_dir}/raw", f"{scratch_dir}/stage/m")
    assert spark_rows(staged) == [("A", "01", "m.csv")]
    with pytest.raises(ValueError):
        stage_table(spark, f"{scratch_dir}/raw", f"{scratch_dir}/stage/x", "xls")


def test_phonetic_guides_are_not_cell_text():
    from xml.etree import ElementTree

    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    item = ElementTree.fromstring(
        f'<si xmlns="{ns}"><r><t>Bra</t></r><r><t>sil</t></r><rPh sb="0" eb="1"><t>guide</t></rPh></si>'
    )
    assert workbook._text_of(item) == "Brasil"


def test_rows_without_numbers_follow_the_previous_row(spark, scratch_dir):
    import zipfile

    # A made-up workbook whose sheet rows carry no row numbers.
    _book(f"{scratch_dir}/n.xlsx", ["Código", "Nome Etapa"], [["1", "x"]], banner_rows=1)
    with zipfile.ZipFile(f"{scratch_dir}/n.xlsx") as src, zipfile.ZipFile(f"{scratch_dir}/m.xlsx", "w") as dst:
        for item in src.infolist():
            data = src.read(item.filename)
            if item.filename == "xl/worksheets/sheet2.xml":
                import re

                data = re.sub(rb'<row r="\\d+">', b"<row>", data)
            dst.writestr(item, data)
    df = workbook.scan_workbook(spark, f"{scratch_dir}/m.xlsx", "Dados", 1)
    assert df.columns == ["Cdigo", "Nome_Etapa"] and spark_rows(df) == [("1", "x")]
