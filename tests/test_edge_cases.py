"""Edge cases of the building blocks, on small rows made up for each test."""

from __future__ import annotations

from enrollment_lake.functions.codes import decode_ethnicity, decode_gender, flag_to_boolean, parse_age
from enrollment_lake.operators.joins import lookup_join
from enrollment_lake.plans import curation, dimensions, reports
from enrollment_lake.plans.schema import EXTRACT_COLUMNS
from tests.support import spark_rows


def _codes(spark, values):
    return spark.createDataFrame([(v,) for v in values], "code string")


def test_gender_and_ethnicity_decoding(spark):
    genders = _codes(spark, ["1", "2", "0", "01", None]).select(decode_gender("code"))
    assert [r[0] for r in genders.collect()] == ["Male", "Female", "Other", "Other", "Other"]
    ethnicities = _codes(spark, ["5", "0", "9", None, " 1"]).select(decode_ethnicity("code"))
    assert [r[0] for r in ethnicities.collect()] == ["Indígena"] + ["Não declarada"] * 4


def test_age_and_flag_parsing(spark):
    ages = _codes(spark, ["7", "012", "150", "1000", " 12", "dez", "-1", "", None, "12\n"]).select(parse_age("code"))
    assert [r[0] for r in ages.collect()] == [7, 12, 150, None, None, None, None, None, None, None]
    flags = _codes(spark, ["1", "0", "01", None]).select(flag_to_boolean("code"))
    assert [r[0] for r in flags.collect()] == [True, False, None, None]


def test_header_code_filter_is_sql_like(spark):
    # '_' in 'CO_%' is any one character: COX and NULL go, CO and co_uf stay.
    codes = _codes(spark, ["CO_UF", "COX", "NaN", None, "CO", "co_uf", "11"])
    kept = dimensions.drop_missing_rows(dimensions.drop_header_rows(codes, "code"), ["code"])
    assert sorted(r[0] for r in kept.collect()) == ["11", "CO", "co_uf"]


def test_lookup_join_keeps_unmatched_and_doubles_on_two_names(spark):
    facts = spark.createDataFrame([("a", "1"), ("b", "9"), ("c", None), ("d", "01"), ("e", "2")], "id string, code string")
    dim = spark.createDataFrame([("1", "One"), ("2", "Two"), ("2", "Dois")], "dim_id string, name string")
    joined = lookup_join(facts, dim, "code", "dim_id").select("id", "dim_id", "name")
    assert sorted(spark_rows(joined), key=repr) == sorted(
        [("a", "1", "One"), ("b", None, None), ("c", None, None), ("d", None, None), ("e", "2", "Two"), ("e", "2", "Dois")],
        key=repr,
    )


def _facts(spark, rows):
    return spark.createDataFrame(
        [{**{c: None for c in EXTRACT_COLUMNS}, **r} for r in rows], ", ".join(f"{c} string" for c in EXTRACT_COLUMNS)
    )


def test_union_keeps_repeats_and_ignores_an_empty_shard(spark):
    shard = _facts(spark, [{"ID_ALUNO": "s1", "ID_MATRICULA": "m1"}])
    empty = shard.limit(0)
    union = curation.union_shards([shard, shard, empty])
    assert union.count() == 2


def _sheets(spark):
    geo = spark.createDataFrame(
        [
            ("1", "Norte", "11", "Estado", "EE", "1100001", "Santo Antônio"),
            ("1", "Norte", "11", "Estado", "EE", "1100002", "Santo Antônio"),
            ("1", "Norte", "11", "Estado", "EE", "1100003", "Alvorada"),
        ],
        "Cdigo_da_Regio string, Nome_da_Regio string, Cdigo_da_UF string, Nome_da_UF string, "
        "Sigla_da_UF string, Cdigo_do_Municpio string, Nome_do_Municpio string",
    )
    stages = spark.createDataFrame([("41", "Ensino Fundamental de 9 anos - 9º Ano")], "Cdigo string, Nome_Etapa string")
    return geo, stages


def test_top_cities_merge_namesakes_count_repeats_and_break_ties_by_name(spark):
    geo, stages = _sheets(spark)
    rows = [
        {"ID_ALUNO": "s1", "ID_MATRICULA": "m1", "TP_ETAPA_ENSINO": "41", "CO_MUNICIPIO": "1100001"},
        {"ID_ALUNO": "s1", "ID_MATRICULA": "m1", "TP_ETAPA_ENSINO": "41", "CO_MUNICIPIO": "1100001"},
        {"ID_ALUNO": "s2", "ID_MATRICULA": "m2", "TP_ETAPA_ENSINO": "41", "CO_MUNICIPIO": "1100002"},
        {"ID_ALUNO": "s3", "ID_MATRICULA": "m3", "TP_ETAPA_ENSINO": "41", "CO_MUNICIPIO": "1100003"},
        {"ID_ALUNO": "s4", "ID_MATRICULA": "m4", "TP_ETAPA_ENSINO": "41", "CO_MUNICIPIO": "9999999"},
        {"ID_ALUNO": "s5", "ID_MATRICULA": "m5", "TP_ETAPA_ENSINO": "41", "CO_MUNICIPIO": None},
        {"ID_ALUNO": "s6", "ID_MATRICULA": "m6", "TP_ETAPA_ENSINO": "039", "CO_MUNICIPIO": "1100003"},
    ]
    curated = curation.curate_enrollments(_facts(spark, rows), geo, stages)
    assert spark_rows(reports.top_cities_by_stage(curated)) == [("Santo Antônio", 3), (None, 2), ("Alvorada", 1)]
    assert spark_rows(reports.top_cities_by_stage(curated, k=2)) == [("Santo Antônio", 3), (None, 2)]
    assert spark_rows(reports.top_cities_by_city_id(curated, k=3)) == [("1100001", 2), (None, 2), ("1100002", 1)]


def test_ethnicity_report_sorts_null_state_last_and_drops_undeclared(spark):
    geo, stages = _sheets(spark)
    rows = [
        {"ID_ALUNO": "s1", "ID_MATRICULA": "m1", "CO_UF": "11", "TP_COR_RACA": "1"},
        {"ID_ALUNO": "s2", "ID_MATRICULA": "m2", "CO_UF": None, "TP_COR_RACA": "3"},
        {"ID_ALUNO": "s3", "ID_MATRICULA": "m3", "CO_UF": "11", "TP_COR_RACA": "0"},
        {"ID_ALUNO": "s4", "ID_MATRICULA": "m4", "CO_UF": "11", "TP_COR_RACA": "5"},
    ]
    report = reports.ethnicity_by_state(curation.curate_enrollments(_facts(spark, rows), geo, stages))
    assert spark_rows(report) == [("EE", "Branca", 1), ("EE", "Indígena", 1), (None, "Parda", 1)]
    assert report.columns == ["state", "student_ethnicity", "student_count"]
