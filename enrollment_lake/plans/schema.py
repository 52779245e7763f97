"""Column names of the census extract, the lookup sheets and the curated table."""

from __future__ import annotations

# The 24 columns of a regional enrollment extract, in staged-table order.
EXTRACT_COLUMNS = [
    "ID_ALUNO",
    "ID_MATRICULA",
    "NU_ANO_CENSO",
    "NU_IDADE",
    "TP_SEXO",
    "TP_COR_RACA",
    "IN_NECESSIDADE_ESPECIAL",
    "IN_BAIXA_VISAO",
    "IN_CEGUEIRA",
    "IN_DEF_AUDITIVA",
    "IN_DEF_FISICA",
    "IN_DEF_INTELECTUAL",
    "IN_SURDEZ",
    "IN_SURDOCEGUEIRA",
    "IN_DEF_MULTIPLA",
    "IN_AUTISMO",
    "IN_SUPERDOTACAO",
    "TP_ETAPA_ENSINO",
    "CO_ENTIDADE",
    "TP_DEPENDENCIA",
    "TP_LOCALIZACAO",
    "CO_REGIAO",
    "CO_UF",
    "CO_MUNICIPIO",
]

# Staged enrollment rows: the extract columns plus where and when each row landed.
STAGED_COLUMNS = EXTRACT_COLUMNS + ["source_file", "received_at"]

# Optional extract column carrying the school name.
SCHOOL_NAME_COLUMN = "NO_ENTIDADE"

# Extract flag columns and the curated names they are copied to, in table order.
FLAG_COLUMNS = {
    "IN_NECESSIDADE_ESPECIAL": "has_special_needs",
    "IN_BAIXA_VISAO": "is_vision_impaired",
    "IN_CEGUEIRA": "is_blind",
    "IN_DEF_AUDITIVA": "is_hearing_impaired",
    "IN_DEF_FISICA": "is_physically_handicapped",
    "IN_DEF_INTELECTUAL": "is_intellectual_disabled",
    "IN_SURDEZ": "is_deaf",
    "IN_SURDOCEGUEIRA": "is_deaf_blind",
    "IN_DEF_MULTIPLA": "is_multiple_impaired",
    "IN_AUTISMO": "is_autist",
    "IN_SUPERDOTACAO": "is_gifted",
}
SPECIFIC_FLAG_COLUMNS = list(FLAG_COLUMNS)[1:]

# The curated enrollment table, in column order.
CURATED_COLUMNS = [
    "student_id",
    "enrollment_id",
    "student_age",
    "student_gender",
    "student_ethnicity",
    *FLAG_COLUMNS.values(),
    "enrollment_stage_id",
    "enrollment_stage_name",
    "region_id",
    "region_name",
    "state_id",
    "state_name",
    "state_abrv",
    "city_id",
    "city_name",
]

# Staged lookup-sheet columns (accents dropped by name cleanup) and dimension names.
REGION_COLUMNS = {"Cdigo_da_Regio": "region_id", "Nome_da_Regio": "region_name"}
STATE_COLUMNS = {"Cdigo_da_UF": "state_id", "Nome_da_UF": "state_name", "Sigla_da_UF": "state_abrv"}
CITY_COLUMNS = {"Cdigo_do_Municpio": "city_id", "Nome_do_Municpio": "city_name"}
STAGE_COLUMNS = {"Cdigo": "enrollment_stage_id", "Nome_Etapa": "enrollment_stage_name"}

# Which extract column looks up which dimension id.
LOOKUP_KEYS = {
    "region": ("CO_REGIAO", "region_id"),
    "state": ("CO_UF", "state_id"),
    "city": ("CO_MUNICIPIO", "city_id"),
    "stage": ("TP_ETAPA_ENSINO", "enrollment_stage_id"),
}

# Technical header rows repeated inside the geography sheet have codes like 'CO_UF'.
HEADER_CODE_PATTERN = "CO_%"
# Blank workbook cells were staged as this text.
MISSING_MARKER = "NaN"

# The school stage the ninth-grade report is about.
NINTH_GRADE_STAGE = "Ensino Fundamental de 9 anos - 9º Ano"

# Late correction deliveries are files with this suffix.
CORRECTION_SUFFIX = "_RETIFICACAO.CSV"

# Lake table names.
ENROLLMENT_ROWS = "enrollment_rows"
EXTRACT_LINES = "extract_lines"
GEO_SHEET = "geo_sheet"
STAGE_SHEET = "stage_sheet"
