"""Pipe-separated extract files: staging, header checks and line diagnostics.

Extract files arrive with a header line naming their columns, in any order
and with optional extra columns. Staging maps every field to its column by
the file's own (cleaned) header, never by position, and stores every value as
a nullable string.

Two inputs are supported:

* A line table (one row per physical line: file, line number, text), such as
  the raw layer keeps for delivered files. Each file's header is its line 1.
* Delimited files on storage, read with Spark's text or CSV source.

Parsing is expression-only (split, regex, higher-order functions) so it runs
in the JVM inside the scan stage; each line is joined to its file's header,
which is broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrollment_lake.functions.names import check_clean_names, clean_name, clean_name_column
from enrollment_lake.operators.joins import bounded_broadcast, broadcast_if
from enrollment_lake.plans.schema import EXTRACT_COLUMNS, SCHOOL_NAME_COLUMN

SEPARATOR = "|"
BYTE_ORDER_MARK = "\ufeff"
REPLACEMENT_CHARACTER = "\ufffd"

# One field: an optional quoted part at its start, ordinary characters, then the separator.
# A quote further on, or one that is never closed, is an ordinary character.
# Possessive quantifiers keep matching linear on long fields.
_FIELD_PATTERN = r'((?:"(?:[^"]++|"")*+")?+[^|]*+)\|'

# Header tables (one row per file) up to this many files are broadcast to the line scan.
HEADER_BROADCAST_LIMIT = 200_000


def strip_carriage_return(line: str | Column) -> Column:
    """The line without one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "\r\\z", "")


def strip_byte_order_mark(line: str | Column) -> Column:
    """The line without a leading byte-order mark."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "^" + BYTE_ORDER_MARK, "")


def header_text(line: str | Column) -> Column:
    """A header line without its trailing carriage return and leading byte-order mark."""
    return strip_byte_order_mark(strip_carriage_return(line))


def split_header(line: str | Column) -> Column:
    """Header fields: the line split on every separator."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, r"\|", -1)


def tokenize(line: str | Column) -> Column:
    """Raw fields of a data line: separators inside double quotes do not split."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(c, F.lit(SEPARATOR)), F.lit(_FIELD_PATTERN), 1)


def field_value(token: Column) -> Column:
    """A token as a value: enclosing quotes removed (doubled quotes become one), empty as NULL."""
    quoted = token.startswith('"') & token.endswith('"') & (F.length(token) >= 2)
    inner = F.regexp_replace(F.regexp_replace(token, r'^"|"$', ""), '""', '"')
    value = F.when(quoted, inner).otherwise(token)
    return F.when(value != "", value)


def split_fields(line: str | Column) -> Column:
    """Values of a data line, in field order (NULL for empty fields)."""
    return F.transform(tokenize(line), field_value)


def file_headers(lines: DataFrame, file_col: str, line_no_col: str, line_col: str) -> DataFrame:
    """Each file's header: its line 1, as text and as cleaned column names."""
    first = lines.filter(F.col(line_no_col) == 1)
    text = header_text(line_col)
    return first.select(
        F.col(file_col).alias("_file"),
        text.alias("_header"),
        F.transform(split_header(text), clean_name_column).alias("_names"),
        F.size(split_header(text)).alias("_header_fields"),
    )


def header_summary(headers: DataFrame) -> tuple[int, list[str]]:
    """Number of files and every cleaned header name, from one small aggregation.

    Distinct header layouts are collected as a set of name arrays, which
    combines map-side: its size is the number of different layouts, however
    many files share them.
    """
    row = headers.agg(F.count(F.lit(1)).alias("files"), F.collect_set("_names").alias("layouts")).first()
    found = {name for layout in row["layouts"] for name in layout if name != ""}
    return row["files"], order_staged_names(found)


def order_staged_names(found: set[str]) -> list[str]:
    """Known extract columns first, in table order, then any other names sorted."""
    known = [c for c in [*EXTRACT_COLUMNS, SCHOOL_NAME_COLUMN] if c in found]
    return known + sorted(found - set(known))


def staged_column_names(headers: DataFrame) -> list[str]:
    """Every cleaned name found in any header: known extract columns first, in table order."""
    return header_summary(headers)[1]


def data_lines(
    lines: DataFrame,
    headers: DataFrame,
    file_col: str,
    line_col: str,
    small_headers: bool | None = None,
    with_first_lines: bool = True,
) -> DataFrame:
    """Lines with their file's header attached: empty lines and header repeats removed.

    A trailing carriage return is stripped first; a line equal to the header
    is a repeated header. ``with_first_lines`` says that ``lines`` may hold first
    lines, whose leading byte-order mark is not part of the header. The
    header table (one row per file) is broadcast when ``small_headers`` says
    its size is proven, or after a bounded row count when it is None.
    """
    side = bounded_broadcast(headers, HEADER_BROADCAST_LIMIT) if small_headers is None else broadcast_if(headers, small_headers)
    text = strip_carriage_return(line_col)
    joined = lines.withColumn("_text", text).join(side, F.col(file_col) == side["_file"], "inner")
    repeat = strip_byte_order_mark("_text") if with_first_lines else F.col("_text")
    return joined.filter((F.col("_text") != "") & (repeat != F.col("_header")))


def parse_lines(
    lines: DataFrame,
    headers: DataFrame,
    file_col: str,
    line_col: str,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    small_headers: bool | None = None,
    with_first_lines: bool = True,
) -> DataFrame:
    """Stage data lines: one row per line, ``columns`` mapped by header name, then ``keep``.

    Missing trailing fields are NULL and surplus fields are dropped; a column
    a file's header lacks is NULL for that file. Columns are looked up once per
    header, not per line, and the values of a line are worked out once, not per column.
    """
    positions = F.array(*[F.array_position("_names", F.lit(c)).cast("int") - 1 for c in columns])
    headers = headers.withColumn("_positions", positions).drop("_names")
    rows = data_lines(lines, headers, file_col, line_col, small_headers, with_first_lines).withColumn("_values", split_fields("_text"))
    out = [F.get(F.col("_values"), F.get(F.col("_positions"), F.lit(k))).alias(c) for k, c in enumerate(columns)]
    return rows.select(*out, *keep)


def stage_extract_lines(
    lines: DataFrame,
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    line_col: str = "line",
    columns: Sequence[str] | None = None,
    header_lines: DataFrame | None = None,
) -> DataFrame:
    """Stage a line table: the cleaned-header columns plus the file name and line number.

    ``columns`` fixes the output schema (names a file lacks are NULL, names
    not listed are dropped); by default it is every cleaned header name.
    ``header_lines`` holds the files' first lines where ``lines`` may lack them.
    """
    headers = file_headers(lines if header_lines is None else header_lines, file_col, line_no_col, line_col)
    files, names = header_summary(headers)
    if columns is None:
        columns = names
    later = lines.filter(F.col(line_no_col) > 1)
    return parse_lines(
        later, headers, file_col, line_col, columns, keep=[file_col, line_no_col],
        small_headers=files <= HEADER_BROADCAST_LIMIT, with_first_lines=False,
    )


def with_line_value(
    lines: DataFrame, column: str, name: str, file_col: str = "file_name", line_no_col: str = "line_no", line_col: str = "line"
) -> DataFrame:
    """All ``lines`` unchanged, with the value that staging reads from each for ``column`` as ``name``.

    The value is NULL for headers and their repeats, blank lines, lines of a file
    without a header, and where the field is missing or empty.
    """
    headers = file_headers(lines, file_col, line_no_col, line_col).dropDuplicates(["_file"])
    side = headers.select("_file", "_header", (F.array_position("_names", F.lit(column)).cast("int") - 1).alias("_position"))
    # One row per file, stored so that sizing it and every use of the result don't search the lines for it again.
    side = side.checkpoint()
    text = strip_carriage_return(line_col)
    is_data = (F.col(line_no_col) > 1) & (text != "") & (text != F.col("_header"))
    value = F.when(is_data, field_value(F.get(tokenize(text), F.col("_position"))))
    joined = lines.join(bounded_broadcast(side, HEADER_BROADCAST_LIMIT), F.col(file_col) == F.col("_file"), "left")
    return joined.withColumn(name, value).drop("_file", "_header", "_position")


def header_name_cleanup(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """Each header field as written, its cleaned name, and whether it is empty or collides."""
    fields = lines.filter(F.col(line_no_col) == 1).select(
        F.col(file_col).alias("file_name"), F.posexplode(split_header(line_col)).alias("_pos", "raw_name")
    )
    cleaned = fields.select(
        "file_name",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "raw_name",
        clean_name_column("raw_name").alias("clean_name"),
    )
    same = Window.partitionBy("file_name", F.lower("clean_name"))
    problem = F.when(F.col("clean_name") == "", "empty").when(F.count(F.lit(1)).over(same) > 1, "collision")
    return cleaned.withColumn("problem", problem)


def validate_extract_headers(
    lines: DataFrame,
    expected: Sequence[str] = EXTRACT_COLUMNS,
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    line_col: str = "line",
) -> DataFrame:
    """Per file: expected names its header lacks, names it adds, and whether it is usable."""
    want = F.array(*[F.lit(c) for c in expected])
    fields = split_header(line_col)
    names = F.transform(fields, clean_name_column)
    return lines.filter(F.col(line_no_col) == 1).select(
        F.col(file_col).alias("file_name"),
        F.size(fields).cast("int").alias("header_fields"),
        F.array_sort(F.array_except(want, names)).alias("missing_columns"),
        F.array_sort(F.array_except(names, want)).alias("extra_columns"),
        (F.size(F.array_except(want, names)) == 0).alias("header_ok"),
    )


def malformed_extract_lines(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """Data lines whose field count differs from their file's header."""
    headers = file_headers(lines, file_col, line_no_col, line_col)
    data = data_lines(lines.filter(F.col(line_no_col) > 1), headers, file_col, line_col, with_first_lines=False)
    found = F.size(tokenize("_text"))
    return data.filter(found != F.col("_header_fields")).select(
        F.col(file_col).alias("file_name"),
        F.col(line_no_col).alias("line_no"),
        F.col("_header_fields").cast("int").alias("expected_fields"),
        found.cast("int").alias("found_fields"),
    )


def encoding_damage_lines(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """Per file, lines holding U+FFFD (text decoded with the wrong encoding)."""
    damaged = lines.filter(F.col(line_col).contains(REPLACEMENT_CHARACTER))
    return damaged.groupBy(F.col(file_col).alias("file_name")).agg(
        F.count(F.lit(1)).alias("damaged_lines"), F.min(line_no_col).alias("first_line_no")
    )


# --- delimited files on storage -------------------------------------------------------


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column by the cleanup rule; fail on empty or case-insensitively equal names."""
    names = [clean_name(c) for c in df.columns]
    check_clean_names(names)
    return df.toDF(*names)


def stringify_columns(df: DataFrame, missing: str | None = None) -> DataFrame:
    """Make every column a nullable string; whole numbers keep no ``.0``.

    Blank values (NULL, or floating NaN) become NULL, or the text ``missing``
    when one is given (``"NaN"`` reproduces sheets staged with that marker).
    """
    out = []
    for name, dtype in df.dtypes:
        c = F.col(name)
        blank = c.isNull()
        if dtype in ("float", "double"):
            blank = blank | F.isnan(c)
            text = F.when(c == F.floor(c), c.cast("bigint").cast("string")).otherwise(c.cast("string"))
        else:
            text = c.cast("string")
        out.append(F.when(blank, F.lit(missing).cast("string")).otherwise(text).alias(name))
    return df.select(*out)


def scan_delimited(spark: SparkSession, path: str | list[str], sep: str = SEPARATOR, encoding: str = "UTF-8") -> DataFrame:
    """Read delimited text with a header; every column a string, names as written.

    A short row is padded with NULL and surplus fields are dropped. Columns
    are taken from the first file's header, so use :func:`stage_delimited_files`
    for files whose headers differ.
    """
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


# A character that never occurs in extract text, used to read whole lines with the CSV source.
_NO_CHARACTER = "\u0000"


def is_utf8(encoding: str) -> bool:
    return encoding.upper().replace("-", "") == "UTF8"


def whole_line_csv_options(reader, encoding: str):
    """Options making the CSV source (batch or stream) return each line whole, decoded from ``encoding``."""
    return (
        reader.schema("value string")
        .option("encoding", encoding)
        .option("header", False)
        .option("sep", _NO_CHARACTER)
        .option("quote", _NO_CHARACTER)
        .option("escape", _NO_CHARACTER)
        .option("nullValue", _NO_CHARACTER)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def read_file_lines(spark: SparkSession, path: str | list[str], encoding: str = "UTF-8") -> DataFrame:
    """Lines of text files with the file they came from: ``(file_path, line)``.

    UTF-8 files are read by the text source. Other encodings are decoded by
    the CSV source set never to split or unquote a line (blank lines, which
    staging drops anyway, are skipped there).
    """
    if is_utf8(encoding):
        lines = spark.read.format("text").load(path)
    else:
        lines = whole_line_csv_options(spark.read, encoding).csv(path)
    return lines.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def _first_line_reader(encoding: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for pdf in batches:
            out = []
            for uri in pdf["path"]:
                filesystem, path = fs.FileSystem.from_uri(uri)
                head = b""
                with filesystem.open_input_stream(path, compression="detect") as fh:
                    while b"\n" not in head:
                        chunk = fh.read(1 << 16)
                        if not chunk:
                            break
                        head += chunk
                line = head.split(b"\n", 1)[0].decode(encoding, errors="replace")
                out.append({"file_path": uri, "line": line})
            yield pd.DataFrame(out, columns=["file_path", "line"])

    return run


def file_first_lines(spark: SparkSession, path: str | list[str], encoding: str = "UTF-8") -> DataFrame:
    """The first line of every file at ``path``: ``(file_path, line)``.

    Files are listed without reading their content, and each task reads only
    the first line of its files, so finding headers costs a few kilobytes per
    file however large the files are.
    """
    files = spark.read.format("binaryFile").load(path).select("path")
    return files.mapInPandas(_first_line_reader(encoding), "file_path string, line string")


def headers_from_first_lines(heads: DataFrame) -> DataFrame:
    """A header table from ``(file_path, line)`` first lines: text, cleaned names and field count."""
    text = header_text("line")
    return heads.select(
        F.col("file_path").alias("_file"),
        text.alias("_header"),
        F.transform(split_header(text), clean_name_column).alias("_names"),
        F.size(split_header(text)).alias("_header_fields"),
    )


def parse_delimited_files(
    spark: SparkSession,
    lines: DataFrame,
    paths: str | list[str],
    columns: Sequence[str] | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Parse ``(file_path, line)`` rows of the files at ``paths`` by each file's own header.

    The output has ``columns`` (default: every cleaned header name) and
    ``source_file``, the file's base name.
    """
    headers = headers_from_first_lines(file_first_lines(spark, paths, encoding))
    files, names = header_summary(headers)
    if columns is None:
        columns = names
    source = F.regexp_extract(F.col("file_path"), r"([^/]*)$", 1).alias("source_file")
    return parse_lines(
        lines, headers, "file_path", "line", columns, keep=[source], small_headers=files <= HEADER_BROADCAST_LIMIT
    )


def stage_delimited_files(
    spark: SparkSession, path: str | list[str], columns: Sequence[str] | None = None, encoding: str = "UTF-8"
) -> DataFrame:
    """Stage pipe-separated files whose headers may differ, mapping fields by each file's header.

    Files are read in splits by Spark's text source; the output has
    ``columns`` (default: every cleaned header name) and ``source_file``,
    the file's base name.
    """
    return parse_delimited_files(spark, read_file_lines(spark, path, encoding), path, columns, encoding)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the line table ``extract_lines``.

_CLEAN_SQL = "regexp_replace(replace(trim({x}), ' ', '_'), '[^A-Za-z0-9_]', '', 'g')"
_UNQUOTE_SQL = (
    "nullif(CASE WHEN length(v) >= 2 AND starts_with(v, '\"') AND ends_with(v, '\"') "
    "THEN replace(substring(v, 2, length(v) - 2), '\"\"', '\"') ELSE v END, '')"
)

# Common table expressions (without the leading WITH) that tokenize the data lines.
LINES_CTE_BODY = f"""
lines AS (
    SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS t FROM extract_lines
), headers AS (
    SELECT file_name, regexp_replace(t, '^' || chr(65279), '') AS h FROM lines WHERE line_no = 1
), named AS (
    SELECT file_name, h, len(string_split(h, '|')) AS n_fields,
           list_transform(string_split(h, '|'), lambda x: {_CLEAN_SQL.format(x="x")}) AS names
    FROM headers
), data AS (
    SELECT l.file_name, l.line_no, l.t, n.names, n.n_fields,
           regexp_extract_all(l.t || '|', '((?:"[^"]*"|[^|"]+|")*)\\|', 1) AS tokens
    FROM lines l JOIN named n ON l.file_name = n.file_name
    WHERE l.line_no > 1 AND l.t <> '' AND regexp_replace(l.t, '^' || chr(65279), '') <> n.h
)
"""
_LINES_CTE = "WITH " + LINES_CTE_BODY


def stage_extract_select(columns: Sequence[str]) -> str:
    """SELECT over the tokenized ``data`` lines giving ``columns``, file name and line number."""
    picks = ",\n       ".join(f"list_transform(tokens, lambda v: {_UNQUOTE_SQL})[list_position(names, '{c}')] AS {c}" for c in columns)
    return f"SELECT {picks},\n       file_name, line_no\nFROM data\n"


def stage_extract_sql(columns: Sequence[str]) -> str:
    """Reference SQL staging ``extract_lines`` into ``columns`` plus file name and line number."""
    return _LINES_CTE + stage_extract_select(columns)


STAGE_EXTRACT_CSV_SQL = stage_extract_sql([*EXTRACT_COLUMNS, SCHOOL_NAME_COLUMN])

HEADER_NAME_CLEANUP_SQL = f"""
WITH fields AS (
    SELECT file_name, CAST(generate_subscripts(string_split(line, '|'), 1) AS INTEGER) AS position,
           unnest(string_split(line, '|')) AS raw_name
    FROM extract_lines WHERE line_no = 1
), cleaned AS (
    SELECT file_name, position, raw_name, {_CLEAN_SQL.format(x="raw_name")} AS clean_name FROM fields
)
SELECT file_name, position, raw_name, clean_name,
       CASE WHEN clean_name = '' THEN 'empty'
            WHEN count(*) OVER (PARTITION BY file_name, lower(clean_name)) > 1 THEN 'collision' END AS problem
FROM cleaned
"""

_EXPECTED_SQL = "[" + ", ".join(f"'{c}'" for c in EXTRACT_COLUMNS) + "]"

VALIDATE_EXTRACT_HEADERS_SQL = f"""
WITH named AS (
    SELECT file_name, len(string_split(line, '|')) AS header_fields,
           list_transform(string_split(line, '|'), lambda x: {_CLEAN_SQL.format(x="x")}) AS names
    FROM extract_lines WHERE line_no = 1
)
SELECT file_name, CAST(header_fields AS INTEGER) AS header_fields,
       list_sort(list_filter({_EXPECTED_SQL}, lambda x: NOT list_contains(names, x))) AS missing_columns,
       list_sort(list_distinct(list_filter(names, lambda x: NOT list_contains({_EXPECTED_SQL}, x)))) AS extra_columns,
       len(list_filter({_EXPECTED_SQL}, lambda x: NOT list_contains(names, x))) = 0 AS header_ok
FROM named
"""

MALFORMED_EXTRACT_LINES_SQL = _LINES_CTE + """
SELECT file_name, line_no, CAST(n_fields AS INTEGER) AS expected_fields, CAST(len(tokens) AS INTEGER) AS found_fields
FROM data WHERE len(tokens) <> n_fields
"""

ENCODING_DAMAGE_LINES_SQL = """
SELECT file_name, count(*) AS damaged_lines, min(line_no) AS first_line_no
FROM extract_lines WHERE contains(line, chr(65533))
GROUP BY file_name
"""
