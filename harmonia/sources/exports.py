"""Yearly CSV exports stored as one row per CSV record.

The exports arrive as ``(file_path, record_no, record)`` rows, one per CSV
record (a quoted field may hold line breaks).  Fields are split on the JVM
with one regular expression per record, so parsing stays inside Spark's
generated code instead of a Python UDF.  Each file's header (record 0) is
parsed once into column names and joined to that file's data records.

Header naming follows a CSV reader: an empty header at position ``p`` is
named ``_c<p>``, and a name that occurs more than once gets its position
appended to every occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmonia.operators.joins import join_small
from harmonia.schema import FIRST_YEAR, LAST_YEAR

# One CSV field after its leading comma (a comma is prepended to the record so
# that no match is empty): a quoted field (doubled quotes inside; an unclosed
# quote runs to the end of the record; text after the closing quote stays with
# the field) or an unquoted run without commas.  Possessive quantifiers keep
# the matcher from backtracking, so very long fields do not exhaust the stack.
FIELD = r'(?s),("(?:[^"]++|"")*+(?:"[^,]*+|$)|[^,]*+)'
QUOTED = r'(?s)^"((?:[^"]++|"")*+)"?(.*)$'
YEAR_IN_PATH = r"(20[0-9][0-9])"

# Editions whose exports carry a second header row (answer labels) as record 1.
TWO_HEADER_YEARS = (2011, 2012, 2013, 2014, 2015)

# Header rows carry every column name of a file (a few KB each), so fewer of
# them are broadcast than of the narrow per-file summaries.
MAX_BROADCAST_HEADERS = 10_000


def year_from_text(c: Column) -> Column:
    """First ``20dd`` in a path or name as INT; NULL when there is none."""
    return F.nullif(F.regexp_extract(c, YEAR_IN_PATH, 1), F.lit("")).cast("int")


def year_label(c: Column) -> Column:
    """First ``20dd`` in a path or name as text, ``'unknown'`` when there is none."""
    return F.coalesce(F.nullif(F.regexp_extract(c, YEAR_IN_PATH, 1), F.lit("")), F.lit("unknown"))


def unquote(field: Column) -> Column:
    """Value of one raw CSV field: outer quotes removed and doubled quotes halved."""
    inner = F.replace(F.regexp_extract(field, QUOTED, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, QUOTED, 2))).otherwise(field)


def split_record(record: Column) -> Column:
    """The record's field values as an array of text (empty fields are ``''``)."""
    return F.transform(_raw_fields(record), unquote)


def _raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 1)


def field_count(record: Column) -> Column:
    return F.size(_raw_fields(record))


def header_names(values: Column) -> Column:
    """Column names a CSV reader assigns to a header record's values."""

    def name(x: Column, i: Column) -> Column:
        repeated = F.size(F.filter(values, lambda y: y == x)) > 1
        return (
            F.when(x.isNull() | (x == F.lit("")), F.concat(F.lit("_c"), i.cast("string")))
            .when(repeated, F.concat(x, i.cast("string")))
            .otherwise(x)
        )

    return F.transform(values, name)


def with_year(records: DataFrame) -> DataFrame:
    return records.withColumn("year", year_from_text(F.col("file_path")))


def file_headers(records: DataFrame) -> DataFrame:
    """One row per file: ``file_path``, ``year`` and the header's column ``names``."""
    heads = with_year(records.filter(F.col("record_no") == 0))
    return heads.select(
        "file_path", "year", header_names(split_record(F.col("record"))).alias("names")
    )


def is_data_record(keep_second_header: bool = False) -> Column:
    """Records after the header; for 2011-2015 also after the answer-label row."""
    cond = F.col("record_no") > 0
    if not keep_second_header:
        two_headers = F.coalesce(F.col("year").isin(*TWO_HEADER_YEARS), F.lit(False))
        cond = cond & ~((F.col("record_no") == 1) & two_headers)
    return cond


def data_values(records: DataFrame, years: tuple[int, int] | None = (FIRST_YEAR, LAST_YEAR),
                keep_second_header: bool = False) -> DataFrame:
    """Data records with their field values; empty values are NULL."""
    rows = with_year(records)
    if years is not None:
        rows = rows.filter(F.col("year").between(*years))
        if years[0] == years[1]:
            # The year is computed from the path, which no scan can skip by; this part of the condition it can.
            rows = rows.filter(F.col("file_path").contains(str(years[0])))
    rows = rows.filter(is_data_record(keep_second_header))
    values = F.transform(split_record(F.col("record")), lambda x: F.nullif(x, F.lit("")))
    return rows.select("file_path", "record_no", "year", values.alias("values"))


def read_export_files(records: DataFrame, keep_second_header: bool = False) -> DataFrame:
    """Parse export records into named fields per response.

    One row per data record: ``fields`` maps every header name to the value
    at that position; empty and missing trailing values are NULL and extra
    values are dropped.  The header side has one row per file; it is
    broadcast after its size is checked, so a file holding most records
    never turns into one hot shuffle partition.
    """
    headers = file_headers(records).select("file_path", "names")
    rows = join_small(data_values(records, None, keep_second_header), headers, "file_path",
                      max_rows=MAX_BROADCAST_HEADERS)
    aligned = F.transform(F.col("names"), lambda n, i: F.get(F.col("values"), i))
    return rows.select(
        "file_path", "record_no", "year", F.map_from_arrays(F.col("names"), aligned).alias("fields")
    )


# --- record checks ----------------------------------------------------------

def malformed_records(records: DataFrame) -> DataFrame:
    """Records (other than the header) whose field count differs from the header's."""
    expected = records.filter(F.col("record_no") == 0).select(
        "file_path", field_count(F.col("record")).alias("expected_fields")
    )
    counted = records.filter(F.col("record_no") > 0).select(
        "file_path", "record_no", field_count(F.col("record")).alias("actual_fields")
    )
    joined = join_small(counted, expected, "file_path")
    return joined.filter(F.col("actual_fields") != F.col("expected_fields")).select(
        "file_path", "record_no", F.col("expected_fields").cast("int"), F.col("actual_fields").cast("int")
    )


def duplicate_records(records: DataFrame) -> DataFrame:
    """Records repeated verbatim within a file: copies and the first record number.

    Records are grouped by the SHA-256 digest of their bytes, so the shuffle
    carries short keys instead of record texts, and a record that fills much
    of a file costs one row per task.
    """
    data = records.filter((F.col("record_no") > 0) & F.col("record").isNotNull())
    groups = data.groupBy("file_path", F.sha2(F.col("record"), 256).alias("_digest")).agg(
        F.min("record_no").alias("first_record_no"), F.count(F.lit(1)).alias("copies")
    )
    return groups.filter(F.col("copies") > 1).select("file_path", "first_record_no", "copies")


# Source columns each edition's adapter needs in its export header.
REQUIRED_COLUMNS = {
    2016: ["country", "age_range", "gender", "occupation", "experience_range", "salary_range", "tech_do",
           "tech_want", "job_satisfaction", "desktop_os", "education"],
    2017: ["Country", "YearsProgram", "DeveloperType", "JobSatisfaction", "FormalEducation", "WantWorkLanguage",
           "HaveWorkedFramework", "Overpaid", "SiteFoundAnswer", "ExpectedSalary", "HighestEducationParents"],
    2018: ["Country", "FormalEducation", "DevType", "YearsCoding", "JobSatisfaction", "ConvertedSalary",
           "LanguageWorkedWith", "LanguageDesireNextYear", "OperatingSystem", "Gender", "Age"],
    2019: ["Country", "EdLevel", "DevType", "YearsCode", "JobSat", "ConvertedComp", "LanguageWorkedWith",
           "LanguageDesireNextYear", "OpSys", "Age", "Gender"],
    2021: ["Country", "EdLevel", "DevType", "YearsCode", "ConvertedCompYearly", "LanguageHaveWorkedWith",
           "LanguageWantToWorkWith", "OpSys", "Age", "Gender"],
}
REQUIRED_COLUMNS[2020] = REQUIRED_COLUMNS[2019]
REQUIRED_COLUMNS[2022] = [c if c != "OpSys" else "OpSysProfessional use" for c in REQUIRED_COLUMNS[2021]]
REQUIRED_COLUMNS[2023] = [c for c in REQUIRED_COLUMNS[2022] if c != "Gender"]
REQUIRED_COLUMNS[2024] = REQUIRED_COLUMNS[2023] + ["JobSat"]


def header_check(records: DataFrame) -> DataFrame:
    """Per file: required source columns missing from its header, and whether none is."""
    headers = file_headers(records)
    required = F.lit(None).cast("array<string>")
    for year, names in sorted(REQUIRED_COLUMNS.items()):
        required = F.when(F.col("year") == year, F.array(*[F.lit(n) for n in names])).otherwise(required)
    required = F.coalesce(required, F.array().cast("array<string>"))
    missing = F.array_sort(F.array_except(required, F.col("names")))
    return headers.select("file_path", "year", missing.alias("missing")).withColumn(
        "ok", F.size("missing") == 0
    )


# --- type inference ---------------------------------------------------------

INTEGER_TEXT = r"^[+-]?[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def inferred_types(records: DataFrame) -> DataFrame:
    """Per file and header position: the column name and the type a CSV reader infers.

    Every record after the header counts (the answer-label row included).
    Values are exploded per position and folded with partial aggregation,
    so each task ships one small row per (file, position).
    """
    headers = file_headers(records)
    positions = headers.select("file_path", F.posexplode("names").alias("position", "column_name"))
    rows = join_small(data_values(records, None, keep_second_header=True), headers.select("file_path", "names"),
                      "file_path", max_rows=MAX_BROADCAST_HEADERS)
    cells = rows.select(
        "file_path",
        F.posexplode(F.transform(F.col("names"), lambda n, i: F.get(F.col("values"), i))).alias("position", "v"),
    ).filter(F.col("v").isNotNull())
    v = F.col("v")
    is_int = v.rlike(INTEGER_TEXT)
    stats = cells.groupBy("file_path", "position").agg(
        F.bool_and(is_int & v.try_cast("int").isNotNull()).alias("all_int"),
        F.bool_and(is_int & v.try_cast("bigint").isNotNull()).alias("all_bigint"),
        F.bool_and(v.rlike(NUMBER_TEXT)).alias("all_double"),
        F.bool_and(F.lower(v).isin("true", "false")).alias("all_boolean"),
    )
    kind = (
        F.when(F.col("all_int"), F.lit("int"))
        .when(F.col("all_bigint"), F.lit("bigint"))
        .when(F.col("all_double"), F.lit("double"))
        .when(F.col("all_boolean"), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    return positions.join(stats, ["file_path", "position"], "left").select(
        "file_path", F.col("position").cast("int"), "column_name", kind.alias("inferred_type")
    )
