"""Raw extract readers.

Extracts are read column by name, never by position: real files carry extra
columns and reorder them. Text columns stay text; typing happens in the
warehouse build, where every parse is strict. Parquet readers get the column
list as their projection, so only the named columns leave the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FACILITY_COLUMNS = (
    "facility_id",
    "facility_name",
    "address",
    "city_town",
    "state",
    "zip_code",
    "county_parish",
    "hospital_type",
    "hospital_ownership",
    "emergency_services",
    "hospital_overall_rating",
)

FACILITY_UPDATE_COLUMNS = FACILITY_COLUMNS + ("change_kind", "updated_at")

SURVEY_COLUMNS = (
    "facility_id",
    "hcahps_measure_id",
    "hcahps_question",
    "patient_survey_star_rating",
    "hcahps_linear_mean_value",
    "hcahps_answer_percent",
    "number_of_completed_surveys",
    "survey_response_rate_percent",
    "footnote",
    "start_date",
    "end_date",
    "released_at",
)

CARE_MEASURE_COLUMNS = (
    "facility_id",
    "condition",
    "measure_id",
    "measure_name",
    "score",
    "sample",
    "footnote",
    "start_date",
    "end_date",
    "released_at",
)

MEASURE_CATALOG_COLUMNS = ("measure_id", "condition", "measure_name", "unit", "lower_is_better")

EXTRACT_COLUMNS = {
    "facility_info": FACILITY_COLUMNS,
    "facility_updates": FACILITY_UPDATE_COLUMNS,
    "survey_results": SURVEY_COLUMNS,
    "care_measures": CARE_MEASURE_COLUMNS,
    "measure_catalog": MEASURE_CATALOG_COLUMNS,
}

# Columns that keep a non-text type; everything else is read as text.
TYPED_COLUMNS = {
    "updated_at": T.TimestampType(),
    "released_at": T.TimestampType(),
    "lower_is_better": T.BooleanType(),
}


def extract_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def extract_schema(name: str) -> T.StructType:
    return T.StructType(
        [T.StructField(c, TYPED_COLUMNS.get(c, T.StringType()), True) for c in EXTRACT_COLUMNS[name]]
    )


def select_extract(df: DataFrame, columns) -> DataFrame:
    """The named columns, matched without regard to case; missing ones are NULL."""
    by_lower = {c.lower(): c for c in df.columns}
    exprs = []
    for c in columns:
        source = by_lower.get(c.lower())
        dtype = TYPED_COLUMNS.get(c, T.StringType())
        exprs.append((F.col(f"`{source}`") if source else F.lit(None)).try_cast(dtype).alias(c))
    return df.select(*exprs)


def read_extract(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Read one extract table from ``root/<name>.parquet``, columns by name."""
    cols = tuple(columns) if columns is not None else EXTRACT_COLUMNS[name]
    return select_extract(spark.read.parquet(extract_path(root, name)), cols)


def normalize_header(name: str) -> str:
    """``Facility ID`` / ``Facility_ID`` / ``facility-id`` -> ``facility_id``."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


# A NUL character: no extract text holds one, so no field is read as NULL by value.
NO_NULL_MARKER = "\u0000"

# A multi-line reader takes each file whole, so files are kept to some tens of megabytes.
CSV_ROWS_PER_FILE = 250_000

# ISO-8601 with microseconds and offset; Spark's CSV default keeps only milliseconds.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv_extract(spark: SparkSession, path: str, name: str, multi_line: bool = True) -> DataFrame:
    """Stage a raw CSV extract: every column as text, selected by header name.

    A CSV schema binds by position, so the file is read with its own header,
    headers are normalized, and the known columns are selected by name.
    Quoted fields may contain commas, doubled quotes and line breaks.

    An unquoted empty field is NULL and a quoted one (``""``) is the empty
    string: Spark's default ``nullValue`` of ``""`` would turn both into NULL,
    so the reader is given a marker that never occurs in text instead.

    A multi-line reader cannot split a file, so each file is one task: land
    large extracts as many files. With ``multi_line=False`` Spark splits
    files by size, which is right only when no quoted field holds a line
    break.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("nullValue", NO_NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .csv(path)
    )
    renamed = raw.toDF(*[normalize_header(c) for c in raw.columns])
    return select_extract(renamed, EXTRACT_COLUMNS[name])


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write an extract as CSV that ``read_csv_extract`` reads back unchanged.

    Fields are quoted only where needed; an empty string is written as ``""``
    and a NULL as an empty field, so the two stay apart.
    """
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", CSV_ROWS_PER_FILE)
        .option("header", True)
        .option("escape", '"')
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def stage_general_info(spark: SparkSession, path: str) -> DataFrame:
    """Stage the facility general-information CSV: one text column per attribute."""
    return read_csv_extract(spark, path, "facility_info")


def stage_patient_survey(spark: SparkSession, path: str) -> DataFrame:
    """Stage the patient-experience survey CSV, every column as text."""
    return read_csv_extract(spark, path, "survey_results")


def stage_timely_care(spark: SparkSession, path: str) -> DataFrame:
    """Stage the timely and effective care CSV, every column as text."""
    return read_csv_extract(spark, path, "care_measures")
