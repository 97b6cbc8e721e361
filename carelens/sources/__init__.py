"""Readers for the raw hospital extracts (Parquet or CSV), selecting columns by name."""

from carelens.sources.extracts import (
    CARE_MEASURE_COLUMNS,
    EXTRACT_COLUMNS,
    FACILITY_COLUMNS,
    FACILITY_UPDATE_COLUMNS,
    MEASURE_CATALOG_COLUMNS,
    SURVEY_COLUMNS,
    read_csv_extract,
    read_extract,
    extract_path,
    select_extract,
    stage_general_info,
    stage_patient_survey,
    stage_timely_care,
    write_csv_extract,
)

__all__ = [
    "CARE_MEASURE_COLUMNS",
    "EXTRACT_COLUMNS",
    "FACILITY_COLUMNS",
    "FACILITY_UPDATE_COLUMNS",
    "MEASURE_CATALOG_COLUMNS",
    "SURVEY_COLUMNS",
    "extract_path",
    "read_csv_extract",
    "read_extract",
    "select_extract",
    "stage_general_info",
    "stage_patient_survey",
    "stage_timely_care",
    "write_csv_extract",
]
