"""Small extract folders built inside tests, written as Parquet with pyarrow."""

from __future__ import annotations

import datetime as dt
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from carelens.sources.extracts import EXTRACT_COLUMNS

TIMESTAMP_COLUMNS = {"updated_at", "released_at"}
DEFAULT_RELEASE = dt.datetime(2025, 4, 30, tzinfo=dt.timezone.utc)


def _table(name: str, rows: list[dict]) -> pa.Table:
    columns = EXTRACT_COLUMNS[name]
    arrays = {}
    for c in columns:
        values = [r.get(c) for r in rows]
        if c in TIMESTAMP_COLUMNS:
            values = [v if v is not None or c != "released_at" else DEFAULT_RELEASE for v in values]
            arrays[c] = pa.array(values, type=pa.timestamp("us", tz="UTC"))
        elif c == "lower_is_better":
            arrays[c] = pa.array(values, type=pa.bool_())
        else:
            arrays[c] = pa.array(values, type=pa.string())
    return pa.table(arrays)


def write_extracts(tables: dict[str, list[dict]]) -> str:
    """Write each named extract to ``<new folder>/<name>.parquet``; returns the folder."""
    root = tempfile.mkdtemp(prefix="extracts-", dir="/tmp")
    for name in EXTRACT_COLUMNS:
        pq.write_table(_table(name, tables.get(name, [])), f"{root}/{name}.parquet")
    return root


def facility(fid, state, type_, owner, emergency, rating, **extra):
    row = {
        "facility_id": fid,
        "facility_name": f"Hospital {fid}",
        "city_town": "CITY",
        "county_parish": "COUNTY",
        "state": state,
        "hospital_type": type_,
        "hospital_ownership": owner,
        "emergency_services": emergency,
        "hospital_overall_rating": rating,
    }
    row.update(extra)
    return row


def survey(fid, measure, question, stars, surveys, end, start=None, **extra):
    row = {
        "facility_id": fid,
        "hcahps_measure_id": measure,
        "hcahps_question": question,
        "patient_survey_star_rating": stars,
        "number_of_completed_surveys": surveys,
        "survey_response_rate_percent": "25",
        "start_date": start or "2024-01-01",
        "end_date": end,
    }
    row.update(extra)
    return row


def care(fid, measure, score, end="2024-12-31", condition="Emergency Department", sample="10", **extra):
    row = {
        "facility_id": fid,
        "condition": condition,
        "measure_id": measure,
        "measure_name": f"Measure {measure}",
        "score": score,
        "sample": sample,
        "start_date": "2024-01-01",
        "end_date": end,
    }
    row.update(extra)
    return row
