"""CSV files as their source publishes them, held as rows: one file, one row.

Such a table has file_name, extract_name, published_at and the file's whole
text in content. Every file brings its own header, so its columns are found by
name, whatever their order, case and punctuation.
"""

from __future__ import annotations

import csv
import io
import json
import re
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.sources.extracts import EXTRACT_COLUMNS, TYPED_COLUMNS

# The extract that files of each published kind belong to.
PUBLISHED_EXTRACTS = {
    "general_information": "facility_info",
    "patient_survey": "survey_results",
    "timely_care": "care_measures",
}
RECORDS_PER_BATCH = 20_000
BYTE_ORDER_MARK = "\ufeff"


def _plain(header: str) -> str:
    return re.sub(r"[^0-9a-z]", "", header.lower())


def csv_records(content: str | None, columns: list[str]) -> Iterator[tuple]:
    """(record number, well formed, fields as JSON if not, value of each column) per record.

    Empty lines are no records. A record with more or fewer fields than the
    header isn't well formed and has no values. Columns that the header lacks
    are None; of columns named alike, the first counts.
    """
    csv.field_size_limit(2**31 - 1)
    records = filter(None, csv.reader(io.StringIO((content or "").removeprefix(BYTE_ORDER_MARK), newline="")))
    header = [_plain(name) for name in next(records, [])]
    places = [header.index(_plain(c)) if _plain(c) in header else None for c in columns]
    for number, fields in enumerate(records, 1):
        if len(fields) == len(header):
            yield number, True, None, *(None if at is None else fields[at] for at in places)
        else:
            yield number, False, json.dumps(fields, ensure_ascii=False), *(None for _ in places)


def published_records(files: DataFrame, kind: str) -> DataFrame:
    """All records of the files of one kind: the extract's columns as text, and where they stood.

    ``file_name``, ``record_no``, ``well_formed`` and ``malformed`` (the fields of a
    record that doesn't match its header) come beside them. ``released_at`` is the
    time the file was published. A file is parsed by one task.
    """
    wanted = EXTRACT_COLUMNS[PUBLISHED_EXTRACTS[kind]]
    texts = [c for c in wanted if c not in TYPED_COLUMNS]
    names = ["record_no", "well_formed", "malformed", *texts]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_name, micros, content in batch.itertuples(index=False):
                records = csv_records(content, texts)
                while rows := list(islice(records, RECORDS_PER_BATCH)):
                    yield pd.DataFrame(rows, columns=names).assign(file_name=file_name, micros=micros)

    schema = ", ".join(["record_no long, well_formed boolean, malformed string", *(f"{c} string" for c in texts), "file_name string, micros long"])
    of_kind = files.where(F.col("extract_name") == kind)
    parsed = of_kind.select("file_name", F.unix_micros("published_at"), "content").mapInPandas(parse, schema)
    released = F.timestamp_micros("micros").alias("released_at")
    return parsed.select("file_name", "record_no", "well_formed", "malformed", *texts, *([released] if "released_at" in wanted else []))
