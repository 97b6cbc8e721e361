"""Publishing the warehouse, opening it again, and building it from published CSV files.

A release is one folder with the four tables, the raw text they were built from,
which reports on raw values read, and a list of where each of them lies. What
hasn't changed since the release before stays where it is and is only listed, so
a release costs as much as what is new in it. A marker written last makes a
release visible: readers see all of its tables or none, and a run that dies
half-way leaves the release before in force. Older releases stay until an
operator removes them; ``releases_in_use`` names those still needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.plans import reporting_views
from carelens.plans.history import APPLY_FACILITY_UPDATES_SQL, CHANGED_FACILITIES_SQL, RATING, changed_facilities
from carelens.plans.warehouse import (
    Warehouse,
    build_hospital_dimension,
    build_overall_rating_fact,
    build_patient_rating_fact,
    build_timely_care_fact,
    key_report,
    missing_ids,
    publish_root,
    warehouse,
    with_warehouse,
    write_table,
)
from carelens.sources import EXTRACT_COLUMNS, extract_path
from carelens.sources.published import PUBLISHED_EXTRACTS, published_records
from carelens.sources.versioned import committed_versions, delete_folder, mark_committed, table_exists, unused_version

# Published tables and the warehouse attribute that each holds, in the order they are built.
TABLES = {
    "dim_hospital": "dim",
    "fact_overall_rating": "overall",
    "fact_patients_rating": "survey",
    "fact_timely_care": "timely",
}
PARTITIONS = {"fact_timely_care": ("end_date",)}


class KeyViolationError(RuntimeError):
    """Raised when a table about to be published breaks a primary or foreign key."""


def release_root(spark: SparkSession, root, target: str | None = None) -> str:
    return (target or f"{publish_root(spark, root)}/releases").rstrip("/")


LISTING = "contents"
LISTING_SCHEMA = "name string, path string, source string"


def release_contents(spark: SparkSession, base: str, version: int) -> dict[str, tuple[str, str | None]]:
    """Where the tables and extracts of a release lie below ``base``, and which source files each extract is a copy of."""
    rows = spark.read.schema(LISTING_SCHEMA).parquet(f"{base}/v={version}/{LISTING}").collect()
    return {row["name"]: (row["path"], row["source"]) for row in rows}


def releases_in_use(spark: SparkSession, path: str) -> list[int]:
    """The newest release below ``path`` and those that hold files it refers to."""
    newest = committed_versions(spark, path)[-1]
    held = {int(place.split("/")[0].removeprefix("v=")) for place, _ in release_contents(spark, path.rstrip("/"), newest).values()}
    return sorted(held | {newest})


def _source_mark(source: Warehouse, name: str) -> str | None:
    """A digest of the names, sizes and times of an extract's files; None if it isn't read from files as it is."""
    if name in source.extracts or source.root is None:
        return None
    files = source.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(extract_path(source.root, name))
    mark = F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(20,0)"))
    return str(files.agg(F.concat_ws("-", F.count("*"), mark)).first()[0])


@contextmanager
def _new_release(spark: SparkSession, base: str) -> Iterator[tuple[str, dict[str, tuple[str, str | None]]]]:
    """A release to fill: its place below ``base`` and its list of contents. It counts once all is written, or not at all."""
    place, contents = f"v={unused_version(spark, base)}", {}
    try:
        yield place, contents
        listed = spark.createDataFrame([(name, *entry) for name, entry in contents.items()], LISTING_SCHEMA)
        listed.coalesce(1).write.parquet(f"{base}/{place}/{LISTING}")
    except Exception:
        delete_folder(spark, f"{base}/{place}")
        raise
    mark_committed(spark, f"{base}/{place}")


def _listed_extracts(spark: SparkSession, base: str, contents: dict[str, tuple[str, str | None]]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{base}/{contents[name][0]}") for name in EXTRACT_COLUMNS if name in contents}


def _row_counts(tables: dict[str, DataFrame], name: str) -> DataFrame:
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias(name), "rows") for table, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def _refuse_broken_keys(wh: Warehouse) -> None:
    survey_key = ("facility_id", "hcahps_measure_id", "end_date")
    broken = [
        key_report(wh.dim, "dim_hospital", ("facility_id",)),
        key_report(wh.overall, "fact_overall_rating", ("facility_id",)),
        key_report(wh.survey, "fact_patients_rating", survey_key),
    ]
    orphans = [missing_ids(wh.overall, wh.dim, "fact_overall_rating"), missing_ids(wh.survey, wh.dim, "fact_patients_rating")]
    broken += [o.select(F.col("fact_name").alias("check_name"), F.col("facility_id").alias("key_text"), F.lit(False).alias("has_null"), "rows") for o in orphans]
    examples = reduce(DataFrame.unionByName, broken).limit(5).collect()
    if examples:
        raise KeyViolationError(f"refusing to publish: key violations such as {[r.asDict() for r in examples]}")


def publish_warehouse(spark: SparkSession, root, target: str | None = None) -> DataFrame:
    """Write the dimension and the facts as a new release and register the six views.

    Each table is computed once and its keys are checked as written. When the
    dimension, the rating fact or the patient fact breaks a primary or foreign
    key, the new folder is removed and the release before stays; the
    timely-care fact is exempt. Extracts whose files are those of the release
    before aren't copied again. Returns each table's row count.
    """
    source = warehouse(spark, root)
    base = release_root(spark, root, target)
    releases = committed_versions(spark, base)
    before = release_contents(spark, base, releases[-1]) if releases else {}
    with _new_release(spark, base) as (place, contents):
        for name in EXTRACT_COLUMNS:
            if source.has(name):
                mark = _source_mark(source, name)
                if mark and before.get(name, ("", None))[1] == mark:
                    contents[name] = before[name]
                else:
                    contents[name] = (f"{place}/extracts/{name}.parquet", mark)
                    source.raw(name).write.parquet(f"{base}/{contents[name][0]}")
        built = Warehouse(spark, extracts=_listed_extracts(spark, base, contents), **source.replaced)
        _write_tables(built, base, place, contents)
    opened = open_warehouse(spark, base)
    return _row_counts({name: getattr(opened, attribute) for name, attribute in TABLES.items()}, "table_name")


def _write_tables(built: Warehouse, base: str, place: str, contents: dict[str, tuple[str, str | None]]) -> None:
    """Write those tables of a release that ``contents`` doesn't list yet, and check keys before the largest."""
    for name, attribute in TABLES.items():
        if name == "fact_timely_care":
            _refuse_broken_keys(built)
        if name not in contents:
            contents[name] = (f"{place}/{name}", None)
            setattr(built, attribute, write_table(getattr(built, attribute), f"{base}/{place}/{name}", PARTITIONS.get(name, ())))


def _moved_facilities(old: DataFrame, new: DataFrame) -> DataFrame:
    """The facilities that only one of two dimensions has, and whether it is the new one (``entered``)."""
    sides = [dim.select("facility_id", F.lit(True).alias(side)) for dim, side in ((old, "_old"), (new, "_new"))]
    both = sides[0].join(sides[1], "facility_id", "full_outer")
    return both.where("_old IS NULL OR _new IS NULL").select("facility_id", F.col("_old").isNull().alias("entered"))


def _survey_after(built: Warehouse, published: DataFrame, moved: DataFrame) -> DataFrame:
    """The published patient rating fact without facilities that left, and with the rows held back for those that entered."""
    entered = Warehouse(built.spark, extracts=built.extracts, dim=moved.where("entered"))
    return published.join(moved.where("NOT entered"), "facility_id", "left_anti").unionByName(entered.survey)


def publish_changes(spark: SparkSession, path: str) -> int:
    """Apply the facility changes held by the newest release below ``path`` as a further release; returns its number.

    The dimension and the ratings follow the latest change of each facility.
    Survey rows of closed facilities leave, those held back for added ones
    enter. The timely-care fact and the extracts stay where they are. If the
    newest release shows the changes already, nothing is written.
    """
    base = path.rstrip("/")
    newest = committed_versions(spark, base)[-1]
    before = release_contents(spark, base, newest)
    built = Warehouse(spark, extracts=_listed_extracts(spark, base, before))
    if not built.has("facility_updates"):
        return newest
    facilities, opened = changed_facilities(built), open_warehouse(spark, base)
    shown = opened.dim.join(opened.overall, "facility_id").select(*facilities.columns)
    if _same_rows(facilities, shown):
        return newest
    # Once counted, its size is known, and Spark needn't shuffle the survey to look up a few facilities.
    moved = _moved_facilities(opened.dim, facilities).persist()
    try:
        moved.count()
        with _new_release(spark, base) as (place, contents):
            contents |= {name: before[name] for name in (*EXTRACT_COLUMNS, "fact_timely_care") if name in before}
            built.dim = facilities.drop(RATING)
            built.overall = facilities.select("facility_id", RATING, F.col(RATING).isNotNull().alias("is_available"))
            built.survey = _survey_after(built, opened.survey, moved)
            _write_tables(built, base, place, contents)
    finally:
        moved.unpersist()
    return int(place.removeprefix("v="))


def _same_rows(one: DataFrame, other: DataFrame) -> bool:
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def publish_facility_updates(spark: SparkSession, root, target: str | None = None) -> DataFrame:
    """Publish the warehouse, then a further release with all facility changes applied.

    Returns each facility of the new dimension with its attributes, its rating
    and its rows in the patient rating fact (all, and with stars).
    """
    publish_warehouse(spark, root, target)
    base = release_root(spark, root, target)
    publish_changes(spark, base)
    opened = open_warehouse(spark, base)
    surveyed = opened.survey.groupBy("facility_id").agg(F.count(F.lit(1)).alias("survey_rows"), F.count("patient_survey_star_rating").alias("rated_rows"))
    facilities = opened.dim.join(opened.overall.drop("is_available"), "facility_id", "left").join(surveyed, "facility_id", "left")
    return facilities.fillna(0, ["survey_rows", "rated_rows"])


def apply_facility_updates(spark: SparkSession, root, target: str | None = None) -> DataFrame:
    """Upsert facility changes into the published dimension, newest change winning.

    If the warehouse is published, or ``root`` is an opened one, the changes
    become a release of their own, with facts that fit the new dimension. Else,
    or with a ``target``, they go into the dimension table alone. Each run starts
    from the extract as it is now, so facilities new in it appear too. Nothing is
    written when the published content is right already.
    """
    base = root.releases if isinstance(root, Warehouse) else None
    if base is None and target is None:
        published = release_root(spark, root)
        if releases := committed_versions(spark, published):
            base, source, contents = published, warehouse(spark, root), release_contents(spark, published, releases[-1])
            if any(contents.get(name, ("", None))[1] != _source_mark(source, name) for name in EXTRACT_COLUMNS if source.has(name)):
                publish_warehouse(spark, root)
    if base is not None:
        publish_changes(spark, base)
        return open_warehouse(spark, base).dim
    merged = changed_facilities(warehouse(spark, root)).drop(RATING)
    path = target or f"{publish_root(spark, root)}/dim_hospital"
    if table_exists(spark, path):
        published = spark.read.schema(merged.schema).parquet(path)
        if _same_rows(published, merged):
            return published
    return write_table(merged, path)


def open_warehouse(spark: SparkSession, path: str, version: int | None = None) -> Warehouse:
    """Open a release below ``path``, the newest by default, and register its tables and six reporting views.

    Every report takes the result in place of an extract folder and then reads
    the typed tables, of which the timely-care fact is partitioned by period.
    Nothing stored changes.
    """
    base = path.rstrip("/")
    releases = committed_versions(spark, base)
    if not releases or version is not None and version not in releases:
        raise FileNotFoundError(f"no published warehouse {'' if version is None else f'v={version} '}below {path}")
    version = releases[-1] if version is None else version
    contents = release_contents(spark, base, version)
    opened = Warehouse(spark, f"{base}/v={version}", extracts=_listed_extracts(spark, base, contents))
    opened.releases = base
    schemas = {attribute: getattr(opened, attribute).schema for attribute in TABLES.values()}
    for name, attribute in TABLES.items():
        table = spark.read.schema(schemas[attribute]).parquet(f"{base}/{contents[name][0]}").select(*schemas[attribute].names)
        setattr(opened, attribute, table)
        table.createOrReplaceTempView(name)
    reporting_views.register_views(spark, opened)
    return opened


def open_published_warehouse(spark: SparkSession, root, target: str | None = None) -> DataFrame:
    """Publish, open what was written, and count the rows of its tables and views."""
    publish_warehouse(spark, root, target)
    open_warehouse(spark, release_root(spark, root, target))
    kinds = dict.fromkeys(TABLES, "table") | dict.fromkeys(reporting_views.VIEW_NAMES, "view")
    counts = _row_counts({name: spark.table(name) for name in kinds}, "object_name")
    kind = F.when(F.col("object_name").isin(*TABLES), "table").otherwise("view")
    return counts.select("object_name", kind.alias("kind"), "rows")


def load_published_files(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the warehouse from CSV files as published and count what each facility got.

    Files are parsed once. Records that don't match their file's header go to
    ``rejected_records`` with their file name; the others take the place of the
    extracts. Per facility of the dimension: its attributes, overall rating,
    survey rows (all, and with stars) and timely-care rows (all, and scored).
    """
    base = target or f"{publish_root(spark, root)}/published_files"
    files = spark.read.parquet(extract_path(root, "published_files"))
    records = {kind: write_table(published_records(files, kind), f"{base}/records/{kind}") for kind in PUBLISHED_EXTRACTS}
    rejected = [
        rows.where("NOT well_formed").select(F.lit(kind).alias("extract_name"), "file_name", "record_no", "malformed") for kind, rows in records.items()
    ]
    write_table(reduce(DataFrame.unionByName, rejected), f"{base}/rejected_records")

    wh = Warehouse(spark, extracts={PUBLISHED_EXTRACTS[kind]: rows.where("well_formed") for kind, rows in records.items()})
    wh.dim = build_hospital_dimension(spark, wh, f"{base}/dim_hospital")
    overall = build_overall_rating_fact(spark, wh, f"{base}/fact_overall_rating")
    survey = build_patient_rating_fact(spark, wh, f"{base}/fact_patients_rating")
    timely = build_timely_care_fact(spark, wh, f"{base}/fact_timely_care")

    surveyed = survey.groupBy("facility_id").agg(F.count(F.lit(1)).alias("survey_rows"), F.count("patient_survey_star_rating").alias("rated_rows"))
    cared = timely.groupBy("facility_id").agg(F.count(F.lit(1)).alias("care_rows"), F.count("score_num").alias("scored_rows"))
    loaded = wh.dim.join(overall.drop("is_available"), "facility_id", "left").join(surveyed, "facility_id", "left").join(cared, "facility_id", "left")
    return loaded.fillna(0, ["survey_rows", "rated_rows", "care_rows", "scored_rows"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

PUBLISH_FACILITY_UPDATES_SQL = with_warehouse(f"""
WITH facilities AS ({CHANGED_FACILITIES_SQL}),
surveyed AS (
    SELECT facility_id, count(*) AS survey_rows, count(patient_survey_star_rating) AS rated_rows
    FROM (SELECT DISTINCT * EXCLUDE (raw_end_date, released_at) FROM survey_typed WHERE end_date IS NOT NULL)
    GROUP BY facility_id
)
SELECT f.*, coalesce(survey_rows, 0)::BIGINT AS survey_rows, coalesce(rated_rows, 0)::BIGINT AS rated_rows
FROM facilities f LEFT JOIN surveyed USING (facility_id)""")
