"""Archive intake and the full refresh from landed archives to the report.

Both follow the same safe order: expand archives into a run folder, write the
stage, and only then append ledger rows, so a failed run can simply be
retried: nothing it loaded was recorded.  Staged text lies in a folder per
archive and run, and the ledger tells which run's text of an archive is current.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import report as R
from quayside.operators.analytics import latest_years
from quayside.operators.normalize import normalize_berthing, normalize_cargo
from quayside.plans.warehouse import warehouse_build
from quayside.schemas import ATRACACAO, CARGA
from quayside.sources import archives as Ar
from quayside.sources.published import matching, replace_table
from quayside.sources.sinks import conform, run_together, write_snapshot

log = logging.getLogger(__name__)

#: How staged text is written and read: every value stays exactly as it was.
STAGE_TEXT = {"header": "true", "sep": ";", "escape": '"', "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false"}
#: Year folder of archives whose name has no year.
NO_YEAR = "__HIVE_DEFAULT_PARTITION__"

LEDGER_SCHEMA = "path string, modificationTime timestamp, length bigint, processed_at timestamp, run_id string"


def source_key(path: Column, run_id: Column) -> Column:
    """Stage sub-folder key of what one run loaded from one archive."""
    return F.sha1(F.concat_ws("\n", path, run_id))


def _stored(table: DataFrame, folder: str) -> DataFrame:
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def expand(spark: SparkSession, lines: DataFrame, work: str) -> DataFrame:
    """Archive lines written under ``work`` by dataset and year and read back, so
    archives are decompressed once and each load reads only its own lines."""
    path = f"{work.rstrip('/')}/lines"
    named = lines.withColumn("dataset", Ar.path_dataset(F.col("path"))).withColumn("year", Ar.path_year(F.col("path")))
    named.write.partitionBy("dataset", "year").parquet(path)
    return spark.read.schema(named.schema).parquet(path)


def report_unreadable(lines: DataFrame, work: str) -> DataFrame:
    """Write and log the unreadable archives; return them read back."""
    path = f"{work.rstrip('/')}/unreadable"
    Ar.unreadable(lines).write.mode("overwrite").parquet(path)
    bad = lines.sparkSession.read.parquet(path)
    n = bad.count()
    if n:
        log.warning("%d unreadable archives, listed in %s", n, path)
    return bad


def _member_counts(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("error").isNull()).groupBy("path", "modificationTime").agg(
        F.count_if(F.col("line_number") == 0).cast("int").alias("members"),
        F.count_if(F.col("line_number") >= 1).cast("long").alias("data_lines"),
    )


def write_stage_text(lines: DataFrame, loaded: DataFrame, stage_root: str, run_id: str) -> None:
    """Write the loaded archives' rows as ``;``-separated text with a header under
    year=Y/<dataset>/source=<digest>, one folder per archive and run.

    One write per year and dataset (a handful).  Nothing is replaced: text of
    earlier versions stays, and ``read_stage_text`` leaves it out."""
    width = Ar.widest_header(lines)
    groups = loaded.select("year", "dataset").distinct().collect()

    def write_group(year: int | None, dataset: str) -> None:
        cols = Ar.DATASET_COLUMNS[dataset]
        part = lines.where(F.col("year").eqNullSafe(F.lit(year)) & (F.col("dataset") == dataset))
        parsed = Ar.parse_members(Ar.data_lines(part), cols, width).select(
            *cols, source_key(F.col("path"), F.lit(run_id)).alias("source"))
        (parsed.write.mode("append").options(**STAGE_TEXT).partitionBy("source")
         .csv(f"{stage_root.rstrip('/')}/year={NO_YEAR if year is None else year}/{dataset}"))

    run_together({f"{g['year']}/{g['dataset']}": (lambda y=g["year"], d=g["dataset"]: write_group(y, d))
                  for g in groups})


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The archive versions recorded at ``ledger_path``; none if nothing was recorded yet."""
    if not matching(spark, ledger_path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def append_ledger(spark: SparkSession, loaded: DataFrame, ledger_path: str, run_id: str,
                  processed_at: dt.datetime) -> None:
    """Record loaded versions; called only after their stage writes committed."""
    rows = loaded.select(
        "path", "modificationTime", "length",
        F.lit(processed_at).cast("timestamp").alias("processed_at"), F.lit(run_id).alias("run_id"),
    )
    rows.write.mode("append").parquet(ledger_path)


def archive_intake(spark: SparkSession, landed: DataFrame, ledger_path: str, stage_root: str,
                   work: str, run_id: str, processed_at: dt.datetime | None = None,
                   known: DataFrame | None = None) -> DataFrame:
    """Extract each pending berthing and cargo archive into staged text and record it.

    A version is pending unless the ledger at ``ledger_path``, which need not exist
    yet, or the ledger rows ``known`` from elsewhere name it.

    Per path, the latest pending version is ``loaded`` (or ``failed`` when it is
    not a readable ZIP) and earlier pending versions are ``superseded``.
    Returns one status row per pending version."""
    processed_at = processed_at or dt.datetime.now(dt.timezone.utc)
    ledger = read_ledger(spark, ledger_path)
    if known is not None:
        ledger = ledger.unionByName(known.select(*ledger.columns))
    routed = Ar.catalog(landed).where(F.col("dataset").isin(list(Ar.DATASET_COLUMNS)))
    waiting = _stored(Ar.listed_once(Ar.pending(routed, ledger)), f"{work.rstrip('/')}/pending")
    latest = Ar.latest_per_path(waiting)
    lines = expand(spark, Ar.chosen_lines(landed, latest), work)
    unreadable = report_unreadable(lines, work).select("path", "modificationTime", F.lit(True).alias("_failed")).distinct()
    counts = _member_counts(lines)
    latest_keys = latest.select("path", "modificationTime", "length", "year", "dataset")
    status = (
        waiting.select("path", "modificationTime", "length", "year", "dataset")
        .join(latest_keys.select("path", "modificationTime", F.lit(True).alias("_latest")),
              ["path", "modificationTime"], "left")
        .join(counts, ["path", "modificationTime"], "left")
        .join(unreadable, ["path", "modificationTime"], "left")
        .withColumn("status", F.when(F.col("_latest").isNull(), F.lit("superseded"))
                    .when(F.col("_failed"), F.lit("failed")).otherwise(F.lit("loaded")))
    )
    status_path = f"{work.rstrip('/')}/status"
    status.write.mode("overwrite").parquet(status_path)
    status = spark.read.parquet(status_path)
    loaded = status.where(F.col("status") == "loaded")
    write_stage_text(lines, loaded, stage_root, run_id)
    append_ledger(spark, loaded, ledger_path, run_id, processed_at)
    loaded_flag = F.col("status") == "loaded"
    return status.select(
        "path", "modificationTime", "year", "dataset", "status",
        F.when(loaded_flag, F.coalesce("members", F.lit(0))).otherwise(0).cast("int").alias("members"),
        F.when(loaded_flag, F.coalesce("data_lines", F.lit(0))).otherwise(0).cast("long").alias("data_lines"),
    )


def read_stage_text(spark: SparkSession, stage_root: str, dataset: str, ledger: DataFrame) -> DataFrame:
    """Current staged text of one dataset, every year, as raw string columns.

    Of each archive, the rows of the latest version in ``ledger`` count, also
    where that version has no rows."""
    cols = Ar.DATASET_COLUMNS[dataset]
    schema = ", ".join(f"{c} string" for c in cols)
    current = ledger.groupBy("path").agg(
        F.max_by("run_id", F.struct("modificationTime", "processed_at")).alias("run_id")
    ).select(source_key(F.col("path"), F.col("run_id")).alias("_source"))
    staged = (spark.read.options(**STAGE_TEXT).option("enforceSchema", False)
              .schema(schema).csv(f"{stage_root.rstrip('/')}/year=*/{dataset}/source=*"))
    source = F.regexp_extract("_metadata.file_path", "/source=([0-9a-f]+)/", 1)
    return staged.select("*", source.alias("_source")).join(current, "_source", "left_semi").drop("_source")


def full_refresh(spark: SparkSession, landed: DataFrame, lake: str, run_id: str,
                 run_date: dt.date, processed_at: dt.datetime | None = None, n_years: int = 3,
                 work: str | None = None) -> DataFrame:
    """Landed archives to the report snapshot in one application.

    Takes each routed archive's latest version, expands and parses every member
    by its own header, writes the typed stage tables and the warehouse, writes
    the wait-time report for the n latest berthing years as the run date's
    snapshot, and appends ledger rows for the archives loaded.  Returns the
    report read back from its snapshot.  Intermediate tables go to ``work``
    (shared storage; by default under the lake)."""
    processed_at = processed_at or dt.datetime.now(dt.timezone.utc)
    lake = lake.rstrip("/")
    work = work or f"{lake}/work/{run_id}"
    routed = Ar.catalog(landed).where(F.col("dataset").isin(list(Ar.DATASET_COLUMNS)))
    versions = Ar.latest_per_path(_stored(Ar.listed_once(routed), f"{work.rstrip('/')}/listed"))
    lines = expand(spark, Ar.chosen_lines(landed, versions), work)
    unreadable = report_unreadable(lines, work)
    width = Ar.widest_header(lines)
    calls_raw, cargo_raw = (
        Ar.parse_members(Ar.data_lines(lines.where(F.col("dataset") == name)), Ar.DATASET_COLUMNS[name], width)
        for name in ("atracacao", "carga"))
    stage_root = f"{lake}/stage"
    staged = run_together({
        "atracacao": lambda: replace_table(conform(normalize_berthing(calls_raw), ATRACACAO), f"{stage_root}/atracacao"),
        "carga": lambda: replace_table(conform(normalize_cargo(cargo_raw), CARGA), f"{stage_root}/carga"),
    })
    calls, cargo = staged["atracacao"], staged["carga"]

    def report() -> str:
        years = [r["ano"] for r in latest_years(calls, n_years).collect()]
        return write_snapshot(R.wait_report(calls, years=years), f"{lake}/analytics/tempo_espera", run_date)

    done = run_together({"warehouse": lambda: warehouse_build(spark, calls, cargo, f"{lake}/dw"),
                         "report": report})
    snapshot = done["report"]
    loaded = versions.join(unreadable, ["path", "modificationTime"], "left_anti")
    append_ledger(spark, loaded, f"{lake}/intake_ledger", run_id, processed_at)
    return spark.read.parquet(snapshot)
