"""Keeping the typed tables and the cargo fact up to date as archives land.

``refresh`` loads what is new in a landing folder and nothing else.  The rows of
every archive lie in a folder of their own, so a republished archive replaces
exactly its own rows.  The cargo fact is kept the same way, one folder per cargo
archive: when calls change, only the cargo of their call ids is joined again, and
only the archives that hold such cargo are rewritten.

Every run writes new folders and then one small file of load records.  A table is
what the latest records name, so that file switches all three tables at once, and a
run that fails before it has changed nothing.  One refresh at a time may run on a
lake; readers are never disturbed.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.operators.facts import CALL_COLUMNS, attach_calls
from quayside.operators.normalize import normalize_berthing, normalize_cargo
from quayside.plans.intake import expand, report_unreadable
from quayside.schemas import ATRACACAO, CARGA, CARGAS_FATO
from quayside.sources import archives as Ar
from quayside.sources.published import matching
from quayside.sources.sinks import run_together

log = logging.getLogger(__name__)

SCHEMAS = {"atracacao": ATRACACAO, "carga": CARGA, "cargas_fato": CARGAS_FATO}
TYPED = {"atracacao": normalize_berthing, "carga": normalize_cargo}


class Load(NamedTuple):
    """Rows that one run wrote into a table for one archive.

    ``folder`` lies below the table's and is None if the archive has no rows there;
    the version (``modificationTime``, ``length``) is None for the cargo fact."""

    table_name: str
    path: str
    modificationTime: object
    length: int | None
    folder: str | None


LOAD_SCHEMA = "table_name string, path string, modificationTime timestamp, length bigint, folder string"


def current_loads(spark: SparkSession, lake: str) -> dict[tuple[str, str], Load]:
    """The latest load of every table and archive: one small row each, by table name and path."""
    records = f"{lake}/_loads"
    if not matching(spark, f"{records}/*"):
        return {}
    loads = spark.read.schema(f"{LOAD_SCHEMA}, run string").parquet(records)
    latest = loads.groupBy("table_name", "path").agg(F.max_by(F.struct(*Load._fields), "run").alias("load"))
    return {(r["load"]["table_name"], r["load"]["path"]): Load(*r["load"]) for r in latest.collect()}


def _read(spark: SparkSession, lake: str, table: str, loads: Sequence[Load]) -> DataFrame:
    """The rows of some loads of a table, with their archive's key as ``source``."""
    schema = T.StructType([*SCHEMAS[table].fields, T.StructField("source", T.StringType())])
    folders = [f"{lake}/{table}/{x.folder}" for x in loads if x.folder]
    if not folders:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", f"{lake}/{table}").parquet(*folders)
            .select(*schema.fieldNames()))


def read_table(spark: SparkSession, lake: str, table: str) -> DataFrame:
    """Current rows of ``atracacao``, ``carga`` or ``cargas_fato``."""
    lake = lake.rstrip("/")
    loads = [x for x in current_loads(spark, lake).values() if x.table_name == table]
    return _read(spark, lake, table, loads).drop("source")


def _key(path: str) -> str:
    return hashlib.sha1(path.encode()).hexdigest()


def _write(rows: DataFrame, lake: str, table: str, run: str) -> dict[str, str]:
    """Write rows by ``source``; return the folder of every source that has rows."""
    folder = f"{lake}/{table}/run={run}"
    rows.select(*SCHEMAS[table].fieldNames(), "source").write.partitionBy("source").parquet(folder)
    return {f.rsplit("=", 1)[1]: f"run={run}/{f.rsplit('/', 1)[1]}" for f in matching(rows.sparkSession, f"{folder}/source=*")}


def new_versions(spark: SparkSession, landing: str, loads: dict[tuple[str, str], Load],
                 years: Sequence[int] | None = None) -> list[Load]:
    """Berthing and cargo archives in the landing folder whose version is not the one last loaded."""
    found = Ar.catalog(Ar.landing_files(spark, landing)).where(F.col("dataset").isin(list(Ar.DATASET_COLUMNS)))
    if years is not None:
        found = found.where(F.col("year").isin(list(years)))
    listed = [Load(r["dataset"], r["path"], r["modificationTime"], r["length"], None)
              for r in found.select("dataset", "path", "modificationTime", "length").collect()]
    return [x for x in listed if loads.get(x[:2], x[:2])[2:4] != x[2:4]]


def refresh(spark: SparkSession, landing: str, lake: str, work: str, years: Sequence[int] | None = None) -> DataFrame:
    """Load the archives that are new or republished under ``landing`` and return the current cargo fact.

    ``years`` chooses archive years (default all).  An archive that cannot be read
    changes nothing: it is logged and listed under ``work``, keeps the rows of its
    last readable version, and is tried again by the next run.  A member lacking a
    column fails the run, naming the column.  With nothing new, nothing is written."""
    lake = lake.rstrip("/")
    before = current_loads(spark, lake)
    new = new_versions(spark, landing, before, years)
    if new:
        lines = expand(spark, Ar.lines_in_place(Ar.landing_files(spark, landing, [x.path for x in new])), work)
        unreadable = {r["path"] for r in report_unreadable(lines, work).select("path").distinct().collect()}
        new, lines = [x for x in new if x.path not in unreadable], lines.where(~F.col("path").isin(list(unreadable)))
    log.info("%d archive versions to load from %s", len(new), landing)
    if new:
        run = f"{len(matching(spark, f'{lake}/_loads/run=*')):08d}-{uuid.uuid4().hex[:8]}"
        records = _load(spark, lake, run, lines, new, before, work)
        spark.createDataFrame(records, LOAD_SCHEMA).coalesce(1).write.parquet(f"{lake}/_loads/run={run}")
    return read_table(spark, lake, "cargas_fato")


def _load(spark: SparkSession, lake: str, run: str, lines: DataFrame, new: list[Load],
          before: dict[tuple[str, str], Load], work: str) -> list[Load]:
    """Write the new versions' rows and bring the cargo fact up to date; return what to record."""
    width = Ar.widest_header(lines)

    def typed(dataset: str) -> dict[str, str]:
        part, columns = lines.where(F.col("dataset") == dataset), Ar.DATASET_COLUMNS[dataset]
        Ar.require_columns(part, columns)
        rows = TYPED[dataset](Ar.parse_members(Ar.data_lines(part), columns, width), keep=["path"])
        return _write(rows.withColumn("source", F.sha1("path")), lake, dataset, run)

    datasets = sorted({x.table_name for x in new})
    folders = run_together({d: (lambda d=d: typed(d)) for d in datasets})
    loaded = {x[:2]: x._replace(folder=folders[x.table_name].get(_key(x.path))) for x in new}
    after = before | loaded

    def of(loads: dict[tuple[str, str], Load], table: str, among=lambda x: True) -> DataFrame:
        return _read(spark, lake, table, [x for x in loads.values() if x.table_name == table and among(x)])

    # Call ids that a loaded archive has now, or had in the version it replaces.
    fresh = lambda x: x[:2] in loaded
    ids = of(after, "atracacao", fresh).unionByName(of(before, "atracacao", fresh)).select("id_atracacao")
    ids.where("id_atracacao IS NOT NULL").distinct().write.parquet(f"{work}/changed_ids")
    ids = spark.read.parquet(f"{work}/changed_ids")
    # Cargo loaded earlier that such an id touches, and the archives that hold it.
    touched = of(after, "carga", lambda x: not fresh(x)).join(ids, "id_atracacao", "left_semi")
    sources = {r["source"] for r in touched.select("source").distinct().collect()}
    kept = of(before, "cargas_fato", lambda x: _key(x.path) in sources).join(ids, "id_atracacao", "left_anti")
    cargo = [f.name for f in CARGAS_FATO.fields[:28]] + ["source"]
    joined = attach_calls(of(after, "carga", fresh).select(*cargo).unionByName(touched.select(*cargo)), of(after, "atracacao").drop("source"))
    fact = joined.select(*cargo, *CALL_COLUMNS).unionByName(kept)
    written = _write(fact.hint("rebalance", "source"), lake, "cargas_fato", run)
    archives = [x.path for x in after.values() if x.table_name == "carga" and (fresh(x) or _key(x.path) in sources)]
    return [*loaded.values(), *(Load("cargas_fato", p, None, None, written.get(_key(p))) for p in archives)]
