"""Runnable jobs: each takes a SparkSession and the folder holding the feed
tables, runs one job over the whole tables and returns its result.

Jobs that store tables write them under the lake root (see
``quayside.session.lake_root``) and return what they wrote read back from storage.
A rerun replaces the tables of the run before (see ``quayside.sources.published``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.decoding import (
    decode_movement_flag,
    decode_nationality,
    decode_navigation,
    decode_operation,
)
from quayside.functions.parsing import parse_decimal_comma, parse_lenient_int, parse_timestamp
from quayside.functions.weights import net_weight
from quayside.operators import analytics as A
from quayside.operators import dimensions as Dm
from quayside.operators import facts as Fa
from quayside.operators import forecast as Fo
from quayside.operators import joins as J
from quayside.operators import quality as Q
from quayside.operators import queues as Qu
from quayside.operators import report as R
from quayside.operators import revisions as Rv
from quayside.operators import stays as St
from quayside.operators import yearbook as Yb
from quayside.operators.normalize import normalize_berthing, normalize_cargo
from quayside.operators.stage import editions, stage
from quayside.plans.stage_load import StageTables, load_stage
from quayside.plans.warehouse import build_warehouse
from quayside.schemas import BERTHING_RAW, BERTHING_TIME_RAW, DURATION_NAMES
from quayside.session import configure, run_folder, tables_root
from quayside.sources import tables as T
from quayside.sources.published import current_run, replace_table
from quayside.sources.sinks import read_snapshots, write_snapshot


# --- inputs -----------------------------------------------------------------

def _table(spark: SparkSession, folder: str, *parts: str) -> str:
    """Place of a table, or of a group of tables, made from the feeds in ``folder``."""
    return "/".join([tables_root(spark, folder), *parts])


def raw_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The berthing feed, all editions, with the session pinned to UTC."""
    configure(spark)
    return T.port_calls(spark, folder)


def raw_cargo(spark: SparkSession, folder: str) -> DataFrame:
    """The cargo feed, all editions, with the session pinned to UTC."""
    configure(spark)
    return T.cargo_moves(spark, folder)


def atracacao(spark: SparkSession, folder: str) -> DataFrame:
    """The typed berthing stage: each year's latest edition, typed."""
    return normalize_berthing(stage(raw_calls(spark, folder)))


def carga(spark: SparkSession, folder: str) -> DataFrame:
    """The typed cargo stage: each year's latest edition, typed."""
    return normalize_cargo(stage(raw_cargo(spark, folder)))


def _distinct_texts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-NULL texts found in any of ``columns``."""
    return (df.select(*columns).unpivot([], columns, "_c", "raw")
            .select("raw").where(F.col("raw").isNotNull()).distinct())


def _decoded(spark, folder, column, fn) -> DataFrame:
    codes = raw_calls(spark, folder).select(F.col(column).alias("code")).distinct()
    return codes.select("code", fn(F.col("code")).alias("label"))


# --- typing -----------------------------------------------------------------

def berthing_normalize(spark, folder):
    """Every berthing feed row typed: 24 columns, five timestamps, six durations."""
    return normalize_berthing(raw_calls(spark, folder))


def cargo_normalize(spark, folder):
    """Every cargo feed row typed: counts, gross and net weight, four placeholders."""
    return normalize_cargo(raw_cargo(spark, folder))


def parse_timestamps(spark, folder):
    """Each distinct timestamp text of the berthing feed with its strict day-first parse."""
    texts = _distinct_texts(raw_calls(spark, folder), BERTHING_TIME_RAW)
    return texts.select("raw", parse_timestamp(F.col("raw")).alias("parsed"))


def parse_decimal_comma_values(spark, folder):
    """Each distinct gross-weight text with its decimal-comma reading."""
    texts = _distinct_texts(raw_cargo(spark, folder), ["vl_peso_carga_bruta"])
    return texts.select("raw", parse_decimal_comma(F.col("raw")).alias("value"))


def parse_lenient_int_values(spark, folder):
    """Each distinct TEU or unit-count text with its truncated integer reading."""
    texts = _distinct_texts(raw_cargo(spark, folder), ["teu", "qt_carga"])
    return texts.select("raw", parse_lenient_int(F.col("raw")).alias("value"))


def berthing_durations(spark, folder):
    """The six call durations in minutes for every berthing feed row."""
    return berthing_normalize(spark, folder).select("id_atracacao", *DURATION_NAMES)


def cargo_net_weight(spark, folder):
    """Net weight for each distinct packaging, box state, box size and gross weight."""
    combos = raw_cargo(spark, folder).select(
        F.col("carga_geral_acondicionamento").alias("tipo_acondicionamento"),
        F.col("conteiner_estado").alias("estado_container"),
        F.col("flag_conteiner_tamanho").alias("tamanho_container"),
        parse_decimal_comma(F.col("vl_peso_carga_bruta")).alias("peso_bruto"),
    ).distinct()
    return combos.withColumn("peso_liquido", net_weight(
        "tipo_acondicionamento", "estado_container", "tamanho_container", "peso_bruto"))


def decode_operation_codes(spark, folder):
    """Each operation code in the feed with its label."""
    return _decoded(spark, folder, "tipo_operacao", decode_operation)


def decode_navigation_codes(spark, folder):
    """Each navigation code in the feed with its label."""
    return _decoded(spark, folder, "tipo_navegacao_atracacao", decode_navigation)


def decode_nationality_codes(spark, folder):
    """Each shipowner nationality code in the feed with its label."""
    return _decoded(spark, folder, "nacionalidade_armador", decode_nationality)


def decode_movement_flags(spark, folder):
    """Each cargo-movement flag in the feed as S or N."""
    return _decoded(spark, folder, "flag_mc_operacao_atracacao", decode_movement_flag)


# --- quality ----------------------------------------------------------------

def call_dedupe(spark, folder):
    """The staged berthing rows with exact repeats removed."""
    return Q.dedupe_rows(stage(raw_calls(spark, folder)))


def call_upsert(spark, folder):
    """Merge the berthing feed's editions into the current table keyed by id_atracacao.

    The merge is associative and a version merged again changes nothing, so the
    whole feed can be given on every run, or only what was published since."""
    feed, table = raw_calls(spark, folder), _table(spark, folder, "current_calls")
    run = current_run(spark, table)
    return replace_table(Q.merge_call_versions(spark.read.parquet(run) if run else None, feed), table)


def bad_row_quarantine(spark, folder):
    """Write staged berthing rows with unusable ids or times to a quarantine table."""
    return replace_table(Q.quarantine(stage(raw_calls(spark, folder))), _table(spark, folder, "quarantine", "atracacao"))


def column_quality_profile(spark, folder):
    """Rows, NULLs, distinct and unparseable values of every raw column of both feeds."""
    return Q.column_quality_profile(raw_calls(spark, folder), raw_cargo(spark, folder))


def orphan_cargo(spark, folder):
    """Staged cargo rows whose call id is missing or matches no staged call."""
    return Q.orphan_cargo(carga(spark, folder), atracacao(spark, folder))


def late_rows(spark, folder):
    """Staged calls berthed in a year other than that of the file carrying them."""
    return Q.late_rows(stage(raw_calls(spark, folder)))


def berth_overlaps(spark, folder):
    """Pairs of calls whose stays at the same berth overlap, with the overlap in minutes."""
    return Q.berth_overlaps(atracacao(spark, folder))


def port_state_conflicts(spark, folder):
    """Ports and town names that the staged calls place in two or more states."""
    return Q.port_state_conflicts(atracacao(spark, folder))


def edition_changes(spark, folder):
    """Calls added, withdrawn or changed by each year's latest edition."""
    return Q.edition_changes(raw_calls(spark, folder))


def negative_durations(spark, folder):
    """Staged calls with at least one negative duration."""
    return Q.negative_durations(atracacao(spark, folder))


def union_years(spark, folder):
    """The staged rows of all file years: the feed is already their union, so one scan gives it."""
    return stage(raw_calls(spark, folder)).select(*BERTHING_RAW, "file_year")


# --- report -----------------------------------------------------------------

def wait_report(spark, folder, run_date: dt.date | None = None):
    """The wait-time report for 2021-2023, written as the run date's snapshot."""
    report = R.wait_report(atracacao(spark, folder))
    day = run_date or dt.datetime.now(dt.timezone.utc).date()
    path = write_snapshot(report, _table(spark, folder, "analytics", "tempo_espera"), day)
    return spark.read.parquet(path)


def report_revisions(spark, folder):
    """What each publication of yearly files changed in the report for 2021-2023, and the
    report as of every publication as the snapshot of its date."""
    months = replace_table(Rv.edition_months(raw_calls(spark, folder)), _table(spark, folder, "analytics", "edition_months"))
    history = replace_table(Rv.report_history(months), _table(spark, folder, "analytics", "report_history"))
    snapshots = _table(spark, folder, "analytics", "tempo_espera_publicado")
    for published, day in months.select("published_at", F.to_date("published_at")).distinct().orderBy("published_at").collect():
        write_snapshot(Rv.report_as_of(history, published), snapshots, day)
    return Rv.report_revisions(history)


def wait_report_by_port(spark, folder):
    """The monthly wait-time report per reporting port, 2021-2023."""
    return R.wait_report_by_port(atracacao(spark, folder))


def wait_report_state(spark, folder, states=("QL",)):
    """The wait-time report kept to the given states (default QL)."""
    return R.wait_report(atracacao(spark, folder), states=list(states))


def wait_report_prior_divisor(spark, folder):
    """The wait-time report with the change divided by last year's count."""
    return R.wait_report(atracacao(spark, folder), divisor="prior")


def wait_report_name_joins(spark, folder):
    """The wait-time report with town-only and port-only joins and a twelve-row lag."""
    calls = atracacao(spark, folder)
    return R.wait_report_name_joins(calls, Dm.dim_location(calls), Dm.dim_port(calls))


def lag_12_rows(spark, folder):
    """The wait-time report compared with the row twelve places earlier in one global order."""
    return R.wait_report_twelve_rows(atracacao(spark, folder))


def prior_year_month(spark, folder):
    """Each monthly state-region row with the same month a year earlier."""
    return R.prior_year_month(atracacao(spark, folder))


def yoy_difference(spark, folder):
    """Change in monthly calls against the same month a year earlier."""
    return R.wait_report(atracacao(spark, folder)).select(
        "cod_uf", "regiao_hidrografica", "ano_atual", "mes_atual", "diferenca")


def yoy_ratio(spark, folder):
    """That change divided by the current month's calls."""
    return R.wait_report(atracacao(spark, folder)).select(
        "cod_uf", "regiao_hidrografica", "ano_atual", "mes_atual", "variacao_percentual")


def report_preview(spark, folder):
    """The first five report rows in chronological order, numbered."""
    return R.report_preview(R.wait_report(atracacao(spark, folder)))


def monthly_totals(spark, folder):
    """Monthly calls, waiting and berth minutes per state and region, all years."""
    return R.monthly_totals(atracacao(spark, folder))


def filter_years(spark, folder, years=(2021, 2022, 2023)):
    """Staged calls berthed in the given years."""
    return A.filter_years(atracacao(spark, folder), years)


def latest_years(spark, folder, n: int = 3):
    """The n latest berthing years present, ranked."""
    return A.latest_years(atracacao(spark, folder), n)


# --- warehouse --------------------------------------------------------------

def dim_port(spark, folder):
    """Build and write the port dimension dim_porto."""
    return replace_table(Dm.dim_port(atracacao(spark, folder)), _table(spark, folder, "dw", "dim_porto"))


def dim_location(spark, folder):
    """Build and write the location dimension dim_localizacao."""
    return replace_table(Dm.dim_location(atracacao(spark, folder)), _table(spark, folder, "dw", "dim_localizacao"))


def dim_berth(spark, folder):
    """Build and write the berth dimension dim_berco."""
    return replace_table(Dm.dim_berth(atracacao(spark, folder)), _table(spark, folder, "dw", "dim_berco"))


def dim_calendar(spark, folder):
    """Build and write the calendar dimension dim_tempo."""
    return replace_table(Dm.dim_calendar(atracacao(spark, folder)), _table(spark, folder, "dw", "dim_tempo"))


def date_spine(spark, folder):
    """One row per day between the earliest and latest berthing date."""
    return Dm.date_spine(atracacao(spark, folder))


def _stage_tables(spark, folder) -> StageTables:
    return load_stage(spark, raw_calls(spark, folder), raw_cargo(spark, folder), _table(spark, folder, "stage"))


def _warehouse_tables(spark, folder) -> tuple[StageTables, DataFrame, dict[str, DataFrame]]:
    """Load the stage and build the warehouse from it: the stage, the warehouse's counts and its tables."""
    staged = _stage_tables(spark, folder)
    return staged, *build_warehouse(spark, staged.calls, staged.cargo, _table(spark, folder, "dw"))


def schema_conform(spark, folder):
    """Load the stage and build the warehouse, then list every written table's
    columns as stored: table_name, position, column_name, data_type.  Each
    table is conformed to its declared schema before it is written."""
    staged, _, warehouse = _warehouse_tables(spark, folder)
    tables = {"atracacao": staged.calls, "carga": staged.cargo, **warehouse}
    rows = [(name, i + 1, f.name, f.dataType.simpleString())
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def date_bounds(spark, folder):
    """Earliest and latest berthing time of the staged calls."""
    return Dm.date_bounds(atracacao(spark, folder))


def fact_berthing(spark, folder):
    """The berthing fact: staged calls with codes decoded and the state code kept."""
    return Fa.fact_berthing(atracacao(spark, folder))


def fact_cargo(spark, folder):
    """The cargo fact: staged cargo rows with their calls' attributes."""
    return Fa.fact_cargo(carga(spark, folder), atracacao(spark, folder))


def join_cargo_berthing(spark, folder):
    """Staged cargo rows paired with their calls, orphans kept."""
    return Fa.join_cargo_berthing(carga(spark, folder), atracacao(spark, folder))


def join_calendar(spark, folder):
    """Staged calls with the calendar day of their berthing."""
    calls = atracacao(spark, folder)
    return J.join_calendar(calls, Dm.dim_calendar(calls))


def join_location(spark, folder):
    """Staged calls with their location, keyed by town and state."""
    calls = atracacao(spark, folder)
    return J.join_location(calls, Dm.dim_location(calls))


def join_port(spark, folder):
    """Staged calls checked against the port dimension."""
    calls = atracacao(spark, folder)
    return J.join_port(calls, Dm.dim_port(calls))


def stage_load(spark, folder):
    """Type both feeds' latest editions into the stage tables atracacao and carga."""
    return _stage_tables(spark, folder).audit


def warehouse_build(spark, folder):
    """Load the stage, then build the six warehouse tables from the written stage."""
    return _warehouse_tables(spark, folder)[1]


def warehouse_releases(spark, folder):
    """Publish the warehouse as one release per publication and report the rows each table gained and lost."""
    from quayside.plans.releases import release_changes

    return release_changes(spark, raw_calls(spark, folder), raw_cargo(spark, folder), _table(spark, folder, "releases"))


def yearly_facts(spark, folder):
    """Store the stage by call id and both facts by berthing year, and count the facts' rows per year."""
    from quayside.plans.yearly_facts import yearly_facts as store

    return store(spark, atracacao(spark, folder), carga(spark, folder), _table(spark, folder, "yearly"))


def load_audit(spark, folder):
    """Rows written per table by one stage load and warehouse build, counted while writing."""
    staged, built, _ = _warehouse_tables(spark, folder)
    return staged.audit.groupBy("table_name").agg(F.sum("rows").alias("rows")).unionByName(built)


def sql_views(spark, folder):
    """Register every stage, warehouse and report table as a view and count each by SQL."""
    from quayside.plans.views import register_views

    staged, _, warehouse = _warehouse_tables(spark, folder)
    names = register_views({"atracacao": staged.calls, "carga": staged.cargo, **warehouse,
                            "tempo_espera": R.wait_report(staged.calls)})
    rows = [(n, spark.sql(f"SELECT COUNT(*) AS n FROM {n}").first()["n"]) for n in names]
    return spark.createDataFrame(rows, "view_name string, rows bigint")


# --- analytics --------------------------------------------------------------

def port_monthly_traffic(spark, folder):
    """Monthly calls, vessels, berth minutes and mean wait per port."""
    return A.port_monthly_traffic(atracacao(spark, folder))


def distinct_vessels_approx(spark, folder):
    """Calls and distinct vessels per port and berthing year."""
    return A.distinct_vessels(atracacao(spark, folder))


def top_ports_by_wait(spark, folder):
    """Per year 2021-2023, the ten ports with the longest mean wait."""
    return A.top_ports_by_wait(atracacao(spark, folder))


def berth_utilisation(spark, folder):
    """Monthly calls, berth minutes and occupancy per berth."""
    return A.berth_utilisation(atracacao(spark, folder))


def vessel_turnaround(spark, folder):
    """Hours between a vessel leaving one call and arriving for the next."""
    return A.vessel_turnaround(atracacao(spark, folder))


def calls_by_operation(spark, folder):
    """Yearly calls and mean stay by decoded operation and navigation type."""
    return A.calls_by_operation(Fa.fact_berthing(atracacao(spark, folder)))


def port_congestion_index(spark, folder):
    """Median wait per port and month relative to the median of the twelve months that end with it."""
    return A.port_congestion_index(atracacao(spark, folder))


def cargo_handling_rate(spark, folder):
    """Gross tonnes moved per hour of operation, per port and month."""
    return A.cargo_handling_rate(carga(spark, folder), atracacao(spark, folder))


def port_queue_daily(spark, folder):
    """The most vessels waiting and at berth at once, per port and day, and the hours spent on each."""
    return Qu.port_queue_daily(atracacao(spark, folder))


def port_stays(spark, folder):
    """A vessel's berthings during one visit to a port, joined into a single stay."""
    return St.port_stays(atracacao(spark, folder))


def wait_change_drivers(spark, folder):
    """Why each state's waiting time changed against a year earlier: more calls, other ports or longer waits."""
    return St.wait_change_drivers(atracacao(spark, folder))


def port_yearbook(spark, folder):
    """Yearly calls, vessels, waiting hours and tonnes per port, with subtotals per state, region and country."""
    return Yb.port_yearbook(carga(spark, folder), atracacao(spark, folder))


def coastal_transit_times(spark, folder):
    """For each arrival that unloads domestic cargo, the time since the vessel left the cargo's port of origin."""
    return Yb.coastal_transit_times(carga(spark, folder), atracacao(spark, folder))


def wait_time_forecast(spark, folder, year: int = 2023):
    """How long each call of a year waits for a berth, by a model learnt from earlier years, saved and read back."""
    calls = atracacao(spark, folder).where("tempo_espera_atracacao IS NOT NULL")
    model = replace_table(Fo.learn_waits(calls.where(F.year("dt_atracacao") < year)), _table(spark, folder, "models", "waits"))
    return Fo.forecast_waits(calls.where(F.year("dt_atracacao") == year), model).select(
        "id_atracacao", "tempo_espera_atracacao", "previsao_espera")


def wait_time_quantiles(spark, folder):
    """Approximate median and 90th percentile wait per state and month, 2021-2023."""
    return A.wait_time_quantiles(atracacao(spark, folder))


def cargo_monthly_tonnage(spark, folder):
    """Monthly tonnage, TEU and rows per state of the call and direction."""
    return A.cargo_monthly_tonnage(carga(spark, folder), atracacao(spark, folder))


def commodity_top_k(spark, folder):
    """Per berthing year, the ten goods codes with the largest net tonnage."""
    return A.commodity_top_k(carga(spark, folder), atracacao(spark, folder))


def route_flows(spark, folder):
    """Cargo rows and gross tonnage per origin, destination and berthing year."""
    return A.route_flows(carga(spark, folder), atracacao(spark, folder))


def container_teu_monthly(spark, folder):
    """Monthly container TEU, boxes and empty share per port."""
    return A.container_teu_monthly(carga(spark, folder), atracacao(spark, folder))


def cargo_tonnage_yoy(spark, folder):
    """Monthly net tonnage per state against the same month a year earlier."""
    return A.cargo_tonnage_yoy(carga(spark, folder), atracacao(spark, folder))


def call_cargo_summary(spark, folder):
    """Per staged call: its cargo rows and gross, net and TEU totals."""
    return A.call_cargo_summary(carga(spark, folder), atracacao(spark, folder))


def commodity_berth_time(spark, folder):
    """Per berthing year and goods code: calls carrying it and their mean time at berth."""
    return A.commodity_berth_time(carga(spark, folder), atracacao(spark, folder))


def port_rank_monthly(spark, folder):
    """Per berthing month, each port's rank by calls and its rank the month before."""
    return A.port_rank_monthly(atracacao(spark, folder))


# --- snapshots ----------------------------------------------------------------

def snapshot_sink(spark, folder):
    """Write dated report snapshots for two run dates, rerun the second with other
    years, and read the folder back with its year, month and day partitions."""

    root = run_folder(spark, "snapshots")
    calls = atracacao(spark, folder)
    write_snapshot(R.wait_report(calls), root, dt.date(2024, 1, 31))
    write_snapshot(R.wait_report(calls), root, dt.date(2024, 2, 5))
    write_snapshot(R.wait_report(calls, years=(2022, 2023)), root, dt.date(2024, 2, 5))
    return read_snapshots(spark, root)


# --- archives -----------------------------------------------------------------

def _landed(spark, folder):
    configure(spark)
    return T.landed_archives(spark, folder)


def archive_catalog(spark, folder):
    """Landed archive versions awaiting extraction, with names derived from their paths."""
    from quayside.sources import archives as Ar

    return Ar.catalog(_landed(spark, folder))


def dataset_routing(spark, folder):
    """Archive versions of the berthing and cargo datasets with the table each loads."""
    from quayside.sources import archives as Ar

    return Ar.route_datasets(Ar.catalog(_landed(spark, folder)))


def incremental_intake(spark, folder):
    """Archive versions not yet recorded in the intake ledger."""
    from quayside.sources import archives as Ar

    return Ar.pending(Ar.catalog(_landed(spark, folder)), T.intake_ledger(spark, folder)).select(
        "path", "modificationTime", "length", "year", "dataset")


def zip_extract(spark, folder):
    """Every catalogued archive expanded into data lines; unreadable archives are
    written to a report folder and logged."""
    from quayside.plans.intake import expand, report_unreadable
    from quayside.session import work_folder
    from quayside.sources import archives as Ar

    work = work_folder(spark, "zip_extract")
    lines = expand(spark, Ar.archive_lines(Ar.catalog(_landed(spark, folder), with_content=True)), work)
    report_unreadable(lines, work)
    return Ar.data_lines(lines)


def header_drift_check(spark, folder):
    """Each berthing and cargo archive member's header against the expected columns."""
    from quayside.plans.intake import expand
    from quayside.session import work_folder
    from quayside.sources import archives as Ar

    work = work_folder(spark, "header_drift")
    lines = expand(spark, Ar.archive_lines(Ar.catalog(_landed(spark, folder), with_content=True)), work)
    return Ar.header_drift(lines)


def csv_scan(spark, folder):
    """The berthing archives' text parsed into the 26 raw columns by header name."""
    from quayside.plans.intake import expand
    from quayside.session import work_folder
    from quayside.sources import archives as Ar

    work = work_folder(spark, "csv_scan")
    cat = Ar.catalog(_landed(spark, folder), with_content=True).where(F.col("dataset") == "atracacao")
    lines = expand(spark, Ar.archive_lines(cat), work)
    Ar.require_columns(lines, BERTHING_RAW)
    return Ar.parse_members(Ar.data_lines(lines), BERTHING_RAW, Ar.widest_header(lines))


def archive_intake(spark, folder, run_id: str | None = None):
    """Extract the archives that neither the given ledger nor an earlier run of this job has.

    The stage text and this job's own ledger stay from run to run, so a rerun with
    no new objects finds nothing pending.  One run at a time may use them."""
    from quayside.plans.intake import archive_intake as intake
    from quayside.session import work_folder

    lake, work = _table(spark, folder, "intake"), work_folder(spark, "intake")
    return intake(spark, _landed(spark, folder), f"{lake}/ledger", f"{lake}/stage", work,
                  run_id or work.rsplit("/", 1)[1], known=T.intake_ledger(spark, folder))


def end_to_end(spark, folder, run_date: dt.date | None = None):
    """Full refresh from the landed archives to the report snapshot."""
    from quayside.plans.intake import full_refresh
    from quayside.session import work_folder

    day, work = run_date or dt.datetime.now(dt.timezone.utc).date(), work_folder(spark, "refresh")
    return full_refresh(spark, _landed(spark, folder), _table(spark, folder, "refresh"), work.rsplit("/", 1)[1], day,
                        work=work)


# --- JDBC ---------------------------------------------------------------------

JDBC_URL_CONF = "spark.quayside.jdbc.url"
JDBC_DRIVER_CONF = "spark.quayside.jdbc.driver"
#: Connections that write to the database at the same time.
JDBC_CONNECTIONS = 16


def _jdbc_options(spark, purpose: str) -> dict[str, str]:
    """The configured database, or a fresh in-process Derby database for this run."""
    import uuid

    from quayside.sources.jdbc import in_process_derby

    url = spark.conf.get(JDBC_URL_CONF, None)
    if url:
        opts = {"url": url}
        driver = spark.conf.get(JDBC_DRIVER_CONF, None)
        if driver:
            opts["driver"] = driver
        return opts
    return in_process_derby(f"{purpose}_{uuid.uuid4().hex[:8]}")


def jdbc_sink(spark, folder):
    """Write atracacao to one database table three times (overwrite, append,
    overwrite), counting the table after each write."""
    from quayside.sources.jdbc import count_rows, write_table

    opts = _jdbc_options(spark, "sink")
    calls = _stage_tables(spark, folder).calls
    rows = []
    for step, mode in enumerate(("overwrite", "append", "overwrite"), start=1):
        write_table(calls, opts, "atracacao", mode, max_connections=JDBC_CONNECTIONS)
        rows.append((step, mode, count_rows(spark, opts, "atracacao")))
    return spark.createDataFrame(rows, "step int, mode string, rows bigint")


def calls_per_state_sql(url: str) -> str:
    """Calls per state, counted inside the database; Derby stores text as CLOB, which it groups only as VARCHAR."""
    state = 'CAST("cod_uf" AS VARCHAR(32672))' if url.startswith("jdbc:derby:") else '"cod_uf"'
    return f'SELECT {state} AS "cod_uf", COUNT(*) AS "qtd" FROM atracacao GROUP BY {state}'


def jdbc_query_source(spark, folder):
    """Load atracacao into the database and count calls per state there, in one query."""
    from quayside.sources.jdbc import read_query, write_table

    opts = _jdbc_options(spark, "query")
    calls = _stage_tables(spark, folder).calls
    write_table(calls, opts, "atracacao", "overwrite", max_connections=JDBC_CONNECTIONS)
    res = read_query(spark, opts, calls_per_state_sql(opts["url"]))
    return res.select("cod_uf", F.col("qtd").cast("long").alias("qtd"))


def _export(spark, opts, frames: dict) -> DataFrame:
    from quayside.sources.jdbc import count_rows, write_table

    rows = []
    for name, df in frames.items():
        write_table(df, opts, name, "overwrite", max_connections=JDBC_CONNECTIONS)
        rows.append((name, count_rows(spark, opts, name)))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def stage_export_jdbc(spark, folder):
    """Export the stage tables atracacao and carga over JDBC, replacing the targets."""
    staged = _stage_tables(spark, folder)
    return _export(spark, _jdbc_options(spark, "stage"), {"atracacao": staged.calls, "carga": staged.cargo})


def warehouse_export_jdbc(spark, folder):
    """Export the six warehouse tables and the wait-time report over JDBC."""
    staged, _, warehouse = _warehouse_tables(spark, folder)
    return _export(spark, _jdbc_options(spark, "warehouse"), {**warehouse, "tempo_espera": R.wait_report(staged.calls)})


def year_republish_refresh(spark, folder):
    """Build a year-partitioned atracacao in which republished editions have replaced their years."""
    from quayside.plans.refresh import apply_editions

    return apply_editions(spark, raw_calls(spark, folder), run_folder(spark, "republish") + "/atracacao")
