"""Landed archives: catalogue, expansion, header checks, intake and refresh.

Archives are built here from made-up rows; nothing in them is real data.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from quayside.plans.intake import archive_intake, full_refresh, read_stage_text
from quayside.schemas import BERTHING_RAW, CARGO_RAW
from quayside.sources import archives as Ar
from quayside.sources.published import read_current
from tests.conftest import rows_of

ROOT = "s3a://lake/landing/shard=000"
T0 = dt.datetime(2024, 1, 10, 9, 0, tzinfo=dt.timezone.utc)


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def _call_line(i: int, cols: list[str], year: int) -> str:
    values = {c: "" for c in BERTHING_RAW}
    values.update(id_atracacao=str(100 + i), cd_tup="ZZAAA", data_atracacao=f"10/0{1 + i % 9}/{year} 10:00:00",
                  data_chegada=f"10/0{1 + i % 9}/{year} 08:30:00", data_desatracacao=f"11/0{1 + i % 9}/{year} 10:00:00",
                  sg_uf="QA", municipio="Itamo", regiao_geografica="Sul")
    return ";".join(values.get(c, "x") for c in cols)


def _calls_text(year: int, n: int, cols=None, bom=False, crlf=False, quoted_header=True) -> bytes:
    cols = cols or BERTHING_RAW
    header = ";".join(f'"{c}"' if quoted_header else c for c in cols)
    sep = "\r\n" if crlf else "\n"
    text = sep.join([header] + [_call_line(i, cols, year) for i in range(n)]) + sep + sep
    return (b"\xef\xbb\xbf" if bom else b"") + text.encode("utf-8")


def _cargo_text(n: int) -> bytes:
    lines = [";".join(CARGO_RAW)]
    for i in range(n):
        v = {c: "" for c in CARGO_RAW}
        v.update(id_carga=str(i), id_atracacao=str(100 + i), vl_peso_carga_bruta="12,5", teu="1", qt_carga="2")
        lines.append(";".join(v[c] for c in CARGO_RAW))
    return ("\n".join(lines) + "\n").encode("utf-8")


def _landed(spark, objects):
    rows = [(p, t, len(c), bytearray(c)) for p, t, c in objects]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")


@pytest.fixture()
def landed(spark):
    reordered = list(reversed(BERTHING_RAW)) + ["extra_col"]
    objects = [
        (f"{ROOT}/year=2021/atracacao/downloaded/2021Atracacao.zip", T0,
         _zip({"2021Atracacao.txt": _calls_text(2021, 5, crlf=True)})),
        (f"{ROOT}/year=2022/atracacao/downloaded/2022Atracacao.zip", T0,
         _zip({"2022Atracacao.txt": _calls_text(2022, 4, cols=reordered, bom=True, quoted_header=False)})),
        (f"{ROOT}/year=2022/carga/downloaded/2022Carga.zip", T0,
         _zip({"a.txt": _cargo_text(3), "b.txt": _cargo_text(2)})),
        # Deliberately truncated for the test: a corrupt archive.
        (f"{ROOT}/year=2020/carga/downloaded/2020Carga.zip", T0, _zip({"x.txt": _cargo_text(3)})[:40]),
        (f"{ROOT}/year=2022/temposatracacao/downloaded/2022TemposAtracacao.zip", T0,
         _zip({"t.txt": b"id_atracacao\n1\n"})),
        (f"{ROOT}/year=2021/atracacao/processed/2021Atracacao.zip", T0, _zip({"p.txt": b"a\n1\n"})),
        (f"{ROOT}/year=2022/atracacao/downloaded/LEIAME.txt", T0, b"not a zip"),
    ]
    return _landed(spark, objects)


def test_catalog_derives_names_from_paths(spark, landed):
    cat = {r["path"]: r for r in Ar.catalog(landed).collect()}
    assert len(cat) == 5
    r = cat[f"{ROOT}/year=2022/atracacao/downloaded/2022Atracacao.zip"]
    assert (r["file_name"], r["year"], r["dataset"]) == ("2022atracacao.zip", 2022, "atracacao")
    assert r["processed_key"] == f"{ROOT}/year=2022/atracacao/processed/2022Atracacao.zip"
    routed = Ar.route_datasets(Ar.catalog(landed)).collect()
    assert sorted(r["target_table"] for r in routed) == ["atracacao", "atracacao", "carga", "carga"]


def test_expansion_keeps_every_member_and_reports_corrupt(spark, landed):
    lines = Ar.archive_lines(Ar.catalog(landed, with_content=True))
    data = Ar.data_lines(lines)
    per = {(r["path"].split("/")[-1], r["member"]): r["count"]
           for r in data.groupBy("path", "member").count().collect()}
    assert per[("2022Carga.zip", "a.txt")] == 3 and per[("2022Carga.zip", "b.txt")] == 2
    assert per[("2021Atracacao.zip", "2021Atracacao.txt")] == 5
    assert data.where(F.col("line").endswith("\r")).count() == 0
    bad = [r["path"] for r in Ar.unreadable(lines).collect()]
    assert bad == [f"{ROOT}/year=2020/carga/downloaded/2020Carga.zip"]
    headers = [r["header"] for r in lines.where("line_number = 0").collect()]
    assert not any(h.startswith("\ufeff") for h in headers)


def test_members_parse_by_header_name(spark, landed):
    cat = Ar.catalog(landed, with_content=True).where(F.col("dataset") == "atracacao")
    lines = Ar.archive_lines(cat)
    parsed = Ar.parse_members(Ar.data_lines(lines), BERTHING_RAW, Ar.widest_header(lines))
    rows = parsed.collect()
    assert len(rows) == 9
    assert {r["sg_uf"] for r in rows} == {"QA"} and {r["municipio"] for r in rows} == {"Itamo"}
    assert all(r["terminal"] is None for r in rows)
    drift = {r["path"].split("/")[-1]: r for r in Ar.header_drift(lines).collect()}
    assert drift["2022Atracacao.zip"]["extra"] == ["extra_col"]
    assert drift["2022Atracacao.zip"]["same_order"] is False
    assert drift["2021Atracacao.zip"]["missing"] == [] and drift["2021Atracacao.zip"]["same_order"] is True


def test_a_member_missing_a_column_fails_naming_it(spark):
    cols = [c for c in BERTHING_RAW if c != "municipio"]
    landed = _landed(spark, [(f"{ROOT}/year=2021/atracacao/downloaded/2021Atracacao.zip", T0,
                              _zip({"m.txt": _calls_text(2021, 2, cols=cols)}))])
    lines = Ar.archive_lines(Ar.catalog(landed, with_content=True))
    with pytest.raises(Exception, match="municipio"):
        Ar.parse_members(Ar.data_lines(lines), BERTHING_RAW, Ar.widest_header(lines)).collect()


def test_intake_loads_once_and_reloads_a_republished_archive(spark, landed, scratch_dir):
    ledger = os.path.join(scratch_dir, "ledger")
    spark.createDataFrame([], "path string, modificationTime timestamp, length bigint, processed_at timestamp, "
                              "run_id string").write.parquet(ledger)
    stage_root = os.path.join(scratch_dir, "stage")
    first = archive_intake(spark, landed, ledger, stage_root, os.path.join(scratch_dir, "w1"), "run-1").collect()
    status = {r["path"].split("/")[-1]: (r["status"], r["members"], r["data_lines"]) for r in first}
    assert status == {"2021Atracacao.zip": ("loaded", 1, 5), "2022Atracacao.zip": ("loaded", 1, 4),
                      "2022Carga.zip": ("loaded", 2, 5), "2020Carga.zip": ("failed", 0, 0)}
    assert read_stage_text(spark, stage_root, "atracacao", spark.read.parquet(ledger)).count() == 9
    assert spark.read.parquet(ledger).count() == 3
    again = archive_intake(spark, landed, ledger, stage_root, os.path.join(scratch_dir, "w2"), "run-2")
    assert [r["status"] for r in again.collect()] == ["failed"]
    newer = _landed(spark, [(f"{ROOT}/year=2021/atracacao/downloaded/2021Atracacao.zip", T0 + dt.timedelta(days=1),
                             _zip({"2021Atracacao.txt": _calls_text(2021, 2)})),
                            (f"{ROOT}/year=2021/atracacao/downloaded/2021Atracacao.zip", T0 + dt.timedelta(days=2),
                             _zip({"2021Atracacao.txt": _calls_text(2021, 3)}))])
    third = archive_intake(spark, landed.unionByName(newer), ledger, stage_root,
                           os.path.join(scratch_dir, "w3"), "run-3").collect()
    assert sorted(r["status"] for r in third) == ["failed", "loaded", "superseded"]
    assert read_stage_text(spark, stage_root, "atracacao", spark.read.parquet(ledger)).count() == 4 + 3


def test_a_republished_archive_without_data_lines_empties_its_stage(spark, scratch_dir):
    ledger, stage_root = os.path.join(scratch_dir, "ledger"), os.path.join(scratch_dir, "stage")
    spark.createDataFrame([], "path string, modificationTime timestamp, length bigint, processed_at timestamp, "
                              "run_id string").write.parquet(ledger)
    path = f"{ROOT}/year=2021/atracacao/downloaded/{{}}Atracacao.zip"
    old = [(path.format(name), T0, _zip({"m.txt": _calls_text(2021, n)})) for name, n in (("2021", 4), ("soon", 2))]
    new = (path.format("2021"), T0 + dt.timedelta(days=1), _zip({"m.txt": _calls_text(2021, 0)}))
    staged = lambda: read_stage_text(spark, stage_root, "atracacao", spark.read.parquet(ledger)).count()
    # The first archive is listed twice; its rows still count once.
    archive_intake(spark, _landed(spark, [*old, old[0]]), ledger, stage_root, os.path.join(scratch_dir, "w1"), "run-1")
    assert staged() == 6
    archive_intake(spark, _landed(spark, [*old, new]), ledger, stage_root, os.path.join(scratch_dir, "w2"), "run-2")
    assert staged() == 2
    done = archive_intake(spark, _landed(spark, [*old, new]), ledger, stage_root, os.path.join(scratch_dir, "w3"), "run-3")
    assert done.count() == 0


def test_a_missing_column_is_found_without_data_lines(spark):
    cols = [c for c in BERTHING_RAW if c != "municipio"]
    landed = _landed(spark, [(f"{ROOT}/year=2021/atracacao/downloaded/2021Atracacao.zip", T0,
                              _zip({"m.txt": _calls_text(2021, 0, cols=cols)}))])
    with pytest.raises(ValueError, match="municipio"):
        Ar.require_columns(Ar.archive_lines(Ar.catalog(landed, with_content=True)), BERTHING_RAW)


def test_archive_bytes_are_neither_shuffled_nor_sorted(spark, landed, scratch_dir):
    listed = os.path.join(scratch_dir, "landed")
    landed.write.parquet(listed)
    landed = spark.read.parquet(listed)
    keys = os.path.join(scratch_dir, "keys")
    Ar.listed_once(Ar.catalog(landed)).write.parquet(keys)
    plan = Ar.chosen_lines(landed, spark.read.parquet(keys))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan and "Sort " not in plan


def test_full_refresh_reports_on_the_latest_years(spark, landed, scratch_dir):
    report = full_refresh(spark, landed, scratch_dir, "run-1", dt.date(2024, 2, 5))
    assert report.agg(F.sum("qtd_atracacoes")).first()[0] == 9
    assert os.path.isdir(os.path.join(scratch_dir, "analytics/tempo_espera/year=2024/month=2/day=5"))
    assert read_current(spark, os.path.join(scratch_dir, "stage/carga")).count() == 5
    assert spark.read.parquet(os.path.join(scratch_dir, "intake_ledger")).count() == 3
    # Call ids 100-103 appear in both years' files, so each cargo row pairs with two calls.
    assert read_current(spark, os.path.join(scratch_dir, "dw/cargas_fato")).count() == 10


def test_lines_lose_exactly_one_line_ending(spark):
    text = b"\xef\xbb\xbfa;b\r\nx\r;1\r\n\r\ny;2\n\nz;3"
    landed = _landed(spark, [(f"{ROOT}/year=2021/atracacao/downloaded/2021Atracacao.zip", T0, _zip({"m.txt": text}))])
    lines = Ar.archive_lines(Ar.catalog(landed, with_content=True)).orderBy("line_number").collect()
    assert lines[0]["header"] == "a;b" and lines[0]["line_number"] == 0
    assert [(r["line_number"], r["line"]) for r in lines[1:]] == [(1, "x\r;1"), (2, "y;2"), (3, "z;3")]


def test_members_read_in_place_equal_those_of_whole_archives(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "year=2022", "carga", "downloaded")
    os.makedirs(folder)
    whole = _zip({"a.txt": _cargo_text(3), "b b.txt": _cargo_text(20), "empty.txt": b"", "dir/": b""})
    for name, data in {"2022Carga.zip": whole, "2021 Carga.ZIP": _zip({"c.txt": _calls_text(2021, 4, bom=True, crlf=True)}),
                       "2020Carga.zip": whole[:60], "note.txt": b"x"}.items():  # one is cut off for the test
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    files = Ar.landing_files(spark, scratch_dir)
    place, bytes_ = Ar.lines_in_place(files, batch_rows=4), Ar.archive_lines(files)
    assert rows_of(place.drop("error")) == rows_of(bytes_.drop("error"))
    assert [r["path"][-13:] for r in Ar.unreadable(place).collect()] == ["2020Carga.zip"]
    assert place.where("line_number = 0").rdd.getNumPartitions() == 5  # one task per member, and one for the bad archive
