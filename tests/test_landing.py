"""The landing-zone refresh equals a full rebuild after every landing."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from quayside.operators.facts import fact_cargo
from quayside.operators.normalize import normalize_berthing, normalize_cargo
from quayside.plans.landing import current_loads, new_versions, read_table, refresh
from quayside.schemas import BERTHING_RAW, CARGO_RAW
from quayside.sources import archives as Ar
from tests.conftest import rows_of
from tests.test_archives import _zip


def _text(columns, rows) -> bytes:
    return "\n".join([";".join(columns)] + [";".join(r.get(c, "") for c in columns) for r in rows]).encode()


def _archive(rng, dataset, ids):
    """An archive of made-up rows with some of the given call ids, repeats and rows without one."""
    picked = [rng.choice([*ids, ""]) for _ in range(rng.randrange(8))]
    if dataset == "carga":
        return _zip({"c.txt": _text(CARGO_RAW, [{"id_carga": str(rng.randrange(9)), "id_atracacao": i, "teu": "1"} for i in picked])})
    return _zip({"a.txt": _text(BERTHING_RAW, [{"id_atracacao": i, "cd_tup": f"ZZ{rng.randrange(5)}"} for i in picked])})


def _land(folder, name, data, clock):
    dataset = "carga" if "Carga" in name else "atracacao"
    file = os.path.join(folder, f"year={name[:4]}", dataset, "downloaded", name)
    os.makedirs(os.path.dirname(file), exist_ok=True)
    with open(file, "wb") as f:
        f.write(data)
    os.utime(file, (clock, clock))


def _rebuilt(spark, landing):
    """The cargo fact from all archives as they lie in the landing folder."""
    def raw(dataset):
        lines = Ar.archive_lines(Ar.catalog(Ar.landing_files(spark, landing), True).where(F.col("dataset") == dataset))
        return Ar.parse_members(Ar.data_lines(lines), Ar.DATASET_COLUMNS[dataset], 30)
    return rows_of(fact_cargo(normalize_cargo(raw("carga")), normalize_berthing(raw("atracacao"))))


def test_every_landing_equals_a_full_rebuild(spark, scratch_dir):
    rng, ids = random.Random(5), [str(i) for i in range(12)]
    landing, lake = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "lake")
    work = lambda n=iter(range(99)): os.path.join(scratch_dir, f"work{next(n)}")
    landings = [["2021Carga.zip"], ["2021Atracacao.zip", "2022Atracacao.zip", "2022CARGA.ZIP"], ["2021Atracacao.zip"],
                ["2022Atracacao.zip", "2021Carga.zip"]]
    for clock, names in enumerate(landings, 1_700_000_000):
        for name in names:
            _land(landing, name, _archive(rng, "carga" if "C" in name[4] else "atracacao", ids), clock)
        assert rows_of(refresh(spark, landing, lake, work())) == _rebuilt(spark, landing)

    whole, loads = _rebuilt(spark, landing), os.listdir(os.path.join(lake, "_loads"))
    refresh(spark, landing, lake, work())
    assert os.listdir(os.path.join(lake, "_loads")) == loads  # nothing new: nothing loaded

    _land(landing, "2022Atracacao.zip", b"PK cut off", 1_800_000_000)  # a truncated upload, made up for the test
    assert rows_of(refresh(spark, landing, lake, work())) == whole
    _land(landing, "2022Atracacao.zip", _zip({"a.txt": _text(BERTHING_RAW, [])}), 1_800_000_001)
    assert rows_of(refresh(spark, landing, lake, work())) == _rebuilt(spark, landing)
    only_2021 = Ar.catalog(Ar.landing_files(spark, landing)).where("year = 2021 AND dataset = 'atracacao'").first()["path"]
    assert read_table(spark, lake, "atracacao").count() == Ar.data_lines(Ar.archive_lines(
        Ar.landing_files(spark, landing, [only_2021]))).count()


def test_only_chosen_years_and_cargo_of_changed_calls_are_loaded(spark, scratch_dir):
    landing, lake = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "lake")
    calls = lambda *ids: _zip({"a.txt": _text(BERTHING_RAW, [{"id_atracacao": i, "cd_tup": "ZZAAA"} for i in ids])})
    cargo = lambda *ids: _zip({"c.txt": _text(CARGO_RAW, [{"id_carga": i, "id_atracacao": i} for i in ids])})
    _land(landing, "2021Carga.zip", cargo("1", "2"), 1)
    _land(landing, "2022Carga.zip", cargo("3", ""), 1)
    _land(landing, "2022Atracacao.zip", calls("3"), 1)
    assert refresh(spark, landing, lake, os.path.join(scratch_dir, "w1"), years=[2021]).count() == 2
    assert len(new_versions(spark, landing, current_loads(spark, lake))) == 2
    refresh(spark, landing, lake, os.path.join(scratch_dir, "w2"))
    before = current_loads(spark, lake)
    _land(landing, "2022Atracacao.zip", calls("3", "3"), 2)
    fact = refresh(spark, landing, lake, os.path.join(scratch_dir, "w3"))
    assert sorted((r["id_carga"] or "", r["cod_porto_atracacao"] or "") for r in fact.collect()) == [
        ("", ""), ("1", ""), ("2", ""), ("3", "ZZAAA"), ("3", "ZZAAA")]
    rewritten = {key for key, load in current_loads(spark, lake).items() if load != before.get(key)}
    assert {(table, path.rsplit("/", 1)[1]) for table, path in rewritten} == {
        ("atracacao", "2022Atracacao.zip"), ("cargas_fato", "2022Carga.zip")}
