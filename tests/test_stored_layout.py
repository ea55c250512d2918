"""Stage tables stored by call id and facts stored by berthing year."""

from __future__ import annotations

import pytest

from quayside import runs
from quayside.operators.facts import FACT_CARGO_SQL, fact_cargo
from quayside.plans import yearly_facts as Y
from quayside.schemas import ATRACACAO, CARGA
from quayside.sources.layout import read_by_key, store_by_key
from quayside.sources.published import current_run
from tests.conftest import assert_same_rows, data_dir, duck, rows_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_facts_from_stored_tables_equal_the_sql(spark, scratch_dir, no_broadcast, scale):
    folder = data_dir(scale)
    Y.store_stage(runs.atracacao(spark, folder), runs.carga(spark, folder), scratch_dir)
    calls, cargo = read_by_key(spark, {f"{scratch_dir}/atracacao": ATRACACAO, f"{scratch_dir}/carga": CARGA})
    fact = fact_cargo(cargo, calls)
    assert "SortMergeJoin" in _plan(fact) and "Exchange" not in _plan(fact)
    assert_same_rows(fact, duck(folder), FACT_CARGO_SQL)
    Y.store_facts(spark, scratch_dir)
    assert_same_rows(Y.read_fact(spark, scratch_dir, "cargas_fato"), duck(folder), FACT_CARGO_SQL)


def test_chosen_years_read_only_their_folders(spark, scratch_dir):
    folder = data_dir("sf0.001")
    counts = Y.yearly_facts(spark, runs.atracacao(spark, folder), runs.carga(spark, folder), scratch_dir)
    assert_same_rows(counts, duck(folder), Y.YEARLY_FACTS_SQL)
    for name in Y.FACTS:
        some = Y.read_fact(spark, scratch_dir, name, [2022])
        assert some.inputFiles() and rows_of(some.select(Y.YEAR).distinct()) == {(2022,): 1}
        scan = next(line for line in _plan(some).split("\n") if "FileScan" in line)
        assert "PartitionFilters: [" in scan and "2022" in scan.split("PartitionFilters: ")[1].split("PushedFilters")[0]


def test_a_hot_key_is_left_to_a_shuffled_join(spark, scratch_dir, no_broadcast):
    hot = spark.range(20_000).selectExpr("if(id % 3 = 0, 'hot', cast(id as string)) AS k", "uuid() AS v")
    keys = spark.range(100).selectExpr("cast(id as string) AS k").unionByName(spark.sql("SELECT 'hot' AS k"))
    store_by_key(hot, f"{scratch_dir}/hot", "k", 16)
    store_by_key(keys, f"{scratch_dir}/keys", "k", 16)
    both = {f"{scratch_dir}/hot": hot.schema, f"{scratch_dir}/keys": keys.schema}
    left, right = read_by_key(spark, both)
    rows = [left.join(right, "k")]
    names = ("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "spark.sql.adaptive.skewJoin.skewedPartitionFactor")
    old = [spark.conf.get(n) for n in names]
    try:
        for n, value in zip(names, ("1b", "2")):
            spark.conf.set(n, value)
        left, right = read_by_key(spark, both)
        rows.append(left.join(right, "k"))
    finally:
        for n, value in zip(names, old):
            spark.conf.set(n, value)
    assert ["Exchange" in _plan(df) for df in rows] == [False, True]
    assert rows_of(rows[0]) == rows_of(rows[1])


def test_a_rerun_replaces_a_stored_table_and_empty_tables_are_kept(spark, scratch_dir):
    table, some = f"{scratch_dir}/t", spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    stored = {table: some.schema}
    first = store_by_key(some, table, "k", 4)
    assert rows_of(read_by_key(spark, stored)[0]) == {("a", 1): 1, (None, 2): 1}
    store_by_key(some.limit(0), table, "k", 4)
    assert current_run(spark, table) != first and read_by_key(spark, stored)[0].count() == 0
    with pytest.raises(FileNotFoundError):
        read_by_key(spark, {f"{scratch_dir}/none": some.schema})
