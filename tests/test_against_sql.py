"""Every job that SQL can state gives the same rows as that SQL.

The SQL runs in DuckDB over the same tables; rows are compared as multisets,
doubles to six decimal places.  The odd tables add NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from quayside import runs
from quayside.operators import normalize as N
from quayside.plans.yearly_facts import YEARLY_FACTS_SQL
from quayside.streaming import berthing as St
from tests.conftest import assert_same_rows, data_dir, duck

STREAM_CASES = {
    "stream_berthing_intake": St.STREAM_BERTHING_INTAKE_SQL,
    "stream_monthly_totals": St.STREAM_MONTHLY_TOTALS_SQL,
}

SCALES = ("sf0.001", "sf0.01", "odd")


# Current version per call id: for each id, whether its newest version holds
# more than one distinct row, and that row when it holds exactly one.
CURRENT_VERSION_SQL = """
WITH ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY id_atracacao ORDER BY published_at DESC, file_year DESC) AS k
  FROM port_calls),
top AS (SELECT DISTINCT * EXCLUDE (k) FROM ranked WHERE k = 1),
n AS (SELECT id_atracacao, count(*) AS versions FROM top GROUP BY id_atracacao)
SELECT t.*, n.versions > 1 AS conflict FROM top t JOIN n USING (id_atracacao)"""


@pytest.mark.parametrize("scale", SCALES)
def test_current_versions_match_sql(spark, scale):
    folder = data_dir(scale)
    got = runs.call_upsert(spark, folder).collect()
    want = duck(folder).execute(CURRENT_VERSION_SQL).fetchall()
    cols = [c for c in runs.call_upsert(spark, folder).columns]
    want_by_id = {}
    for r in want:
        want_by_id.setdefault(r[0], []).append(r)
    assert len(got) == len(want_by_id)
    for r in got:
        options = want_by_id[r["id_atracacao"]]
        assert r["conflict"] == (len(options) > 1)
        as_tuple = tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v
                         for v in (r[c] for c in cols))
        assert as_tuple in {tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v
                                  for v in o) for o in options}


WAITS_PER_GROUP_SQL = f"""
WITH {N.STAGED_CALLS_SQL}
SELECT cod_uf, strftime(dt_atracacao, '%Y') AS ano_atual, strftime(dt_atracacao, '%m') AS mes_atual,
       list(tempo_espera_atracacao ORDER BY tempo_espera_atracacao) AS waits
FROM atracacao
WHERE tempo_espera_atracacao IS NOT NULL AND year(dt_atracacao) IN (2021, 2022, 2023)
GROUP BY ALL"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_bounds_on_data(spark, scale):
    import math

    folder = data_dir(scale)
    groups = {(r[0], r[1], r[2]): r[3] for r in duck(folder).execute(WAITS_PER_GROUP_SQL).fetchall()}
    got = runs.wait_time_quantiles(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r["cod_uf"], r["ano_atual"], r["mes_atual"])]
        n = len(values)
        assert r["n"] == n
        for est, p in ((r["median_wait"], 0.5), (r["p90_wait"], 0.9)):
            if n < 100:
                assert abs(values[max(math.ceil(p * n), 1) - 1] - est) < 1e-9
            else:
                ranks = [i + 1 for i, v in enumerate(values) if abs(v - est) < 1e-9]
                assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_streams_match_sql(spark, scale, scratch_dir):
    import os

    from pyspark.sql import functions as F

    from quayside.sources.tables import port_calls

    folder = data_dir(scale)
    feed = port_calls(spark, folder)
    landing = os.path.join(scratch_dir, "landing")
    sink, totals = os.path.join(scratch_dir, "typed"), os.path.join(scratch_dir, "totals")
    pubs = [r[0] for r in feed.select("published_at").distinct().orderBy("published_at").collect()]
    for i, pub in enumerate(pubs):
        feed.where(F.col("published_at") == pub).write.parquet(os.path.join(landing, f"arrival={i}"))
        St.start_typed_intake(spark, landing + "/*", sink, os.path.join(scratch_dir, "c1")).awaitTermination()
        St.start_monthly_totals(spark, landing + "/*", totals, os.path.join(scratch_dir, "c2")).awaitTermination()
    con = duck(folder)
    assert_same_rows(spark.read.parquet(sink), con, STREAM_CASES["stream_berthing_intake"])
    assert_same_rows(spark.read.parquet(totals), con, STREAM_CASES["stream_monthly_totals"])
