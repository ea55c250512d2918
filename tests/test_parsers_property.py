"""The number and timestamp parsers against plain Python statements of their rules."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from quayside.functions.parsing import parse_decimal_comma, parse_lenient_int, parse_timestamp

SHAPE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
SPACE = " \t\n\x0b\f\r"


def lenient_int(raw: str):
    t = raw.strip(SPACE)
    if not SHAPE.fullmatch(t):
        return None
    v = int(Decimal(t))
    return v if -2**31 <= v < 2**31 else None


def decimal_comma(raw: str):
    t = raw.replace(",", ".").strip(SPACE)
    return float(t) if SHAPE.fullmatch(t) else None


def day_first(raw: str):
    if not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}", raw):
        return None
    try:
        return dt.datetime.strptime(raw, "%d/%m/%Y %H:%M:%S")
    except ValueError:
        return None


def _random_texts(alphabet: str, n: int, seed: int, max_len: int = 9) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(0, max_len))) for _ in range(n)]


def test_number_parsers_follow_their_rules(spark):
    values = _random_texts("0123456789.,+- e", 3000, seed=5) + [
        "2147483647", "2147483648", "-2147483648", "-2147483649", "00000000000000000000000042", "9" * 40]
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    rows = df.select("raw", parse_lenient_int("raw").alias("i"), parse_decimal_comma("raw").alias("d")).collect()
    for r in rows:
        assert r["i"] == lenient_int(r["raw"]), r["raw"]
        want = decimal_comma(r["raw"])
        assert (r["d"] is None and want is None) or abs(r["d"] - want) <= 1e-12 * max(1.0, abs(want)), r["raw"]


def test_timestamp_parser_follows_its_rule(spark):
    rnd = random.Random(9)
    values = []
    for _ in range(2000):
        d, m, y = rnd.randrange(0, 35), rnd.randrange(0, 14), rnd.choice([1999, 2000, 2023, 2024])
        h, mi, s = rnd.randrange(0, 26), rnd.randrange(0, 62), rnd.randrange(0, 62)
        text = f"{d:02d}/{m:02d}/{y} {h:02d}:{mi:02d}:{s:02d}"
        if rnd.random() < 0.1:
            text = " " + text
        if rnd.random() < 0.1:
            text = text.replace("/", "-", 1)
        values.append(text)
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    for r in df.select("raw", parse_timestamp(F.col("raw")).alias("p")).collect():
        assert r["p"] == day_first(r["raw"]), r["raw"]
