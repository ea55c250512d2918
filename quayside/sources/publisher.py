"""The publisher's yearly text files as they come: own headers, either separator.

Files lie under ``<folder>/<year folder>/<dataset>/``.  Files whose header and
separator agree are read in one scan, so the number of scans is that of the
layouts the publisher has used, not that of the files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.published import matching
from quayside.sources.sinks import run_together

#: Fields may be quoted, and a quote inside a quoted field is doubled.
TEXT_OPTIONS = {"header": True, "quote": '"', "escape": '"'}


def text_files(spark: SparkSession, folder: str, dataset: str, years: Sequence[int] | None = None) -> list[str]:
    """Paths of a dataset's files, of all years or of the folders ``year=Y`` of chosen ones."""
    year = "*" if years is None else "{" + ",".join(f"year={int(y)}" for y in years) + "}"
    found = matching(spark, f"{folder.rstrip('/')}/{year}/{dataset}/*")
    return [f for f in found if not f.rsplit("/", 1)[1].startswith(("_", "."))]


def _layout(spark: SparkSession, file: str, headers: Sequence[str], separators: Sequence[str],
            encoding: str) -> tuple[str, tuple[str, ...]]:
    """The file's separator, the one that makes most of ``headers`` appear, and its column names.

    Only the file's first line is read."""
    def names(sep: str) -> tuple[str, ...]:
        return tuple(spark.read.options(sep=sep, encoding=encoding, **TEXT_OPTIONS).csv(file).columns)

    sep, found = max(((s, names(s)) for s in separators), key=lambda x: len(set(x[1]) & set(headers)))
    missing = [h for h in headers if h not in found]
    if missing:
        raise ValueError(f"{file} lacks column {missing[0]}")
    return sep, found


def publisher_rows(spark: SparkSession, files: Sequence[str], headers: Mapping[str, str],
                   separators: Sequence[str] = (";", ","), encoding: str = "UTF-8") -> DataFrame:
    """Rows of text files as raw string columns, each taken from the column with exactly its header.

    ``headers`` gives the header of every raw column.  Columns may stand in any order
    and unknown ones are ignored; a missing one is an error naming it and the file.
    Values stay as written, but empty ones are NULL.  Without files there are no rows."""
    layouts = run_together({f: (lambda f=f: _layout(spark, f, list(headers.values()), separators, encoding)) for f in files})
    alike: dict[tuple, list[str]] = {}
    for file, layout in layouts.items():
        alike.setdefault(layout, []).append(file)

    def scan(sep: str, names: tuple[str, ...], paths: list[str]) -> DataFrame:
        schema = ", ".join(f"c{i} string" for i in range(len(names)))
        rows = spark.read.schema(schema).options(sep=sep, encoding=encoding, **TEXT_OPTIONS).csv(paths)
        return rows.select(*[F.nullif(F.col(f"c{names.index(h)}"), F.lit("")).alias(raw) for raw, h in headers.items()])

    if not alike:
        return spark.createDataFrame([], ", ".join(f"{raw} string" for raw in headers))
    return reduce(DataFrame.unionByName, [scan(*layout, paths) for layout, paths in alike.items()])
