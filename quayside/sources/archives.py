"""Landed yearly archives: catalogue, process-once intake and ZIP expansion.

The landing zone is read as a ``binaryFile`` listing (path, modificationTime,
length, content).  Paths are laid out ``<root>/year=Y/<dataset>/<state>/<file>``
where state is ``downloaded`` until an archive is processed.  The catalogue
and routing never touch ``content``, so the scan prunes it; only expansion
reads the bytes inside executor tasks: whole archives that a table holds, or single
members of archives that lie in a folder.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.schemas import BERTHING_RAW, CARGO_RAW

# Datasets the loads route, and the raw columns each must carry.
DATASET_COLUMNS = {"atracacao": BERTHING_RAW, "carga": CARGO_RAW}
VERSION_KEYS = ["path", "modificationTime"]

LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("member", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("error", T.StringType()),
])


def _base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def _state(path: Column) -> Column:
    return F.regexp_extract(path, r"/([^/]*)/[^/]*$", 1)


def path_dataset(path: Column) -> Column:
    """Dataset of an archive path: its lower-cased base name less the year and ``.zip``."""
    return F.regexp_replace(F.regexp_replace(F.lower(_base_name(path)), r"^.{0,4}", ""), r"\.zip$", "")


def path_year(path: Column) -> Column:
    """Year of an archive path: the first four characters of its base name, when digits."""
    head = F.substring(F.lower(_base_name(path)), 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))


def landing_files(spark: SparkSession, folder: str, paths: Sequence[str] | None = None) -> DataFrame:
    """The ZIP files under a landing folder, or only those at ``paths``: path, modificationTime, length, content.

    Spark opens a file only where ``content`` is used, so listing and choosing
    archives reads none; naming the ``paths`` keeps the others closed."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.[zZ][iI][pP]")
    return files.load(folder if paths is None else [re.sub(r"([\\{}\[\]*?^])", r"\\\1", p) for p in paths])


def catalog(landed: DataFrame, with_content: bool = False) -> DataFrame:
    """Archive versions awaiting extraction, with year, dataset, file name and processed key.

    Keeps objects whose state segment is ``downloaded`` and whose lower-cased
    base name ends in ``.zip``; each republished version is its own row.
    ``content`` is carried along only when asked for."""
    path = F.col("path")
    name = F.lower(_base_name(path))
    listed = landed.select(
        "path", "modificationTime", "length",
        name.alias("file_name"),
        path_year(path).alias("year"),
        path_dataset(path).alias("dataset"),
        F.concat(F.regexp_extract(path, r"^(.*)/[^/]*/[^/]*$", 1), F.lit("/processed/"), _base_name(path))
        .alias("processed_key"),
        _state(path).alias("_state"),
        *([F.col("content")] if with_content else []),
    )
    return listed.where((F.col("_state") == "downloaded") & F.col("file_name").endswith(".zip")).drop("_state")


def route_datasets(catalogued: DataFrame, datasets: Sequence[str] = tuple(DATASET_COLUMNS)) -> DataFrame:
    """Versions of the routed datasets with the table each loads: path, modificationTime,
    year, target_table.  Other datasets get no row, whatever their content."""
    return catalogued.where(F.col("dataset").isin(list(datasets))).select(
        "path", "modificationTime", "year", F.col("dataset").alias("target_table")
    )


def pending(catalogued: DataFrame, ledger: DataFrame) -> DataFrame:
    """Catalogued versions with no ledger entry of the same path, time and length.

    A republished archive (same path, later time) is pending again; ledger
    rows for vanished objects or recorded twice change nothing."""
    seen = ledger.select(
        F.col("path").alias("_p"), F.col("modificationTime").alias("_t"), F.col("length").alias("_l")
    ).distinct()
    return catalogued.join(
        seen,
        (F.col("path") == F.col("_p")) & (F.col("modificationTime") == F.col("_t"))
        & (F.col("length") == F.col("_l")),
        "left_anti",
    )


def listed_once(catalogued: DataFrame) -> DataFrame:
    """Catalogued versions without repeats, and how many ``copies`` of each are listed."""
    return catalogued.groupBy("path", "modificationTime", "length", "year", "dataset").agg(F.count("*").alias("copies"))


def latest_per_path(versions: DataFrame) -> DataFrame:
    """The latest version of each path.  Versions per path are a handful, so the max
    is a small aggregate joined back."""
    latest = versions.groupBy(F.col("path").alias("_p")).agg(F.max("modificationTime").alias("_t"))
    return versions.join(
        latest, (F.col("path") == F.col("_p")) & (F.col("modificationTime") == F.col("_t")), "left_semi"
    )


def _readers(batch_rows: int):
    """Build the executor-side archive readers.

    Everything they need is imported inside, so executors need only the Python
    standard library and pyarrow.  Members are read as streams and given out in
    Arrow batches of at most ``batch_rows`` rows: a row with line_number 0 holds a
    member's header, and one with ``error`` names what could not be read."""

    def member_rows(path, mtime, name, lines):
        header, n = None, 0
        for raw in lines:
            if raw.endswith(b"\r\n"):
                raw = raw[:-2]
            elif raw.endswith(b"\n"):
                raw = raw[:-1]
            line = raw.decode("utf-8", errors="replace")
            if header is None:
                header = line[1:] if line.startswith("\ufeff") else line
                yield path, mtime, name, header, 0, None, None
            elif line:
                n += 1
                yield path, mtime, name, header, n, line, None
        if header is None:
            yield path, mtime, name, "", 0, None, None

    def in_batches(rows):
        from itertools import batched

        import pyarrow as pa

        names = ["path", "modificationTime", "member", "header", "line_number", "line", "error"]
        types = [pa.string(), pa.timestamp("us", tz="UTC"), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
        for part in batched(rows, batch_rows):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names=names)

    def opened(path):
        from urllib.parse import quote

        from pyarrow import fs

        if path.startswith("file:") or "://" not in path:
            return fs.LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
        system, name = fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))
        return system.open_input_file(name)

    def whole_archives(batches):
        """Archives whose bytes are given; each is checked whole before any of its rows is."""
        import io
        import zipfile

        def rows():
            for batch in batches:
                cols = batch.to_pydict()
                for path, mtime, content in zip(cols["path"], cols["modificationTime"], cols["content"]):
                    try:
                        archive = zipfile.ZipFile(io.BytesIO(content))
                        broken = archive.testzip()
                        if broken is not None:
                            raise zipfile.BadZipFile(f"bad checksum in member {broken}")
                    except Exception as exc:
                        yield path, mtime, None, None, None, None, f"{type(exc).__name__}: {exc}"
                        continue
                    for info in archive.infolist():
                        if not info.is_dir():
                            with archive.open(info) as lines:
                                yield from member_rows(path, mtime, info.filename, lines)

        return in_batches(rows())

    def directories(batches):
        """The members of archives, found without reading them; or why there are none."""
        import zipfile

        import pyarrow as pa

        for batch in batches:
            out = []
            for row in batch.to_pylist():
                try:
                    with opened(row["path"]) as file:
                        out += [{**row, "place": i, "error": None} for i, x in enumerate(zipfile.ZipFile(file).infolist()) if not x.is_dir()]
                except Exception as exc:
                    out.append({**row, "place": None, "error": f"{type(exc).__name__}: {exc}"})
            yield pa.RecordBatch.from_pylist(out, pa.schema([*batch.schema, ("place", pa.int64()), ("error", pa.string())]))

    def single_members(batches):
        """Members by their place in archives that are opened where they lie."""
        import zipfile

        def rows():
            for row in (r for batch in batches for r in batch.to_pylist()):
                path, mtime, error = row["path"], row["modificationTime"], row["error"]
                if error is None:
                    try:
                        with opened(path) as file:
                            archive = zipfile.ZipFile(file)
                            info = archive.infolist()[row["place"]]
                            with archive.open(info) as lines:
                                yield from member_rows(path, mtime, info.filename, lines)
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                if error is not None:
                    yield path, mtime, None, None, None, None, error

        return in_batches(rows())

    return whole_archives, directories, single_members


def archive_lines(versions: DataFrame, batch_rows: int = 8192) -> DataFrame:
    """Expand archive versions (with ``content``) into member rows and text lines.

    Output follows ``LINES_SCHEMA``: a line_number 0 row per member holding its
    header, then one row per non-empty data line numbered from 1, and one row
    with ``error`` for each unreadable archive.  An archive is one unit of work;
    archives spread over the scan's tasks.  Input batches reaching Python are capped
    in bytes by ``spark.sql.execution.arrow.maxBytesPerBatch`` (64 MB by default), and
    output batches hold at most ``batch_rows`` lines."""
    src = versions.select("path", "modificationTime", "content")
    return src.mapInArrow(_readers(batch_rows)[0], LINES_SCHEMA)


def lines_in_place(versions: DataFrame, batch_rows: int = 8192) -> DataFrame:
    """``archive_lines`` of archives that tasks open by their ``path``, one member at a time.

    No archive is held in memory or sent to a task: its directory is read first, and
    every member is then a task of its own.  Paths may be local to a folder that all
    executors share, or on storage that ``pyarrow.fs`` opens (S3, HDFS, GCS).  A
    damaged member is noticed only where it breaks, so lines of an archive that also has
    an ``error`` row may be there and should be left out."""
    _, directories, single_members = _readers(batch_rows)
    found = versions.select("path", "modificationTime").mapInArrow(
        directories, "path string, modificationTime timestamp, place long, error string")
    members = found.collect()
    spark = versions.sparkSession
    return (spark.createDataFrame(members, found.schema).repartition(max(len(members), 1))
            .mapInArrow(single_members, LINES_SCHEMA))


def chosen_lines(landed: DataFrame, versions: DataFrame) -> DataFrame:
    """Lines of the chosen ``versions`` (as ``listed_once`` gives them) of the landed archives.

    Only the versions' keys are sent to the scan, so archive bytes are expanded
    where they are read.  A version listed several times is expanded once per
    copy, and the equal lines are then made one."""
    def lines_of(some: DataFrame) -> DataFrame:
        return archive_lines(landed.join(some.select(*VERSION_KEYS), VERSION_KEYS, "left_semi"))

    lines = lines_of(versions.where("copies = 1"))
    repeated = versions.where("copies > 1")
    return lines if repeated.isEmpty() else lines.unionByName(lines_of(repeated).distinct())


def data_lines(lines: DataFrame) -> DataFrame:
    """Only the data lines: path, modificationTime, member, header, line_number, line."""
    return lines.where(F.col("error").isNull() & (F.col("line_number") >= 1)).select(
        "path", "modificationTime", "member", "header", "line_number", "line")


def unreadable(lines: DataFrame) -> DataFrame:
    """Archives that could not be read: path, modificationTime, error."""
    return lines.where(F.col("error").isNotNull()).select("path", "modificationTime", "error")


def header_names(header: Column) -> Column:
    """Column names of a header line: split on ``;`` with quotes removed, not trimmed."""
    return F.transform(F.split(header, ";"), lambda x: F.regexp_replace(x, '"', ""))


def header_drift(lines: DataFrame, expected: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Per member of the routed datasets: expected names missing, unexpected names
    present and whether the shared names keep the expected relative order."""
    expected = expected or DATASET_COLUMNS
    members = lines.where(F.col("line_number") == 0).select(
        "path", "modificationTime", "member", header_names(F.col("header")).alias("names"),
        path_dataset(F.col("path")).alias("dataset"),
    )
    exp = F.lit(None).cast("array<string>")
    for ds, cols in expected.items():
        exp = F.when(F.col("dataset") == ds, F.array(*[F.lit(c) for c in cols])).otherwise(exp)
    members = members.withColumn("expected", exp).where(F.col("expected").isNotNull())
    names, want = F.col("names"), F.col("expected")
    return members.select(
        "path", "modificationTime", "member",
        F.filter(want, lambda x: ~F.array_contains(names, x)).alias("missing"),
        F.filter(names, lambda x: ~F.array_contains(want, x)).alias("extra"),
        (F.filter(names, lambda x: F.array_contains(want, x))
         == F.filter(want, lambda x: F.array_contains(names, x))).alias("same_order"),
    )


def require_columns(lines: DataFrame, columns: Sequence[str]) -> None:
    """Raise an error naming a column that a member's header lacks, even if the member has no data lines."""
    lacking = F.filter(F.array(*map(F.lit, columns)), lambda c: ~F.array_contains(header_names(F.col("header")), c))
    bad = lines.where((F.col("line_number") == 0) & (F.col("header") != "")).select(
        "path", "member", lacking.alias("lacking")).where(F.size("lacking") > 0).first()
    if bad:
        raise ValueError(f"archive member lacks column {bad['lacking'][0]}: {bad['path']} {bad['member']}")


def parse_members(lines: DataFrame, columns: Sequence[str], width: int) -> DataFrame:
    """Parse ``;``-separated data lines into string columns matched by header name.

    Each line is split by the CSV parser (``"`` quotes a field, an empty field is
    NULL) and each wanted column is taken from the position its name has in
    that member's header, so members may order columns differently.  Extra
    columns are ignored; a member lacking a wanted column fails the job with
    an error naming the column.  ``width`` is at least the widest header."""
    schema = ", ".join(f"c{i} string" for i in range(width))
    fields = F.from_csv(F.col("line"), schema, {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    values = F.array(*[fields[f"c{i}"] for i in range(width)])
    parsed = lines.select("*", header_names(F.col("header")).alias("_names"), values.alias("_values"))
    out = []
    for c in columns:
        pos = F.array_position(F.col("_names"), F.lit(c))
        out.append(
            F.when(pos > 0, F.element_at(F.col("_values"), pos.cast("int")))
            .otherwise(F.raise_error(F.concat(F.lit(f"archive member lacks column {c}: "),
                                              F.col("path"), F.lit(" "), F.col("member"))))
            .cast("string").alias(c)
        )
    return parsed.select(*out, "path", "modificationTime", "member")


def widest_header(lines: DataFrame) -> int:
    """Number of fields in the widest member header (one small aggregate)."""
    row = lines.where(F.col("line_number") == 0).agg(F.max(F.size(header_names(F.col("header"))))).first()
    return int(row[0] or 1)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over landed_archives and intake_ledger.

_NAME_SQL = "lower(regexp_extract(path, '([^/]*)$', 1))"
_CATALOG_CTE_SQL = f"""
catalogued AS (
  SELECT path, timezone('UTC', modificationTime) AS modificationTime, length, {_NAME_SQL} AS file_name,
         CASE WHEN regexp_full_match(substr({_NAME_SQL}, 1, 4), '[0-9]{{4}}')
              THEN CAST(substr({_NAME_SQL}, 1, 4) AS INTEGER) END AS year,
         regexp_replace(substr({_NAME_SQL}, 5), '\\.zip$', '') AS dataset,
         regexp_extract(path, '^(.*)/[^/]*/[^/]*$', 1) || '/processed/' || regexp_extract(path, '([^/]*)$', 1)
           AS processed_key
  FROM landed_archives
  WHERE regexp_extract(path, '/([^/]*)/[^/]*$', 1) = 'downloaded' AND ends_with({_NAME_SQL}, '.zip'))"""

ARCHIVE_CATALOG_SQL = f"WITH {_CATALOG_CTE_SQL}\nSELECT * FROM catalogued"

DATASET_ROUTING_SQL = f"""
WITH {_CATALOG_CTE_SQL}
SELECT path, modificationTime, year, dataset AS target_table FROM catalogued WHERE dataset IN ('atracacao', 'carga')"""

INCREMENTAL_INTAKE_SQL = f"""
WITH {_CATALOG_CTE_SQL}
SELECT path, modificationTime, length, year, dataset FROM catalogued c
WHERE NOT EXISTS (SELECT 1 FROM intake_ledger l WHERE l.path = c.path
                  AND timezone('UTC', l.modificationTime) = c.modificationTime AND l.length = c.length)"""
