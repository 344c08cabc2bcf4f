"""Streaming ingest of landing CSV files into the raw (bronze) tables.

Each feed is a Structured Streaming query over a file glob:

* the schema is all text, pinned from the header of the landing files (no type
  inference, which would turn ``'12.6'`` into a number);
* ``enforceSchema=false`` makes every file's header be checked against the
  pinned columns, so a file whose header is swapped or widened fails the run
  instead of being silently bound by position;
* fields keep their exact text (no trimming); an empty field is NULL and a
  quoted empty field is the empty string;
  quoting follows RFC 4180 (a doubled quote inside a quoted field);
* ``_ingest_ts`` (one value per micro-batch) and ``_source_file`` (bare file
  name) are added;
* a line with more or fewer fields than the header goes, whole, to a table of
  malformed lines beside the raw table, written by a query of its own;
* the file-sink output is the raw table, and the checkpoint's source log is
  the record of files taken: a file is read exactly once, and a file later
  rewritten under the same name is not read again;
* ``trigger(availableNow=True)`` drains the backlog and stops, so a refresh is
  a re-runnable batch job; ``trigger(processingTime=...)`` keeps it resident.

Files are read line-oriented (``multiLine=false``), so large files are split
across tasks.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.session import checkpointed
from strata.sources.raw import (FEED_GLOBS, INGEST_TS, RAW_COLUMNS, RAW_TABLES, SOURCE_FILE, malformed_path,
                                path_exists, raw_path, read_raw)

# Reader options shared by header pinning and the stream.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "false",
    "quote": '"',
    "escape": '"',
    # An unquoted empty field is NULL; a quoted empty field ("") is the empty
    # string. Spark maps a field to NULL when it equals ``nullValue``, so the
    # null marker is set to a character that never occurs in text fields,
    # which leaves unquoted empty fields NULL and keeps quoted ones as ''.
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Keep the record of taken files for ten years, so a file that is rewritten
# long after it was ingested is still recognised as taken.
SEEN_FILE_RETENTION = "3650d"

# The column in which Spark's CSV reader keeps a line that doesn't fit the schema.
MALFORMED = "_corrupt_record"


def feed_glob(landing_root: str, feed: str) -> str:
    return f"{landing_root.rstrip('/')}/{FEED_GLOBS[feed]}"


def feed_location(landing_root: str, feed: str) -> tuple[str, str]:
    """Folder and file-name pattern of a feed. Reading the folder with a name
    filter lists it once on the driver, where a glob over many files would
    start a listing job with one task per matched file."""
    folder, pattern = FEED_GLOBS[feed].rsplit("/", 1)
    return f"{landing_root.rstrip('/')}/{folder}", pattern


def pin_header_schema(spark: SparkSession, folder: str, pattern: str,
                      expected: list[str] | None = None) -> T.StructType:
    """All-text schema named after the landing files' header.

    The header is read from the first matching file (file names listed once
    on the driver); the stream then checks every file's header against it.
    When ``expected`` is given the header must hold exactly those columns
    (compared without regard to case, as Spark resolves names), else the run
    fails before anything is ingested.
    """
    files = matching_files(spark, folder, pattern)
    if not files:
        raise FileNotFoundError(f"no landing file matches {folder}/{pattern}")
    header = (spark.read.options(**CSV_OPTIONS).option("inferSchema", "false")
              .csv(files[0]).columns)
    if expected is not None and [c.lower() for c in header] != [c.lower() for c in expected]:
        raise ValueError(f"landing header {header} does not match expected columns {expected}")
    return T.StructType([T.StructField(c, T.StringType()) for c in header])


def feed_stream(spark: SparkSession, folder: str, pattern: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of the files in ``folder`` whose names match
    ``pattern``, with the ingest columns added. ``_corrupt_record`` holds the
    text of malformed lines and is null for others."""
    reader = (spark.readStream.schema(T.StructType([*schema, T.StructField(MALFORMED, T.StringType())])).options(**CSV_OPTIONS)
              .option("enforceSchema", "false")
              .option("pathGlobFilter", pattern)
              .option("maxFileAge", SEEN_FILE_RETENTION))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.csv(folder)
    return stream.select("*", F.current_timestamp().alias(INGEST_TS),
                         F.col("_metadata.file_name").alias(SOURCE_FILE))


def feed_lines_stream(spark: SparkSession, folder: str, pattern: str, width: int) -> DataFrame:
    """Like :func:`feed_stream`, but with headers as ordinary rows and fields by
    position, in columns ``_0``, ``_1`` and so on. :func:`bind_by_header` turns them into columns."""
    fields = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(width)] + [T.StructField(MALFORMED, T.StringType())])
    stream = (spark.readStream.schema(fields).options(**CSV_OPTIONS).option("header", "false")
              .option("pathGlobFilter", pattern).option("maxFileAge", SEEN_FILE_RETENTION).csv(folder))
    return stream.select("*", F.current_timestamp().alias(INGEST_TS), F.col("_metadata.file_name").alias(SOURCE_FILE))


def bind_by_header(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Give the fields of each file the names that its own header has for them.

    Files may have their columns in any order. A file whose header lacks one of
    ``columns`` or has another one fails the run, before anything is written.
    A line that repeats the header counts as one.
    """
    names = [c.lower() for c in columns]
    fields = F.array(*[F.col(f"_{i}") for i in range(len(columns))])
    header = F.transform(fields, F.lower)
    is_header = F.array_sort(header).eqNullSafe(F.array(*map(F.lit, sorted(names)))) & F.col(MALFORMED).isNull()
    orders = checkpointed(rows.groupBy(SOURCE_FILE).agg(F.min(F.when(is_header, header)).alias("_order")))
    wrong = [r[0] for r in orders.where("_order is null").select(SOURCE_FILE).limit(5).collect()]
    if wrong:
        raise ValueError(f"the header of {', '.join(wrong)} does not have the columns {columns}")
    # One row for each file: lines need not be shuffled, and a large file is not left to one task.
    return (rows.where(~is_header).join(F.broadcast(orders), SOURCE_FILE)
            .select(*[F.element_at(fields, F.array_position("_order", name).cast("int")).alias(column)
                      for name, column in zip(names, columns)], MALFORMED, INGEST_TS, SOURCE_FILE))


def ingest_feed(spark: SparkSession, landing_root: str, feed: str, raw_root: str,
                checkpoint: str, trigger: dict | None = None,
                max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the ingest of one feed into ``<raw_root>/<feed>.parquet``, and of
    its malformed lines (``raw_line``, and the ``fields`` read from it) into ``<raw_root>/<feed>_malformed.parquet``.

    ``trigger`` defaults to ``{"availableNow": True}``; pass
    ``{"processingTime": "1 hour"}`` for a resident query.
    """
    folder, pattern = feed_location(landing_root, feed)
    schema = pin_header_schema(spark, folder, pattern, RAW_COLUMNS[feed])
    stream = feed_stream(spark, folder, pattern, schema, max_files_per_trigger)
    good = stream.where(F.col(MALFORMED).isNull()).drop(MALFORMED)
    bad = stream.where(F.col(MALFORMED).isNotNull()).select(
        F.col(MALFORMED).alias("raw_line"), F.array(*schema.names).alias("fields"), INGEST_TS, SOURCE_FILE)
    return [(rows.writeStream.format("parquet")
             .option("checkpointLocation", progress)
             .option("path", path)
             .outputMode("append")
             .queryName(name)
             .trigger(**(trigger or {"availableNow": True}))
             .start())
            for rows, progress, path, name in (
                (good, checkpoint, raw_path(raw_root, feed), f"ingest_{feed}"),
                (bad, f"{checkpoint}_malformed", malformed_path(raw_root, feed), f"malformed_{feed}"))]


def ingest_until_drained(spark: SparkSession, landing_root: str, feed: str, raw_root: str,
                         checkpoint: str) -> None:
    """Ingest every landing file not yet taken, then stop."""
    for query in ingest_feed(spark, landing_root, feed, raw_root, checkpoint):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def refresh_bronze(spark: SparkSession, landing_root: str, wh, feeds: list[str] | None = None) -> None:
    """Drain the landing backlog of every feed into the warehouse's raw layer.

    Feeds whose landing folder holds no matching file are skipped.
    """
    for feed in feeds or RAW_TABLES:
        if not matching_files(spark, *feed_location(landing_root, feed)):
            continue
        ingest_until_drained(spark, landing_root, feed, wh.bronze_root, wh.checkpoint_dir(f"bronze_{feed}"))


def start_scheduled_refresh(spark: SparkSession, landing_root: str, wh,
                            interval: str = "1 hour", feeds: list[str] | None = None) -> list[StreamingQuery]:
    """Start resident ingest queries that pick up new landing files on a fixed
    schedule (the first trigger runs at once). They share the progress records
    of :func:`refresh_bronze`, so both can be used on the same warehouse, but
    never at the same time."""
    queries = []
    for feed in feeds or RAW_TABLES:
        if not matching_files(spark, *feed_location(landing_root, feed)):
            continue
        queries.extend(ingest_feed(spark, landing_root, feed, wh.bronze_root,
                                   wh.checkpoint_dir(f"bronze_{feed}"),
                                   trigger={"processingTime": interval}))
    return queries


def await_first_batch(queries: list[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Return once every query has committed its first batch."""
    for query in queries:
        while query.lastProgress is None:
            if query.exception() is not None:
                raise query.exception()
            time.sleep(poll_seconds)


def malformed_lines(spark: SparkSession, raw_root: str) -> DataFrame:
    """Malformed lines of all feeds, each with the rows that its file did load."""
    parts = [spark.createDataFrame([], f"feed string, {SOURCE_FILE} string, raw_line string, good_rows long")]
    for feed in RAW_TABLES:
        if not path_exists(spark, malformed_path(raw_root, feed)):
            continue
        bad = spark.read.schema(f"raw_line string, {SOURCE_FILE} string").parquet(malformed_path(raw_root, feed))
        good = read_raw(spark, raw_root, feed).groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("good_rows"))
        parts.append(bad.join(good, SOURCE_FILE, "left").select(
            F.lit(feed).alias("feed"), SOURCE_FILE, "raw_line", F.coalesce("good_rows", F.lit(0)).alias("good_rows")))
    return reduce(DataFrame.unionByName, parts)


def matching_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Paths of the files in ``folder`` whose names match ``pattern``, sorted."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{pattern}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    if found is None:
        return []
    return sorted(str(st.getPath().toString()) for st in found if st.isFile())
