"""Structured Streaming jobs over the raw layer.

Each job reads a raw table as a file stream (new parquet files as they land
in the raw folder), applies the typed-load rules and keeps its result table
current. All of them record progress in a checkpoint folder, so a stopped
job restarts where it stopped without losing or repeating rows:

* append jobs (typed sales, late-line alerts) write through the file sink,
  whose commit log makes each micro-batch's files visible exactly once;
* merged customers, the sales fact, first deliveries and feed silences are
  changed batch by batch in a table store, which commits a batch's number with its rows;
* keyed result tables (daily revenue, hourly ingest volume) are maintained with ``foreachBatch``: each batch publishes a complete new
  table version with the batch's keys replaced, which is idempotent, so a
  batch replayed after a failure leaves the same table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from strata.functions.parse import utc_date
from strata.plans import incremental, refresh, silver
from strata.plans.snapshots import TableStore, commit_batches
from strata.plans.warehouse import Warehouse
from strata.session import checkpointed, session_setting
from strata.sources.landing import SEEN_FILE_RETENTION
from strata.sources.raw import INGEST_TS, RAW_COLUMNS, SOURCE_FILE, raw_schema

SALES_DATA = RAW_COLUMNS["crm_sales_details"]
REDELIVERY_WINDOW = dt.timedelta(days=30)
KEEP_REPLACED = dt.timedelta(days=1)
# State partitions of jobs that keep one row per day or hour: each costs files in every micro-batch.
_TOTALS_PARTITIONS = 8
_ROWS_PER_FILE = 1_000_000


def raw_stream(spark: SparkSession, folder: str, feed: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw table ``feed`` stored in ``folder`` read as a stream of new
    files, oldest first; ``files_per_batch`` bounds a micro-batch. Files that
    land with an old modification time are read like any other."""
    reader = spark.readStream.schema(raw_schema(feed)).option("maxFileAge", SEEN_FILE_RETENTION)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def _run(writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _run_totals(totals: DataFrame, upsert: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a job that keeps small totals. Spark takes the number of state
    partitions from the session when a job first starts, and keeps it."""
    spark, name = totals.sparkSession, "spark.sql.shuffle.partitions"
    with session_setting(spark, name, str(min(_TOTALS_PARTITIONS, int(spark.conf.get(name))))):
        return _run(totals.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint), available_now)


# --------------------------------------------------------------------------- appends

def typed_sales(raw: DataFrame) -> DataFrame:
    """Each raw sales row typed by the sales-line rules."""
    return silver.with_load_time(silver.sales_from_raw(raw))


def start_typed_sales(raw: DataFrame, table: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append typed sales lines to ``table`` (a parquet folder), exactly once."""
    writer = (typed_sales(raw).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table))
    return _run(writer, available_now)


def late_lines(raw: DataFrame, days: int = 7) -> DataFrame:
    """Rows whose UTC ingest date is more than ``days`` after their typed
    order date, with the delay in days."""
    typed = raw.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", SOURCE_FILE,
        silver.parse_compact_date("sls_order_dt").alias("_order_date"),
        utc_date(F.col(INGEST_TS)).alias("_ingest_date"))
    delay = F.datediff(F.col("_ingest_date"), F.col("_order_date"))
    return (typed.where(F.col("_order_date").isNotNull() & (delay > days))
            .select("sls_ord_num", "sls_prd_key", "sls_order_dt", delay.cast("int").alias("delay_days"),
                    SOURCE_FILE))


def start_late_line_alerts(raw: DataFrame, table: str, checkpoint: str,
                           available_now: bool = False) -> StreamingQuery:
    """Append an alert row to ``table`` for each late sales line."""
    writer = (late_lines(raw).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table))
    return _run(writer, available_now)


# --------------------------------------------------------------------------- keyed tables

def replace_keys(wh: Warehouse, name: str, changed: DataFrame, key: list[str]) -> None:
    """Publish ``gold.<name>`` with the rows of ``changed`` replacing those of
    the same key; other rows are kept. ``changed`` is computed once, and
    versions replaced a day ago are removed. A batch without rows leaves the table as it is."""
    changed = changed.persist()
    try:
        rows = changed.count()
        if not rows and wh.exists("gold", name):
            return
        table = changed
        if wh.exists("gold", name):
            current = wh.read("gold", name)
            kept = current.join(changed.select(*key), key, "left_anti")
            table = kept.unionByName(changed.select(*current.columns))
            rows += current.count()
        wh.publish("gold", name, table.coalesce(1 + rows // _ROWS_PER_FILE))
    finally:
        changed.unpersist()
    wh.remove_replaced("gold", name, KEEP_REPLACED)


def day_rows(raw: DataFrame) -> DataFrame:
    """Typed order date and repaired sales amount of each raw row, with its
    ingest time."""
    typed = silver.sales_from_raw(raw, carry=(INGEST_TS,))
    return typed.select(F.col("sls_order_dt").alias("order_date"), "sls_sales", INGEST_TS)


def start_daily_revenue(raw: DataFrame, wh: Warehouse, checkpoint: str, name: str = "daily_revenue",
                        available_now: bool = False) -> StreamingQuery:
    """Keep ``gold.<name>`` (order_date, revenue, lines, last_ingest_ts)
    current; a late line updates its day's row in place."""
    totals = (day_rows(raw).where(F.col("order_date").isNotNull())
              .groupBy("order_date")
              .agg(F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("long").alias("revenue"),
                   F.count(F.lit(1)).alias("lines"),
                   F.max(INGEST_TS).alias("last_ingest_ts")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        replace_keys(wh, name, batch, ["order_date"])

    return _run_totals(totals, upsert, checkpoint, available_now)


def ingest_volume(feed: str, stream: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Rows and distinct source files of a feed per UTC hour of ingest time.

    An hour closes ``delay`` after the feed has moved past it, so the state
    holds only open hours; the distinct file set per hour is small (files
    landed in one hour).
    """
    return (stream.withWatermark(INGEST_TS, delay)
            .groupBy(F.window(INGEST_TS, "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("rows"), F.size(F.collect_set(SOURCE_FILE)).cast("long").alias("files"))
            .select(F.lit(feed).alias("feed"), F.col("w.start").alias("window_start"), "rows", "files"))


def start_ingest_volume(streams: dict[str, DataFrame], wh: Warehouse, checkpoint: str,
                        name: str = "ingest_volume", available_now: bool = False) -> list[StreamingQuery]:
    """Keep the hourly ingest volume of each feed current, in a table of its own.

    Every feed has its own query and watermark, so one that stops landing
    files holds no other's hours open. Read them with :func:`read_ingest_volume`.
    """
    def start(feed: str, stream: DataFrame) -> StreamingQuery:
        def upsert(batch: DataFrame, batch_id: int) -> None:
            replace_keys(wh, f"{name}_{feed}", batch, ["feed", "window_start"])

        return _run_totals(ingest_volume(feed, stream), upsert, f"{checkpoint}/{feed}", available_now)

    return [start(feed, stream) for feed, stream in streams.items()]


def read_ingest_volume(wh: Warehouse, feeds: Iterable[str], name: str = "ingest_volume") -> DataFrame:
    """feed, window_start, rows and files of the given feeds."""
    return reduce(DataFrame.unionByName, [wh.read("gold", f"{name}_{feed}") for feed in feeds])


def start_customer_upsert(raw: DataFrame, store: TableStore, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Merge each arriving batch of raw customer rows into the typed customer
    table by the customer merge rule; replaying a batch changes nothing."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        store.reload()
        incremental.merge_customer_rows(store, batch)

    writer = raw.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def start_fact_sales(raw: DataFrame, store: TableStore, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Add each arriving batch of raw sales rows, typed, to the sales fact.

    Every line is judged by the dimensions that are current when it arrives.
    Lines whose customer or product is not known yet are judged again with each
    batch, and by :func:`strata.plans.refresh.replace_dimensions` when the
    dimensions change. The number of a batch is committed with its lines, so one
    that is repeated after a failure adds nothing twice.
    """
    def add(store: TableStore, batch: DataFrame) -> None:
        refresh.declare_tables(store)
        refresh.refresh_fact(store, silver.sales_from_raw(batch, carry=(SOURCE_FILE,)))

    return _run(commit_batches(raw, store, "fact_sales", add, checkpoint), available_now)


# --------------------------------------------------------------------------- feed silence

SILENCES, LAST_DELIVERY = "gold.feed_silences", "gold.feed_last_delivery"


def deliveries(streams: dict[str, DataFrame]) -> DataFrame:
    """Feed and ingest time of every row of several raw streams, as one stream."""
    return reduce(DataFrame.unionByName, [rows.select(F.lit(feed).alias("feed"), INGEST_TS) for feed, rows in streams.items()])


def note_silences(store: TableStore, batch: DataFrame, max_silence: dt.timedelta) -> None:
    """Bring the table of feed silences up to date with newly delivered rows (``feed`` and ingest time).

    A silence is a time of more than ``max_silence`` without a row of a feed
    that had rows before. It is noted as soon as another feed's rows show that
    the limit has passed, with ``resumed_at`` NULL until the feed delivers again.

    A batch is first reduced to the earliest and latest row of each feed in each
    stretch of ``max_silence``. No silence fits within such a stretch, so
    these times show them all. Rows from before the latest one of their feed in earlier
    batches change nothing.
    """
    limit = int(max_silence.total_seconds() * 1_000_000)
    time = F.unix_micros(INGEST_TS)
    store.declare(LAST_DELIVERY, T.StructType().add("feed", "string").add("time", "long"))
    store.declare(SILENCES, T.StructType().add("feed", "string").add("silent_since", "timestamp").add("resumed_at", "timestamp"))
    ends = (batch.groupBy("feed", (time - F.pmod(time, F.lit(limit))).alias("stretch"))
            .agg(F.min(time).alias("first"), F.max(time).alias("last"))
            .select("feed", F.explode(F.array("first", "last")).alias("time")))
    known = store.read(LAST_DELIVERY)
    ahead = ends.join(known.withColumnRenamed("time", "last"), "feed", "left").where("last is null or time > last")
    times = checkpointed(ahead.select("feed", "time").distinct().union(known))
    now = times.agg(F.max("time").alias("now"))
    following = F.lead("time").over(Window.partitionBy("feed").orderBy("time"))
    gaps = times.withColumn("next", following).join(F.broadcast(now)).where(F.coalesce("next", "now") - F.col("time") > limit)
    found = gaps.select("feed", F.timestamp_micros("time").alias("silent_since"), F.timestamp_micros("next").alias("resumed_at"))
    ended = store.read(SILENCES).where("resumed_at is not null")
    table = store.write(SILENCES, ended.union(found))
    latest = store.write(LAST_DELIVERY, times.groupBy("feed").agg(F.max("time").alias("time")))
    for name, folders in ((SILENCES, table), (LAST_DELIVERY, latest)):
        store.parts(name).clear()
        store.add(name, folders)


def start_feed_silence(streams: dict[str, DataFrame], store: TableStore, checkpoint: str,
                       max_silence: dt.timedelta = dt.timedelta(hours=48), available_now: bool = False) -> StreamingQuery:
    """Keep ``gold.feed_silences`` (feed, silent_since, resumed_at) current from the raw streams of all feeds."""
    def note(store: TableStore, batch: DataFrame) -> None:
        note_silences(store, batch, max_silence)

    return _run(commit_batches(deliveries(streams), store, "feed_silences", note, checkpoint), available_now)


# --------------------------------------------------------------------------- re-delivery filter

FIRST_DELIVERIES, DELIVERED = "bronze.first_deliveries", "bronze.delivered_content"
_DAY_US = 86_400_000_000
# Days of ingest time that one part of the delivered contents covers; the window is a whole number of parts.
_PART_DAYS = 10
_PARTS_BACK = REDELIVERY_WINDOW.days // _PART_DAYS


def add_first_deliveries(store: TableStore, batch: DataFrame) -> None:
    """Add those raw sales rows that follow no row of the same nine-field content from the 30 days before.

    Rows of equal content and ingest time count as one. Contents delivered
    lately are kept by hash, in parts by ingest time; a batch reads the parts of its
    own window, and parts that have left the window are dropped. New content
    is added however late it comes, and a copy that comes after a later one counts
    as re-delivered.
    """
    part = F.floor(F.col("time") / F.lit(_DAY_US * _PART_DAYS))
    copies = (batch.groupBy(*SALES_DATA, INGEST_TS).agg(F.min(SOURCE_FILE).alias(SOURCE_FILE))
              .withColumns({"content": F.sha2(F.to_json(F.struct(*SALES_DATA)), 256), "time": F.unix_micros(INGEST_TS)}).persist())
    try:
        delivered = copies.select("content", "time")
        store.declare(DELIVERED, delivered.schema)
        new = store.write(DELIVERED, delivered, part)
        known = store.parts(DELIVERED)
        first = min(map(int, new), default=0) - _PARTS_BACK
        last = (store.read(DELIVERED, [p for p in known if int(p) >= first])
                .groupBy("content").agg(F.max("time").alias("last")))
        before = F.lag("time").over(Window.partitionBy("content").orderBy("time"))
        judged = copies.withColumn("before", before).join(last, "content", "left")
        previous = F.greatest("before", "last")
        fresh = previous.isNull() | (F.col("time") - previous > REDELIVERY_WINDOW.days * _DAY_US)
        store.append(FIRST_DELIVERIES, judged.where(fresh).select(*SALES_DATA, SOURCE_FILE, INGEST_TS))
    finally:
        copies.unpersist()
    store.add(DELIVERED, new)
    parts = store.parts(DELIVERED)
    latest = max(map(int, parts), default=0)
    for old in [p for p in parts if int(p) < latest - _PARTS_BACK]:
        del parts[old]


def start_sales_dedup(raw: DataFrame, store: TableStore, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the first delivery of each line content in the table ``bronze.first_deliveries``."""
    return _run(commit_batches(raw, store, "first_deliveries", add_first_deliveries, checkpoint), available_now)
