"""Judging delivered sales files before their rows reach the typed table.

A file that mostly repeats earlier deliveries, or in which too many order dates
are missing, is held back as a whole: its raw rows are kept aside with the
reason. All rows of the other files are typed and added. The verdicts, the held
rows and the typed rows switch in one commit, so no reader sees rows of a file
that was not judged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.parse import parse_compact_date
from strata.plans import silver
from strata.plans.snapshots import TableStore
from strata.session import checkpointed, scratch_path
from strata.sources.raw import INGEST_TS, RAW_COLUMNS, SOURCE_FILE, read_raw

VERDICTS, HELD, ACCEPTED = "silver.sales_deliveries", "bronze.sales_held", "silver.sales_accepted"
# Hashes of the line contents that were delivered before.
CONTENTS = "bronze.sales_contents"
VERDICT_COLUMNS = (T.StructType().add(SOURCE_FILE, "string").add("lines", "long").add("repeated_lines", "long")
                   .add("undated_lines", "long").add("status", "string"))
LOADED, REDELIVERY, UNDATED = "loaded", "redelivery", "undated"


def judge(raw: DataFrame, known: DataFrame, max_repeated: int, max_undated: int) -> tuple[DataFrame, DataFrame]:
    """Verdicts on the files of ``raw``, and the hashes of contents that they bring for the first time.

    Files come in the order of their earliest ingest time, then name. A line is
    repeated if its data columns equal those of a line in an earlier file, or if
    its hash is among the ``known`` contents. Lines are first counted by content
    and file, so a content that fills much of the table is one row per file.
    """
    turn = raw.groupBy(SOURCE_FILE).agg(F.struct(F.min(INGEST_TS), SOURCE_FILE).alias("turn"))
    content = F.sha2(F.to_json(F.struct(*RAW_COLUMNS["crm_sales_details"])), 256)
    undated = parse_compact_date("sls_order_dt").isNull()
    counted = checkpointed(raw.groupBy(content.alias("content"), SOURCE_FILE)
                           .agg(F.count("*").alias("lines"), F.count_if(undated).alias("undated")))
    earliest = F.min("turn").over(Window.partitionBy("content"))
    placed = (counted.join(turn, SOURCE_FILE).withColumn("repeated", F.col("turn") > earliest)
              .join(known.withColumn("old", F.lit(True)), "content", "left"))
    repeated = F.when(F.col("repeated") | F.col("old").isNotNull(), F.col("lines")).otherwise(0)
    files = placed.groupBy(SOURCE_FILE).agg(F.sum("lines").alias("lines"), F.sum(repeated).alias("repeated_lines"),
                                            F.sum("undated").alias("undated_lines"))
    status = (F.when(F.col("repeated_lines") * 100 > F.col("lines") * max_repeated, REDELIVERY)
              .when(F.col("undated_lines") * 100 > F.col("lines") * max_undated, UNDATED).otherwise(LOADED))
    new = counted.select("content").distinct().join(known, "content", "left_anti")
    return files.withColumn("status", status), new


def load_deliveries(store: TableStore, raw: DataFrame, max_repeated: int = 50, max_undated: int = 5) -> bool:
    """Judge the files in ``raw`` that were not judged before, and load those that pass.

    ``max_repeated`` and ``max_undated`` are the largest percentages of a file's lines
    with which it still loads. Files judged in earlier runs count as earlier
    deliveries, held ones too. Returns whether any file was new.
    """
    store.reload()
    store.declare(VERDICTS, VERDICT_COLUMNS)
    store.declare(CONTENTS, raw.select(F.lit("").alias("content")).schema)
    store.declare(HELD, raw.withColumn("status", F.lit("")).schema)
    store.declare(ACCEPTED, silver.with_load_time(silver.sales_from_raw(raw, (SOURCE_FILE,))).schema)
    new = raw.join(store.read(VERDICTS).select(SOURCE_FILE), SOURCE_FILE, "left_anti")
    if new.isEmpty():
        return False
    verdicts, contents = judge(new, store.read(CONTENTS), max_repeated, max_undated)
    verdicts = checkpointed(verdicts)
    store.append(CONTENTS, contents)
    held = verdicts.where(F.col("status") != LOADED).select(SOURCE_FILE, "status")
    store.append(HELD, new.join(held, SOURCE_FILE).select(*raw.columns, "status"))
    passed = new.join(verdicts.where(F.col("status") == LOADED), SOURCE_FILE, "left_semi")
    store.append(ACCEPTED, silver.with_load_time(silver.sales_from_raw(passed, (SOURCE_FILE,))))
    store.append(VERDICTS, verdicts)
    store.commit()
    return True


def delivery_report(store: TableStore) -> DataFrame:
    """The verdict on each delivered file, with the number of its rows in the typed table."""
    typed = store.read(ACCEPTED).groupBy(SOURCE_FILE).agg(F.count("*").alias("typed_rows"))
    return (store.read(VERDICTS).join(typed, SOURCE_FILE, "left")
            .select(SOURCE_FILE, "lines", "repeated_lines", "undated_lines", "status",
                    F.coalesce("typed_rows", F.lit(0)).cast("long").alias("typed_rows")))


def sales_delivery_gate(spark: SparkSession, raw_root: str) -> DataFrame:
    """The verdict on every delivered sales file below ``raw_root``, loaded through the gate into new tables."""
    store = TableStore(spark, scratch_path(spark, "sales-gate"))
    load_deliveries(store, read_raw(spark, raw_root, "crm_sales_details"))
    return delivery_report(store)
