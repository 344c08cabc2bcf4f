"""Ingest of feeds whose files gain, lose or reorder columns over time.

Values go to the column that their own file's header names. A column that is
new is added to the raw table, where earlier rows have NULL in it; a column that a
file lacks is NULL in its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.refresh import NEW, declare_tables
from strata.plans.snapshots import ALL, TableStore, commit_batches
from strata.session import checkpointed
from strata.sources.landing import CSV_OPTIONS, MALFORMED, SEEN_FILE_RETENTION, feed_location, matching_files
from strata.sources.raw import INGEST_TS, SOURCE_FILE

_LINE_OPTIONS = {**{k: v for k, v in CSV_OPTIONS.items() if k not in ("header", "multiLine", "encoding")},
                 "columnNameOfCorruptRecord": MALFORMED}


def bind_changing_columns(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Parse CSV lines (``value``, ingest time, source file) by the header of their file.

    A header is a line that names at least half of the ``columns``, in any case. Those
    come first in the result, then new ones in lower case, sorted. Lines with
    too many or too few fields keep their text in ``_corrupt_record``. A file
    without a header, or with one name twice, fails the run.
    """
    known = {c.lower(): c for c in columns}
    names = F.transform(F.split("value", ","), lambda name: F.lower(F.trim(F.translate(name, '"', ""))))
    is_header = F.size(F.array_intersect(names, F.array(*map(F.lit, known)))) * 2 >= len(known)
    lines = lines.where(F.trim("value") != "").withColumn("_header", F.when(is_header, names))
    headers = checkpointed(lines.groupBy(SOURCE_FILE).agg(F.min("_header").alias("_names")))
    wrong = headers.where(F.col("_names").isNull() | (F.size(F.array_distinct("_names")) < F.size("_names")))
    found = [r[0] for r in wrong.select(SOURCE_FILE).limit(5).collect()]
    if found:
        raise ValueError(f"{', '.join(found)}: no header with at least half of the columns {columns}, or one with a name twice")

    # One row for each file: otherwise all lines would be shuffled once for every order of columns.
    data = lines.where("_header is null").join(F.broadcast(headers), SOURCE_FILE)
    orders = sorted(r[0] for r in headers.select("_names").distinct().collect())
    new = sorted({name for order in orders for name in order} - known.keys())
    parts = []
    for order in orders:
        schema = ", ".join(f"`{name}` string" for name in [*order, MALFORMED])
        fields = F.from_csv("value", schema, _LINE_OPTIONS)
        row = data.where(F.col("_names") == F.array(*map(F.lit, order))).withColumn("_row", fields)
        parts.append(row.select(*[(F.col("_row").getField(name) if name in order else F.lit(None).cast("string")).alias(known.get(name, name))
                                  for name in [*known, *new]],
                                F.col("_row").getField(MALFORMED).alias(MALFORMED), INGEST_TS, SOURCE_FILE))
    return reduce(DataFrame.unionByName, parts)


def take_changing_files(store: TableStore, landing_root: str, feed: str) -> None:
    """Add the landing files of a feed that were not taken before to its raw table, whatever their columns.

    The typed and reporting tables take the new rows up in the next
    :func:`strata.plans.refresh.carry_through`. Use either this or
    :func:`strata.plans.refresh.take_landing_files` for a feed: each keeps its own record of taken files.
    """
    folder, pattern = feed_location(landing_root, feed)
    if not matching_files(store.spark, folder, pattern):
        return
    table = f"bronze.{feed}"

    def take(store: TableStore, batch: DataFrame) -> None:
        declare_tables(store)
        columns = [c for c in store.read(table).columns if c not in (INGEST_TS, SOURCE_FILE)]
        lines = batch.where(~F.col(SOURCE_FILE).isin(store.state["withdrawn"])).persist()
        try:
            if lines.isEmpty():
                return
            rows = bind_changing_columns(lines, columns).persist()
            store.append(table, rows.where(F.col(MALFORMED).isNull()).drop(MALFORMED), NEW)
            store.append(f"{table}_malformed", rows.where(F.col(MALFORMED).isNotNull()), ALL)
            rows.unpersist()
        finally:
            lines.unpersist()

    lines = (store.spark.readStream.option("pathGlobFilter", pattern).option("maxFileAge", SEEN_FILE_RETENTION).text(folder)
             .select("value", F.current_timestamp().alias(INGEST_TS), F.col("_metadata.file_name").alias(SOURCE_FILE)))
    query = commit_batches(lines, store, f"changing/{feed}", take, f"{store.root}/_progress/changing_{feed}")
    query.trigger(availableNow=True).start().awaitTermination()
