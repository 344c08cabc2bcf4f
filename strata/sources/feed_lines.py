"""Newly landed sales CSV files, line by line: parse, audit and load.

Input is a DataFrame of ``file_name``, ``line_no`` (1-based, line 1 the
header) and ``line`` (raw text). One trailing CR belongs to the line ending,
not to the line. A file is accepted only when its header equals the sales
feed's nine column names exactly; every data line of any other file is
rejected with it, so a file with swapped columns never loads shifted values.

CSV rules: comma separator; a double quote at the start of a field opens a
quoted field, which may hold commas and in which a doubled quote is one
quote; elsewhere a quote is an ordinary character. A line that does not
follow these rules (an unclosed quote, text after a closing quote) has no
field count and counts as malformed, like a line with too few or too many
fields.

All work is column expressions and one grouped aggregate per file, so lines
are split where they are read; only one row per file (its header verdict)
is joined back to the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.landing import CSV_OPTIONS
from strata.sources.raw import INGEST_TS, RAW_COLUMNS, SOURCE_FILE, loaded_path

SALES_COLUMNS = RAW_COLUMNS["crm_sales_details"]
SALES_HEADER = ",".join(SALES_COLUMNS)

_CSV = {**CSV_OPTIONS, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed"}

PARSED_COLUMNS = ["file_name", "line_no", "status", *SALES_COLUMNS, "raw_line"]
AUDIT_COLUMNS = ["file_name", "header_ok", "data_lines", "empty_lines", "malformed_lines", "crlf"]


def without_cr(line: Column) -> Column:
    """The line without one trailing CR (NULL read as empty)."""
    return F.regexp_replace(F.coalesce(line, F.lit("")), r"\r\z", "")


def csv_fields(line: Column) -> Column:
    """The line's nine fields, and ``_malformed``, which is set when it has
    more or fewer fields or breaks the CSV rules."""
    return F.from_csv(line, ", ".join(f"{c} string" for c in [*SALES_COLUMNS, "_malformed"]), _CSV)


def _header_verdicts(lines: DataFrame) -> DataFrame:
    """One row per file: whether its line 1 is the sales header."""
    return (lines.groupBy("file_name")
            .agg(F.coalesce(F.max(F.when(F.col("line_no") == 1,
                                         without_cr(F.col("line")) == SALES_HEADER)),
                            F.lit(False)).alias("_header_ok")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """One row per non-empty data line with its status and, for ``ok`` lines,
    the nine text fields (see the module notes for the rules)."""
    text = without_cr(F.col("line"))
    data = (lines.where((F.col("line_no") > 1) & (text != ""))
            .select("file_name", F.col("line_no").cast("int").alias("line_no"),
                    text.alias("raw_line")))
    verdicts = _header_verdicts(lines)
    joined = (data.join(verdicts, "file_name", "left")
              .withColumn("_fields", csv_fields(F.col("raw_line"))))
    status = (F.when(~F.coalesce(F.col("_header_ok"), F.lit(False)), F.lit("rejected_file"))
               .when(F.col("_fields._malformed").isNotNull(), F.lit("malformed"))
               .otherwise(F.lit("ok")))
    with_status = joined.withColumn("status", status)
    ok = F.col("status") == "ok"
    values = [F.when(ok, F.nullif(F.col(f"_fields.{c}"), F.lit(""))).alias(c) for c in SALES_COLUMNS]
    return with_status.select("file_name", "line_no", "status", *values, "raw_line")


def audit_files(lines: DataFrame) -> DataFrame:
    """Per landed file: header verdict, data, empty and malformed line counts,
    and whether any line ends with CR. One grouped aggregate, combined
    map-side."""
    text = without_cr(F.col("line"))
    after_header = F.col("line_no") > 1
    is_data = after_header & (text != "")
    malformed = is_data & csv_fields(text)["_malformed"].isNotNull()
    return (lines.groupBy("file_name").agg(
        F.coalesce(F.max(F.when(F.col("line_no") == 1, text == SALES_HEADER)),
                   F.lit(False)).alias("header_ok"),
        F.count(F.when(is_data, 1)).alias("data_lines"),
        F.count(F.when(after_header & (text == ""), 1)).alias("empty_lines"),
        F.count(F.when(malformed, 1)).alias("malformed_lines"),
        F.coalesce(F.max(F.coalesce(F.col("line"), F.lit("")).endswith("\r")),
                   F.lit(False)).alias("crlf")))


def read_landing_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Lines of the landing files matching ``pattern`` as ``file_name``,
    ``line_no``, ``line``.

    Large files are read in blocks by many tasks. Lines are numbered within
    their block, and go on from the number of lines in the blocks before it.
    """
    lines = (spark.read.option("lineSep", "\n").text(pattern)
             .select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("lines"))
              .select("file_name", "block", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before")))
    number = F.row_number().over(Window.partitionBy("file_name", "block").orderBy("place"))
    return (lines.withColumn("number", number).join(blocks, ["file_name", "block"])
            .select("file_name", (F.col("before") + F.col("number")).cast("int").alias("line_no"), "line"))


def load_parsed_lines(parsed: DataFrame, raw_root: str, quarantine_root: str) -> None:
    """Append the ``ok`` lines to the raw sales table (with ingest time and
    source file name) and keep malformed lines and rejected files, with file
    and line, in quarantine tables. Nothing of a rejected file is loaded."""
    parsed = parsed.cache()
    try:
        ok = parsed.where(F.col("status") == "ok")
        (ok.select(*SALES_COLUMNS, F.current_timestamp().alias(INGEST_TS),
                   F.regexp_extract("file_name", r"([^/]+)$", 1).alias(SOURCE_FILE))
           .write.mode("append").parquet(loaded_path(raw_root, "crm_sales_details")))
        (parsed.where(F.col("status") == "malformed")
               .select("file_name", "line_no", "raw_line", F.current_timestamp().alias(INGEST_TS))
               .write.mode("append").parquet(f"{quarantine_root.rstrip('/')}/malformed_lines"))
        (parsed.where(F.col("status") == "rejected_file")
               .groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
               .withColumn(INGEST_TS, F.current_timestamp())
               .write.mode("append").parquet(f"{quarantine_root.rstrip('/')}/rejected_files"))
    finally:
        parsed.unpersist()


def landing_lines_parse(spark: SparkSession, raw_root: str) -> DataFrame:
    """Parse the newly landed sales lines held in ``feed_lines`` below ``raw_root``."""
    return parse_lines(spark.read.parquet(f"{raw_root.rstrip('/')}/feed_lines.parquet"))


def landing_file_audit(spark: SparkSession, raw_root: str) -> DataFrame:
    """Audit the newly landed sales files held in ``feed_lines`` below ``raw_root``."""
    return audit_files(spark.read.parquet(f"{raw_root.rstrip('/')}/feed_lines.parquet"))


_FIELD = r'"(?:[^"]|"")*"|(?:[^,"][^,]*)?'
# a whole line of CSV fields
_LINE = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*$"
# one field and the comma that ends it (a comma is appended to the line, so
# every field has one and no match is empty)
_TERMINATED = rf"({_FIELD}),"

# Reference SQL (DuckDB) over a table ``feed_lines``: the same rules stated
# with DuckDB's regular expressions.
_SQL_LINES = r"""
WITH l AS (
  SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
         regexp_replace(coalesce(line, ''), '\r$', '') AS text,
         coalesce(line, '') LIKE '%' || chr(13) AS cr
  FROM feed_lines
), h AS (
  SELECT file_name, coalesce(bool_or(line_no = 1 AND text = '{header}'), false) AS header_ok
  FROM l GROUP BY file_name
), f AS (
  SELECT l.*, h.header_ok,
         CASE WHEN regexp_full_match(text, '{line}')
              THEN regexp_extract_all(text || ',', '{terminated}', 1) END AS fields
  FROM l JOIN h USING (file_name)
)""".format(header=SALES_HEADER, line=_LINE, terminated=_TERMINATED)

_DECODE = "nullif(CASE WHEN starts_with(fields[{i}], '\"') THEN replace(substr(fields[{i}], 2, length(fields[{i}]) - 2), '\"\"', '\"') ELSE fields[{i}] END, '')"

LANDING_LINES_PARSE_SQL = _SQL_LINES + """
SELECT file_name, line_no,
       CASE WHEN NOT header_ok THEN 'rejected_file'
            WHEN coalesce(len(fields), -1) <> 9 THEN 'malformed' ELSE 'ok' END AS status,
       {values}, text AS raw_line
FROM f WHERE line_no > 1 AND text <> ''""".replace("{values}", ", ".join(
    f"CASE WHEN header_ok AND len(fields) = 9 THEN {_DECODE.format(i=i + 1)} END AS {c}"
    for i, c in enumerate(SALES_COLUMNS)))

LANDING_FILE_AUDIT_SQL = _SQL_LINES + """
SELECT file_name, header_ok,
       count(*) FILTER (WHERE line_no > 1 AND text <> '') AS data_lines,
       count(*) FILTER (WHERE line_no > 1 AND text = '') AS empty_lines,
       count(*) FILTER (WHERE line_no > 1 AND text <> '' AND coalesce(len(fields), -1) <> 9) AS malformed_lines,
       bool_or(cr) AS crlf
FROM f GROUP BY file_name, header_ok"""
