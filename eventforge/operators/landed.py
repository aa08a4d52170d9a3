"""Auditing and consuming the windowed files a synthesis job landed.

Input is one row per line of a landed file (``file_path, line_no, value,
modified_ts``).  A file under a folder whose name starts with '.' is a
staging file that was never published.  Lines are cleaned of a trailing
carriage return and a leading byte-order mark before decoding.

Per-file results are grouped aggregates on ``file_path``; a file's lines
combine map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.paths import glob_regex, has_hidden_folder, hidden_folder, parse_name
from ..functions.timeparse import event_time, seconds_between
from .decode import decode_payload


def clean_line(value: Column) -> Column:
    """The line without a trailing carriage return and a leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(value, r"\r\z", ""), "^\ufeff", "")


def published_lines(lines: DataFrame) -> DataFrame:
    return lines.where(~has_hidden_folder(F.col("file_path")))


def decoded_values(lines: DataFrame) -> DataFrame:
    """Non-blank cleaned lines of published files, decoded, with ``error``; repeated rows are still in."""
    cleaned = (published_lines(lines).withColumn("line", clean_line(F.col("value")))
               .where(F.col("line") != ""))
    return decode_payload(cleaned, value_col="line", keep=("file_path", "line_no"))


def decode_lines(lines: DataFrame) -> DataFrame:
    """The decoded lines, one row per (file_path, line_no).

    Lines are decoded in the scan's tasks and deduplicated afterwards, so
    filters on decoded columns stay above the dedupe aggregate and each line
    is parsed once.
    """
    d = decoded_values(lines)
    others = [c for c in d.columns if c not in ("file_path", "line_no")]
    return d.groupBy("file_path", "line_no").agg(*[F.first(c).alias(c) for c in others])


def day_folder(path: Column, window_end: Column) -> Column:
    """The folder of the window end's day if the file lies directly in it or in the folder of its hour, else NULL."""
    folder = F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    return (F.when(F.endswith(folder, F.date_format(window_end, "/yyyy/MM/dd")), folder)
            .when(F.endswith(folder, F.date_format(window_end, "/yyyy/MM/dd/HH")), F.regexp_replace(folder, "/[0-9]{2}$", "")))


def audit_files(lines: DataFrame) -> DataFrame:
    """One row per file: published, parsed window and shard, line counts and folder check."""
    published = ~has_hidden_folder(F.col("file_path"))
    line = clean_line(F.col("value"))
    blank = line == ""
    d = decode_payload(lines.select("file_path", "line_no", "value", published.alias("published"),
                                    line.alias("line"), blank.alias("blank")),
                       value_col="line", keep=("file_path", "published", "blank"))
    per_line = d.select("file_path", "published", "blank",
                        (~F.col("blank") & F.col("error").isNotNull()).alias("bad"),
                        F.when(~F.col("blank") & F.col("error").isNull(), event_time(F.col("ts"))).alias("t"))
    name = parse_name(F.col("file_path"))
    files = per_line.select("*", name["window_start"].alias("ws"), name["window_end"].alias("we"))
    inside = (F.col("t") >= F.col("ws")) & (F.col("t") < F.col("we"))
    agg = files.groupBy("file_path", "published").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("blank").alias("blank"),
        F.count_if("bad").alias("bad"),
        F.count_if(F.col("t").isNotNull() & ~F.coalesce(inside, F.lit(False))).alias("_outside"))
    parsed = parse_name(F.col("file_path"))
    pub = F.col("published")
    we = parsed["window_end"]
    folder_ok = day_folder(F.col("file_path"), we).isNotNull()
    return agg.select(
        "file_path", "published",
        F.when(pub, parsed["window_start"]).alias("window_start"),
        F.when(pub, we).alias("window_end"),
        F.when(pub, parsed["shard"]).alias("shard"),
        F.when(pub, parsed["num_shards"]).alias("num_shards"),
        "lines", "blank", "bad",
        F.when(pub, F.col("_outside")).alias("outside"),
        F.when(pub & we.isNotNull(), folder_ok).alias("folder_ok"))


def orphan_staging_files(lines: DataFrame) -> DataFrame:
    """Unpublished files with their staging folder, line count and modification time."""
    return (lines.where(has_hidden_folder(F.col("file_path")))
            .groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"), F.max("modified_ts").alias("modified_ts"))
            .select("file_path", hidden_folder(F.col("file_path")).alias("staging_folder"), "lines", "modified_ts"))


def _published_files(lines: DataFrame) -> DataFrame:
    files = (published_lines(lines).groupBy("file_path").agg(F.max("modified_ts").alias("modified_ts")))
    n = parse_name(F.col("file_path"))
    return files.select("file_path", "modified_ts", n["window_start"].alias("window_start"),
                        n["window_end"].alias("window_end"), n["shard"].alias("shard"),
                        n["num_shards"].alias("num_shards"))


def missing_shards(lines: DataFrame) -> DataFrame:
    """Per set of sharded files of a window: shards present and the missing numbers."""
    files = _published_files(lines).where(F.col("shard").isNotNull())
    file_set = F.regexp_replace(
        "file_path", r"(\d{8}T\d{6}Z-\d{8}T\d{6}Z(?:-pane-0)?-)\d+((?:-of-|-)\d+[^/]*)$", "$1*$2")
    g = (files.groupBy(file_set.alias("file_set"), "window_start", "num_shards")
         .agg(F.collect_set("shard").alias("_shards")))
    expected = F.when(F.col("num_shards") > 0, F.sequence(F.lit(0), F.col("num_shards") - 1)) \
        .otherwise(F.array().cast("array<int>"))
    return g.select("file_set", "window_start", "num_shards",
                    F.size(F.array_distinct("_shards")).cast("int").alias("present"),
                    F.array_sort(F.array_except(expected, "_shards")).alias("missing"))


def rewritten_files(lines: DataFrame, after_seconds: int = 3600) -> DataFrame:
    """Published files modified more than ``after_seconds`` after their window closed."""
    f = _published_files(lines).where(F.col("window_end").isNotNull())
    delay = seconds_between(F.col("modified_ts"), F.col("window_end"))
    return (f.select("file_path", "window_end", "modified_ts", delay.alias("delay_seconds"))
            .where(F.col("delay_seconds") > after_seconds))


def file_lines_to_totals(lines: DataFrame) -> DataFrame:
    """Sum of v1 and good-line count per decoded user over published files."""
    good = decode_lines(lines).where(F.col("error").isNull())
    return good.groupBy("user_id").agg(F.sum("v1").alias("v1_total"), F.count(F.lit(1)).alias("lines"))


def match_files(lines: DataFrame, pattern: str) -> DataFrame:
    """Lines of published files whose path matches a folder-level glob."""
    return published_lines(lines).where(F.col("file_path").rlike(glob_regex(pattern)))


def lines_to_messages(lines: DataFrame, pattern: str) -> DataFrame:
    """One message per non-blank cleaned line of matching files."""
    m = match_files(lines, pattern).select("file_path", "line_no", clean_line(F.col("value")).alias("message"))
    return m.where(F.col("message") != "").dropDuplicates(["file_path", "line_no"])


#: Bytes of text that one compacted file takes.
COMPACT_BYTES = 128 * 2**20


def lines_to_compact(lines: DataFrame) -> DataFrame:
    """``folder, value, file_path, line_no``: the non-blank cleaned lines of files that lie in their window's dated folder.

    ``folder`` is the new home of all files of one run and day, outside the tree that holds the old ones.
    """
    day = day_folder(F.col("file_path"), parse_name(F.col("file_path"))["window_end"])
    cleaned = published_lines(lines).select(
        F.concat(F.lit("compacted/"), day).alias("folder"), clean_line(F.col("value")).alias("value"), "file_path", "line_no")
    return cleaned.where("folder IS NOT NULL AND value <> ''").dropDuplicates(["file_path", "line_no"])


def compacted_parts(lines: DataFrame, file_bytes: int = COMPACT_BYTES) -> DataFrame:
    """``folder, part, value``: the lines dealt evenly to one part per ``file_bytes`` begun of their folder."""
    sizes = lines.groupBy("folder").agg(F.ceil(F.sum(F.octet_length("value") + 1) / file_bytes).alias("parts"))
    part = F.pmod(F.xxhash64("file_path", "line_no"), F.col("parts"))
    return lines.join(sizes, "folder").select("folder", part.alias("part"), "value")
