"""CSV records from landed files held as lines (``file_name``, ``line_no``, ``line``).

CSV quoting lets a quoted field span lines, so a line starts a record only when
the number of double quotes on the earlier lines of its file is even. That is a
running parity per file. To keep every task bounded even for one huge file, the
running sums use two levels: lines are cut into blocks of ``block_lines``
consecutive lines; a small per-block table carries each block's parity and
record-start statistics, its running totals are taken over blocks, and a window
inside each block finishes the job. Single-line records (nearly all) are passed
through; only lines of multi-line records are grouped to join their text.

Fields are split by one regular expression (comma separator, ``"`` quoting,
doubled inner quotes) inside the JVM. An unquoted empty field is NULL and a
quoted empty field is the empty string; quotes are removed and doubled quotes
undone, everything else (spaces, case, line breaks inside quotes) is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_LINES = 1 << 16

# One CSV field: a quoted field with doubled inner quotes, or a run of non-commas,
# each preceded by the start of the record or a comma.
FIELD_PATTERN = r'(?<=^|,)("(?:[^"]++|"")*+"|[^,]*+)'


def _quote_parity(line: Column) -> Column:
    return ((F.length(line) - F.length(F.regexp_replace(line, '"', ""))) % 2).cast("int")


def _by_block(lines: DataFrame, block_lines: int) -> tuple[DataFrame, DataFrame]:
    """Lines with their quote parity and record starts inside their block, and one row per block.

    Inside each block a window computes, for both possible states at the block's
    start (inside or outside a quoted field), which lines start a record, the
    latest start so far and the number of starts so far. The small block table
    then tells each block's real state from the parities of the blocks before it,
    and whether its whole file ends inside a quoted field.
    """
    base = lines.select("file_name", "line_no", "line",
                        _quote_parity(F.col("line")).alias("_q"),
                        F.floor((F.col("line_no") - 1) / block_lines).cast("long").alias("_blk"))
    w = Window.partitionBy("file_name", "_blk").orderBy("line_no")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = (F.sum("_q").over(upto) - F.col("_q")) % 2  # quote parity of earlier lines in the block
    scen = base.withColumn("_before", before)
    # Scenario c: the block starts outside quotes, so a line starts a record when _before is even.
    # Scenario o: the block starts inside a quoted field, so a line starts a record when _before is odd.
    for tag, parity in (("c", 0), ("o", 1)):
        starts = F.col("_before") == parity
        scen = (scen.withColumn(f"_last_{tag}", F.max(F.when(starts, F.col("line_no"))).over(upto))
                    .withColumn(f"_count_{tag}", F.sum(starts.cast("long")).over(upto)))

    blocks = scen.groupBy("file_name", "_blk").agg(
        (F.sum("_q") % 2).alias("_bq"),
        F.max("_last_c").alias("_blast_c"), F.max("_count_c").alias("_bcount_c"),
        F.max("_last_o").alias("_blast_o"), F.max("_count_o").alias("_bcount_o"))
    file = Window.partitionBy("file_name")
    wb = file.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_open_in", F.coalesce(F.sum("_bq").over(wb), F.lit(0)) % 2)
    blocks = (blocks
              .withColumn("_blast", F.when(F.col("_open_in") == 0, F.col("_blast_c")).otherwise(F.col("_blast_o")))
              .withColumn("_bcount", F.when(F.col("_open_in") == 0, F.col("_bcount_c")).otherwise(F.col("_bcount_o"))))
    return scen, blocks.select(
        "file_name", "_blk", "_open_in", F.max("_blast").over(wb).alias("_prev_last"),
        F.coalesce(F.sum("_bcount").over(wb), F.lit(0)).alias("_prev_starts"), F.sum("_bcount").over(file).alias("_starts"),
        F.when(F.sum("_bq").over(file) % 2 == 1, F.max("_blast").over(file)).alias("_unfinished"))


def file_ends(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """How each file ends: ``file_name, complete, unfinished_line, intact_records``.

    A file is not complete if it ends inside a quoted field, as a cut-off download does.
    ``unfinished_line`` is where its last record starts; ``intact_records`` counts the ended
    records after the header.
    """
    _, blocks = _by_block(lines, block_lines)
    ended = F.first("_starts") - F.first("_unfinished").isNotNull().cast("long")
    return blocks.groupBy("file_name").agg(
        F.first("_unfinished").isNull().alias("complete"), F.first("_unfinished").alias("unfinished_line"),
        F.greatest(ended - 1, F.lit(0)).cast("long").alias("intact_records"))


def records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One row per ended CSV record: ``file_name``, ``start_line``, ``record_index`` (the
    header is 1), ``line_count`` and ``record`` (its lines joined by a line break).

    Only one shuffle moves the lines; a join with the block table picks the right
    scenario for every line. If a file ends inside a quoted field, everything from the
    record that breaks off is left out (see :func:`file_ends`), so its lines, which may be
    most of the file, are never joined to one text.
    """
    scen, blocks = _by_block(lines, block_lines)
    closed = F.col("_open_in") == 0
    placed = (scen.join(blocks, ["file_name", "_blk"])
              .where(F.col("_unfinished").isNull() | (F.col("line_no") < F.col("_unfinished")))
              .select("file_name", "line_no", "line",
                      ((F.col("_open_in") + F.col("_before")) % 2 == 0).alias("_is_start"),
                      ((F.col("_open_in") + F.col("_before") + F.col("_q")) % 2 == 0).alias("_ends"),
                      F.coalesce(F.when(closed, F.col("_last_c")).otherwise(F.col("_last_o")),
                                 F.col("_prev_last")).alias("start_line"),
                      (F.col("_prev_starts") + F.when(closed, F.col("_count_c")).otherwise(F.col("_count_o")))
                      .alias("record_index")))

    single = (placed.where(F.col("_is_start") & F.col("_ends"))
              .select("file_name", "start_line", "record_index", F.lit(1).alias("line_count"),
                      F.col("line").alias("record")))
    parts = placed.where(~(F.col("_is_start") & F.col("_ends")))
    multi = (parts.groupBy("file_name", "start_line")
             .agg(F.min("record_index").alias("record_index"),
                  F.count(F.lit(1)).cast("int").alias("line_count"),
                  F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts"))
             .select("file_name", "start_line", "record_index", "line_count",
                     F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("record")))
    return single.unionByName(multi)


def unfinished_files(lines: DataFrame) -> DataFrame:
    """``file_name`` of each file that ends inside a quoted field."""
    return (lines.groupBy("file_name").agg((F.sum(_quote_parity(F.col("line"))) % 2).alias("_open"))
            .where("_open = 1").select("file_name"))


def raw_fields(record: Column) -> Column:
    """The record's fields as written, quotes included."""
    return F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 1)


def field_value(raw: Column) -> Column:
    """Unquoted value of one raw field: NULL when unquoted and empty."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"')
    return F.when(quoted, inner).when(raw == "", F.lit(None)).otherwise(raw)


def field_values(record: Column) -> Column:
    return F.transform(raw_fields(record), field_value)


def header_names(record: Column) -> Column:
    """Header fields as text; an empty header field is the empty string."""
    return F.transform(raw_fields(record), lambda r: F.coalesce(field_value(r), F.lit("")))


def parsed_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Records with their field values and field count."""
    recs = records(lines, block_lines)
    return recs.withColumn("fields", field_values(F.col("record"))).withColumn(
        "field_count", F.size("fields").cast("int"))
