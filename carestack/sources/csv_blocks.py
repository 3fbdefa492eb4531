"""Read one large CSV export by many tasks, quoted line breaks included.

A file can be cut anywhere at a line break, but a line may lie inside quotes.
Quote marks are counted for each block of the file; the sum over all blocks
before one tells whether it starts inside quotes.  Every block then joins its
lines to records on its own, and only the records that cross from one block to
the next are put together from their parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestack.sources import storage
from carestack.sources.csv import raw_csv_scan

# Exports of more bytes than this are read by many tasks each.
SPLIT_BYTES = 256 << 20

# What a piece of text is: a whole record, a part of one that crosses the end or start of a block, or the header.
_WHOLE, _BEGUN, _CONTINUED, _HEADER = range(4)


def _assemble(batches):
    """Join the lines of each block to records and parts of records."""
    import numpy as np
    import pyarrow as pa

    place, inside, begun, headed, held = None, False, False, True, []

    def rows(texts, kind):
        n = len(texts)
        return pa.RecordBatch.from_arrays(
            [pa.array(texts, pa.string()), pa.array([place[0]] * n, pa.string()), pa.array([place[1]] * n, pa.int64()),
             pa.array([kind] * n, pa.int32())], ["record", "file", "block", "kind"])

    for batch in batches:
        lines, quotes = batch["line"].to_pylist(), batch["quotes"].to_numpy()
        places = list(zip(batch["file"].to_pylist(), batch["block"].to_pylist()))
        cuts = [0, *(i for i in range(1, len(places)) if places[i] != places[i - 1]), len(places)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if places[start] != place:
                if held:
                    yield rows(["\n".join(held)], _BEGUN if begun else _CONTINUED)
                place, inside, held = places[start], batch["inside"][start].as_py(), []
                begun, headed = not inside, place[1] > 0
            after = (np.cumsum(quotes[start:end]) + inside) % 2 == 1
            closing = (np.flatnonzero(~after) + start + 1).tolist()
            whole, at = [], start
            for stop in closing:
                text = lines[at] if stop == at + 1 and not held else "\n".join([*held, *lines[at:stop]])
                held, at = [], stop
                if not headed and text.strip("\r"):
                    yield rows([text], _HEADER)
                    headed = True
                elif begun:
                    whole.append(text)
                else:
                    yield rows([text], _CONTINUED)
                    begun = True
            held += lines[at:end]
            inside = bool(after[-1])
            yield rows(whole, _WHOLE)
    if held:
        yield rows(["\n".join(held)], _BEGUN if begun else _CONTINUED)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of every record of a CSV file after its header, in any order and with its line breaks."""
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        line.alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), quotes.cast("bigint").alias("quotes"))
    # One row for each block of the file.
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parity = lines.groupBy("file", "block").agg(F.sum("quotes").alias("n")).select(
        "file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) % 2 == 1).alias("inside"))
    pieces = lines.join(F.broadcast(parity), ["file", "block"]).mapInArrow(
        _assemble, "record string, file string, block long, kind int")

    parts = pieces.where(F.col("kind").isin(_BEGUN, _CONTINUED))
    so_far = Window.partitionBy("file").orderBy("block", F.col("kind").desc())
    opener = F.last(F.when(F.col("kind") == _BEGUN, F.col("block")), ignorenulls=True).over(so_far)
    # Within a block the end of an earlier record comes before the start of the next.
    part = F.struct("block", (-F.col("kind")).alias("place"), "record")
    crossing = parts.withColumn("opener", opener).groupBy("file", "opener").agg(
        F.array_sort(F.collect_list(part)).alias("parts")).select(
        F.array_join("parts.record", "\n").alias("record"))
    return pieces.where(F.col("kind") == _WHOLE).select("record").unionByName(crossing)


def split_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """The rows of ``raw_csv_scan`` for one headered file, read by as many
    tasks as it has blocks.  Quote marks stand only around values and, doubled,
    inside quoted ones; the header lies in the first block."""
    names = raw_csv_scan(spark, path).columns
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
    # Where records end in CR LF, line breaks inside quotes are read as LF too.
    returns = F.replace(F.regexp_replace("record", "\r$", ""), F.lit("\r\n"), F.lit("\n"))
    text = F.when(F.col("record").endswith("\r"), returns).otherwise(F.col("record"))
    parsed = F.from_csv(text, schema, {"escape": '"', "multiLine": "true"})
    return csv_records(spark, path).where(text != "").select(parsed.alias("row")).select("row.*")


def export_scan(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The rows of ``raw_csv_scan`` for one headered file or a folder of files
    with one header.  Files of more than ``split_bytes`` are read by blocks."""
    large = [p for p, size in storage.list_files_recursive(spark, path) if size > split_bytes and p.endswith(".csv")]
    if not large:
        return raw_csv_scan(spark, path)
    # Blocks need plain text; all other files, compressed ones included, are read whole.
    small = [p for p, size in storage.list_files_recursive(spark, path)
             if size and p not in large and not p.rsplit("/", 1)[1].startswith(("_", "."))]
    out = raw_csv_scan(spark, small) if small else split_csv_scan(spark, large.pop())
    for p in large:
        out = out.unionByName(split_csv_scan(spark, p))
    return out
