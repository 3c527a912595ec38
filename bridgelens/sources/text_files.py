"""Read text files as numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgelens.operators.lineage import materialize
from bridgelens.operators.ordering import compute_run_offsets
from bridgelens.sources import files


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder into rows of `file_path`, `line_no` and `line_text`.

    Lines end with LF or CRLF and are numbered from 1. Large files are read in parallel blocks,
    and each block's first line number is derived from the line counts of the preceding blocks.
    """
    lines = materialize(
        spark.read.text(files.require_path(spark, path), lineSep="\n").select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.regexp_replace("value", r"\r\z", "").alias("line_text"),
        )
    )
    block_offsets = materialize(
        compute_run_offsets(lines, ["file_path"], "block", "serial")
    )
    line_no = (F.col("serial") + F.col("offset")).alias("line_no")
    return lines.join(block_offsets, ["file_path", "block"]).select(
        "file_path", line_no, "line_text"
    )
