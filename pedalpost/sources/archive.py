"""Line archives: raw text files stored as Parquet rows of ``file_name, byte_offset, line``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalpost.sources.lines import BYTE_ORDER_MARK
from pedalpost.sources.tables import load_table
from pedalpost.workspace import new_scratch_path


def read_archived_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an archive as a line table, using the recorded byte offsets as positions."""
    return load_table(spark, data_dir, name).withColumn(
        "position", F.col("byte_offset")
    )


def unpack(
    spark: SparkSession, data_dir: str, name: str, part_bytes: int = 64 << 20
) -> str:
    """Extract an archive to a shared scratch folder, preserving line order, and return its path.

    Each file is split into parts of at most about ``part_bytes``, so large files are processed in
    parallel. A part is named after the recorded offset of its first line. A new part starts
    wherever lines were edited or removed, so readers find every line at its recorded offset.
    """
    offset, line = F.col("byte_offset"), F.col("line")
    block = F.expr(f"byte_offset div {part_bytes:d}")
    window = Window.partitionBy("file_name", block).orderBy(offset)
    is_contiguous = offset.eqNullSafe(
        F.lag(offset + F.octet_length(line) + 1).over(window)
    )
    output_line = F.when(
        F.col("opens_part"), F.concat(F.lit(BYTE_ORDER_MARK), line)
    ).otherwise(line)
    parts = (
        load_table(spark, data_dir, name)
        .withColumn("opens_part", ~is_contiguous)
        .withColumn("start", F.max(F.when(F.col("opens_part"), offset)).over(window))
        .sortWithinPartitions("file_name", "start", offset)
        .select("file_name", "start", output_line.alias("line"))
    )
    return _written(parts, name)


def unpack_unordered(spark: SparkSession, data_dir: str, name: str) -> str:
    """Extract an archive without a shuffle, for readers that ignore line order and blank lines."""
    return _written(_preserve_byte_order_marks(load_table(spark, data_dir, name)), name)


def _preserve_byte_order_marks(archive: DataFrame) -> DataFrame:
    """Insert a blank line before each line starting with a BOM, so readers do not strip the BOM."""
    line = F.col("line")
    output_line = F.when(
        line.startswith(BYTE_ORDER_MARK), F.concat(F.lit("\n"), line)
    ).otherwise(line)
    return archive.select("file_name", output_line.alias("line"))


def _written(lines: DataFrame, name: str) -> str:
    folder = new_scratch_path(lines.sparkSession, name)
    writer = lines.write.partitionBy(*lines.drop("line").columns).option(
        "maxRecordsPerFile", 0
    )
    writer.text(folder, compression="none", lineSep="\n")
    return folder
