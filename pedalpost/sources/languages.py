"""Readers that load the programming language list as a vocabulary of language tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpost.functions.text import lower_case
from pedalpost.operators.positions import skip_lines
from pedalpost.sources.lines import read_lines
from pedalpost.sources.tables import load_table


def build_vocabulary(languages: DataFrame) -> DataFrame:
    """Return the distinct, lower-cased, non-null ``name`` values as a ``language`` column."""
    names = languages.dropna(subset="name")
    return names.select(lower_case(F.col("name")).alias("language")).distinct()


def load_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary from the stored ``languages`` table."""
    return build_vocabulary(load_table(spark, data_dir, "languages"))


def read_languages(spark: SparkSession, path: str, header_lines: int = 1) -> DataFrame:
    """Read ``name,link`` files into a vocabulary.

    Quoting is not supported. A line is valid only if it has exactly two fields after trailing empty
    ones are dropped, so a language with a missing link or a comma in its link is skipped.
    """
    fields = F.split(F.rtrim("line", F.lit(",")), ",")
    entries = skip_lines(read_lines(spark, path), header_lines).filter(
        F.size(fields) == 2
    )
    return build_vocabulary(entries.select(fields[0].alias("name")))
