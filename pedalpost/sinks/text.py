"""Human-readable text reports."""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpost.operators.ranking import top_n_per_group
from pedalpost.workspace import materialize


def write_report(
    section_dfs: Mapping[str, DataFrame], line_formats: Mapping[str, str], path: str
) -> DataFrame:
    """Write a text report to the new folder ``path``, and return it as ``section, leg, line``.

    Each section's format string takes all columns of its DataFrame except the sort key ``leg``.
    Concatenating the part files in name order gives the full report, with a heading per section.
    """
    sections = (
        _format_section(name, line_formats[name], df)
        for name, df in section_dfs.items()
    )
    report = materialize(functools.reduce(DataFrame.unionByName, sections))
    section_names = F.lit(list(line_formats))
    headings = report.sparkSession.range(1).select(
        F.explode(section_names).alias("section")
    )
    headings = headings.select("section", F.lit(-1), F.format_string("[%s]", "section"))
    section_number = F.array_position(section_names, F.col("section"))
    report.union(headings).orderBy(section_number, "leg", "line").select(
        "line"
    ).write.text(path)
    return report


def print_report_preview(
    report: DataFrame, line_formats: Mapping[str, str], max_lines: int = 3
) -> None:
    """Print the first ``max_lines`` lines of each section of a report."""
    preview_rows = top_n_per_group(
        report, ["section"], ["leg", "line"], max_lines
    ).collect()
    for row in sorted(
        preview_rows, key=lambda row: (list(line_formats).index(row.section), row.place)
    ):
        print(row.line)


def _format_section(name: str, line_format: str, df: DataFrame) -> DataFrame:
    leg = F.col("leg") if "leg" in df.columns else F.lit(0).cast("bigint")
    line = F.format_string(line_format, *df.drop("leg").columns)
    return df.select(F.lit(name).alias("section"), leg.alias("leg"), line.alias("line"))
