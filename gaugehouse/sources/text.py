"""Read and write folders of newline-delimited UTF-8 text files, one file per task."""

from pyspark.sql import DataFrame, SparkSession


def write_lines(lines_df: DataFrame, folder: str) -> None:
    """Write a single string column as text files. The folder must not already exist."""
    lines_df.write.text(folder, lineSep="\n")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder, lineSep="\n").toDF("line")
