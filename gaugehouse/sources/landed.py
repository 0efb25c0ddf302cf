"""Batch and streaming readers that apply the declared schema to the collectors' Parquet landing files."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.schemas import TableSpec


def landing_path(folder: str, spec: TableSpec) -> str:
    """Return a table's path in the landing folder. It may be a single file or a folder of files."""
    return f"{folder.rstrip('/')}/{spec.name}.parquet"


def scan_table(spark: SparkSession, location: str, spec: TableSpec) -> DataFrame:
    """Read the files at ``location``. Declared columns missing from a file are read as null."""
    return spark.read.schema(spec.schema).parquet(location).select(*spec.columns)


def stream_table(
    spark: SparkSession, location: str, spec: TableSpec, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the files at ``location``, reading at most ``files_per_batch`` in each micro-batch."""
    # A streaming source path must be a folder or a glob. A single-alternative glob also matches a single file.
    parent, separator, name = location.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(spec.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{parent}{separator}{{{name}}}").select(*spec.columns)


def read_landing_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    return scan_table(spark, landing_path(folder, spec), spec)


def landing(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    return stream_table(spark, landing_path(folder, spec), spec)
