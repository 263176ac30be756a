"""Jobs that inspect landing files before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from callweave.sources.call_files import (
    CSV_SUFFIX,
    call_records,
    infer_column_types,
    filter_parseable_calls,
)
from callweave.sources.inputs import read_input
from callweave.sources.landing import LandingFolder
from callweave.workspace import new_scratch_path


def land_uploads(spark: SparkSession, data_dir: str) -> LandingFolder:
    """Write the uploaded files to a new landing folder."""
    folder = LandingFolder(spark, new_scratch_path(spark, "landing"))
    folder.place(read_input(spark, data_dir, "landing_files"))
    return folder


def _read_csv_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_uploads(spark, data_dir).files(CSV_SUFFIX).csv_blocks()


def list_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the landing folder with its size and checksum."""
    return land_uploads(spark, data_dir).files().with_checksums()


def read_calls_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed CSV records as typed rows. Values that fail to cast become null."""
    return filter_parseable_calls(call_records(_read_csv_blocks(spark, data_dir)))


def infer_landing_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landing file's schema to detect schema drift before loading."""
    return infer_column_types(_read_csv_blocks(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records a load would accept or reject, by file and rejection reason."""
    records = call_records(_read_csv_blocks(spark, data_dir))
    return records.groupBy("file_name", "outcome").agg(count("*").alias("records"))
