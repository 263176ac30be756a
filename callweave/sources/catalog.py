"""Call tables registered as plain Parquet tables in the Spark catalog, for use from SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from callweave.functions.sql_text import quoted_name, quoted_text
from callweave.functions.values import name_too_long
from callweave.schemas import (
    DIALOGUE_SCHEMA,
    ENRICHED_SCHEMA,
    QUARANTINE_SCHEMA,
    RAW_SCHEMA,
)
from callweave.sources.call_files import NAME_TOO_LONG

TABLE_SCHEMAS = {
    "raw_calls": RAW_SCHEMA,
    "call_dialogues": DIALOGUE_SCHEMA,
    "enriched_calls": ENRICHED_SCHEMA,
    "quarantined_records": QUARANTINE_SCHEMA,
}


class CallDatabase:
    """Catalog database ``name`` with the tables in ``TABLE_SCHEMAS``, stored under ``location``.

    The database and tables are created if missing. Data from earlier sessions is preserved.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self._name = quoted_name(name)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._name} LOCATION {quoted_text(location)}"
        )
        for table, schema in TABLE_SCHEMAS.items():
            ddl = f"{self.name_of(table)} ({schema})"
            path = quoted_text(f"{location}/{table}")
            spark.sql(f"CREATE TABLE IF NOT EXISTS {ddl} USING parquet LOCATION {path}")

    def name_of(self, table: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{self._name}.{quoted_name(table)}"

    def read(self, table: str) -> DataFrame:
        """Read the full table, including rows from earlier loads."""
        return self.spark.table(self.name_of(table))

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df``, matching columns by name. Duplicate rows are preserved."""
        aligned_df = df.select(*self.read(table).columns)
        aligned_df.write.insertInto(self.name_of(table))

    def insert(self, table: str, columns: list[str], df: DataFrame) -> None:
        """Insert ``df`` into ``columns`` by position, leaving the other columns null."""
        column_list = ", ".join(map(quoted_name, columns))
        statement = (
            f"INSERT INTO {self.name_of(table)} ({column_list}) SELECT * FROM {{rows}}"
        )
        self.spark.sql(statement, rows=df)

    def insert_enriched(self, df: DataFrame) -> None:
        """Insert the first nine enriched columns, quarantining rows whose file name is too long."""
        columns = self.read("enriched_calls").drop("response_given").columns
        df = df.toDF(*columns)
        is_too_long = name_too_long(col("audio_file_name"))
        rejected_df = df.filter(is_too_long).select(
            lit("enriched_calls"),
            lit(NAME_TOO_LONG),
            to_json(struct("*")).alias("record"),
        )
        self.insert("quarantined_records", ["source", "reason", "record"], rejected_df)
        self.insert("enriched_calls", columns, df.filter(~is_too_long))
