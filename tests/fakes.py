"""Builders for small DataFrames of synthetic calls, and a fake model that records its requests."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callweave.loading.enrichers import RuleEnricher
from callweave.operators.inference import ModelClient
from callweave.schemas import INPUT_SCHEMAS


def make_df(
    spark: SparkSession, table_or_ddl: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame using a named input table's schema or a DDL schema string."""
    schema = StructType.fromDDL(INPUT_SCHEMAS.get(table_or_ddl, table_or_ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def call(
    filename: str | None, text: str | None = "Hello.", day: int = 1, **overrides: object
) -> dict:
    """Build a raw call record for the given day in January 2025."""
    defaults = {
        "datetime": date(2025, 1, day),
        "landed_at": datetime(2025, 1, day),
        "duration": 9.0,
    }
    return {"audiofile": filename, "conversation": text, **defaults, **overrides}


def make_change(
    change_id: int, hour: int, kind: str, filename: str | None, text: str | None = None
) -> dict:
    """Build a change record timestamped at the given hour on 2025-07-01."""
    changed_at = datetime(2025, 7, 1, hour)
    return call(
        filename, text, change_id=change_id, changed_at=changed_at, change_kind=kind
    )


class FailingEnricher(RuleEnricher):
    """Enricher that fails inside the Spark tasks that write the enriched table."""

    def add_findings(self, dialogues_df: DataFrame) -> DataFrame:
        findings_df = super().add_findings(dialogues_df)
        return findings_df.withColumn("call_summary", raise_error("power cut"))


class RecordingModel:
    """Fake model that returns ``answer(model, prompt)`` and logs each request to its own file."""

    def __init__(self, base_dir: Path, answer: Callable[[str, str], str]):
        self._folder = base_dir / "requests"
        self._folder.mkdir()
        self._answer = answer

    def client(self, **client_options: int) -> ModelClient:
        requests_dir, answer = self._folder, self._answer

        def complete(model: str, prompts: list[str]) -> list[str]:
            (requests_dir / uuid.uuid4().hex).write_text(json.dumps([model, prompts]))
            return [answer(model, prompt) for prompt in prompts]

        return ModelClient(lambda: complete, pause_seconds=0, **client_options)

    def requests(self) -> list[tuple[str, list[str]]]:
        return [tuple(json.loads(file.read_text())) for file in self._folder.iterdir()]

    def prompts(self) -> list[str]:
        return sorted(prompt for _, prompts in self.requests() for prompt in prompts)
