"""SQL table functions and helpers for applying them to call data."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import arrow_udtf, coalesce, count
from pyspark.sql.types import StructType

from callweave.functions.identifiers import IDENTIFIER_PATTERN
from callweave.functions.prompts import DIALOGUE_PROMPT, PromptTemplate
from callweave.functions.sql_text import quoted_name
from callweave.functions.values import digest
from callweave.operators.skew import ROWS_PER_SLICE, HotKeys

_KNOWN_SIZE_COLUMN = "known_partition_rows"
_STRETCH = 32


def register_mentions_function(
    spark: SparkSession, name: str = "identifier_mentions"
) -> str:
    """Register ``name(text)``, which returns one row per claim or policy number with its position.

    The function is written in SQL, so a lateral join with it stays inside the JVM. Each identifier
    is prefixed with a ``#`` marker, and only the short chunks that contain a marker are split into
    characters to locate it. Each position is then reduced by the number of preceding markers.
    """
    marked_text = (
        f"regexp_replace(replace(text, '#', ' '), r'{IDENTIFIER_PATTERN}', '#$0')"
    )
    marker_positions = f"""array_compact(flatten(transform(
        regexp_extract_all({marked_text}, '(?s).{{1,{_STRETCH}}}', 0),
        (stretch, n) -> transform(
            IF(contains(stretch, '#'), split(stretch, ''), array()),
            (letter, place) -> IF(letter = '#', n * {_STRETCH} + place + 1, NULL)
        )
    )))"""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {_quoted(name)}(text STRING)
        RETURNS TABLE (mention_no INT, identifier STRING, start_at INT)
        RETURN SELECT inline(transform(
            arrays_zip(regexp_extract_all(text, r'{IDENTIFIER_PATTERN}', 0), {marker_positions}),
            (mention, earlier) -> struct(earlier + 1, mention.`0`, mention.`1` - earlier)
        ))
        """)
    return name


def join_table_function(
    df: DataFrame, function_name: str, input_column: str, aliases: Sequence[str] = ()
) -> DataFrame:
    """Lateral join ``df`` to a registered table function called on ``input_column``.

    The function may be written in SQL or Python. ``aliases`` renames its output columns.
    """
    alias_clause = f"({_quoted(*aliases)})" if aliases else ""
    call_sql = f"{_quoted(function_name)}(source.{_quoted(input_column)})"
    return df.sparkSession.sql(
        f"SELECT source.*, made.* FROM {{rows}} AS source, LATERAL {call_sql} AS made{alias_clause}",
        rows=df,
    )


class PartitionFunction:
    """A vectorised Arrow UDTF that processes all texts in a partition together.

    ``build(texts)`` takes an Arrow array and returns one array of the same length for each of the
    ``returns`` columns. In SQL it is called as ``SELECT * FROM name(TABLE(calls) PARTITION BY
    ...)`` and returns the pass-through columns in ``passes``, the partition size as
    ``partition_rows``, and the computed columns. It emits one row per input row, so duplicates
    are preserved.

    ``build`` receives each partition in full, regardless of size. Set ``row_wise`` if each result
    depends only on its own text; ``apply`` can then split and combine partitions across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        build: Callable[[pa.ChunkedArray], Sequence[pa.Array | pa.ChunkedArray]],
        returns: str,
        passes: StructType,
        text_column: str = "conversation",
        row_wise: bool = False,
    ):
        self.name, self._row_wise = name, row_wise
        added_schema = StructType.fromDDL(f"partition_rows BIGINT, {returns}")
        schema = StructType([*passes.toNullable().fields, *added_schema.fields])
        passthrough_names = passes.fieldNames()
        output_names = schema.fieldNames()

        def build_output(table: pa.Table, sizes: pa.Array) -> pa.Table:
            passthrough = table.select(passthrough_names).columns
            return pa.table(
                [*passthrough, sizes, *build(table[text_column])], output_names
            )

        class Handler:
            def __init__(self):
                self.held = []

            def eval(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
                # Row-wise batches with a precomputed partition size do not need buffering.
                if row_wise and _KNOWN_SIZE_COLUMN in batch.schema.names:
                    yield build_output(
                        pa.Table.from_batches([batch]), batch[_KNOWN_SIZE_COLUMN]
                    )
                else:
                    self.held.append(batch)

            def terminate(self) -> Iterator[pa.Table]:
                if self.held:
                    table = pa.Table.from_batches(self.held)
                    yield build_output(table, pa.repeat(len(table), len(table)))

        spark.udtf.register(name, arrow_udtf(Handler, returnType=schema))

    def apply(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        rows_per_slice: int = ROWS_PER_SLICE,
    ) -> DataFrame:
        """Apply the UDTF to ``df``, splitting skewed partitions across tasks if it is row-wise."""
        keyed = df.withColumn("partition_id", digest(*partition_by))
        table_arg = "TABLE({rows}) PARTITION BY partition_id"
        if self._row_wise:
            sliced = HotKeys(keyed, ["partition_id"], rows_per_slice, exact=True).slice(
                keyed
            )
            slice_size = count("*").over(Window.partitionBy("partition_id", "slice_no"))
            partition_size = coalesce("hot_rows", slice_size).alias(_KNOWN_SIZE_COLUMN)
            keyed = sliced.select(*df.columns, partition_size)
            table_arg = "TABLE({rows})"
        return df.sparkSession.sql(
            f"SELECT * FROM {_quoted(self.name)}({table_arg})", rows=keyed
        )


def register_prompt_function(
    spark: SparkSession,
    passes: StructType,
    name: str = "dialogue_prompts",
    prompt: PromptTemplate = DIALOGUE_PROMPT,
) -> PartitionFunction:
    """Register the prompt builder as a UDTF that adds ``tagged_text`` and ``oneshot_prompt``."""
    returns = "tagged_text STRING, oneshot_prompt STRING"
    return PartitionFunction(spark, name, prompt.render, returns, passes, row_wise=True)


def _quoted(*names: str) -> str:
    return ", ".join(map(quoted_name, names))
