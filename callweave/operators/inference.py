"""Asking a language model for every row, in batches, inside the tasks.

A backend is a function ``(model name, prompts) -> replies``. The caller supplies a factory for
it, which is called once per task that has something to ask, so connections and weights are set
up on the executors.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct

from callweave.operators.skew import compute_num_partitions

Backend = Callable[[str, list[str]], Sequence[str]]

REPLY_COLUMNS = "reply STRING, error_text STRING"
_REPLY_TYPE = pa.struct([("reply", pa.string()), ("error_text", pa.string())])


@dataclass(frozen=True)
class ModelNames:
    """The model that the backend is asked to use for each task."""

    dialogue: str = "llama2-70b-chat"
    details: str = "llama3-8b"
    summary: str = "summarize"
    sentiment: str = "sentiment"


@dataclass(frozen=True)
class ModelClient:
    """Sends prompts to a backend, ``request_size`` at a time.

    A failed request is halved until the prompts at fault stand alone. Those are tried ``retries``
    more times and then fail by themselves without stopping the job.

    An ``OSError`` is a fault of the service, and any other error one of the prompt. After the
    former the client waits, twice as long each time. If ``outage_after`` different prompts in a row
    meet one, the task fails, so that a job stops early instead of slowly filling a table with
    errors.

    A task gets about ``prompts_per_task`` rows, which is what is paid for again if it is lost.
    """

    start_backend: Callable[[], Backend]
    request_size: int = 32
    retries: int = 2
    pause_seconds: float = 1.0
    outage_after: int | None = 30
    prompts_per_task: int = 2_500

    def __post_init__(self) -> None:
        if min(self.request_size, self.prompts_per_task) < 1 or self.retries < 0:
            raise ValueError("Sizes must be at least 1 and retries at least 0.")

    def spread(self, rows: DataFrame) -> DataFrame:
        """Deal out rows that are about to be sent by their number, whatever their bytes."""
        return rows.repartition(
            compute_num_partitions(
                rows.sparkSession, rows.count(), self.prompts_per_task
            )
        )

    def complete(self, model: str, prompt: Column) -> Column:
        """``struct<reply, error_text>`` for each prompt. A null prompt is not sent.

        Every action on the result asks the model again, so store it before reading it.
        """
        return self.complete_each(answer=(model, prompt))["answer"]

    def complete_each(self, **requests: tuple[str, Column]) -> Column:
        """A struct with one answer per named ``(model, prompt)``, from one pass through Python."""
        models = {name: model for name, (model, _) in requests.items()}

        def answer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            backend = cache(self.start_backend)
            for prompts in batches:
                answers = [
                    self._answer_all(backend, model, prompts.field(name).to_pylist())
                    for name, model in models.items()
                ]
                yield pa.StructArray.from_arrays(answers, list(models))

        fields = ", ".join(f"{name} STRUCT<{REPLY_COLUMNS}>" for name in models)
        # Marked as nondeterministic so that the optimizer never evaluates it twice for one row.
        function = arrow_udf(answer, fields).asNondeterministic()
        return function(
            struct(*[prompt.alias(name) for name, (_, prompt) in requests.items()])
        )

    def reply_function(self) -> Callable[[Column, Column], Column]:
        """A function of a model's name and a prompt, to register for SQL. A failure gives null."""

        def reply(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            backend = cache(self.start_backend)
            for models, prompts in batches:
                replies = pa.nulls(len(prompts), pa.string())
                for model in pc.unique(models.drop_null()).to_pylist():
                    own = pc.if_else(pc.equal(models, model), prompts, None).to_pylist()
                    answers = self._answer_all(backend, model, own)
                    replies = pc.coalesce(replies, answers.field("reply"))
                yield replies

        return arrow_udf(reply, "string").asNondeterministic()

    def _answer_all(
        self, backend: Callable[[], Backend], model: str, prompts: list[str | None]
    ) -> pa.Array:
        answers = self._answers(
            backend, model, [text for text in prompts if text is not None]
        )
        return pa.array(
            [{} if prompt is None else next(answers) for prompt in prompts], _REPLY_TYPE
        )

    def _answers(
        self, backend: Callable[[], Backend], model: str, prompts: list[str]
    ) -> Iterator[dict]:
        unserved_in_a_row = set()
        for start in range(0, len(prompts), self.request_size):
            request = prompts[start : start + self.request_size]
            for prompt, outcome in zip(request, self._ask(backend(), model, request)):
                if isinstance(outcome, OSError):
                    unserved_in_a_row.add(prompt)
                else:
                    unserved_in_a_row.clear()
                if isinstance(outcome, str):
                    yield {"reply": outcome.encode(errors="replace")}
                    continue
                error_text = f"{type(outcome).__name__}: {outcome}"
                if len(unserved_in_a_row) == self.outage_after:
                    raise ConnectionError(f"{model} is down: {error_text}")
                yield {"error_text": error_text.encode(errors="replace")}

    def _ask(
        self, backend: Backend, model: str, prompts: list[str], tries: int = 0
    ) -> list[str | Exception]:
        try:
            replies = list(backend(model, prompts))
            if len(replies) != len(prompts) or not all(
                isinstance(text, str) for text in replies
            ):
                raise ValueError("The backend must return one text for each prompt.")
            return replies
        except Exception as error:
            fault = error
        if len(prompts) > 1:
            half = len(prompts) // 2
            return [
                *self._ask(backend, model, prompts[:half]),
                *self._ask(backend, model, prompts[half:]),
            ]
        if tries == self.retries:
            return [fault]
        if isinstance(fault, OSError):
            time.sleep(self.pause_seconds * 2**tries)
        return self._ask(backend, model, prompts, tries + 1)
