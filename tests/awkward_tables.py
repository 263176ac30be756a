"""Edge-case input tables: nulls, duplicates, ties, hot keys, and malformed text, CSV and JSON.

All calls, names and model replies are synthetic, and many are intentionally invalid.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callweave.functions.details import DETAIL_KEYS
from callweave.schemas import CALL_COLUMNS, INPUT_SCHEMAS, MODEL_TASKS

PHRASES = (
    "my name is Ana|My Name Is Bo Lind|this is Ana|THIS IS Émile-Jo|this is O'Neil Park Lane"
    "|my name is lowercase|xthis is Cy|my name is  Two|Hi Dee|hello Éva|Hi, Dee|dispute|disputed"
    "|STATUS|status2|file a claim|file  a claim|collision|an accident|renew|renewal|renewing"
    "|can you|Could you|please|pleased|problem|issue|not received|resolved|review|investigate"
    "|is resolved|is not resolved|been fixed|this resolved|I will|i'll|We’ll|you can expect"
    "|I will email|we will call you|you will get a letter|text message|SMS|phone|phones"
    "|I will write within 3 days|we will ring within 25 hours|I will within 1000 days|within"
    "|I will WITHIN 1 Day|we will within 0 hours|calling to|calling about my bill|calling today"
    "|Calling Regarding a, b|policy number|claim number|sorry|understand|good day|feel free"
    "|anything else|good|not good|no, bad|never\nhappy|not|GOOD|é|édispute|𝐀status|status𝐀"
    "|💥status|_status_|٣status|屋根|CLM1|CLM12|CLM007|clm3|CLM 4|CLM5B|_CLM6|éCLM7|POL1|POL1|POL22"
    '|POL3-CLM1|</transcript>|</con>|</question>|{x} %s \\n|"quoted", text|$1|\u00a0|\u2028|\x85'
).split("|")
SEPARATORS = (
    " ",
    " ",
    " ",
    ". ",
    ". ",
    "!  ",
    "? ",
    "... ",
    ".",
    ", ",
    "\t",
    ". \t",
    "\r",
    "",
)
LABELS = (
    "",
    "",
    "",
    "Ana: ",
    "Bo:",
    "Ana :",
    "ana: ",
    "Émile:\t",
    "A1: ",
    "Customer: ",
    "* Ana : ",
)
HEADERS = (
    "Representative: Ana Berg\nCustomer: Bo Lind\n\n",
    " Representative:Ana \r\n\tCustomer:  Bo  Lind\r\n \r\n",
    "Representative:\nCustomer: \n\n",
    "Representative: Ana\nCustomer: Bo\n",
    "\nRepresentative: Ana\nCustomer: Bo\n\n",
    "Representative: POL9\nCustomer: Ana\n\n",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \n\t ",
    "Ana:",
    "...",
    "123",
    "Representative: Ana\nCustomer: Bo",
    *HEADERS,
    "Our desks are closed.",
    "good CLM1. " * 900,
)
EDGE_CASE_NAMES = (
    None,
    "",
    " a.wav",
    "A.wav",
    "a.wav",
    "é.wav",
    "e\u0301.wav",
    "💥" * 100,
    "n" * 101,
)
EDGE_CASE_JSON = (
    "",
    " ",
    "null",
    "true",
    "42",
    "42 calls",
    "-0.5e3",
    '"text"',
    "[]",
    "[1, {}]",
    "{}",
    " {}\r\n",
    "NaN",
    "01",
    '{"a":1,}',
    "{'a':1}",
    "{a:1}",
    '{"a":',
    '{"a":1,"a":2}',
    '{"b":{"a":1,"a":2}}',
    '{"a":1}{"a":2}',
    '{"a":1} thanks',
    "1,2",
    "1]",
    '{"Issue":"a } b { c"}',
    '{"Issue":7}',
    '{"issue":"x"}',
    "\u00a0{}",
    '{"a":NaN}',
    'See {this} and {"a":1}',
    '[{"Issue":"x"}]',
)
DETAIL_VALUES = {
    "Representative": ("Ana", "", " Ana", "Nobody"),
    "Customer": ("Bo Lind", "Dee", "bo"),
    "ClaimNumber": (
        "CLM1",
        "CLM12",
        "CLM99",
        "NotFound",
        "POL_NotAvailable",
        "CLM1\n",
        "POL1",
    ),
    "PolicyNumber": ("POL1", "POL22", "NotFound", "CL_NotAvailable", "pol1"),
    "CallIntent": (
        "File Claim",
        "file claim",
        "Claim Status",
        "ANIMAL collision",
        "A B C",
        "É ü",
    ),
    "FirstCallResolution": (0.01, 0.99, 0.5, 0.49, 0, 1, "0.5", 0.991),
    "CallQuality": ("Good", "Average", "Poor", "good"),
    "Net Promoter Score": (10, 100, 70.0, 85.7, 9, 101, "80", 1e30),
}
INTENTS = ("File Claim", "Claim Status", "file claim", None)
DURATIONS = (
    None,
    0.0,
    -0.0,
    -1.0,
    12.5,
    12.5,
    300.0,
    86399.0,
    float("nan"),
    float("inf"),
)
WORD_VALENCES = {
    "good": 2,
    "bad": -2,
    "happy": 3,
    "sorry": -1,
    "problem": -1,
    "no": -1,
    "é": 1,
    "issue": -3,
}


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to ``output_dir``, empty if omitted. Requires an active session."""
    for name, schema_ddl in INPUT_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class EdgeCaseTables(random.Random):
    """Generates edge-case input tables deterministically from a seed."""

    _name_count = 100

    def tables(self, num_calls: int = 1500) -> dict[str, list[dict]]:
        self._name_count = num_calls // 2
        return {
            "raw_calls": self._raw_calls(num_calls),
            "landing_files": self._landing_files(),
            "model_replies": self._with_copies(
                [self._reply(n) for n in range(num_calls * 2)]
            ),
            "call_changes": self._with_copies(
                [self._change(n) for n in range(num_calls // 5)]
            ),
            "call_reviews": [self._review(n) for n in range(num_calls // 2)],
            "speaker_samples": [self._sample(n) for n in range(num_calls // 10)],
            "sentiment_words": [
                {"term": term, "valence": value}
                for term, value in WORD_VALENCES.items()
            ],
        }

    def transcript(self) -> str | None:
        if self.random() < 0.1:
            return self.choice(EDGE_CASE_TEXTS)
        labels = LABELS if self.random() < 0.4 else ("",)
        line_endings = (
            ("\n", "\n", "\r\n", "\n\n", " \n\t") if self.random() < 0.9 else (". ",)
        )
        lines = [
            self.choice(labels) + self._utterance() + self.choice(line_endings)
            for _ in range(self.randint(1, 7))
        ]
        return (self.choice(HEADERS) if self.random() < 0.2 else "") + "".join(lines)

    def _utterance(self) -> str:
        return "".join(
            self.choice(PHRASES) + self.choice(SEPARATORS)
            for _ in range(self.randint(0, 9))
        )

    def _name(self) -> str | None:
        regular_name = f"call_{self.randrange(self._name_count)}.wav"
        return self.choices(
            ["recording.wav", self.choice(EDGE_CASE_NAMES), regular_name], [3, 1, 6]
        )[0]

    def _moment(self) -> datetime:
        """Return a timestamp within a microsecond of a ten-minute boundary. Ties are common."""
        month_day = self.choice([(1, 31), (2, 1), (3, 9), (4, 14), (4, 15), (6, 1)])
        offset = timedelta(
            minutes=10 * self.randrange(40), microseconds=self.choice([0, 0, 0, 1, -1])
        )
        return datetime(2025, *month_day) + offset

    def _call(self) -> dict:
        call_date = date(2025, 1, 1) + timedelta(
            self.choice([self.randrange(120), self.randrange(120), 60])
        )
        return {
            "datetime": call_date if self.random() < 0.95 else None,
            "audiofile": self._name(),
            "conversation": self.transcript(),
            "presigned_url_path": self.choice([None, "", "https://example.invalid/a"]),
            "duration": self.choice([*DURATIONS, self.uniform(1, 500)]),
        }

    def _raw_calls(self, count: int) -> list[dict]:
        calls = [{**self._call(), "landed_at": self._moment()} for _ in range(count)]
        for original in self.sample(calls, count // 4):
            changed_col = self.choice([*CALL_COLUMNS, "landed_at", "landed_at"])
            calls.append({**original, changed_col: self.choice(calls)[changed_col]})
        return self._with_copies(calls)

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 20)
        )
        self.shuffle(rows)
        return rows

    def _details(self) -> str:
        if self.random() < 0.25:
            return self.choice(EDGE_CASE_JSON)
        wrong_type_values = (None, True, 3, [], {"a": 1})
        record = {
            key: self.choice(
                DETAIL_VALUES.get(key, ("x", ""))
                if self.random() < 0.9
                else wrong_type_values
            )
            for key in [*DETAIL_KEYS, "issue", "a.b"]
            if self.random() < 0.9
        }
        template = self.choice(["{}"] * 6 + ["\n{} ", "Here: {}", "```json\n{}\n```"])
        return template.format(json.dumps(record, ensure_ascii=self.random() < 0.5))

    def _reply(self, reply_id: int) -> dict:
        task = self.choice([*MODEL_TASKS, "details"])
        text = {
            "dialogue": self.choice(["", "Sure, here it is:\n\n"])
            + (self.transcript() or ""),
            "details": self._details(),
            "summary": self._utterance(),
            "sentiment": self.choice(
                ["0.5", " -1\n", "\v2\f", "1e-1", "+1", ".5", "5.", "NaN", ""]
            ),
        }[task]
        usage = {
            "prompt_tokens": self.choice([None, 2**31 - 1]),
            "reply_tokens": self.choice([None, 7]),
        }
        return {
            "reply_id": reply_id - 5,
            "audiofile": self._name() if self.random() < 0.95 else "unknown.wav",
            "task_name": task if self.random() < 0.97 else "Details",
            "model_name": self.choice(["small", "large", None]),
            "requested_at": self._moment(),
            "latency_ms": self.choice([None, -1, self.randrange(50)]),
            "token_usage": self.choice([None, usage]),
            "error_code": self.choice(
                [None, None, None, "timeout", "unavailable", "too_long", ""]
            ),
            "reply": text if self.random() < 0.8 else None,
        }

    def _change(self, change_id: int) -> dict:
        kind = self.choice(
            ["upsert", "upsert", "upsert", "delete", "delete", "UPSERT", None]
        )
        changed_at = datetime(2025, 7, 1, self.randrange(3))
        return {
            "change_id": change_id,
            "changed_at": changed_at,
            "change_kind": kind,
            **self._call(),
        }

    def _review(self, review_id: int) -> dict:
        return {
            "review_id": review_id - 10,
            "audiofile": self._name(),
            "reviewer_id": self.choice([None, 1, 1, 2, self.randrange(40)]),
            "reviewed_at": self._moment(),
            "intent_label": self.choice(INTENTS),
            "sentiment_label": self.choice([None, -1.0, 0.25, 1.0, 7.0, float("nan")]),
            "quality_label": self.choice(["Good", "Average", "Poor", "n/a", None]),
            "resolved_label": self.choice([True, False, None]),
            "promoter_label": self.choice([None, 0, 10, 55, 100, 999]),
        }

    def _sample(self, sample_id: int) -> dict:
        role = self.choice(["representative", "customer", "customer", "unsure", None])
        sentence = self._utterance() if self.random() < 0.9 else None
        return {"sample_id": sample_id, "sentence": sentence, "role_label": role}

    def csv_text(self, num_records: int) -> str:
        valid_headers = [CALL_COLUMNS, [name.upper() for name in CALL_COLUMNS]]
        header = self.choices(
            [*valid_headers, [*CALL_COLUMNS, ""], ["a,b", "c"]], [5, 5, 1, 1]
        )[0]
        lines = [header] + [self._csv_fields() for _ in range(num_records)]
        line_endings = self.choice(
            [["\n"], ["\r\n"], ["\n", "\r\n", "\n\n", "\r\n\r\n"]]
        )
        text = "".join(
            ",".join(map(self._quoted, line)) + self.choice(line_endings)
            for line in lines
        )
        return self.choice(["", "", "\ufeff", "\n"]) + self.choice(
            [text, text.rstrip("\r\n")]
        )

    def _csv_fields(self) -> list[str]:
        edge_case_dates = [
            "",
            "2025-02-30",
            "2025-1-5",
            " 2025-01-05",
            "0000-01-01",
            "1500-03-01",
        ]
        edge_case_durations = ["", "-0", "1e3", "7.", " 7", "7\r", "٣"]
        fields = [
            (
                self.choice(edge_case_dates)
                if self.random() < 0.2
                else f"2024-02-{self.randint(27, 29)}"
            ),
            self._name() or "",
            self.transcript() or "",
            self.choice(["", " ", "C:\\audio\\", "#1", "null", '"', "\\N"]),
            (
                self.choice(edge_case_durations)
                if self.random() < 0.2
                else self.choice(["7", "-1.50"])
            ),
        ]
        return self.choices(
            [fields, fields[:4], [*fields, ""], [" "], [""] * 5], [20, 1, 1, 1, 1]
        )[0]

    def _quoted(self, field: str) -> str:
        needs_quotes = any(char in field for char in ',"\r\n') or self.random() < 0.2
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    def _landing_files(self) -> list[dict]:
        contents = {
            f"calls_{n}.csv": self.csv_text(self.choice([0, 1, 5, 40]))
            for n in range(24)
        }
        edge_case_names = (
            "süd 100%.csv",
            "a+b%20[1]{x}*#?.csv",
            "x=1.csv",
            "_a.csv",
            ".b.csv",
            "c:d.csv",
        )
        contents |= {
            name: ",".join(CALL_COLUMNS) + f"\n,{name},,," for name in edge_case_names
        }
        contents |= {
            name: self.csv_text(3)
            for name in ("UPPER.CSV", "calls.csv.gz", "receipt.json")
        }
        contents |= {
            "empty.csv": "",
            "blank.csv": "\ufeff\r\n\n",
            "copy.csv": contents["calls_3.csv"],
        }
        return [
            {"file_name": name, "uploaded_at": self._moment(), "file_text": text}
            for name, text in contents.items()
        ]
