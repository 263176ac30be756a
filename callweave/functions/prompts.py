"""The prompts that ask a model for a call's dialogue, details, summary and sentiment."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace

from callweave.functions.details import DETAIL_FIELDS


@dataclass(frozen=True)
class PromptTemplate:
    """A prompt with a fixed prefix and suffix around tag-delimited input text.

    Closing tags in the input are escaped, so a caller's words cannot break out of the tags and
    inject instructions. Null input produces a null prompt, which is never sent.
    """

    head: str
    tag: str
    tail: str = ""

    def tagged(self, text: Column) -> Column:
        """Escape ``text`` and wrap it in this template's tags."""
        escaped = replace(text, lit(self._closing), lit(self._escaped_closing))
        return concat(lit(f"<{self.tag}>"), escaped, lit(self._closing))

    def around(self, text: Column) -> Column:
        """Build the full prompt for ``text``."""
        return concat(lit(self.head), self.tagged(text), lit(self.tail))

    def render(self, texts: pa.ChunkedArray) -> tuple[pa.ChunkedArray, pa.ChunkedArray]:
        """Return the tagged texts and full prompts for an Arrow array, for use in UDTFs."""
        escaped = pc.replace_substring(texts, self._closing, self._escaped_closing)
        tagged = pc.binary_join_element_wise(
            f"<{self.tag}>", escaped, self._closing, ""
        )
        return tagged, pc.binary_join_element_wise(self.head, tagged, self.tail, "")

    @property
    def _closing(self) -> str:
        return f"</{self.tag}>"

    @property
    def _escaped_closing(self) -> str:
        return f"&lt;/{self.tag}&gt;"


DIALOGUE_PROMPT = PromptTemplate(
    head="""\
System: You edit phone transcripts for an insurer. Stay neutral and never make anything up.

Rewrite the call in the transcript tags as a dialogue. First give the representative's name and \
the customer's name, then an empty line, then each turn on its own line, labelled with the \
speaker's first name. Keep every spoken word. Write no preamble and no closing remark.

This invented call shows the form:

Representative: Noor
Customer: Idris Fairweather

Noor: Larkspur Motor, Noor speaking.
Idris: Morning, Idris Fairweather here. A stone cracked my windscreen.
Noor: Sorry to hear it. Which policy is the car on?
Idris: POL204816.
Noor: Glass is covered, so I have opened CLM551902 and booked a fitter for Friday.
Idris: That suits me.

""",
    tag="transcript",
    tail="\n\nAnswer: The dialogue, starting with the two name lines, is:\n",
)

_FIELD_LIST = "\n".join(
    f'"{field.key}" ({field.json_type}): {field.request}' for field in DETAIL_FIELDS
)

EXTRACTION_PROMPT = PromptTemplate(
    head=f"""\
Read the insurance call in the question tags and reply with JSON only: one object, with no \
preamble, code fence or explanation. Use exactly these keys, in this order:

{_FIELD_LIST}

A call that ends in a promised update is not resolved. This invented one must score low on \
resolution:

Tomas: Larkspur Motor, Tomas speaking.
Wren: My car has been at the garage for nine days and nobody has approved the repair.
Tomas: The assessor's report is still out. I will chase it and text you an update by Thursday.
Wren: I will wait, then.

""",
    tag="question",
    tail="\n\nJSON:",
)

SUMMARY_PROMPT = PromptTemplate(
    head=(
        "Write a short summary of the conversation in the con tags. Keep every policy number and"
        " claim number exactly as spoken. Give no preamble and no explanation.\n\n"
    ),
    tag="con",
)

SENTIMENT_PROMPT = PromptTemplate(
    head=(
        "Rate the mood of the conversation in the con tags from -1 (hostile) to 1 (delighted)."
        " Reply with one plain decimal number and nothing else.\n\n"
    ),
    tag="con",
    tail="\n\nRating:",
)
