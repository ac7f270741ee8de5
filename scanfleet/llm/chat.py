"""Chat transcripts from event logs, formatted for training.

A log holds what happened in a conversation: messages are opened, text streams in as
deltas, edits replace a message's text, and a regeneration discards it to start anew.
Logs are brought together by conversation, sorted by sequence number and folded into
the final messages, which a template then renders::

    <|im_start|>role
    text<|im_end|>

A ``<|`` inside a text would read as a control string. It gets a backslash, ``<\\|``,
and one more where there are some already, so every text can be restored exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN, DELTA, EDIT, REGENERATE = "open", "delta", "edit", "regenerate"
START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    """A role takes one line."""
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def fold(events: list[dict]) -> list[tuple[str, str]]:
    """Final messages, as role and text, from sorted events.

    Messages keep the order in which they first appear. A null text or role is empty.
    An event for a message that no event opened opens it.
    """
    roles: dict[object, str] = {}
    texts: dict[object, list[str]] = {}
    for event in events:
        message, kind, text = event["message"], event["kind"], event["text"] or ""
        own = texts.setdefault(message, [])
        roles[message] = event["role"] or roles.get(message, "")
        if kind in (EDIT, REGENERATE):
            own.clear()
        own.append(text)
    return [(roles[message], "".join(own)) for message, own in texts.items()]


def render(turns: list[tuple[str, str]]) -> tuple[str, list[dict]]:
    """The formatted conversation, and the spans of it that the model learns from."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{_escape_role(role)}\n", escape(text)
        if role == TRAINED_ROLE:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts.append(f"{head}{body}{END}\n")
        at += len(parts[-1])
    return "".join(parts), spans


def format_conversations(events: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """``conversation``, ``formatted`` and ``loss_spans`` (code points) of each conversation.

    ``events`` has the columns ``sequence``, ``message``, ``kind``, ``role`` and ``text``
    besides the conversation's id. Other columns are ignored. Ties in sequence are taken
    in the order of the other columns. A conversation is one value in the result, so it
    has to fit into a task, and only that.
    """
    log = F.sort_array(F.collect_list(F.struct("sequence", "message", "kind", "role", "text"))).alias("log")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text, spans = render(fold(batch.column("log")[i].as_py()))
                columns = [batch.column("id").slice(i, 1), pa.array([text]), pa.array([spans], type=span_type)]
                yield pa.RecordBatch.from_arrays(columns, [conversation, "formatted", "loss_spans"])

    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    schema = T.StructType().add(conversation, events.schema[conversation].dataType).add("formatted", "string")
    schema = schema.add("loss_spans", T.ArrayType(T.StructType().add("start", "long").add("end", "long")))
    grouped = events.groupBy(F.col(conversation).alias("id")).agg(log)
    return grouped.mapInArrow(run, schema)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    return [(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def read_conversations(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """``conversation``, ``turns``, ``trained`` texts and ``formatted_chars``, read back from the format."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("formatted").to_pylist()
            turns = [[{"role": r, "text": t} for r, t in parse(text)] for text in texts]
            spans = batch.column("loss_spans").to_pylist()
            trained = [[unescape(t[s["start"] : s["end"]]) for s in own] for t, own in zip(texts, spans)]
            turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            columns = [batch.column(conversation), pa.array(turns, type=turn_type)]
            columns += [pa.array(trained, type=pa.list_(pa.string())), pa.array(map(len, texts), type=pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = T.StructType().add(conversation, formatted.schema[conversation].dataType)
    schema = schema.add("turns", T.ArrayType(T.StructType().add("role", "string").add("text", "string")))
    schema = schema.add("trained", T.ArrayType(T.StringType())).add("formatted_chars", "long")
    return formatted.mapInArrow(run, schema)


def digest_conversations(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Counts and digests of what each formatted conversation holds, to compare with its source."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return read_conversations(formatted, conversation).select(
        conversation,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
    )
