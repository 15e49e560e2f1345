"""Format conversations of typed parts for training, with a loss mask.

A visitor flattens each turn's parts (text, image, audio, document) in order
into one string: texts are escaped, every other part becomes a placeholder
with its attachment recorded and its expanded token count added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
PART = "struct<type:string,text:string,ref:string,size:bigint>"
_TURN = "struct<turn:bigint,role:string,parts:array<" + PART + ">>"
_OUTPUT = (
    "formatted string, loss array<struct<start:bigint,end:bigint>>, "
    "attachments array<struct<kind:string,ref:string,position:bigint,tokens:bigint>>, attachment_tokens bigint"
)


def escape(text: str) -> str:
    """Break up every ``<`` of a text, so that no text holds a control string; ``unescape`` undoes it."""
    return text.replace("<", "<\\")


def unescape(text: str) -> str:
    return text.replace("<\\", "<")


class PartVisitor:
    """Writes the parts of one conversation into a string and notes what they stand for.

    ``size`` of a part: pixels of an image, milliseconds of audio, pages of a
    document.  Expanded tokens: one per 784 pixels, one per 40 ms, 1,000 per
    page; at least one each.
    """

    UNITS = {"image": (784, 1), "audio": (40, 1), "document": (1, 1000)}

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.loss: list[dict] = []
        self.attachments: list[dict] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def visit(self, part: dict) -> None:
        kind = part["type"] or "text"
        if kind in self.UNITS:
            self.visit_attachment(kind, part)
        else:
            self.write(escape(part["text"] or ""))

    def visit_attachment(self, kind: str, part: dict) -> None:
        unit, tokens = self.UNITS[kind]
        count = max(1, -(-(part["size"] or 0) // unit)) * tokens
        self.attachments.append({"kind": kind, "ref": part["ref"], "position": self.length, "tokens": count})
        self.write(f"<|{kind}|>")

    def turn(self, role: str, parts: list[dict]) -> None:
        self.write(f"{START}{escape(role).replace(chr(10), '<|nl|>')}\n")
        start = self.length
        for part in parts:
            self.visit(part)
        if role == "assistant":
            self.loss.append({"start": start, "end": self.length})
        self.write(END)


def text_part(text: Column) -> Column:
    """A text column as an array with one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("bigint").alias("size")))


def format_conversations(df: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss, attachments, attachment_tokens, n_turns.

    Turns go by number (null first), ties by role and parts; repeated rows are
    turns of their own.  A null role is the empty role, null parts are an
    empty text, a part of unknown type is a text.  ``loss`` spans (code points of ``formatted``)
    cover each assistant turn's content.  All turns of one conversation meet
    in one row, as the formatted text itself does.
    """
    turns = df.select(
        df[conv_id].alias("conv_id"),
        F.struct(df[turn].cast("bigint").alias("turn"), F.coalesce(df[role], F.lit("")).alias("role"), df[parts].cast(f"array<{PART}>").alias("parts")).cast(_TURN).alias("item"),
    )
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("item")).alias("turns"))
    names = ["formatted", "loss", "attachments", "attachment_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for turns in batch.column(1).to_pylist():
                visitor = PartVisitor()
                for item in turns:
                    visitor.turn(item["role"], item["parts"] or [])
                rows.append(("".join(visitor.pieces), visitor.loss, visitor.attachments, sum(a["tokens"] for a in visitor.attachments)))
            sizes = pa.array([len(t) for t in batch.column(1).to_pylist()], pa.int64())
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            noted = pa.struct([("kind", pa.string()), ("ref", pa.string()), ("position", pa.int64()), ("tokens", pa.int64())])
            kinds = [pa.string(), pa.list_(span), pa.list_(noted), pa.int64()]
            made = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made, sizes], names=["conv_id", *names, "n_turns"])

    id_type = grouped.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(run, f"conv_id {id_type}, {_OUTPUT}, n_turns bigint")


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation: (role, content), attachments kept as placeholders."""
    turns = []
    for block in formatted.split(END)[:-1]:
        role, _, text = block[len(START):].partition("\n")
        turns.append((unescape(role.replace("<|nl|>", "\n")), unescape(text)))
    return turns


def masked_text(formatted: str, loss: list[dict]) -> str:
    """The text under the loss mask, unescaped."""
    return "".join(unescape(formatted[s["start"] : s["end"]]) for s in loss)


def read_back_digests(df: DataFrame) -> DataFrame:
    """Digests of what a reader of ``format_conversations`` output gets back.

    conv_id, n_turns, turns_sha256 (role, newline, text, newline per turn),
    loss_chars, loss_sha256 (the text under the loss mask) and formatted_chars.
    """
    id_type = df.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        for batch in batches:
            rows = []
            for formatted, loss in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                turns = parse(formatted)
                under = masked_text(formatted, loss)
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((len(turns), sha256(said.encode()).hexdigest(), len(under), sha256(under.encode()).hexdigest(), len(formatted)))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            made = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=names)

    schema = f"conv_id {id_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return df.select("conv_id", "formatted", "loss").mapInArrow(run, schema)
