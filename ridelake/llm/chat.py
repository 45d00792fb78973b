"""Chat transcripts from typed content parts, with a reversible template.

A message is a list of parts: text, image, audio or document.  A visitor
flattens them in order: text is escaped, every other part becomes one
placeholder in the text and one entry in the list of attachments, with the
number of tokens that the placeholder expands to.  Each message is then set
in the template

    <|im_start|>role
    content<|im_end|>

and the spans of assistant text are recorded as the loss mask.  Control
strings inside texts are escaped, so a reader gets back every role and text.
Messages are formatted one by one, so a conversation of any length spreads
over all tasks; a conversation's transcript is its messages in turn order.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
ATTACHMENT = "struct<type:string,ref:string,tokens:long>"
MESSAGE_SCHEMA = (f"conv_id long, turn long, formatted string, attachments array<{ATTACHMENT}>, "
                  "loss array<struct<first:int,last:int>>")
DIGEST_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                 "loss_sha256 string, formatted_chars long")
MESSAGE = re.compile(r"<\|im_start\|>(.*?)\n(.*)<\|im_end\|>\n", re.S)
ESCAPED = re.compile(r"\\(.)", re.S)

# What placeholders expand to: an image's square patches, audio frames, page tokens.
PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 1024


def escape(text: str) -> str:
    """Break up control strings: no ``<|`` is left, and ``unescape`` restores it."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text)


class PartFlattener:
    """Visits the parts of one message in order and builds its content."""

    def __init__(self):
        self.content = ""
        self.texts: list[tuple[int, int]] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        """Call the method for the part's type; an unknown type is an error."""
        kind = part["type"] or "text"
        method = getattr(self, f"visit_{kind}", None)
        if method is None:
            raise ValueError(f"unknown content part type: {kind}")
        method(part)

    def visit_text(self, part: dict) -> None:
        text = escape(part["text"] or "")
        if self.content.endswith("<") and text.startswith("|"):
            text = "\\" + text  # the control string would otherwise form across two parts
        self.texts.append((len(self.content), len(self.content) + len(text)))
        self.content += text

    def visit_image(self, part: dict) -> None:
        patches = [math.ceil((part[side] or 0) / PATCH_PIXELS) for side in ("width", "height")]
        self._attach("image", part, patches[0] * patches[1])

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, math.ceil((part["seconds"] or 0) * AUDIO_TOKENS_PER_SECOND))

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, (part["pages"] or 0) * TOKENS_PER_PAGE)

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        self.content += f"<|{kind}|>"
        self.attachments.append({"type": kind, "ref": part["ref"], "tokens": tokens})


def format_message(role: str, parts: list[dict]) -> tuple[str, list[dict], list[dict]]:
    """The message in the template, its attachments and the spans under the loss mask."""
    flat = PartFlattener()
    for part in parts:
        flat.visit(part)
    head = f"<|im_start|>{escape(role).replace('\n', '\\n')}\n"
    spans = flat.texts if role == "assistant" else []
    loss = [{"first": len(head) + a, "last": len(head) + b} for a, b in spans]
    return f"{head}{flat.content}<|im_end|>\n", flat.attachments, loss


def format_messages(messages: DataFrame) -> DataFrame:
    """Format every message; one row per row of ``messages``.

    Needs conv_id, turn, role and ``parts`` (an array of typed parts, see
    ``PART``).  Null roles, texts and part lists count as empty; repeated
    rows stay repeated and other columns are ignored.  Returns conv_id, turn,
    formatted, attachments and loss (spans of code points in ``formatted``).
    """
    def apply(frames: Iterator[pd.DataFrame]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()),
                            ("formatted", pa.string()),
                            ("attachments", pa.list_(pa.struct(
                                [("type", pa.string()), ("ref", pa.string()),
                                 ("tokens", pa.int64())]))),
                            ("loss", pa.list_(pa.struct([("first", pa.int32()),
                                                         ("last", pa.int32())])))])
        for batch in frames:
            done = [format_message(role or "", parts or []) for role, parts
                    in zip(batch.column("role").to_pylist(), batch.column("parts").to_pylist())]
            texts, attachments, loss = zip(*done) if done else ((), (), ())
            yield pa.record_batch([batch.column("conv_id"), batch.column("turn"),
                                   pa.array(texts, pa.string()),
                                   pa.array(attachments, schema.field("attachments").type),
                                   pa.array(loss, schema.field("loss").type)], schema=schema)

    wanted = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role",
                             F.col("parts").cast(f"array<{PART}>"))
    return wanted.mapInArrow(apply, MESSAGE_SCHEMA)


def text_messages(conversations: DataFrame) -> DataFrame:
    """Plain rows (conv_id, turn, role, text) as messages of one text part."""
    part = F.from_json(F.lit("{}"), PART).withField("type", F.lit("text")).withField(
        "text", F.col("text"))
    return conversations.select("conv_id", "turn", "role", F.array(part).alias("parts"))


class Transcript:
    """Running digests of one conversation, fed message by message."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss: list[dict]) -> None:
        role, content = (unescape(x) for x in MESSAGE.fullmatch(formatted).groups())
        self.turns += 1
        self.chars += len(formatted)
        self.all.update(f"{role}\n{content}\n".encode())
        for span in loss:
            text = unescape(formatted[span["first"]:span["last"]])
            self.loss_chars += len(text)
            self.loss.update(text.encode())

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars,
                self.loss.hexdigest(), self.chars)


def read_transcripts(formatted: DataFrame) -> DataFrame:
    """Read formatted messages back and digest each conversation.

    Returns conv_id, n_turns, turns_sha256 (role and content of every turn),
    loss_chars and loss_sha256 (the unescaped text under the loss mask) and
    formatted_chars.  Turns follow ``turn``, equal turns their formatted text;
    rows with a null conv_id form one conversation.  A conversation streams
    through its task, so its length is not bounded by memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, pa.string() if "sha256" in name else pa.int64())
                            for name in (c.split()[0] for c in DIGEST_SCHEMA.split(", "))])
        current, done = None, []
        for batch in batches:
            for conv_id, text, loss in zip(*(batch.column(c).to_pylist()
                                             for c in ("conv_id", "formatted", "loss"))):
                if current is None or conv_id != current.conv_id:
                    done += [current.row()] if current else []
                    current = Transcript(conv_id)
                current.add(text, loss)
            if done:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*done), schema)],
                                      schema=schema)
                done = []
        if current:
            yield pa.record_batch([pa.array([v], f.type) for v, f in zip(current.row(), schema)],
                                  schema=schema)

    ordered = (formatted.select("conv_id", "turn", "formatted", "loss").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "formatted"))
    return ordered.mapInArrow(digest, DIGEST_SCHEMA)


def conversation_transcripts(conversations: DataFrame, folder: str) -> DataFrame:
    """Write formatted text conversations as Parquet under ``folder`` and digest them."""
    path = f"{folder}/messages"
    format_messages(text_messages(conversations)).write.parquet(path)
    return read_transcripts(conversations.sparkSession.read.schema(MESSAGE_SCHEMA).parquet(path))
