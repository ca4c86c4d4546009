"""Chat turns as training text: typed parts become text with placeholders, under a reversible template."""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings around the role and the text of a turn, and what attachments become.

    A turn is ``start``, its role, ``body``, its text and ``end``. An attachment is the placeholder of
    its type, which stands for as many tokens as the model reads: one per square of ``patch_pixels``
    of an image, ``tokens_per_second`` of audio and ``tokens_per_page`` of a document. The first
    character of a control string must stand nowhere else in one.
    """

    start: str = "[INST]"
    body: str = "[/INST]"
    end: str = "</s>"
    placeholders: dict[str, str] = field(default_factory=lambda: {"image": "[IMG]", "audio": "[AUDIO]", "document": "[DOC]"})
    trained_roles: tuple[str, ...] = ("assistant",)
    patch_pixels: int = 28
    tokens_per_second: float = 12.5
    tokens_per_page: int = 1024

    def _behind_first(self) -> str:
        """Whatever follows the first character of a control string."""
        return "(?=" + "|".join(re.escape(mark[1:]) for mark in (self.start, self.body, self.end, *self.placeholders.values())) + ")"

    def _first(self) -> str:
        return "([" + re.escape("".join({mark[0] for mark in (self.start, self.body, self.end, *self.placeholders.values())})) + r"]\\*)"

    def escape(self, text: str) -> str:
        """``text`` with a backslash more behind the first character of anything like a control string."""
        return re.sub(self._first() + self._behind_first(), r"\1\\", text)

    def unescape(self, text: str) -> str:
        """The text that :meth:`escape` was given."""
        return re.sub(self._first() + r"(?<=\\)" + self._behind_first(), lambda match: match[1][:-1], text)

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Role and text of each turn in a formatted text, in order; attachments stay placeholders."""
        turn = f"(?s){re.escape(self.start)}(.*?){re.escape(self.body)}(.*?){re.escape(self.end)}"
        return ((self.unescape(match[1]), self.unescape(match[2])) for match in re.finditer(turn, formatted))


class PartVisitor:
    """Visits the parts of a turn in order, and flattens them into one text."""

    def __init__(self, template: ChatTemplate, role: str):
        self.template, self.trained = template, role in template.trained_roles
        self.text, self.size, self.loss, self.attachments = [], 0, [], []
        self.write(template.start + template.escape(role) + template.body)

    def write(self, text: str) -> None:
        self.text.append(text)
        self.size += len(text)

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type']}", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        start = self.size
        self.write(self.template.escape(part.get("text") or ""))
        if self.trained and self.size > start:
            self.loss.append({"start": start, "end": self.size})

    def visit_image(self, part: dict) -> None:
        across, down = (math.ceil((part.get(side) or 0) / self.template.patch_pixels) for side in ("width", "height"))
        self.attach(part, across * down)

    def visit_audio(self, part: dict) -> None:
        self.attach(part, math.ceil((part.get("seconds") or 0) * self.template.tokens_per_second))

    def visit_document(self, part: dict) -> None:
        self.attach(part, (part.get("pages") or 0) * self.template.tokens_per_page)

    def visit_other(self, part: dict) -> None:
        """Parts of other types have no placeholder, so only their reference is recorded."""
        self.attach(part, 0)

    def attach(self, part: dict, n_tokens: int) -> None:
        self.attachments.append({"at": self.size, "type": part["type"], "ref": part.get("ref"), "n_tokens": n_tokens})
        self.write(self.template.placeholders.get(part["type"], ""))

    def close(self) -> str:
        self.write(self.template.end)
        return "".join(self.text)


def format_turns(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``conv_id``, ``turn`` and the ``formatted`` text of every row of ``turns``, with its ``loss`` spans and ``attachments``.

    A row has a ``role`` and either ``parts``, an array of structs, or a plain ``text``. A part has a
    ``type`` (text, image, audio or document) and, as far as they apply, ``text``, ``ref``, ``width``
    and ``height``, ``seconds`` or ``pages``. The formatted turns of a conversation, joined in their
    order, are its training text. ``loss`` says where the text of trained roles lies, in characters;
    ``attachments`` says where each placeholder stands, what it refers to and how many tokens it takes.

    Turns are formatted where they lie, so conversations may be of any length. A null role, text or
    list of parts is an empty one, and null parts are left out. Repeated rows each give a row; an
    empty table gives none.
    """
    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for role, parts in zip(batch["role"].to_pylist(), batch["parts"].to_pylist()):
                visitor = PartVisitor(template, role or "")
                for part in parts or ():
                    if part is not None:
                        visitor.visit(part)
                rows.append({"formatted": visitor.close(), "loss": visitor.loss, "attachments": visitor.attachments})
            made = pa.array(rows, ROW).flatten()
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["turn"], *made], ["conv_id", "turn", *ROW.names])

    parts = F.col("parts") if "parts" in turns.columns else F.array(F.struct(F.lit("text").alias("type"), "text"))
    types = {name: turns.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    return turns.select("conv_id", "turn", "role", parts.alias("parts")).mapInArrow(
        formatted, f"conv_id {types['conv_id']}, turn {types['turn']}, formatted string, loss array<struct<start: int, end: int>>, "
                   "attachments array<struct<at: int, type: string, ref: string, n_tokens: int>>")


ROW = pa.struct({
    "formatted": pa.string(), "loss": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    "attachments": pa.list_(pa.struct({"at": pa.int32(), "type": pa.string(), "ref": pa.string(), "n_tokens": pa.int32()}))})


def conversation_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Sizes and digests of each conversation as read back from its formatted turns, to compare sets of them.

    ``conv_id``, ``n_turns`` and ``turns_sha256`` (role, line end, text and line end of each turn),
    ``loss_chars`` and ``loss_sha256`` (all trained text, with nothing between) and
    ``formatted_chars``. Turns of the same number are in the order of their formatted text. Rows
    are read one after another, so a conversation may be longer than a task's memory. Rows without
    a ``conv_id`` are one conversation.
    """
    columns = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            ids, rows = batch["conv_id"], []
            for at, (conv_id, text, loss) in enumerate(zip(*(batch[name].to_pylist() for name in ("conv_id", "formatted", "loss")))):
                if state is None or conv_id != state["conv_id"]:
                    rows += [_closed(state)] if state else []
                    state = {"conv_id": conv_id, "turns": hashlib.sha256(), "loss": hashlib.sha256(), "sizes": [0, 0, 0]}
                _read(state, template, text, loss)
            yield _as_batch(rows, ids.type)
        if state is not None:
            yield _as_batch([_closed(state)], ids.type)

    def _read(state: dict, template: ChatTemplate, text: str, loss: list[dict]) -> None:
        for role, body in template.read_turns(text):
            state["turns"].update(f"{role}\n{body}\n".encode())
            state["sizes"][0] += 1
        for span in loss:
            trained = template.unescape(text[span["start"]:span["end"]])
            state["loss"].update(trained.encode())
            state["sizes"][1] += len(trained)
        state["sizes"][2] += len(text)

    def _closed(state: dict) -> tuple:
        n_turns, loss_chars, formatted_chars = state["sizes"]
        return state["conv_id"], n_turns, state["turns"].hexdigest(), loss_chars, state["loss"].hexdigest(), formatted_chars

    def _as_batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([row[at] for row in rows], kind) for at, kind in enumerate(types)], ["conv_id", *columns])

    id_type = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "turn", "formatted", "loss").repartition("conv_id") \
        .sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(
            digests, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
