"""Format conversations as token sequences with a loss mask over the assistant's words.

A turn is laid out as ``START role BODY text END``. The three marks are
reserved token ids past the tokenizer's vocabulary: they are spliced between
separately encoded segments and never come out of encoding a text. Strings in
a text that read like control marks are escaped, so the printed form of a
conversation can be taken apart again as well.

The loss mask is a prefix sum: +1 where an assistant's text begins and -1
where it ends.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.batches import map_rows
from clickflow.llm.bpe import default_vocabulary, load_encoding

#: Printed forms of the reserved ids, which follow the vocabulary in this order.
MARKS = ("<|start|>", "<|body|>", "<|end|>")
#: Further strings that chat models read as control marks.
FOREIGN_MARKS = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>", "<|im_start|>", "<|im_end|>")
TRAINED_ROLE = "assistant"

_MARK = re.compile("|".join(rf"{re.escape(m[0])}\\*{re.escape(m[1:])}" for m in MARKS + FOREIGN_MARKS))


def escape(text: str) -> str:
    """Add a backslash after the first character of every control mark, also of those that have some already."""
    return _MARK.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _MARK.sub(lambda m: m[0].replace("\\", "", 1), text)


class ChatFormat:
    """Turns (role, text) pairs into ids and a loss mask, and back."""

    def __init__(self, vocabulary: str):
        self._encoding = load_encoding(vocabulary)
        self._marks = {self._encoding.n_vocab + i: mark for i, mark in enumerate(MARKS)}
        self._start, self._body, self._end = self._marks

    def _ids(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(escape(text))

    def tokens(self, turns: Iterable[tuple[str, str]]) -> tuple[list[int], list[int]]:
        """The ids of a conversation and, for each, 1 if it belongs to an assistant's text, else 0."""
        ids, edges = [], []
        for role, text in turns:
            ids += [self._start, *self._ids(role), self._body]
            edges.append((len(ids), role == TRAINED_ROLE))
            ids += self._ids(text)
            edges.append((len(ids), -(role == TRAINED_ROLE)))
            ids.append(self._end)
        steps = np.zeros(len(ids) + 1, dtype=np.int64)
        for at, step in edges:  # an empty text begins and ends at the same place
            steps[at] += step
        return ids, np.cumsum(steps[:-1]).tolist()

    def printed(self, ids: Iterable[int]) -> str:
        """The text form of ``ids``, marks included."""
        parts, run = [], []
        for i in ids:
            if i in self._marks:
                parts += [self._encoding.decode(run), self._marks[i]]
                run = []
            else:
                run.append(i)
        return "".join([*parts, self._encoding.decode(run)])

    def turns(self, printed: str) -> list[tuple[str, str]]:
        """The (role, text) pairs of a printed conversation."""
        start, body, end = MARKS
        pairs = [turn.removeprefix(start).split(body) for turn in printed.split(end)[:-1]]
        return [(unescape(role), unescape(text)) for role, text in pairs]

    def trained(self, ids: list[int], mask: list[int]) -> str:
        """All text under the loss mask, one assistant's text after the other."""
        texts, run = [], []
        for i, on in zip([*ids, self._end], [*mask, 0], strict=True):
            if on:
                run.append(i)
            elif run:
                texts.append(unescape(self._encoding.decode(run)))
                run = []
        return "".join(texts)


def format_conversations(conversations: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row (``conv_id``, ``n_turns``, ``formatted``, ``ids``, ``loss_mask``) for each conversation.

    ``conversations`` has a row (conv_id, turn, role, text) for each turn. Turns are put in the order
    of ``turn``, then role and text, so repeated turn numbers and repeated rows are all kept. Null
    roles and texts count as empty, null turn numbers come first, and rows without a ``conv_id`` form
    one conversation. Other columns are ignored. A conversation is one row of the result and is put
    together by one task.
    """
    path = vocabulary or default_vocabulary()
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    whole = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def formatter():
        chat = ChatFormat(path)

        def form(turns):
            ids, mask = chat.tokens([(t["role"], t["text"]) for t in turns])
            return len(turns), chat.printed(ids), ids, mask

        return form

    return map_rows(
        whole,
        formatter,
        {
            "n_turns": ("long", pa.int64()),
            "formatted": ("string", pa.string()),
            "ids": ("array<int>", pa.list_(pa.int32())),
            "loss_mask": ("array<tinyint>", pa.list_(pa.int8())),
        },
    )


def conversation_digests(conversations: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """What the formatted conversations say, read back from the output, as counts and digests.

    ``turns_sha256`` covers role, line break, text and line break of every turn read from the printed
    form. ``loss_chars`` and ``loss_sha256`` cover the text under the loss mask.
    """
    path = vocabulary or default_vocabulary()

    def reader():
        chat = ChatFormat(path)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

        def read(formatted, ids, mask):
            turns, trained = chat.turns(formatted), chat.trained(ids, mask)
            told = digest("".join(f"{role}\n{text}\n" for role, text in turns))
            return len(turns), told, len(trained), digest(trained), len(formatted)

        return read

    count, text = ("long", pa.int64()), ("string", pa.string())
    return map_rows(
        format_conversations(conversations, path).select("conv_id", "formatted", "ids", "loss_mask"),
        reader,
        {"n_turns": count, "turns_sha256": text, "loss_chars": count, "loss_sha256": text, "formatted_chars": count},
    )
