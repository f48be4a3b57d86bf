"""Conversations as token sequences for training.

Every turn becomes ``<turn> role <says> text </turn>``. Role and text are encoded on their own, and
the three marks are ids that the vocabulary doesn't use, so no text can produce them. Control
strings that occur inside a text are escaped, so that the decoded form is unambiguous too. The loss
covers the texts of one role; its ranges follow from running totals of the encoded lengths.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's authors split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARKS = ("<turn>", "<says>", "</turn>")
TURN, SAYS, END = range(3)

_CONTROL = re.compile("|".join(map(re.escape, MARKS)))


def escape(text: str) -> str:
    """Double each backslash and put one behind the first character of each control string."""
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"\\(\\?)", r"\1", text)


@cache
def tokenizer(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file (token in base64, blank, rank per line)."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def format_conversations(turns: DataFrame, loss_role: str = "assistant", vocabulary: str | None = None
                         ) -> DataFrame:
    """One row per turn: ``conv_id, position`` (from 0), ``first_token`` (place of its first token
    in the conversation), ``token_ids``, and ``loss_first, loss_end`` (range of tokens that the
    loss covers, NULL if none).

    A conversation's tokens are those of its turns in order. Turns are ordered by ``turn``, then
    role and text; repeated rows are turns of their own; NULL role and text are empty; rows without
    ``conv_id`` form one conversation. ``vocabulary`` is a rank file that every executor can open
    (by default one in the folder that ``TOKENIZER_DIR`` names). Encoding runs before rows are
    grouped, so a long conversation doesn't hold up one task with it.
    """
    path = vocabulary

    @F.arrow_udf("struct<token_ids array<int>, body int>")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        codec = tokenizer(_vocabulary(path))
        marks = [codec.n_vocab + i for i in range(len(MARKS))]
        for roles, texts in batches:
            ids, body = [], []
            for role, text in zip(roles.to_pylist(), texts.to_pylist()):
                head = [marks[TURN], *codec.encode_ordinary(escape(role)), marks[SAYS]]
                body.append(len(head))
                ids.append(np.array([*head, *codec.encode_ordinary(escape(text)), marks[END]], np.int32))
            sizes = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(sizes), pa.array(np.concatenate(ids or [np.zeros(0, np.int32)])))
            yield pa.StructArray.from_arrays([tokens, pa.array(body, pa.int32())], ["token_ids", "body"])

    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("_e", encode("role", "text")).select(
        "conv_id", "turn", "role", F.xxhash64("text").alias("_text"), "_e.token_ids", "_e.body")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "_text")
    before = F.sum(F.size("token_ids")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    first, loss = F.col("first_token"), F.col("role") == loss_role
    return (rows.withColumn("position", F.row_number().over(order) - 1)
            .withColumn("first_token", F.coalesce(before, F.lit(0)))
            .select("conv_id", "position", "first_token", "token_ids",
                    F.when(loss, first + F.col("body")).alias("loss_first"),
                    F.when(loss, first + F.size("token_ids") - 1).alias("loss_end")))


class _Digest:
    """Running totals over one conversation."""

    def __init__(self, conv_id):
        self.row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        self.turns, self.loss = sha256(), sha256()

    def done(self) -> dict:
        return self.row | {"turns_sha256": self.turns.hexdigest(), "loss_sha256": self.loss.hexdigest()}


def read_back(formatted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Decode formatted conversations and sum them up: ``conv_id, n_turns, turns_sha256`` (role,
    line feed, text, line feed per turn), ``loss_chars, loss_sha256`` (all text under the loss) and
    ``formatted_chars`` (length of the decoded form with its marks).

    Turns stream through in order; no conversation is held as a whole.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    path = vocabulary

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tokenizer(_vocabulary(path))
        now, done, schema = None, [], None
        for batch in batches:
            schema = schema or pa.schema([
                ("conv_id", batch.schema.field("conv_id").type), ("n_turns", pa.int64()),
                ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
            for row in batch.to_pylist():
                if now is None or now.row["conv_id"] != row["conv_id"]:
                    done += [now.done()] if now else []
                    now = _Digest(row["conv_id"])
                ids = row["token_ids"]
                says = ids.index(codec.n_vocab + SAYS)
                role, text = (codec.decode_bytes(x).decode() for x in (ids[1:says], ids[says + 1:-1]))
                now.row["n_turns"] += 1
                now.row["formatted_chars"] += len(role) + len(text) + sum(map(len, MARKS))
                now.turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                if row["loss_first"] is not None:
                    a, b = (row[c] - row["first_token"] for c in ("loss_first", "loss_end"))
                    learned = unescape(codec.decode_bytes(ids[a:b]).decode())
                    now.row["loss_chars"] += len(learned)
                    now.loss.update(learned.encode())
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if now:
            yield pa.RecordBatch.from_pylist([now.done()], schema)

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .mapInArrow(digest, f"conv_id {kind}, n_turns bigint, turns_sha256 string, "
                                "loss_chars bigint, loss_sha256 string, formatted_chars bigint"))
