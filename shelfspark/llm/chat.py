"""Conversations as training text: windows within a token budget, with loss on new assistant turns only."""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.storage import text_slices

HEAD, END = "### ", "</turn>"
#: What stands for control strings inside texts; a colon is one only in roles.
ESCAPES = {"\\": "\\\\", HEAD: "\\h", END: "\\e", ":": "\\c"}
TURN = re.compile(r"### ([^:]*): (.*?)</turn>\n", re.S)
WINDOWS = (
    "conv_id bigint, window int, text string, tokens bigint, repeated int, "
    "loss_from array<bigint>, loss_to array<bigint>, over_budget boolean"
)
DIGESTS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, windows bigint"
)


def escaped(text: str, role: bool = False) -> str:
    return re.sub(r"\\|### |</turn>" + "|:" * role, lambda m: ESCAPES[m[0]], text)


def unescaped(text: str) -> str:
    back = {v: k for k, v in ESCAPES.items()}
    return re.sub(r"\\.", lambda m: back[m[0]], text)


@functools.lru_cache(maxsize=2)
def _tokenizer(rules: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    found = Tokenizer.from_str(rules)
    found.encode_special_tokens = True
    return found


class _Windows:
    """The windows of one conversation, built turn by turn; holds no more than two windows' turns."""

    def __init__(self, conv_id: int | None, budget: int, history: int) -> None:
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.system: list[tuple] = []
        self.turns: list[tuple] = []  # (text, tokens, start of the target or None), repeated ones first
        self.repeated = self.number = self.seen = 0

    def add(self, role: str, turn: tuple) -> Iterator[tuple]:
        if self.turns[self.repeated :] and self._tokens(self.turns) + turn[1] > self.budget:
            yield self.close()
            self._repeat(turn[1])
        self.turns.append(turn)
        if role == "system" and not self.seen:
            self.system = [turn]
        self.seen += 1

    def _repeat(self, coming: int) -> None:
        """Start a window with the system turn and the last turns that fit the history and the coming turn."""
        plain = self.turns[len(self.system) :] if self.turns[:1] == self.system else self.turns
        room = min(self.history, self.budget - coming - self._tokens(self.system))
        kept: list[tuple] = []
        for turn in reversed(plain):
            room -= turn[1]
            if room < 0:
                break
            kept.insert(0, turn)
        self.turns = self.system + kept
        self.repeated = len(self.turns)

    @staticmethod
    def _tokens(turns: list[tuple]) -> int:
        return sum(t[1] for t in turns)

    def close(self) -> tuple:
        spans, at = [], 0
        for i, (text, _, target) in enumerate(self.turns):
            if target is not None and i >= self.repeated:
                spans.append((at + target, at + len(text) - len(END) - 1))
            at += len(text)
        tokens, text = self._tokens(self.turns), "".join(t[0] for t in self.turns)
        loss = [a for a, _ in spans], [b for _, b in spans]
        self.number += 1
        return self.conv_id, self.number - 1, text, tokens, self.repeated, *loss, tokens > self.budget


def formatted_windows(
    turns: DataFrame, budget: int = 1024, history: int = 256, tokenizer: str | None = None
) -> DataFrame:
    """``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as training texts of at most ``budget`` tokens.

    A turn reads ``### role: text</turn>`` and a line end; these control
    strings are escaped inside texts and roles. Running sums of the turns'
    tokens decide where a window ends, always between turns. The next one
    repeats a leading system turn and up to ``history`` tokens of the last
    turns. ``loss_from`` and ``loss_to`` bound the assistant texts, each in
    the one window where it is new; ``repeated`` counts the turns before.

    A turn longer than the budget has a window of its own, marked
    ``over_budget``, and is never cut. Null texts and roles count as empty,
    rows that repeat a turn number stay, ordered by role and text, and rows
    without ``conv_id`` are one conversation. Other columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        rules = f.read()

    def format_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: _Windows | None = None
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
            heads = [f"{HEAD}{escaped(role, True)}: " for role in roles]
            whole = [f"{head}{escaped(text)}{END}\n" for head, text in zip(heads, texts)]
            tokens = [len(x.ids) for x in _tokenizer(rules).encode_batch_fast(whole, add_special_tokens=False)]
            out = []
            for conv, role, head, text, n in zip(batch.column("conv_id").to_pylist(), roles, heads, whole, tokens):
                if now is None or now.conv_id != conv:
                    out += [now.close()] if now else []
                    now = _Windows(conv, budget, history)
                out += now.add(role, (text, n, len(head) if role == "assistant" else None))
            yield from _batches(out, WINDOWS)
        if now:
            yield from _batches([now.close()], WINDOWS)

    rows = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.drop("turn").mapInArrow(format_all, WINDOWS)


def _batches(rows: list[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_()}
    kinds["array<bigint>"] = pa.list_(pa.int64())
    names = [c.split() for c in schema.split(", ")]
    if rows:
        columns = [pa.array(c, kinds[kind]) for c, (_, kind) in zip(zip(*rows), names)]
        yield pa.RecordBatch.from_arrays(columns, names=[name for name, _ in names])


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What ``windows`` hold, read back per conversation: turns, loss text and their digests.

    ``turns_sha256`` covers role, line end, text and line end of every turn
    once; ``loss_sha256`` and ``loss_chars`` cover the unescaped text under the
    loss mask; ``formatted_chars`` is the length of all windows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, None

        def row() -> tuple:
            n, turns, chars, loss, formatted, windows = state
            return conv, n, turns.hexdigest(), chars, loss.hexdigest(), formatted, windows

        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            out = []
            for x in batch.to_pylist():
                if state is None or x["conv_id"] != conv:
                    out += [row()] if state else []
                    conv, state = x["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                for role, text in TURN.findall(x["text"])[x["repeated"] :]:
                    state[0] += 1
                    state[1].update(f"{unescaped(role)}\n{unescaped(text)}\n".encode())
                for a, b in zip(x["loss_from"], x["loss_to"]):
                    target = unescaped(x["text"][a:b])
                    state[2] += len(target)
                    state[3].update(target.encode())
                state[4] += len(x["text"])
                state[5] += 1
            yield from _batches(out, DIGESTS)
        if state:
            yield from _batches([row()], DIGESTS)

    columns = "conv_id", "window", "text", "repeated", "loss_from", "loss_to"
    ordered = windows.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(read, DIGESTS)
