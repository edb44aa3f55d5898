r"""Format conversations as training windows of limited length, with a loss mask.

Each turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``. Inside roles and texts ``<|`` becomes ``<\|`` (and ``<\``
becomes ``<\\``), so no text can forge a control string, and reading back
restores every text exactly.

A window holds the system turn that opens the conversation, whole turns that start at
most ``history`` tokens before its span, and then the span: as many whole turns as the
budget has room for. An answer that opens a span always has the turn before it repeated,
however long. The loss mask covers each assistant text in the window of its span only;
where it is repeated as history it is masked out. Turns are never cut, so a window exceeds
the budget only if one turn, the question before it and the system turn are too long together.

Running sums of the tokens before each turn cut a conversation into parts of ``PART``
budgets, which are divided into spans independently. So a very long conversation is
shared by many tasks, and only the last window of a part may be far from full.
The sums are taken over stretches of ``STRETCH`` turn numbers and then over the stretches.

A null role or text counts as empty. Turns are ordered by turn number (null
first), then role and text; repeated rows are turns of their own. An empty table
gives no windows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm.common import in_small_batches
from tickstream.llm.tokens import tokenizer

START, END = "<|im_start|>", "<|im_end|>\n"
TURN_TOKENS = 5  # the marks of a turn
STRETCH = 256
PART = 16
PARTS_AT_ONCE = 100

_ESCAPED = {"|": "<|", "\\": "<\\", "n": "\n"}


def escape(text: str) -> str:
    return re.sub(r"<([|\\])", r"<\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\([|\\n])", lambda m: _ESCAPED[m[1]], text)


def format_turn(role: str, text: str) -> tuple[str, int]:
    """A turn as written, and where its text starts there."""
    head = START + escape(role).replace("\n", "<\\n") + "\n"
    return head + escape(text) + END, len(head)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a window."""
    turns = [turn.removesuffix(END).split("\n", 1) for turn in formatted.split(START)[1:]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def span_from(turns: list[dict], at: int, budget: int, history: int, fixed: int) -> tuple[int, int]:
    """The first turn to repeat before the span that starts at turn ``at``, and the end of that span.

    ``fixed`` tokens of the budget are taken already.
    """
    first, end = at, at + 1
    used = fixed + turns[at]["tokens"]
    while first:
        turn = turns[first - 1]
        is_question = first == at and turns[at]["role"] == "assistant"
        is_near = turn["start"] + history >= turns[at]["start"] and used + turn["tokens"] <= budget
        if not (is_question or is_near):
            break
        first -= 1
        used += turn["tokens"]
    while end < len(turns) and used + turns[end]["tokens"] <= budget:
        used += turns[end]["tokens"]
        end += 1
    return first, end


def _token_counts(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tokenizer(path)
        coder.encode_special_tokens = True  # their strings in a text are ordinary text
        for batch in batches:
            texts = batch.column("__text").to_pylist()
            counts = [len(e.ids) + TURN_TOKENS for e in coder.encode_batch_fast(texts, add_special_tokens=False)]
            yield batch.append_column("__tokens", pa.array(counts, pa.int64()))

    return count


def format_conversations(
    turns: DataFrame, tokenizer_path: str, budget: int = 2048, history: int = 256, conv_col: str = "conv_id"
) -> DataFrame:
    """Windows ``(conv, window, text, repeated, loss)`` of turns with columns ``turn``, ``role`` and ``text``.

    ``window`` is the number of the conversation's tokens before the span, so windows sort by it.
    ``repeated`` counts the turns at the window's start that other windows hold
    too; ``loss`` lists the ``[start, end)`` code points of ``text`` to learn from.
    """
    conv_type = turns.schema[conv_col].dataType.simpleString()
    plain = turns.select(
        F.col(conv_col).alias("__conv"),
        F.col("turn").cast("long").alias("__turn"),
        F.coalesce("role", F.lit("")).alias("__role"),
        F.coalesce("text", F.lit("")).alias("__text"),
    )
    counted = in_small_batches(plain).mapInArrow(
        _token_counts(tokenizer_path), f"__conv {conv_type}, __turn long, __role string, __text string, __tokens long"
    ).withColumn("__stretch", F.floor(F.col("__turn") / STRETCH))

    in_order = F.struct("__turn", "__role", "__text")
    sums = counted.groupBy("__conv", "__stretch").agg(
        F.sum("__tokens").alias("__sum"),
        F.min(F.struct("__turn", "__role", "__text", "__tokens")).alias("__first"),
    )
    by_conv = Window.partitionBy("__conv").orderBy(F.asc_nulls_first("__stretch"))
    opening = F.first("__first").over(by_conv)
    stretches = sums.select(
        F.col("__conv").alias("__of"),
        F.col("__stretch").alias("__part"),
        F.coalesce(F.sum("__sum").over(by_conv.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"),
        F.when(opening["__role"] == "system", opening).alias("__system"),
    )
    earlier = Window.partitionBy("__conv", "__stretch").orderBy(in_order).rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.join(
        stretches,
        F.col("__conv").eqNullSafe(F.col("__of")) & F.col("__stretch").eqNullSafe(F.col("__part")),
    ).withColumn("__start", F.col("__before") + F.coalesce(F.sum("__tokens").over(earlier), F.lit(0)))

    size = PART * budget
    # A turn also goes to a later part whose first turn may have it repeated.
    reaches = [F.floor((F.col("__start") + more) / size) for more in (F.lit(0), F.col("__tokens"), F.lit(history))]
    turn = F.struct(*[F.col(f"__{name}").alias(name) for name in ("start", "tokens", "role", "text")])
    parts = (
        placed.select("*", F.explode(F.array_distinct(F.array(*reaches))).alias("__in"))
        .groupBy("__conv", "__in")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"), F.first("__system").alias("system"))
    )

    def windows_of(part: int, turns: list[dict], system: dict | None) -> Iterator[tuple[int, str, int, list[dict]]]:
        at = sum(turn["start"] < part * size for turn in turns)
        if system and turns[0]["start"] == 0:  # every window opens with it, so it is never history
            if at == 0:
                _, at = span_from(turns, 0, budget, history, 0)
                yield written([], turns[:at])
            turns, at = turns[1:], at - 1
        while at < len(turns):
            first, end = span_from(turns, at, budget, history, system["__tokens"] if system else 0)
            before = [{"role": system["__role"], "text": system["__text"]}] if system else []
            yield written(before + turns[first:at], turns[at:end])
            at = end

    def written(repeated: list[dict], span: list[dict]) -> tuple[int, str, int, list[dict]]:
        text, loss, at = [], [], 0
        for i, turn in enumerate(repeated + span):
            whole, head = format_turn(turn["role"], turn["text"])
            if i >= len(repeated) and turn["role"] == "assistant":
                loss.append({"start": at + head, "end": at + len(whole) - len(END)})
            text.append(whole)
            at += len(whole)
        return span[0]["start"], "".join(text), len(repeated), loss

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_list = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            types = [batch.schema[0].type, pa.int64(), pa.string(), pa.int32(), span_list]
            for at in range(0, batch.num_rows, PARTS_AT_ONCE):
                columns = (column.to_pylist() for column in batch.slice(at, PARTS_AT_ONCE).columns)
                rows = [(conv, *window) for conv, *part in zip(*columns) for window in windows_of(*part)]
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [conv_col, "window", "text", "repeated", "loss"])

    return parts.mapInArrow(
        write, f"`{conv_col}` {conv_type}, window long, text string, repeated int, loss array<struct<start:int,end:int>>"
    )


def conversation_digests(windows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Read windows back: per conversation its turns, each once, and the text under the loss mask.

    A digest needs the windows of a conversation in order. They stream past one
    at a time, so memory does not grow with the conversation.
    """
    conv_type = windows.schema[conv_col].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []

        def close() -> None:
            if state:
                n_turns, turns, loss_chars, loss, chars = state
                done.append((current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))

        def flush(kind: pa.DataType) -> pa.RecordBatch:
            types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = list(zip(*done)) or [()] * 6
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        names = [conv_col, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kind = None
        for batch in batches:
            kind = batch.schema[0].type
            for conv, text, repeated, loss in zip(*(column.to_pylist() for column in batch.columns)):
                if state is None or conv != current:
                    close()
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text)[repeated:]:
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                for part in loss:
                    said = unescape(text[part["start"] : part["end"]])
                    state[2] += len(said)
                    state[3].update(said.encode())
                state[4] += len(text)
            if done:
                yield flush(kind)
        close()
        if done:
            yield flush(kind)

    ordered = windows.repartition(F.col(conv_col)).sortWithinPartitions(conv_col, "window")
    return ordered.select(conv_col, "text", "repeated", "loss").mapInArrow(
        read,
        f"`{conv_col}` {conv_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
