"""Chat conversations as training text, with the spans a model learns from.

The template is a black box: a function from a list of turns to a string. Each
turn is located by rendering the conversation up to it and comparing the output
with the one before. Two probes in place of the turn's text show where the text
itself begins and ends. A template that changes what it wrote for earlier turns
is reported, since its spans would not hold.

Every turn is rendered behind all earlier ones, from the conversation's first.
Only for templates that write each turn without regard to the others are long
conversations rendered in parts of a bounded number of turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]

# Turns rendered together where each stands alone; a longer conversation continues in a further part.
PART_TURNS = 16


def escaped(text: str) -> str:
    """``text`` without any control string: each character that can start one,
    and the backslash, follows a backslash."""
    return re.sub(r"[\\#<:]", r"\\\g<0>", text)


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: ``### role: text</turn>`` on a line of its own."""
    return "".join(f"### {escaped(role)}: {escaped(text)}</turn>\n" for role, text in turns)


def read_turn(rendered: str) -> Turn:
    """Role and text of one turn that ``marked_turns`` has written."""
    role, text = re.fullmatch(r"### ((?:\\.|[^\\:])*): (.*)</turn>\n", rendered, re.DOTALL).groups()
    return unescaped(role), unescaped(text)


def _common(a: str, b: str) -> int:
    """Length of the common beginning, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def located(turns: list[Turn], template: Callable[[list[Turn]], str]) -> list[tuple]:
    """For each turn what it adds to the output, where its text stands in that,
    and whether adding it changed the output for earlier turns."""
    found, before = [], ""
    for k, (role, text) in enumerate(turns):
        output = template([*turns[:k], (role, text)])
        kept = _common(before, output)
        one, other = (template([*turns[:k], (role, probe)]) for probe in ("a", "b"))
        start = _common(one, other)
        end = len(output) - (len(one) - start - 1)
        found.append((output[kept:], max(start - kept, 0), max(end - kept, 0), kept < len(before)))
        before = output
    return found


FORMATTED = ("conv_id long, position long, role string, formatted string, text_start int, "
             "text_end int, loss boolean, rewrites_history boolean")


def formatted_turns(turns: DataFrame, template: Callable[[list[Turn]], str] = marked_turns,
                    learned_role: str = "assistant", part_turns: int = PART_TURNS,
                    turns_stand_alone: bool | None = None) -> DataFrame:
    """One row for each turn, in order within its conversation and partition.

    ``formatted`` is what the turn adds to the conversation's text, and
    ``text_start`` to ``text_end`` the place of the turn's own text in it;
    ``loss`` says whether a model learns it. Turns are ordered by ``turn``
    (NULL first), then role and text; NULL roles and texts count as empty,
    repeated rows are turns of their own, and rows without ``conv_id`` form one
    conversation.

    ``turns_stand_alone`` declares that ``template`` writes each turn in the same
    way whatever stands before it, and nothing around the turns; by default this
    is assumed of ``marked_turns`` only. Then no more than ``part_turns`` turns
    are in memory at once. Otherwise a whole conversation is, and the work grows
    with the square of its length.
    """
    in_parts = template is marked_turns if turns_stand_alone is None else turns_stand_alone
    rows = (turns.select(F.col("conv_id").cast("long"), "turn",
                         F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for conversation, own in groupby(stream, key=lambda r: r[0]):
            position, part = 0, []
            for last, turn in _with_last((role, text) for _, role, text in own):
                part.append(turn)
                if last or (in_parts and len(part) == part_turns):
                    columns = list(zip(*located(part, template)))
                    n = len(part)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([conversation] * n, pa.int64()),
                        pa.array(range(position, position + n), pa.int64()),
                        pa.array([role for role, _ in part], pa.string()),
                        pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int32()),
                        pa.array(columns[2], pa.int32()),
                        pa.array([role == learned_role for role, _ in part], pa.bool_()),
                        pa.array(columns[3], pa.bool_())],
                        names=[f.split()[0] for f in FORMATTED.split(", ")])
                    position, part = position + n, []

    return rows.mapInArrow(render, FORMATTED)


def _with_last(items: Iterator) -> Iterator[tuple[bool, object]]:
    """Each item with whether it is the last one."""
    items = iter(items)
    held = next(items)
    for item in items:
        yield False, held
        held = item
    yield True, held


DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, rewrites_history boolean")


def conversation_digests(turns: DataFrame, read: Callable[[str], Turn] = read_turn,
                         clean: Callable[[str], str] = unescaped) -> DataFrame:
    """Sizes and digests of each conversation, read back from ``formatted_turns``.

    Takes the rows as ``formatted_turns`` leaves them, in order. The digests run
    over role, line feed, text and line feed of every turn, and over the text
    under the loss mask.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in batch.to_pylist())
        for conversation, own in groupby(stream, key=lambda r: r["conv_id"]):
            whole, learned = hashlib.sha256(), hashlib.sha256()
            n = n_learned = n_formatted = 0
            rewritten = False
            for row in own:
                role, text = read(row["formatted"])
                whole.update(f"{role}\n{text}\n".encode())
                if row["loss"]:
                    masked = clean(row["formatted"][row["text_start"]:row["text_end"]])
                    learned.update(masked.encode())
                    n_learned += len(masked)
                n, n_formatted = n + 1, n_formatted + len(row["formatted"])
                rewritten |= row["rewrites_history"]
            values = [conversation, n, whole.hexdigest(), n_learned, learned.hexdigest(),
                      n_formatted, rewritten]
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)],
                                             names=[f.split()[0] for f in DIGESTS.split(", ")])

    return turns.mapInArrow(digest, DIGESTS)
