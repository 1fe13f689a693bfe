"""Formatting conversations as training text.

A template says how a turn is marked, which roles are learned from and
which role may follow which.  The roles drive a finite-state machine: each
turn moves it to the next state, and a turn without a move makes the
conversation invalid.  Each turn becomes segments of text with a flag that
says whether the model is trained on them.

Texts can hold the template's own control strings.  All of these open with
``<|``, so a backslash is put inside every such opening in a text, and one
more where backslashes stand there already.  Taking one backslash away
gives back the text, and only the template's own marks open with ``<|``.

A conversation's turns pass through one task in order, one at a time: a
conversation may be far longer than memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import DataFrame

Segment = tuple[str, bool]

#: After which state a role is allowed, and the state it leads to.
TURN_ORDER = {
    "start": {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written: ``<|im_start|>role``, a new line, the text, ``<|im_end|>``, a new line."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    learned_roles: frozenset[str] = frozenset({"assistant"})
    turn_order: dict[str, dict[str, str]] = field(default_factory=lambda: TURN_ORDER)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turn(template: ChatTemplate, role: str, text: str) -> list[Segment]:
    """A turn's segments; a role is kept to one line by escaping its backslashes and line breaks."""
    name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    return [
        (f"{template.turn_start}{name}\n", False),
        (escape(text), role in template.learned_roles),
        (f"{template.turn_end}\n", False),
    ]


def read_turns(template: ChatTemplate, pieces: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Role and text of every turn in a formatted conversation, which may come in pieces cut anywhere.

    Turns are told apart by the template's marks alone; the longest turn has to fit in memory.
    """
    end, rest = f"{template.turn_end}\n", ""
    for piece in pieces:
        begin = max(0, len(rest) - len(end))
        rest += piece
        while (stop := rest.find(end, begin)) >= 0:
            name, _, text = rest[:stop].removeprefix(template.turn_start).partition("\n")
            role = re.sub(r"\\([\\n])", lambda m: "\n" if m[1] == "n" else "\\", unescape(name))
            yield role, unescape(text)
            rest, begin = rest[stop + len(end) :], 0


def format_turns(template: ChatTemplate, turns: Iterable[tuple]) -> Iterator[tuple[int | None, bool, list[Segment]]]:
    """``conv_id, allowed, segments`` for each ``(conv_id, role, text)``, sorted by conversation.

    After a turn that is out of order, all later ones of the conversation count as not allowed.
    """
    current, state = object(), None
    for conv_id, role, text in turns:
        if conv_id != current:
            current, state = conv_id, "start"
        state = template.turn_order.get(state, {}).get(role)
        yield conv_id, state is not None, format_turn(template, role or "", text or "")


def _in_order(conversations: DataFrame) -> DataFrame:
    turns = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
    return turns.sortWithinPartitions("conv_id", "turn", "role", "text").selectExpr("cast(conv_id as long) conv_id", "role", "text")


def _turns(batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(batch["conv_id"].to_pylist(), *((x.as_py() for x in batch[c]) for c in ("role", "text")))


def _batches(rows: Iterator[tuple], schema, size: int = 1000):
    """Record batches of at most ``size`` rows."""
    import pyarrow as pa

    for part in batched(rows, size):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def format_conversations(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Segments of every turn: ``conv_id, position, allowed, segments``.

    ``conversations`` has ``conv_id, turn, role, text``.  Turns are ordered
    by ``turn``, then role and text where it repeats; repeated rows stay.
    Null texts and roles count as empty, turns without a number come first,
    and rows without a ``conv_id`` form one conversation.
    """

    def rows(batches):
        current, position = object(), 0
        for conv_id, allowed, segments in format_turns(template, _turns(batches)):
            current, position = conv_id, position + 1 if conv_id == current else 0
            yield conv_id, position, allowed, [{"text": text, "learned": learned} for text, learned in segments]

    def write(batches):
        import pyarrow as pa

        segment = pa.list_(pa.struct([("text", pa.string()), ("learned", pa.bool_())]))
        schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("allowed", pa.bool_()), ("segments", segment)])
        yield from _batches(rows(batches), schema)

    return _in_order(conversations).mapInArrow(
        write, "conv_id long, position long, allowed boolean, segments array<struct<text: string, learned: boolean>>"
    )


def conversation_digests(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What the formatted text of each conversation holds when it is read back.

    The turns are found in the joined text again, not taken from the input.
    ``turns_sha256`` covers role, line break, text and line break of every
    turn; ``loss_chars`` and ``loss_sha256`` cover the text the model is
    trained on; ``formatted_chars`` counts the characters written;
    ``valid`` says whether the turns were in an allowed order.
    """

    def read_back(turns):
        loss_chars, chars, valid, loss = 0, 0, True, hashlib.sha256()

        def written():
            nonlocal loss_chars, chars, valid
            for _, allowed, segments in turns:
                valid = valid and allowed
                for part, learned in segments:
                    chars += len(part)
                    if learned:
                        loss_chars += len(unescape(part))
                        loss.update(unescape(part).encode())
                    yield part

        n, digest = 0, hashlib.sha256()
        for role, text in read_turns(template, written()):
            digest.update(f"{role}\n{text}\n".encode())
            n += 1
        return n, digest.hexdigest(), loss_chars, loss.hexdigest(), chars, valid

    def rows(batches):
        for conv_id, turns in groupby(format_turns(template, _turns(batches)), key=itemgetter(0)):
            yield conv_id, *read_back(turns)

    def digest(batches):
        import pyarrow as pa

        number, text = pa.int64(), pa.string()
        names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid")
        yield from _batches(rows(batches), pa.schema(list(zip(names, (number, number, text, number, text, number, pa.bool_())))))

    return _in_order(conversations).mapInArrow(
        digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean",
    )
