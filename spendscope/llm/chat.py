r"""Training text from event logs of conversations.

A log holds, by conversation and turn, events in sequence: ``message`` starts a
message, ``delta`` adds streamed text to the latest message of its turn,
``edit`` and ``regenerate`` replace that message's text. Logs are partitioned by
conversation and sorted, so that a task folds one turn at a time and holds no
more than that, however long a conversation is.

Each final message becomes one piece of text, ``<turn>role``, a line feed, its
text, ``</turn>`` and a line feed. In roles and texts ``&`` and ``<`` are written
``&amp;`` and ``&lt;`` (and in roles a line feed ``&#10;``), so no text can act
as a mark and the original can be read back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPENING, CLOSING = "<turn>", "</turn>\n"
LEARNED = "assistant"  #: the role whose texts are under the loss mask

PIECES = "conv_id bigint, position bigint, role string, piece string, loss_start bigint, loss_end bigint"
DIGESTS = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def escape(text: str) -> str:
    """Text without marks."""
    return text.replace("&", "&amp;").replace("<", "&lt;")


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return text.replace("&lt;", "<").replace("&amp;", "&")


def render(role: str, text: str) -> tuple[str, int, int]:
    """A message's piece, and where the text under the loss mask begins and ends in it."""
    head = OPENING + escape(role).replace("\n", "&#10;") + "\n"
    body = escape(text)
    start = len(head) if role == LEARNED else 0
    return head + body + CLOSING, start, start + len(body) if role == LEARNED else 0


def parse(piece: str) -> tuple[str, str]:
    """Role and text of a piece."""
    head, _, body = piece.removeprefix(OPENING).removesuffix(CLOSING).partition("\n")
    return unescape(head.replace("&#10;", "\n")), unescape(body)


def fold(events: Iterator[tuple[str | None, str | None, str | None]]) -> Iterator[tuple[str, str]]:
    """Final messages, as role and text, of one turn's ``(kind, role, text)`` in sequence.

    An event that comes before any message of its turn starts one.
    """
    role, parts = None, []
    for kind, who, text in events:
        if kind == "message" or role is None:
            if role is not None:
                yield role, "".join(parts)
            role, parts = who or "", [text or ""]
        elif kind == "delta":
            parts.append(text or "")
        else:
            parts = [text or ""]
    if role is not None:
        yield role, "".join(parts)


def _turns(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int, list]]:
    """Sorted events, one turn at a time."""
    key, events = None, []
    for frame in frames:
        for conv, turn, kind, role, text in frame.astype(object).where(frame.notna(), None).itertuples(index=False):
            if (conv, turn) != key:
                if events:
                    yield key[0], events
                key, events = (conv, turn), []
            events.append((kind, role, text))
    if events:
        yield key[0], events


def _render(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows, size, at, position = [], 0, None, 0
    columns = ["conv_id", "position", "role", "piece", "loss_start", "loss_end"]
    for conv, events in _turns(frames):
        if conv != at:
            at, position = conv, 0
        for role, text in fold(iter(events)):
            piece, start, end = render(role, text)
            rows.append((conv, position, role, piece, start, end))
            position += 1
            size += len(piece)
        if size > 1 << 22 or len(rows) >= 10_000:
            yield pd.DataFrame(rows, columns=columns)
            rows, size = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=columns)


def format_conversations(log: DataFrame) -> DataFrame:
    """Rendered pieces of ``log(conv_id, turn, seq, kind, role, text)``, one row per final message.

    Pieces of a conversation joined by ``position`` are its formatted text;
    ``loss_start`` and ``loss_end`` tell which characters of a piece are learned
    from (none if equal). Null roles and texts count as empty, null turns come
    first, a null kind as an edit. Repeated ``message`` rows are messages of
    their own; equal ``seq`` of a turn are taken by kind, role and text. Rows
    without a conversation id belong to none and are left out.
    """
    order = ["conv_id", "turn", "seq", F.when(F.col("kind") == "message", 0).otherwise(1), "kind", "role", "text"]
    log = log.select("conv_id", "turn", "seq", "kind", "role", "text").where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions(*order)
    return log.select("conv_id", "turn", "kind", "role", "text").mapInPandas(_render, PIECES)


def _digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    at, turns, learned, counts, begun = None, None, None, [0, 0, 0], False
    out = []

    def row() -> tuple:
        return at, counts[0], turns.hexdigest(), counts[1], learned.hexdigest(), counts[2]

    for frame in frames:
        for conv, position, _, piece, start, end in frame.itertuples(index=False):
            if position == 0:
                if begun:
                    out.append(row())
                at, turns, learned, counts, begun = conv, hashlib.sha256(), hashlib.sha256(), [0, 0, 0], True
            role, text = parse(piece)
            turns.update(f"{role}\n{text}\n".encode())
            masked = unescape(piece[start:end])
            learned.update(masked.encode())
            counts = [counts[0] + 1, counts[1] + len(masked), counts[2] + len(piece)]
        if len(out) >= 10_000:
            yield pd.DataFrame(out, columns=[x.split()[0] for x in DIGESTS.split(", ")])
            out = []
    if begun:
        out.append(row())
        yield pd.DataFrame(out, columns=[x.split()[0] for x in DIGESTS.split(", ")])


def conversation_digests(pieces: DataFrame) -> DataFrame:
    """Turns and learned text of each conversation, read back from its pieces.

    ``turns_sha256`` digests role, line feed, text, line feed of every turn,
    ``loss_sha256`` the text under the loss mask. Takes the pieces in the
    order and partitions in which ``format_conversations`` returns them, and
    reads them one by one.
    """
    return pieces.mapInPandas(_digest, DIGESTS)
