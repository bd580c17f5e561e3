"""Packing of tokenized examples into training sequences.

Each sequence has three simultaneous limits: tokens, segments (pieces of
examples) and loss-bearing tokens. The dot-product heuristic fills one
sequence at a time: of the waiting pieces that fit, it takes the one whose
needs point most nearly the way of the room that is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.llm.common import documents
from tillcraft.llm.tokens import load_encoder, tokenizer_dir

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "loss_tokens long, sequence_id long, offset long")
FIELDS = [f.split()[0] for f in PIECE_SCHEMA.split(", ")]


class SequencePacker:
    """Packs pieces of examples, holding at most ``waiting`` pieces back.

    With ``cut`` a piece may be divided to fill a sequence to its last token,
    and what is left at the end is cut into sequences whose lengths are powers
    of two, which need no padding. Without it examples stay whole; an example
    over a limit is refused.
    """

    def __init__(self, max_tokens: int, max_segments: int, max_loss_tokens: int,
                 cut: bool = True, waiting: int = 1024, first_sequence: int = 0):
        self.limits = np.array([max_tokens, max_segments, max_loss_tokens], dtype=float)
        self.cut, self.waiting, self.sequence = cut, waiting, first_sequence
        self.needs = np.zeros((2 * waiting, 3))
        self.pieces: list[tuple | None] = [None] * (2 * waiting)
        self.free = list(range(2 * waiting))
        self.done: list[tuple] = []

    def _hold(self, key, start, ids, loss, total) -> None:
        slot = self.free.pop()
        self.pieces[slot] = (key, start, ids, loss, total)
        self.needs[slot] = len(ids), 1, loss.sum()

    def _release(self, slot: int) -> tuple:
        piece = self.pieces[slot]
        self.pieces[slot] = None
        self.needs[slot] = 0
        self.free.append(slot)
        return piece

    def _place(self, piece: tuple, offset: int) -> None:
        key, start, ids, loss, total = piece
        self.done.append((key, start, len(ids), zlib.crc32(ids.tobytes()), total,
                          int(loss.sum()), self.sequence, offset))

    def add(self, key: int, ids: np.ndarray, loss: np.ndarray | None = None) -> None:
        """One example: its ids and, per id, whether it bears loss (all, if None)."""
        loss = np.ones(len(ids), dtype=bool) if loss is None else loss
        tokens = int(self.limits[0])
        if not self.cut and (len(ids) > tokens or loss.sum() > self.limits[2]):
            raise ValueError(f"example {key} exceeds a limit and cutting is off")
        start = 0
        while self.cut and len(ids) - start >= tokens and loss[start:start + tokens].sum() <= self.limits[2]:
            self._place((key, start, ids[start:start + tokens], loss[start:start + tokens],
                         len(ids)), 0)
            self.sequence += 1
            start += tokens
        while start < len(ids):
            stop = min(len(ids), start + tokens)
            self._hold(key, start, ids[start:stop], loss[start:stop], len(ids))
            start = stop
            if len(self.free) <= self.waiting:
                self._fill()

    def _fill(self) -> None:
        """Close one sequence."""
        room, offset = self.limits.copy(), 0
        while room[0] > 0 and room[1] > 0:
            there = self.needs[:, 1] > 0
            fits = there & (self.needs <= room).all(axis=1)
            if fits.any():
                value = np.where(fits, (self.needs / self.limits) @ (room / self.limits), -1.0)
                piece = self._release(int(value.argmax()))
            elif self.cut and there.any():
                slot = int(np.where(there, self.needs[:, 0], -1).argmax())
                key, start, ids, loss, total = self.pieces[slot]
                size = int(min(room[0], len(ids), np.searchsorted(np.cumsum(loss), room[2], "right")))
                if size == 0:
                    break
                self._release(slot)
                piece = (key, start, ids[:size], loss[:size], total)
                if size < len(ids):
                    self._hold(key, start + size, ids[size:], loss[size:], total)
            else:
                break
            self._place(piece, offset)
            offset += len(piece[2])
            room -= (len(piece[2]), 1, piece[3].sum())
        self.sequence += 1

    def finish(self) -> None:
        """Close every sequence that is left."""
        full = self.limits.copy()
        while (left := int(self.needs[:, 0].sum())) > 0:
            if self.cut and left < full[0]:
                self.limits = full.copy()
                self.limits[0] = 1 << (left.bit_length() - 1)
            self._fill()
        self.limits = full

    def take(self) -> list[tuple]:
        """Placed pieces since the last call."""
        done, self.done = self.done, []
        return done


def encode_turns(encode, turns: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of an example's turns, one after another, and which of them bear loss."""
    parts = [(encode(t["text"] or ""), bool(t["loss"])) for t in turns or [] if t]
    return (np.concatenate([np.zeros(0, "<u4"), *(ids for ids, _ in parts)]).astype("<u4"),
            np.repeat(np.array([loss for _, loss in parts], bool), [len(ids) for ids, _ in parts]))


def pack_documents(docs: DataFrame, folder: str, max_tokens: int = 1024, max_segments: int = 64,
                   max_loss_tokens: int | None = None, end_id: int = 0, turns: str | None = None,
                   cut: bool = True) -> DataFrame:
    """Tokenize and pack the texts of ``docs`` (``doc_id``, ``text``).

    Every document is its text's ids (none for a null or empty text) and then
    ``end_id``; all its tokens bear loss. For instruction data, ``turns`` names
    a column that takes the place of ``text``: an array of structs ``text`` and
    ``loss``, which tells whether a turn's tokens bear loss; the end does if the
    last turn does. Without ``cut`` examples stay whole, and one that exceeds a
    limit fails the job.

    Returns one row per piece; each id lies in exactly one piece. Rows are
    packed within their partition, so no text is shuffled and a task that runs
    again gives the same sequences.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(folder)
        packer = SequencePacker(max_tokens, max_segments, max_loss_tokens or max_tokens, cut,
                                first_sequence=TaskContext.get().partitionId() << 33)

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.take())) or [[]] * len(FIELDS)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], FIELDS)

        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            for key, content in zip(batch.column(0), batch.column(1)):
                if turns:
                    ids, loss = encode_turns(encode, content.as_py())
                    packer.add(key.as_py(), np.append(ids, end), np.append(loss, loss[-1:].any()))
                else:
                    packer.add(key.as_py(), np.concatenate([encode(content.as_py() or ""), end]))
            yield rows()
        packer.finish()
        yield rows()

    return docs.select(F.col("doc_id").cast("long"), turns or "text").mapInArrow(run, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as sequences of at most 1024 tokens, one row per piece."""
    return pack_documents(documents(spark, root), tokenizer_dir())
