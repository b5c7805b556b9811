"""A static range asymmetric numeral system (rANS) codec for blocks of token ids.

Based on Duda (2013) and Giesen, "Interleaved Entropy Coders" (2014). The id at index i of a block
is assigned to lane i mod lanes. The lanes' 64-bit states advance in lockstep and share one stream
of 32-bit words.

Block layout (little-endian)::

    header       "rANS", id count, lane count, steps per segment, CRC-32 of the frequency table
    checkpoints  per segment: offset of its first word, CRC-32 of its ids, and every lane's state
    words

Each segment can be decoded and verified independently from its checkpoint, so the segments of a
block, like the blocks of a file, can be read in any order or in parallel.
"""

from __future__ import annotations

import struct
import zlib
from functools import cached_property

import numpy as np

PRECISION_BITS = 22
LANES = 2048
SEGMENT_STEPS = 256

_HEADER = struct.Struct("<4sIIII")
_MAGIC = b"rANS"
_STATE_LOWER_BOUND = 1 << 31


class CorruptBlockError(ValueError):
    """A block is damaged, or was written with another frequency table."""


class FrequencyTable:
    """Token frequencies quantized to 2**PRECISION_BITS slots, shared by all blocks of a corpus."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.checksum = ids_checksum(frequencies)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Allocate one slot per observed id, and the remaining slots in proportion to the counts."""
        is_observed = counts > 0
        remaining_slots = (1 << PRECISION_BITS) - is_observed.sum()
        frequencies = is_observed + (
            counts * (remaining_slots / max(counts.sum(), 1))
        ).astype(np.int64)
        frequencies[counts.argmax()] += (1 << PRECISION_BITS) - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def owners(self) -> np.ndarray:
        """Lookup table from slot to token id."""
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies.astype(np.int64))


def ids_checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of ids serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode ids in reverse so that they decode in their original order."""
    frequencies = table.frequencies[ids]
    starts = table.starts[ids]
    if not frequencies.all():
        raise ValueError("the frequency table lacks an id of this block")
    lanes = min(LANES, len(ids) // SEGMENT_STEPS + 1)
    segment_size = lanes * SEGMENT_STEPS
    checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(lanes))
    states = np.full(lanes, _STATE_LOWER_BOUND, np.uint64)
    words, word_count = [], 0
    for offset in reversed(range(0, len(ids), lanes)):
        frequency = frequencies[offset : offset + lanes]
        state = states[: len(frequency)]
        (renorm_lanes,) = (state >= frequency << (63 - PRECISION_BITS)).nonzero()
        words.append(state[renorm_lanes].astype("<u4"))
        word_count += len(renorm_lanes)
        state[renorm_lanes] >>= 32
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (
            (quotient << PRECISION_BITS) + remainder + starts[offset : offset + lanes]
        )
        if offset % segment_size == 0:
            checkpoints[offset // segment_size] = (
                word_count,
                ids_checksum(ids[offset : offset + segment_size]),
                states,
            )
    checkpoints["word"] = word_count - checkpoints["word"]
    header = _HEADER.pack(_MAGIC, len(ids), lanes, SEGMENT_STEPS, table.checksum)
    return b"".join([header, checkpoints.tobytes(), *reversed(words)])


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return the block's ids in ``[start, stop)``, decoding only the segments that contain them."""
    try:
        magic, count, lanes, steps, table_checksum = _HEADER.unpack_from(block)
        segment_size = lanes * steps
        checkpoints = np.frombuffer(
            block, _checkpoint_dtype(lanes), -(-count // segment_size), _HEADER.size
        )
        words = np.frombuffer(block, "<u4", offset=_HEADER.size + checkpoints.nbytes)
    except (struct.error, ValueError, ZeroDivisionError) as error:
        raise CorruptBlockError("the block's header does not fit its length") from error
    if (magic, table_checksum) != (_MAGIC, table.checksum):
        raise CorruptBlockError("the block was not written with this frequency table")
    stop = count if stop is None else min(stop, count)
    segments = [
        _decode_segment(
            checkpoints[offset // segment_size],
            min(segment_size, count - offset),
            words,
            table,
        )
        for offset in range(start - start % segment_size, stop, segment_size)
    ]
    return np.concatenate([np.empty(0, np.int32), *segments])[start % segment_size :][
        : stop - start
    ]


def _decode_segment(
    checkpoint: np.void, count: int, words: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    states = checkpoint["states"].copy()
    position = int(checkpoint["word"])
    ids = np.empty(count, np.int32)
    for offset in range(0, count, len(states)):
        state = states[: count - offset]
        slot = state & ((1 << PRECISION_BITS) - 1)
        ids[offset : offset + len(state)] = symbol = table.owners[
            slot.view(np.int64)
        ].astype(np.intp)
        state[:] = (
            table.frequencies[symbol] * (state >> PRECISION_BITS)
            + slot
            - table.starts[symbol]
        )
        (renorm_lanes,) = (state < _STATE_LOWER_BOUND).nonzero()
        if position + len(renorm_lanes) > len(words):
            raise CorruptBlockError("the block ends too early")
        state[renorm_lanes] = (
            state[renorm_lanes] << 32 | words[position : position + len(renorm_lanes)]
        )
        position += len(renorm_lanes)
    if ids_checksum(ids) != checkpoint["checksum"]:
        raise CorruptBlockError("a segment's ids do not match their checksum")
    return ids


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype([("word", "<u4"), ("checksum", "<u4"), ("states", "<u8", (lanes,))])
