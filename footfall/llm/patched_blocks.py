"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

See Zukowski, Héman, Nes and Boncz, "Super-scalar RAM-CPU cache compression", 2006. Values are encoded in blocks of
128, as deltas from the block minimum. The deltas are bit-packed at the width needed for a given percentile of them.
Deltas that do not fit are *exceptions*, whose upper bits are stored separately and patched in on decode. Block layout:

    minimum        4 bytes
    width          1 byte, from 0 to 32
    n_exceptions   1 byte
    upper_bytes    1 byte, the size of one exception's upper bits
    lower bits     16 * width bytes, least significant bit first
    positions      n_exceptions bytes
    upper bits     n_exceptions * upper_bytes bytes

All numbers are little-endian. The last block is padded with its minimum.
"""

import math

import numpy as np

from footfall.llm.arrays import Ragged, sliding_uint64, ranges, run_bounds

BLOCK_SIZE = 128

_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("n_exceptions", "u1"), ("upper_bytes", "u1")]
)
_BYTES_PER_BIT = BLOCK_SIZE // 8
_BLOCKS_PER_BATCH = 2048


def encode_blocks(values: np.ndarray, percentile: float) -> Ragged:
    """Encode non-empty ``values`` as one byte sequence per block. The result's bounds are the block offset index."""
    step = _BLOCKS_PER_BATCH * BLOCK_SIZE
    return Ragged.concatenate(
        _encode(values[i : i + step], percentile) for i in range(0, len(values), step)
    )


def decode_range(blocks: Ragged, start: int, end: int) -> np.ndarray:
    """Decode the values at positions ``[start, end)``, reading only the blocks that contain them."""
    start_block = start // BLOCK_SIZE
    end_block = -(-end // BLOCK_SIZE)
    values = np.empty((end_block - start_block, BLOCK_SIZE), np.uint32)
    for i in range(start_block, end_block, _BLOCKS_PER_BATCH):
        bounds = blocks.bounds[i : min(i + _BLOCKS_PER_BATCH, end_block) + 1].astype(
            np.int64
        )
        decoded = _decode_blocks(
            blocks.values[bounds[0] : bounds[-1]], bounds[:-1] - bounds[0]
        )
        values[i - start_block :][: len(decoded)] = decoded
    return values.ravel()[
        start - start_block * BLOCK_SIZE : end - start_block * BLOCK_SIZE
    ]


def _encode(values: np.ndarray, percentile: float) -> Ragged:
    pad_value = values[(len(values) - 1) // BLOCK_SIZE * BLOCK_SIZE :].min()
    blocks = np.pad(
        values, (0, -len(values) % BLOCK_SIZE), constant_values=pad_value
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    minimum, cutoff, maximum = (
        sorted_blocks[:, i]
        for i in (0, math.ceil(percentile * BLOCK_SIZE / 100) - 1, -1)
    )
    width = _bit_length(cutoff - minimum)
    upper_bytes = (_bit_length(maximum - minimum) - width + 7) // 8
    deltas = (blocks - minimum[:, None]).astype(np.uint64)
    upper = deltas >> width[:, None].view(np.uint64)
    block, position = np.nonzero(upper)
    n_exceptions = np.bincount(block, minlength=len(blocks))

    sizes = _HEADER.itemsize + _BYTES_PER_BIT * width + n_exceptions * (1 + upper_bytes)
    data, bounds = Ragged.of_sizes(np.empty(sizes.sum(), np.uint8), sizes)
    headers = np.rec.fromarrays([minimum, width, n_exceptions, upper_bytes], _HEADER)
    lower_start, positions_start, upper_start = _section_offsets(
        bounds[:-1], width, n_exceptions
    )
    _sliding_windows(data, _HEADER.itemsize)[bounds[:-1]] = headers.view(
        np.uint8
    ).reshape(len(blocks), -1)
    for bits in np.unique(width[width > 0]).tolist():
        _sliding_windows(data, _BYTES_PER_BIT * bits)[lower_start[width == bits]] = (
            _pack_bits(deltas[width == bits], bits)
        )
    data[ranges(positions_start, n_exceptions)] = position
    patches = upper[block, position].astype("<u4").view(np.uint8).reshape(-1, 4)
    data[ranges(upper_start, n_exceptions * upper_bytes)] = patches[
        np.arange(4) < upper_bytes[block, None]
    ]
    return Ragged(data, bounds)


def _decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    headers = _sliding_windows(data, _HEADER.itemsize)[starts].view(_HEADER).ravel()
    words = sliding_uint64(data).view(np.int64)
    minimum, width, n_exceptions, upper_bytes = (
        headers[name].astype(np.int64) for name in _HEADER.names
    )
    lower_start, positions_start, upper_start = _section_offsets(
        starts, width, n_exceptions
    )
    # Clamp the offset: if the last block has width 0, its empty lower-bits section can start just past the buffer.
    bit_offset = 8 * np.minimum(lower_start, len(data) - 1)[:, None] + width[
        :, None
    ] * np.arange(BLOCK_SIZE)
    deltas = words[bit_offset >> 3] >> (bit_offset & 7) & (1 << width[:, None]) - 1

    block = np.repeat(np.arange(len(starts)), n_exceptions)
    exception_idx = ranges(0 * n_exceptions, n_exceptions)
    upper = (
        words[upper_start[block] + exception_idx * upper_bytes[block]]
        & (1 << 8 * upper_bytes[block]) - 1
    )
    deltas[block, data[positions_start[block] + exception_idx]] |= upper << width[block]
    return deltas + minimum[:, None]


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Pack the lower ``width`` bits of each block's values contiguously."""
    word_idx, shift = np.divmod(width * np.arange(BLOCK_SIZE, dtype=np.uint64), 64)
    lower = blocks & 2**width - 1
    spans_words = shift + width > 64
    words = np.bitwise_or.reduceat(lower << shift, run_bounds(word_idx)[:-1], axis=1)
    words[:, word_idx[spans_words] + 1] |= (
        lower[:, spans_words] >> 64 - shift[spans_words]
    )
    return words.astype("<u8", order="C", copy=False).view(np.uint8)


def _section_offsets(
    starts: np.ndarray, width: np.ndarray, n_exceptions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the byte offsets of each block's lower bits, exception positions and upper bits."""
    lower_start = starts + _HEADER.itemsize
    positions_start = lower_start + _BYTES_PER_BIT * width
    return lower_start, positions_start, positions_start + n_exceptions


def _sliding_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Return a view whose row ``i`` holds the ``length`` bytes starting at offset ``i``."""
    return np.lib.stride_tricks.sliding_window_view(
        data, length, writeable=data.flags.writeable
    )


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)
