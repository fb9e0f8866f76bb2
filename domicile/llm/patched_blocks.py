"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block holds 128 values. All integers are little-endian, and bits are packed LSB first:

    uint32       the block minimum, which is subtracted from every value to give its residual
    uint8        width: the bit width of the residual at the chosen percentile
    uint8        n: the number of exceptions (residuals that do not fit in `width` bits)
    16 * width   bytes: the low `width` bits of each residual
    n * 5        bytes: for each exception, its uint8 position and its high bits as uint32
"""

import math

import numpy as np

from domicile.llm.arrays import sliding_int64_view, concat_ranges

BLOCK_VALUES = 128

_HEADER_DTYPE = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "u1")])
_EXCEPTION_DTYPE = np.dtype([("position", "u1"), ("high", "<u4")])
_BYTES_PER_BIT = BLOCK_VALUES // 8


def encode_blocks(values: np.ndarray, percentile: float) -> tuple[bytes, np.ndarray]:
    """Return the encoded blocks and their sizes. The last block is padded with the last value."""
    padded = np.pad(values.astype("<u4"), (0, -len(values) % BLOCK_VALUES), "edge")
    blocks = padded.reshape(-1, BLOCK_VALUES)
    headers = np.empty(len(blocks), _HEADER_DTYPE)
    headers["least"] = blocks.min(axis=1)
    residuals = blocks - headers["least"][:, None]
    rank = max(math.ceil(percentile / 100 * BLOCK_VALUES), 1) - 1
    widths = np.frexp(np.partition(residuals, rank, axis=1)[:, rank])[1].astype(
        np.int64
    )

    max_packable = ((1 << widths) - 1).astype(np.uint32)
    block_ids, positions = np.nonzero(residuals > max_packable[:, None])
    exceptions = np.empty(len(block_ids), _EXCEPTION_DTYPE)
    exceptions["position"] = positions
    exceptions["high"] = residuals[block_ids, positions] >> widths[block_ids]
    counts = np.bincount(block_ids, minlength=len(blocks))
    headers["width"], headers["exceptions"] = widths, counts

    exception_offsets = _HEADER_DTYPE.itemsize + _BYTES_PER_BIT * widths
    sizes = exception_offsets + _EXCEPTION_DTYPE.itemsize * counts
    rows = np.zeros((len(blocks), sizes.max(initial=_HEADER_DTYPE.itemsize)), np.uint8)
    rows[:, : _HEADER_DTYPE.itemsize] = headers.view(np.uint8).reshape(
        -1, _HEADER_DTYPE.itemsize
    )
    for width in np.unique(widths).tolist():
        packed = _pack_low_bits(residuals[widths == width], width)
        rows[
            widths == width,
            _HEADER_DTYPE.itemsize : _HEADER_DTYPE.itemsize + packed.shape[1],
        ] = packed
    byte_indices = concat_ranges(
        np.arange(len(rows)) * rows.shape[1] + exception_offsets,
        sizes - exception_offsets,
    )
    rows.ravel()[byte_indices] = exceptions.view(np.uint8)
    return rows[np.arange(rows.shape[1]) < sizes[:, None]].tobytes(), sizes


def decode_blocks(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks that start at the given byte offsets in `data`."""
    raw = np.frombuffer(data, np.uint8)
    words = sliding_int64_view(data, "<i8")
    headers = (
        raw[offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    widths = headers["width"].astype(np.int64)
    counts = headers["exceptions"].astype(np.int64)
    payload_offsets = offsets + _HEADER_DTYPE.itemsize

    values = np.empty((len(offsets), BLOCK_VALUES), np.uint32)
    for width in np.unique(widths).tolist():
        bit_offsets = np.arange(BLOCK_VALUES) * width
        packed_words = words[
            payload_offsets[widths == width, None] + (bit_offsets >> 3)
        ]
        values[widths == width] = packed_words >> (bit_offsets & 7) & (1 << width) - 1

    byte_indices = concat_ranges(
        payload_offsets + _BYTES_PER_BIT * widths, _EXCEPTION_DTYPE.itemsize * counts
    )
    exceptions = raw[byte_indices].view(_EXCEPTION_DTYPE)
    block_ids = np.repeat(np.arange(len(offsets)), counts)
    values[block_ids, exceptions["position"]] |= (
        exceptions["high"] << headers["width"][block_ids]
    )
    return (values + headers["least"][:, None]).ravel()


def _pack_low_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the low `width` bits of each value, returning one row of bytes per block.

    64 values fill exactly `width` 64-bit words, so every half-block has the same layout.
    """
    half_blocks = (
        np.ascontiguousarray(blocks.reshape(-1, 64).T, np.uint64) & (1 << width) - 1
    )
    words = np.zeros((width + 1, half_blocks.shape[1]), "<u8")
    for i, values in enumerate(half_blocks):
        word_index, shift = divmod(i * width, 64)
        words[word_index] |= values << shift
        if shift + width > 64:
            words[word_index + 1] |= values >> 64 - shift
    packed = np.frombuffer(words[:width].T.tobytes(), np.uint8)
    return packed.reshape(len(blocks), _BYTES_PER_BIT * width)
