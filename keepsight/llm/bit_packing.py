"""Fixed-width bit packing for unsigned integers, least significant bit first.

A group of eight values fills exactly `bit_width` bytes. Each of the eight slots therefore has the same
bit offset in every group, so one vectorised operation handles that slot across all groups.
"""

import numpy as np

_GROUP_SIZE = 8


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width needed to store every id below `vocabulary_size`."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(values: np.ndarray, bit_width: int) -> bytes:
    """Pack `values` into `ceil(len(values) * bit_width / 8)` bytes. Raise ValueError if a value doesn't fit."""
    if not 1 <= bit_width <= 32:
        raise ValueError(f"Ids take 1 to 32 bits, not {bit_width}.")
    if len(values) and not 0 <= int(values.min()) <= int(values.max()) < 1 << bit_width:
        raise ValueError(
            f"Ids from {values.min()} to {values.max()} don't fit in {bit_width} bits."
        )
    groups = np.pad(values.astype(np.uint64), (0, -len(values) % _GROUP_SIZE)).reshape(
        -1, _GROUP_SIZE
    )
    packed = np.zeros((len(groups), bit_width), np.uint8)
    for slot in range(_GROUP_SIZE):
        byte_offset, shift = divmod(slot * bit_width, 8)
        shifted = groups[:, slot] << shift
        for byte_index in range((shift + bit_width + 7) // 8):
            packed[:, byte_offset + byte_index] |= (shifted >> 8 * byte_index).astype(
                np.uint8
            )
    return packed.tobytes()[: (len(values) * bit_width + 7) // 8]


def unpack(packed: bytes, bit_width: int, start: int, count: int) -> np.ndarray:
    """Unpack `count` values from index `start` as little-endian uint32, reading only the groups that contain them."""
    first_group, first_slot = divmod(start, _GROUP_SIZE)
    num_groups = max(1, -(-(first_slot + count) // _GROUP_SIZE))
    # Each value is read as an 8-byte word, so pad the buffer to keep the last reads in bounds.
    buffer = bytes(
        packed[first_group * bit_width : (first_group + num_groups) * bit_width]
    ).ljust(num_groups * bit_width + 8, b"\0")
    values = np.empty((num_groups, _GROUP_SIZE), "<u4")
    for slot in range(_GROUP_SIZE):
        byte_offset, shift = divmod(slot * bit_width, 8)
        words = np.ndarray(num_groups, "<u8", buffer, byte_offset, (bit_width,))
        values[:, slot] = (words >> shift) & ((1 << bit_width) - 1)
    return values.ravel()[first_slot : first_slot + count]
