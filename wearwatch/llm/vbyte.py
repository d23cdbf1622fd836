"""Stream VByte codec (Lemire et al., 2018): 1-4 bytes per integer, with lengths stored separately.

Each control byte stores ``length - 1`` for four integers, two bits each, lowest bits first.
The data bytes store the integers in little-endian order, omitting high-order zero bytes.
"""

import numpy as np

_LENGTH_CODES = np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3

# Maps each control byte to a mask of which of its four integers' 16 bytes are stored.
_STORED_BYTE_MASKS = (np.arange(4) <= _LENGTH_CODES[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values, zero-padded to a multiple of four, as control and data bytes."""
    quads = np.zeros((-(-len(values) // 4), 4), "<u4")
    quads.reshape(-1)[: len(values)] = values
    codes = (quads > 0xFF).astype(np.uint8) + (quads > 0xFFFF) + (quads > 0xFFFFFF)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return control, quads.reshape(-1).view(np.uint8).take(_stored_byte_indices(control))


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` integers from the output of ``encode``."""
    buffer = np.zeros(16 * len(control), np.uint8)
    buffer[_stored_byte_indices(control)] = data
    return buffer.view("<u4")[:count]


def _stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))
