"""The byte-to-Unicode mapping that byte-level BPE uses to represent bytes as printable characters.

Printable Latin-1 bytes other than space map to themselves. The remaining bytes map to code points
starting at 256, in ascending order.
"""

_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
_BYTE_TO_CHAR = {byte: 256 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}


def to_characters(data: bytes) -> str:
    """Convert raw bytes to their string representation in a BPE vocabulary."""
    return data.decode("latin-1").translate(_BYTE_TO_CHAR)


def to_bytes(token: str) -> bytes:
    """Convert a BPE vocabulary token back to raw bytes."""
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")
