"""Byte-level vocabularies: which bytes a piece stands for."""

from __future__ import annotations


def byte_of_character() -> dict[str, int]:
    """The byte behind each character of a byte-level piece.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, for the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def piece_bytes(piece: str, table: dict[str, int]) -> bytes:
    return bytes(table[c] for c in piece)
