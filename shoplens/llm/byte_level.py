"""The byte-level alphabet of BPE vocabularies: every byte is written as one visible character."""

from __future__ import annotations


def alphabet() -> dict[int, str]:
    """Byte to character. Visible Latin-1 characters stand for themselves, the rest follow from U+0100 on."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}
