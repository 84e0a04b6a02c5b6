"""Find offsets where text can be split without changing its byte-level BPE tokens."""

import string

import numpy as np

# Pre-tokenisation pattern for GPT-2 style vocabularies. Tokens never span a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_WHITESPACE_CODE_POINT = 0x3000


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


def _build_whitespace_suffix_mask() -> np.ndarray:
    """Build a mask of the byte pairs whose second byte can end a UTF-8 whitespace character."""
    mask = np.zeros((256, 256), bool)
    for encoded in (
        chr(code).encode()
        for code in range(_MAX_WHITESPACE_CODE_POINT + 1)
        if chr(code).isspace()
    ):
        mask[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return mask.ravel()


_IS_WHITESPACE = _build_byte_mask(string.whitespace)
_IS_ALPHANUMERIC = _build_byte_mask(string.ascii_letters + string.digits)
_IS_PUNCTUATION = _build_byte_mask(string.punctuation)
_IS_WHITESPACE_SUFFIX = _build_whitespace_suffix_mask()


def find_safe_split_offsets(data: np.ndarray) -> np.ndarray:
    """Return byte offsets in UTF-8 text where a ``SPLIT_PATTERN`` match ends regardless of context.

    No match continues from non-whitespace into whitespace, or from a letter or digit into punctuation.
    A run of whitespace is never split, since its last character may belong to the next word.
    """
    before, after = data[:-1], data[1:]
    suffixes = before.astype(np.uint16)
    suffixes[1:] |= suffixes[:-1] << 8
    starts_whitespace = _IS_WHITESPACE.take(after) & ~_IS_WHITESPACE_SUFFIX.take(
        suffixes
    )
    return (
        np.flatnonzero(
            starts_whitespace
            | (_IS_ALPHANUMERIC.take(before) & _IS_PUNCTUATION.take(after))
        )
        + 1
    )
