"""Vectorized tokenization of text batches, with no per-word Python loop."""

from dataclasses import dataclass
from functools import cache, cached_property
from unicodedata import category

import numpy as np
import pyarrow as pa

from pacewright.llm.batches import sizes_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Higher Unicode planes contain no letters or digits.
_MAX_LETTER_CODE_POINT = 0x3FFFF


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of all texts in order. Text ``i`` spans ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.StringArray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def places(self) -> np.ndarray:
        """The index of each word within its text."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.counts)


def tokenize_ascii(texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
    """Split texts on ASCII ``separators`` and lower-case A-Z."""
    content, offsets = flatten_strings(texts)
    word_byte_table = bytes(code not in separators for code in range(256))
    starts, ends = _find_runs(
        np.frombuffer(content.translate(word_byte_table), bool), offsets
    )
    values = build_string_array(
        content.lower().translate(None, separators), sizes_to_offsets(ends - starts)
    )
    return TokenizedTexts(values, np.searchsorted(starts, offsets))


def tokenize_with_offsets(
    texts: pa.Array,
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Split texts into runs of Unicode letters, marks and digits, without normalizing them.

    Also return each word's start and exclusive end offset within its text, in code points.
    """
    content, offsets = flatten_strings(texts)
    data = np.frombuffer(content, np.uint8)
    char_offsets = sizes_to_offsets(data & 0xC0 != 0x80)
    code_points = np.frombuffer(content.decode().encode("utf-32-le"), np.uint32)
    is_word_byte = _build_word_char_mask().take(code_points, mode="clip")[
        char_offsets[1:] - 1
    ]
    starts, ends = _find_runs(is_word_byte, offsets)
    words = TokenizedTexts(
        build_string_array(data[is_word_byte], sizes_to_offsets(ends - starts)),
        np.searchsorted(starts, offsets),
    )
    text_starts = np.repeat(char_offsets[offsets[:-1]], words.counts)
    return words, char_offsets[starts] - text_starts, char_offsets[ends] - text_starts


def flatten_strings(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return b"", np.zeros(1, np.int64)
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def build_string_array(
    content: bytes | np.ndarray, offsets: np.ndarray
) -> pa.StringArray:
    """Build a string array from bytes and offsets; the inverse of :func:`flatten_strings`."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def _find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


@cache
def _build_word_char_mask() -> np.ndarray:
    return np.array(
        [
            category(chr(code_point))[0] in "LMN"
            for code_point in range(_MAX_LETTER_CODE_POINT + 1)
        ]
    )
