"""Text encoding with the tokenizers library, cached so that each distinct word is tokenized only once."""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillcast.llm.arrays import sizes_to_offsets
from tillcast.llm.batches import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    text_slices,
)
from tillcast.llm.boundaries import find_safe_split_offsets

CACHE_BYTES = 40 << 20
_BYTES_PER_CALL = 1 << 14


class PieceEncoder:
    """Produces the same token ids as ``Tokenizer.encode`` without special tokens, several times faster.

    Texts are split at boundaries that no token can cross, and the pieces' ids are cached up to ``CACHE_BYTES``.
    Safe boundaries are known only for plain byte-level tokenizers. For any other kind, each text is a single piece.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        pre_tokenizer = tokenizer.pre_tokenizer
        self._can_cut = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self.largest_id = max(tokenizer.get_vocab().values())
        self._known_pieces = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._can_cut:
            for rows in text_slices(texts):
                start = text_offsets[rows.start]
                end = text_offsets[rows.stop]
                is_boundary[start + find_safe_split_offsets(data[start:end])] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = pc.dictionary_encode(binary_array(data, piece_offsets))
        ids, sizes = flatten_lists(self._ids_of(pieces.dictionary).take(pieces.indices))
        return (
            ids,
            sizes_to_offsets(sizes)[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each distinct piece, tokenizing only the cache misses."""
        match_idx = pc.index_in(self._known_pieces, pieces)
        cache_hits = match_idx.drop_null().to_numpy()
        cache_misses = np.flatnonzero(
            np.bincount(cache_hits, minlength=len(pieces)) == 0
        )
        new_pieces = pieces.take(cache_misses)
        new_ids = [
            self._ask_library(new_pieces[rows])
            for rows in text_slices(new_pieces, _BYTES_PER_CALL)
        ]
        ids = pa.concat_arrays([self._known_ids.filter(match_idx.is_valid()), *new_ids])
        if (
            self._can_cut
            and self._known_pieces.nbytes + self._known_ids.nbytes < CACHE_BYTES
        ):
            self._known_pieces = pa.concat_arrays([self._known_pieces, new_pieces])
            self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))

    def _ask_library(self, pieces: pa.Array) -> pa.Array:
        texts = pieces.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return list_array(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            sizes_to_offsets([len(piece_ids) for piece_ids in ids]),
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> PieceEncoder:
    """Return the encoder for the contents of a tokenizer file, cached per process."""
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceEncoder(definition)
