"""Batch encoding of texts to token ids with the ``tokenizers`` library."""

from __future__ import annotations

import itertools
import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallydock.llm.arrays import (
    TokenizedBatch,
    to_binary_array,
    flatten_binary,
    lengths_to_offsets,
    rebatch_texts,
)

# Synthetic text with each ASCII whitespace character next to letters, digits, combining marks and punctuation.
_PROBE_TEXT = (
    " It's 12 3  o'clock ,\t; ΟΔΟΣ e ́é\n\nNew\rYork\x0b's\x0c- - 東京 a b \n"
)

# Sentinel word used as a delimiter because it rarely occurs in real text.
_MARKER = "\x01"

# Bounds memory use: the library holds about 100 bytes per token until a call returns.
_BYTES_PER_CALL = 256 << 10


class Encoder:
    """Encodes texts to the same ids as the tokenizer, without special tokens, truncation or padding.

    If the tokenizer discards whitespace, a word's ids don't depend on its context. Each distinct word
    is then encoded only once, as long as the cache stays within ``cache_bytes``.
    Other tokenizers encode the full texts.
    """

    def __init__(self, tokenizer_path: str, cache_bytes: int = 64 << 20):
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        self._definition = json.dumps(config | {"truncation": None, "padding": None})
        self._cache_bytes = cache_bytes
        self._known_words = self._known_ids = pa.array([], pa.binary())

        tokenizer = Tokenizer.from_str(self._definition)
        self.largest_id = max(tokenizer.get_vocab().values())
        probes = [
            _PROBE_TEXT,
            *[word.decode() for word in _PROBE_TEXT.encode().split()],
        ]
        full_text_ids, *per_word_ids = (
            encoding.ids
            for encoding in tokenizer.encode_batch(probes, add_special_tokens=False)
        )
        self.works_by_word = full_text_ids == list(
            itertools.chain(*per_word_ids)
        ) and not config["model"].get("dropout")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of 32-bit token ids for the UTF-8 ``texts``, and each text's offset into it."""
        if self.works_by_word:
            words = TokenizedBatch(texts)
            data, offsets = flatten_binary(
                self._cached_ids(words.vocabulary).take(words.ids)
            )
            offsets = offsets[words.offsets]
        else:
            data, offsets = flatten_binary(self._fresh_ids(texts))
        return data.view(np.uint32), offsets // 4

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def _cached_ids(self, words: pa.Array) -> pa.Array:
        if self._known_words.nbytes + self._known_ids.nbytes > self._cache_bytes:
            # Evict the newer half of the cache, since the words seen first tend to be the most frequent.
            half = len(self._known_words) // 2
            self._known_words, self._known_ids = (
                self._known_words[:half],
                self._known_ids[:half],
            )

        # Building the hash table from the batch's words and probing it with the cached words keeps it small.
        batch_indices = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known_words) + np.arange(
            len(cache_misses)
        )
        self._known_words, self._known_ids = (
            pa.concat_arrays([self._known_words, words.take(cache_misses)]),
            pa.concat_arrays(
                [self._known_ids, self._fresh_ids(words.take(cache_misses))]
            ),
        )
        return self._known_ids.take(cache_indices)

    def _fresh_ids(self, texts: pa.Array) -> pa.Array:
        """Encode ``texts`` without the cache, packing each text's ids into one binary value."""
        encoded_chunks = [pa.array([], pa.binary())]
        for chunk in rebatch_texts(texts, _BYTES_PER_CALL):
            strings = [
                text.decode(errors="replace")
                for text in chunk.to_numpy(zero_copy_only=False)
            ]
            encoded_chunks.append(
                self._in_one_text(strings)
                if self.works_by_word
                else self._one_by_one(strings)
            )
        return pa.concat_arrays(encoded_chunks)

    def _one_by_one(self, texts: list[str]) -> pa.Array:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return to_binary_array(
            np.fromiter(itertools.chain(*ids), np.uint32),
            lengths_to_offsets(list(map(len, ids))),
        )

    def _in_one_text(self, words: list[str]) -> pa.Array:
        """Encode ``words`` as one delimited string and split the ids, since each call costs about as much as a word."""
        joined = "".join(f"{word} {_MARKER} " for word in words)
        ids, marker_ids = (
            np.frombuffer(packed.as_buffer(), np.uint32)
            for packed in self._one_by_one([joined, _MARKER])
        )
        word_ends = np.flatnonzero(np.isin(ids, marker_ids))
        if len(marker_ids) != 1 or len(word_ends) != len(words):
            return self._one_by_one(words)
        return to_binary_array(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )
