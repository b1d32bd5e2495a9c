"""Encodes full texts on executors, using a tokenizer file from the `tokenizers` library.

A plain byte-level BPE never merges across word boundaries, and words repeat throughout a corpus.
For such a tokenizer, each distinct word is encoded once per worker and texts are assembled from the
cached ids. This gives the same ids and offsets several times faster. Any other tokenizer encodes
the texts directly.
"""

from __future__ import annotations

import functools
import os
import re
import string
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tillhouse.llm.texts import (
    TextBatch,
    binary_array,
    lengths_to_offsets,
    make_byte_mask,
    list_array,
)

# Large enough to amortize the word cache lookup for each chunk.
CHUNK_BYTES = 2_200_000

_MAX_REMEMBERED_BYTES = 24 << 20
_WORDS_PER_CALL = 1024

# No Unicode whitespace character starts with a byte in this mask.
_SURELY_VISIBLE = make_byte_mask(
    lambda value: value > 0x20 and value not in (0xC2, 0xE1, 0xE2, 0xE3)
)
_VISIBLE_ASCII = make_byte_mask(lambda value: 0x20 < value < 0x7F)
_ALPHANUMERIC_ASCII = make_byte_mask(lambda value: bytes([value]).isalnum())


@dataclass(frozen=True)
class EncodedBatch:
    """The concatenated token ids of a text batch. Text `i` has `ids[bounds[i]:bounds[i + 1]]`.

    If requested, `starts` and `ends` hold each token's code point offsets in the chunk's
    concatenated texts. If a code point's bytes are split across tokens, each spans that code point.
    """

    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition. It is serialized with tasks, so executors need no copy of the file.

    With `special_as_text`, special token strings in a text are encoded as ordinary text.
    """

    definition: str
    special_as_text: bool = False

    @classmethod
    def load(cls, path: str, *, special_as_text: bool = False) -> Vocabulary:
        """Read a tokenizer JSON file. Relative paths resolve against `$TOKENIZER_DIR`, if set."""
        file = Path(os.environ.get("TOKENIZER_DIR", "")) / path
        return cls(file.read_text(encoding="utf-8"), special_as_text)

    def encode(self, texts: TextBatch, *, with_offsets: bool = False) -> EncodedBatch:
        """Encode each text in full, without padding, truncation or added special tokens."""
        return _get_encoder(self).encode(texts, with_offsets)


@functools.lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _TextEncoder | _CachedWordEncoder:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.encode_special_tokens = vocabulary.special_as_text
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return (_CachedWordEncoder if _is_plain_byte_level(tokenizer) else _TextEncoder)(
        tokenizer
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and tokenizer.normalizer is None
        and tokenizer.post_processor is None
        and all(
            tokenizer.token_to_id(char) is not None for char in pre_tokenizer.alphabet()
        )
        and all(
            re.fullmatch("[!-~]+", token.content)
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _to_string_list(values: pa.Array) -> list[str]:
    return values.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()


def _leading_space_mask(texts: TextBatch) -> np.ndarray:
    """Return whether each byte offset, including the end offset, holds a space before a word."""
    is_leading_space = np.zeros(len(texts.data) + 1, np.bool_)
    is_space = np.frombuffer(texts.data, np.uint8) == ord(" ")
    is_leading_space[:-2] = is_space[:-1] & texts.mask(_SURELY_VISIBLE)[1:]
    return is_leading_space


class _TextEncoder:
    """Passes each full text directly to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: TextBatch, with_offsets: bool) -> EncodedBatch:
        ids, offsets, text_start = [], [], 0
        for text in _to_string_list(binary_array(texts.data, texts.bounds)):
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids.append(np.array(encoding.ids, np.int32))
            if with_offsets:
                offsets.append(
                    text_start + np.array(encoding.offsets, np.int64).reshape(-1, 2)
                )
                text_start += len(text)
        spans = np.concatenate(offsets).T if with_offsets else ()
        return EncodedBatch(
            np.concatenate(ids), lengths_to_offsets(list(map(len, ids))), *spans
        )


class _CachedWordEncoder:
    """Caches token ids per word, including its leading space, and tokenizes only cache misses."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        added_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._marks = make_byte_mask(
            lambda value: chr(value) in set(string.punctuation) - set(added_chars)
        )

    def encode(self, texts: TextBatch, with_offsets: bool) -> EncodedBatch:
        # Each chunk reallocates the word cache, so release the memory of the previous copy.
        pa.default_memory_pool().release_unused()
        split_offsets = self._cuts(texts)
        words = binary_array(texts.data, split_offsets).dictionary_encode()
        ids_by_word = self._look_up(words.dictionary).take(words.indices)
        ids = ids_by_word.flatten().to_numpy()
        bounds = lengths_to_offsets(ids_by_word.value_lengths().to_numpy())[
            np.searchsorted(split_offsets, texts.bounds)
        ]
        if not with_offsets:
            return EncodedBatch(ids, bounds)
        byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        byte_to_char = texts.code_points_before()
        return EncodedBatch(
            ids,
            bounds,
            byte_to_char[byte_offsets[:-1] + 1] - 1,
            byte_to_char[byte_offsets[1:]],
        )

    def _cuts(self, texts: TextBatch) -> np.ndarray:
        """Return byte offsets where the pre-tokenizer always splits, regardless of wider context.

        These are before a word's leading space, between a word and a punctuation mark, and on
        both sides of a single newline.
        """
        data = np.frombuffer(texts.data, np.uint8)
        is_split = _leading_space_mask(texts)
        ends_line = texts.mask(_VISIBLE_ASCII)[:-1] & (data[1:] == ord("\n"))
        ends_word = texts.mask(_ALPHANUMERIC_ASCII)[:-1] & texts.mask(self._marks)[1:]
        is_split[1:-1] |= ends_line | ends_word
        is_split[2:-1] |= ends_line[:-1] & texts.mask(_SURELY_VISIBLE)[2:]
        is_split[texts.bounds] = True
        return np.flatnonzero(is_split)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding and caching any that are missing."""
        if self._words.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            # Frequent words are cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        word_idx = pc.fill_null(pc.index_in(self._words, words), -1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        cache_misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(cache_misses))
        new_ids = (
            self._encode_words(cache_misses[start : start + _WORDS_PER_CALL])
            for start in range(0, len(cache_misses), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays(list(chain([self._ids], new_ids)))
        self._words = pa.concat_arrays([self._words, cache_misses])
        return self._ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        # Concatenate words that the tokenizer can split itself; this is faster than passing each.
        texts = TextBatch.of(words)
        run_offsets = np.union1d(
            0, texts.bounds[~_leading_space_mask(texts)[texts.bounds]]
        )
        (encoding,) = self._tokenizer.encode_batch_fast(
            [_to_string_list(binary_array(texts.data, run_offsets))],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, np.int32)
        return list_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), texts.bounds),
        )
