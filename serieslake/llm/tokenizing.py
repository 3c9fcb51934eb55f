"""Tokenize chunks of texts using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import string
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from serieslake.llm.arrays import lengths_to_offsets, to_list_array
from serieslake.llm.chunks import iter_chunks
from serieslake.llm.texts import NOT_SPACE, Texts, byte_class

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_LETTERS = byte_class(string.ascii_letters.encode())
_STOPS = byte_class(b".,")
# The final UTF-8 byte of every whitespace character; U+3000 is the highest such code point.
_WHITESPACE_LAST_BYTES = byte_class(
    bytes(c.encode()[-1] for c in map(chr, range(0x3001)) if c.isspace())
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _encode_by_words(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct word once, then reassemble the token ids for each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    token_ids = encode(words.dictionary).take(words.indices)
    word_offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    return to_list_array(token_ids.offsets.to_numpy()[word_offsets], token_ids.values)


def _encode_by_segments(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct segment once, then reassemble the token ids for each text."""
    buffer = Texts.of(texts)
    boundaries = _segment_boundaries(buffer)
    segments = (
        buffer.slices(boundaries[:-1], boundaries[1:])
        .cast(pa.binary())
        .dictionary_encode()
    )
    token_ids = encode(segments.dictionary.view(pa.string())).take(segments.indices)
    offsets = token_ids.offsets.to_numpy()
    return to_list_array(
        offsets[np.searchsorted(boundaries, buffer.bounds)], token_ids.values
    )


def _segment_boundaries(texts: Texts) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer always splits, regardless of context.

    These are the start of a whitespace run, between a letter and a period or comma, and the start
    and end of each text.
    """
    is_boundary = np.zeros(len(texts.raw) + 1, bool)
    is_boundary[1:-1] = ~(
        texts.marks(_WHITESPACE_LAST_BYTES)[:-1] | texts.marks(NOT_SPACE)[1:]
    )
    is_boundary[1:-1] |= texts.marks(_LETTERS)[:-1] & texts.marks(_STOPS)[1:]
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and split off trailing punctuation, so ``Word,`` becomes ``word ,``.

    Only words made of ASCII letters with optional trailing periods or commas are changed.
    """
    stems = pc.ascii_rtrim(words, ".,")
    punctuation = pc.ascii_ltrim(words, string.ascii_letters)
    normalized = pc.binary_join_element_wise(pc.ascii_lower(stems), punctuation, " ")
    return pc.if_else(pc.ascii_is_alpha(stems), normalized, words)


class Encoder:
    """Encodes full texts without adding special tokens. Serialized to tasks with its vocabulary.

    Set ``word_by_word`` for a tokenizer that drops whitespace and handles words independently. Each
    distinct word is then encoded once and cached, which gives the same ids several times faster.
    Byte-level tokenizers are detected from their definition and cached the same way, with each word
    including its leading whitespace. The cache is cleared once it exceeds ``remembered_words``.
    """

    def __init__(
        self, path: str, word_by_word: bool = False, remembered_words: int = 2_000_000
    ):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._word_by_word = word_by_word
        self._remembered_words = remembered_words
        self._forget()

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text, or an empty list for null text."""
        texts = texts.cast(pa.string()).fill_null("")
        if self._keeps_pieces_apart:
            return _encode_by_segments(texts, self._recall)
        if not self._word_by_word:
            return self._encode_each(texts)
        return _encode_by_words(
            texts, self._recall_plainly if self._reads_plainly else self._recall
        )

    @cached_property
    def _keeps_pieces_apart(self) -> bool:
        """Whether only the byte-level regex splits texts and no added token spans segments."""
        definition = json.loads(self._definition)
        pre_tokenizer = definition.get("pre_tokenizer") or {}
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        added_texts = Texts.of(
            pa.array([token.content for token in added_tokens], pa.string())
        )
        return (
            not definition.get("normalizer")
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and np.array_equal(_segment_boundaries(added_texts), added_texts.bounds)
        )

    @cached_property
    def _reads_plainly(self) -> bool:
        """Whether the tokenizer is case-insensitive and splits off trailing periods and commas."""
        probes = pa.array(
            [
                f"{word}{suffix}"
                for word in ("The", "xQzv")
                for suffix in ("", ".", ",.")
            ]
        )
        return self._encode_each(probes) == self._encode_each(_normalize_words(probes))

    def _recall_plainly(self, distinct_words: pa.Array) -> pa.ListArray:
        return _encode_by_words(_normalize_words(distinct_words), self._recall)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        id_chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for chunk in iter_chunks([pa.record_batch({"text": texts.view(pa.binary())})]):
            strings = [
                text.decode(errors="replace") for text in chunk["text"].to_numpy(False)
            ]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_chunks)

    def _recall(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return the token ids for distinct words, tokenizing only the cache misses."""
        if max(len(self._words), self._words.nbytes // 32) > self._remembered_words:
            self._forget()
        input_idx = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[input_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_each(new_words)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._word_ids.take(cache_idx)
