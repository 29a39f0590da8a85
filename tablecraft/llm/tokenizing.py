"""Tokenize Arrow batches with the Hugging Face ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tablecraft.errors import ConfigError
from tablecraft.llm.arrays import iter_chunks, encode_in_parts

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_BYTES_PER_CALL = 8 << 10
_MAX_CACHE_BYTES = 64 << 20
_PROBE_TEXT = " Two  words,\tthen\r\n\nthey're done... (e\u0301: 12; naïve!?) \n\n\n"


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition. It is serialized with the job, so executors do not need access to the file."""

    definition: str
    wordwise: bool = False

    def encoder(self) -> Encoder:
        return (
            WordwiseEncoder(self.definition)
            if self.wordwise
            else Encoder(self.definition)
        )


def read_tokenizer(path: str, *, wordwise: bool = False) -> TokenizerFile:
    """Read a ``tokenizer.json`` file.

    Set ``wordwise`` if the tokenizer discards whitespace and never merges a letter with the following punctuation.
    Each task then caches token ids per word, which is several times faster. The setting is validated on a probe text.
    """
    tokenizer = TokenizerFile(Path(path).read_text(encoding="utf-8"), wordwise)
    probe = pa.array([_PROBE_TEXT])
    if wordwise and tokenizer.encoder().encode(probe) != Encoder(
        tokenizer.definition
    ).encode(probe):
        raise ConfigError(f"{path} does not encode each word on its own")
    return tokenizer


class Encoder:
    """Encodes whole texts without adding special tokens, truncating or padding."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoded_chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for chunk in iter_chunks(texts.cast(pa.large_string()), _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
            encoded_chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(encoded_chunks)


class WordwiseEncoder(Encoder):
    """Produces the same token ids as :class:`Encoder` by encoding word by word, with a size-bounded cache."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._may_cut = np.zeros((256, 256), bool)
        self._may_cut[:, list(string.whitespace.encode())] = True
        self._may_cut[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = (
            True
        )
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return encode_in_parts(texts, self._may_cut, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        # Look up the cached words in the input, so the hash table is built on the smaller side.
        input_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[input_indices] = np.arange(len(input_indices))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        token_ids = pa.concat_arrays(
            [self._ids, super().encode(words.take(cache_misses))]
        )
        if self._words.nbytes + self._ids.nbytes < _MAX_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(cache_misses)]),
                token_ids,
            )
        return token_ids.take(cache_indices[:-1])
