"""Tokenize full texts using a Hugging Face ``tokenizers`` tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tabwarden.llm.batches import counts_to_offsets, ranges, iter_text_slices
from tabwarden.sources.files import HadoopFileSystem

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Separates words batched into one tokenizer call, which is twice as fast as one call per word.
_WORD_SEPARATOR = "^"
_WORDS_PER_CALL = 128
# Latin letters and trailing punctuation. Anything else (e.g. a special token) is never normalized.
_PLAIN_WORD_PATTERN = r"^([A-Za-zÀ-ÖØ-öø-ÿ]+) ?([.,;:!?]*)$"
_PROBE_TEXT = "One  WORD,\tthen\n\nanother's 12 café.!! He'd; ask? "

# Flattened token IDs and the token count of each text or word.
RaggedArray = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with each task so executors do not need the file."""

    definition: str
    by_word: bool = False


def load_vocabulary(
    spark: SparkSession, path: str, by_word: bool = False
) -> Vocabulary:
    """Load a tokenizer file, resolving a bare file name against ``$TOKENIZER_DIR``.

    A path without a scheme is local to the submitting machine. ``by_word`` encodes each distinct
    word only once, and requires a tokenizer that splits on whitespace and discards it.
    """
    if "/" not in path:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"Give the whole path of {path}, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        path = f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/{path}"
    uri = path if ":/" in path else f"file://{os.path.abspath(path)}"
    vocabulary = Vocabulary(HadoopFileSystem(spark).read(uri).decode(), by_word)
    if by_word:
        encoder = Encoder(vocabulary)
        if encoder.ids(_PROBE_TEXT) != [
            *chain.from_iterable(map(encoder.ids, _PROBE_TEXT.split()))
        ]:
            raise ValueError(f"The tokenizer {path} cannot be applied word by word")
    return vocabulary


class Encoder:
    """Tokenizes text within a Spark task, without special tokens, padding or truncation."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._by_word = vocabulary.by_word
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token IDs of each text, in order."""
        if not self._by_word:
            yield from (np.array(self.ids(text.as_py()), np.uint32) for text in texts)
            return
        for ids, lengths in _encode_by_distinct_word(texts, self._spellings):
            yield from np.split(ids, np.cumsum(lengths)[:-1])

    @cached_property
    def _divider(self) -> list[int]:
        return self.ids(_WORD_SEPARATOR)

    @cached_property
    def _rewrites(self) -> list[Callable[[pa.Array], pa.Array]]:
        """The word normalizers that leave the token IDs of the probe text unchanged."""
        words = pa.array(_PROBE_TEXT.split())
        return [
            normalize
            for normalize in (_separate_punctuation, _lowercase_plain_words)
            if self.ids(" ".join(normalize(words).to_pylist())) == self.ids(_PROBE_TEXT)
        ]

    def _spellings(self, words: pa.Array) -> RaggedArray:
        """Encode distinct words, normalizing to deduplicate variants such as 'Word,' and 'word'."""
        for normalize in self._rewrites:
            words = normalize(words)
        return _concat_ragged(_encode_by_distinct_word(words, self._words))

    def _words(self, words: pa.Array) -> RaggedArray:
        batches = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        return _concat_ragged(map(self._few_words, batches))

    def _few_words(self, words: tuple[str, ...]) -> RaggedArray:
        if len(self._divider) == 1:
            ids = np.array(
                self.ids(f" {_WORD_SEPARATOR} ".join([*words, ""])), np.uint32
            )
            is_separator = ids == self._divider[0]
            # The counts differ if a word's tokens include the separator ID.
            if is_separator.sum() == len(words):
                return (
                    ids[~is_separator],
                    np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
                )
        encoded = [self.ids(word) for word in words]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.array(
            [*map(len, encoded)]
        )


def _encode_by_distinct_word(
    texts: pa.Array, encode: Callable[[pa.Array], RaggedArray]
) -> Iterator[RaggedArray]:
    """Encode each distinct word once, then yield the assembled token IDs per slice of texts."""
    word_lists = pc.ascii_split_whitespace(texts)
    text_offsets = word_lists.offsets.to_numpy()
    words = word_lists.flatten().dictionary_encode()
    word_indices, (ids, lengths) = words.indices.to_numpy(), encode(words.dictionary)
    starts = counts_to_offsets(lengths)
    for rows in iter_text_slices(texts):
        bounds = text_offsets[rows.start : rows.stop + 1]
        indices = word_indices[bounds[0] : bounds[-1]]
        counts = lengths[indices]
        yield ids[ranges(starts[indices], counts)], np.diff(
            counts_to_offsets(counts)[bounds - bounds[0]]
        )


def _concat_ragged(parts: Iterable[RaggedArray]) -> RaggedArray:
    return tuple(np.concatenate(arrays) for arrays in zip(*parts))


def _separate_punctuation(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(words, _PLAIN_WORD_PATTERN, r"\1 \2")


def _lowercase_plain_words(words: pa.Array) -> pa.Array:
    return pc.if_else(
        pc.match_substring_regex(words, _PLAIN_WORD_PATTERN),
        pc.ascii_lower(words),
        words,
    )
