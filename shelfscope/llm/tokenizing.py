"""Tokenize text with a tokenizer file from the ``tokenizers`` library.

Most words in a corpus are repeats, and a word's token IDs do not depend on its position. Each task
therefore splits its texts at boundaries that no token spans and tokenizes only uncached segments.
"""

from __future__ import annotations

import hashlib
import os
import string
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfscope.llm.corpus import text_or_empty
from shelfscope.llm.texts import SLICE_BYTES, TextBatch, build_byte_mask, slices

ID_BYTES = 4

_MAX_CACHE_BYTES = 32 * 2**20
_CACHE_SCHEMA = pa.schema({"part": pa.large_binary(), "ids": pa.large_binary()})

# ASCII and Latin-1 letters.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = f"^ ?[{_LETTERS}]+$"
_IS_ASCII_LETTER = build_byte_mask(string.ascii_letters.encode())
_ENDS_LATIN_LETTER = build_byte_mask(
    letter.encode()[1] for letter in _LETTERS if not letter.isascii()
)
# UTF-8 leading bytes that never start a whitespace character.
_IS_VISIBLE = build_byte_mask(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)

# Covers every type of split boundary, to check that splitting is safe for a given tokenizer.
_SPLIT_CHECK_TEXT = (
    "The cat's  toy,\n\nÉtude 42 \tΟΔΟΣ é 語 straße  x.\nEnd "
    + " ".join(f"the{mark}s é{mark}{mark}" for mark in string.punctuation)
    + f" {_LETTERS} {' '.join(_LETTERS)} "
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition. It is serialized with each task, so executors don't need the file."""

    name: str
    definition: str

    @classmethod
    def load(cls, file: str, base_dir: str | None = None) -> Vocabulary:
        """Load a tokenizer file. Relative paths resolve against ``base_dir`` or TOKENIZER_DIR."""
        path = Path(file)
        if not path.is_absolute():
            base_dir = base_dir or os.environ.get("TOKENIZER_DIR")
            if not base_dir:
                raise ValueError(
                    f"give the folder of {file}, or name it in TOKENIZER_DIR"
                )
            path = Path(base_dir, file)
        return cls(path.stem, path.read_text(encoding="utf-8"))

    @property
    def version(self) -> str:
        """The name plus a content hash, so the version changes whenever the file does."""
        return f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:8]}"


def token_ids(vocabulary: Vocabulary) -> Column:
    """Tokenize the full ``text`` column into a binary of packed little-endian uint32 token IDs.

    No special tokens are added. Null is treated as an empty string and produces no IDs.
    """
    definition = vocabulary.definition

    @F.arrow_udf("binary")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(definition)
        for texts in batches:
            for row_slice in slices(texts, 3 * SLICE_BYTES):
                yield encoder.encode(texts[row_slice])

    return encode_udf(F.make_valid_utf8(text_or_empty()))


class Encoder:
    """A caching encoder that produces exactly the same IDs as the underlying tokenizer.

    Falls back to encoding whole texts if the tokenizer fails the split check.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._known = pa.record_batch([[], []], _CACHE_SCHEMA)

        added_tokens = " ".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        self._ends_word = build_byte_mask(
            map(ord, set(string.punctuation) - set(added_tokens + "'"))
        )
        self._spelling = {ord(letter): self._spelt(letter) for letter in _LETTERS}
        self._spelling[ord(" ")] = self._spelt(" a")[:-1]
        sample = _SPLIT_CHECK_TEXT + added_tokens
        self.cuts_texts = self._in_parts(pa.array([sample])) == _pack_token_ids(
            [self._whole(sample)]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token IDs for each text."""
        if self.cuts_texts:
            return self._in_parts(texts).cast(pa.binary())
        return _pack_token_ids(map(self._whole, texts.to_pylist())).cast(pa.binary())

    def _in_parts(self, texts: pa.Array) -> pa.Array:
        batch = TextBatch.from_arrow(texts)
        segments = batch.split(self._cuts(batch))
        ids = TextBatch.from_arrow(self._recall(segments.vocabulary).take(segments.ids))
        return TextBatch(ids.data, ids.offsets[segments.offsets]).to_arrow()

    def _cuts(self, batch: TextBatch) -> np.ndarray:
        """Return a mask of the byte positions at which to split.

        Splits fall before the space or on both sides of the newline that precedes a word, and
        between a letter and word-ending punctuation.
        """
        data = batch.data
        is_letter_end = batch.looked_up(_IS_ASCII_LETTER).copy()
        is_letter_end[1:] |= (data[:-1] == 0xC3) & batch.looked_up(_ENDS_LATIN_LETTER)[
            1:
        ]
        is_visible_mid_text = np.append(batch.looked_up(_IS_VISIBLE), False)
        is_visible_mid_text[batch.offsets] = False
        next_is_visible = is_visible_mid_text[1:-1]
        is_line_boundary = (data[:-1] == ord("\n")) & next_is_visible
        split_mask = np.zeros(len(data), dtype=bool)
        split_mask[:-1] = is_line_boundary | (data[:-1] == ord(" ")) & next_is_visible
        split_mask[1:] |= (
            is_line_boundary | is_letter_end[:-1] & batch.looked_up(self._ends_word)[1:]
        )
        return split_mask

    def _recall(self, segments: pa.Array) -> pa.Array:
        """Return packed IDs for distinct segments, caching new ones up to the cache size limit."""
        indices = pc.index_in(segments, self._known["part"])
        misses = segments.filter(indices.is_null())
        new_entries = pa.record_batch(
            [misses, self._learn(misses.cast(pa.large_string()))], _CACHE_SCHEMA
        )
        cache = pa.concat_batches([self._known, new_entries])
        new_indices = np.arange(len(self._known), len(cache), dtype=np.int32)
        if cache.nbytes <= _MAX_CACHE_BYTES:
            self._known = cache
        return cache["ids"].take(
            pc.replace_with_mask(indices, indices.is_null(), new_indices)
        )

    def _learn(self, segments: pa.Array) -> pa.Array:
        # Plain words can skip pre-tokenization, which accounts for most of the tokenizer's work.
        is_plain = pc.match_substring_regex(segments, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        texts = segments.to_numpy(zero_copy_only=False)
        normalized = "\n".join(texts[is_plain]).translate(self._spelling).splitlines()
        plain_ids = (
            [token.id for token in tokens]
            for tokens in map(self._model.tokenize, normalized)
        )
        ids = _pack_token_ids(chain(plain_ids, map(self._whole, texts[~is_plain])))
        return ids.take(np.argsort(np.argsort(~is_plain, kind="stable")))

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _spelt(self, text: str) -> str:
        """Normalize and pre-tokenize text into the form the tokenizer's model receives."""
        if normalizer := self._tokenizer.normalizer:
            text = normalizer.normalize_str(text)
        if pre_tokenizer := self._tokenizer.pre_tokenizer:
            text = "".join(
                segment for segment, _ in pre_tokenizer.pre_tokenize_str(text)
            )
        return text


def _pack_token_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    flat_ids, offsets = array("I"), [0]
    for ids in id_lists:
        flat_ids.fromlist(ids)
        offsets.append(len(flat_ids))
    return TextBatch(
        np.asarray(flat_ids, "<u4").view(np.uint8), ID_BYTES * np.array(offsets)
    ).to_arrow()
