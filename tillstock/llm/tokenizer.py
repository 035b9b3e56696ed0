"""Tokenization with a ``tokenizers`` vocabulary file, encoding each distinct text segment once."""

import os
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillstock.llm.ragged import offsets_from_sizes, to_lists

TEXT_BATCH_BYTES = 1 << 22

_MAX_CACHE_BYTES = 1 << 23
_WORDS_PER_CALL = 512

# Fast path: most prose segments are a plain word made of these Latin letters, optionally followed
# by one of these punctuation marks.
_LETTERS = "".join(
    letter
    for letter in map(chr, range(0x180))
    if letter.isalpha()
    and len(letter.lower()) == 1
    and unicodedata.is_normalized("NFKC", letter)
)
_PUNCTUATION = ".,;:!?"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file's contents so that executors do not need access to the file."""
    definition = Path(path).read_text(encoding="utf-8")
    for token in Tokenizer.from_str(definition).get_added_tokens_decoder().values():
        if token.lstrip or token.rstrip or token.single_word:
            raise ValueError(
                f"added token {token.content!r} depends on the text around it"
            )
    return spark.sparkContext.broadcast(definition)


class StretchTokenizer:
    """Produces the same tokens as ``tokenizers``, without special tokens, truncation or padding.

    If the tokenizer discards whitespace, no token can span it, so texts are split on whitespace
    into segments ("stretches") and each distinct segment is tokenized once. A plain word is known
    to be a single pre-token and only needs the subword model. For other tokenizers, each text is
    one segment. Special tokens already present in the text are preserved.
    """

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._model_alone = Tokenizer(self._library.model)
        added_tokens = self._library.get_added_tokens_decoder()
        self._special_ids = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._spelling = self._spelling_of_plain_words()
        self._ignores_case = self._split(_LETTERS) == self._split(_LETTERS.lower())
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    @classmethod
    @lru_cache(maxsize=1)
    def of(cls, definition: str) -> "StretchTokenizer":
        """Return the tokenizer for ``definition``, cached per worker and reused across tasks."""
        return cls(definition)

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, flattened indices into them, and per-text offsets."""
        segments, codes, offsets = self._stretches(texts)
        return _expand_parts(self._pre_tokens_of(segments), codes, offsets)

    def pieces(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        is_special = pc.is_in(pre_tokens, pa.array(self._special_ids, pa.string()))
        return _apply_with_fallback(
            pre_tokens,
            pc.invert(is_special),
            self._subwords,
            lambda token: [self._special_ids[token]],
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets.

        The first segments seen, which include the frequent ones, are cached up to a size limit.
        """
        segments, codes, offsets = self._stretches(texts)
        segment_idx = pc.index_in(self._known, segments).fill_null(-1).to_numpy()
        cache_idx = np.full(len(segments), -1)
        cache_idx[segment_idx[segment_idx >= 0]] = np.flatnonzero(segment_idx >= 0)
        uncached = segments.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(uncached))

        pre_tokens = self._pre_tokens_of(uncached)
        pieces = self.pieces(pre_tokens.values)
        new_ids = pa.ListArray.from_arrays(
            pieces.offsets.take(pre_tokens.offsets), pieces.values
        )
        all_ids = pa.concat_arrays([self._known_ids, new_ids])
        if self._known.nbytes + uncached.nbytes <= _MAX_CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, uncached]),
                all_ids,
            )
        ids = all_ids.take(cache_idx[codes])
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]

    def _stretches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts into segments, returned in the same format as :meth:`pre_tokens`.

        Plain words are split from trailing punctuation, and lowercased if the tokenizer is uncased.
        """
        texts = texts.cast(pa.string())
        if self._spelling is None:
            return texts, np.arange(len(texts)), np.arange(len(texts) + 1)
        split_texts = pc.ascii_split_whitespace(texts)
        encoded = split_texts.values.dictionary_encode()
        segments = encoded.dictionary
        word = pc.utf8_rtrim(segments, _PUNCTUATION)
        punct = pc.if_else(
            pc.equal(word, segments), None, pc.utf8_slice_codeunits(segments, -1)
        )
        word = pc.utf8_lower(word) if self._ignores_case else word
        separated = pc.binary_join_element_wise(word, punct, " ", null_handling="skip")
        is_plain = pc.match_substring_regex(
            segments, f"^[{_LETTERS}]+[{_PUNCTUATION}]?$"
        )
        parts = pc.ascii_split_whitespace(pc.if_else(is_plain, separated, segments))
        return _expand_parts(parts, encoded.indices, split_texts.offsets.to_numpy())

    def _pre_tokens_of(self, segments: pa.Array) -> pa.ListArray:
        def normalize_words(words: list[str]) -> pa.ListArray:
            normalized = (
                " ".join(words).translate(self._spelling).split(" ") if words else []
            )
            return to_lists(
                pa.array(normalized, pa.string()), np.arange(len(words) + 1)
            )

        is_plain = pc.match_substring_regex(segments, f"^[{_LETTERS}]+$")
        return _apply_with_fallback(
            segments,
            pc.and_(is_plain, bool(self._spelling)),
            normalize_words,
            self._split,
        )

    def _subwords(self, words: list[str]) -> pa.ListArray:
        ids = [np.empty(0, np.uint32)]
        sizes = [np.empty(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[start : start + _WORDS_PER_CALL]
            encoded = self._model_alone.encode(chunk, is_pretokenized=True)
            ids.append(np.array(encoded.ids, np.uint32))
            sizes.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(chunk))
            )
        return to_lists(np.concatenate(ids), offsets_from_sizes(np.concatenate(sizes)))

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize arbitrary text with the library, keeping each special token intact."""
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        pre_tokens = []
        for part in filter(None, self._special.split(text)):
            if part in self._special_ids:
                pre_tokens.append(part)
                continue
            normalized = normalizer.normalize_str(part) if normalizer else part
            splits = (
                pre_tokenizer.pre_tokenize_str(normalized)
                if pre_tokenizer
                else [(normalized, None)]
            )
            pre_tokens.extend(pre_token for pre_token, _ in splits)
        return pre_tokens

    def _spelling_of_plain_words(self) -> dict[int, str] | None:
        """Build a translation table from each Latin letter to its normalized pre-token form.

        Returns None unless the tokenizer discards whitespace, keeps words intact and splits off
        trailing punctuation.
        """
        plain_chars = set(_LETTERS + _PUNCTUATION)
        if any(
            set(token) <= plain_chars or re.search(r"\s", token)
            for token in self._special_ids
        ):
            return None
        char_map = {ord(letter): "".join(self._split(letter)) for letter in _LETTERS}
        word = _LETTERS + _LETTERS[::-1]
        whitespace = " \t\n\v\f\r"
        probe = "".join(
            f"{space}{word}{punct}" for punct in _PUNCTUATION for space in whitespace
        )
        expected = [
            part
            for punct in _PUNCTUATION
            for part in [word.translate(char_map), punct] * 6
        ]
        return char_map if self._split(probe) == expected else None


def _apply_with_fallback(
    strings: pa.Array,
    mask: pa.Array,
    batch_fn: Callable[[list], pa.Array],
    fallback_fn: Callable,
) -> pa.Array:
    """Call ``batch_fn`` once on the strings selected by ``mask`` and ``fallback_fn`` on the rest.

    The fallback is called once per string. Results are returned in input order.
    """
    groups = [strings.filter(group_mask) for group_mask in (mask, pc.invert(mask))]
    batch_inputs, fallback_inputs = (
        group.to_numpy(zero_copy_only=False).tolist() for group in groups
    )
    results = batch_fn(batch_inputs)
    results = pa.concat_arrays(
        [results, pa.array([*map(fallback_fn, fallback_inputs)], results.type)]
    )
    mask = mask.to_numpy(zero_copy_only=False)
    return results.take(
        np.where(mask, np.cumsum(mask), len(batch_inputs) + np.cumsum(~mask)) - 1
    )


def _expand_parts(
    parts: pa.ListArray, codes: np.ndarray | pa.Array, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Expand each dictionary code into its parts; return the new dictionary, codes and offsets."""
    encoded = parts.values.dictionary_encode()
    expanded = pa.ListArray.from_arrays(parts.offsets, encoded.indices).take(codes)
    return (
        encoded.dictionary,
        expanded.values.to_numpy(),
        expanded.offsets.to_numpy()[offsets],
    )
