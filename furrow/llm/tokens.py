"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

import json
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from furrow.llm.arrays import release_memory
from furrow.llm.rows import make_text_udf

ID_BYTES = 4
_BLOCK_BYTES = 2**22
# A worker clears its cache once the cached words and their token ids exceed this size.
_MEMORY_BYTES = 2**26

_IDS = pa.list_(pa.uint32())
# Split pattern of lowercasing end-of-word tokenizers: contractions, letters, a digit, or symbols.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(0xC0, 0x100)])))
# ASCII symbols that start neither a contraction nor a special token.
_SYMBOLS = "".join(sorted(set(string.punctuation) - set("'<")))


def make_tokenizer_udf(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[Column | str], Column]:
    """Create a UDF that encodes text as token ids, packed as little-endian uint32 values.

    No special tokens are added, and null input yields no ids. Only the driver reads the file.
    """
    state_bc = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def encode(texts: list[bytes]) -> pa.Array:
        # Workers reuse broadcast values across tasks, which also preserves the encoder's cache.
        if "encoder" not in state_bc.value:
            state_bc.value["encoder"] = Encoder(state_bc.value["definition"])
        release_memory()
        ids, offsets = state_bc.value["encoder"].encode(_as_strings(texts))
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int64) * ID_BYTES),
            pa.py_buffer(ids),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
            pa.binary()
        )

    return make_text_udf(encode, "binary", _BLOCK_BYTES)


def _as_strings(texts: list[bytes]) -> pa.Array:
    try:
        return pa.array(texts, pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts])


class Encoder:
    """A batch tokenizer with a word-level cache.

    If the tokenizer drops whitespace, a word's token ids do not depend on its context. Each
    distinct word is then encoded once and cached, which produces the same ids many times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_word_by_word(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets delimiting each text."""
        if not self._by_word:
            ids = pa.array(
                [self._encode_text(text) for text in texts.to_pylist()], _IDS
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts)
        offsets = words.offsets.to_numpy()
        words = words.values.dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, splitting letters from trailing symbols to improve the cache hit rate."""
        stems = pc.ascii_rtrim(words, _SYMBOLS)
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        parts_length = pc.add(pc.binary_length(stems), pc.binary_length(suffixes))
        can_split = pc.equal(parts_length, pc.binary_length(words))
        parts = [
            pc.if_else(can_split, pc.utf8_lower(stems), words),
            pc.if_else(can_split, suffixes, ""),
        ]
        cache_indices = self._remember(pa.concat_arrays(parts))
        ids = self._ids.take(cache_indices.reshape(2, -1).T.ravel())
        return pa.ListArray.from_arrays(ids.offsets.to_numpy()[::2], ids.values)

    def _remember(self, parts: pa.Array) -> np.ndarray:
        """Encode and cache any uncached parts, then return the cache index of every part."""
        if self._known.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        num_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, parts]).dictionary_encode()
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_parts(encoded.dictionary[num_cached:])]
        )
        self._known = encoded.dictionary
        return encoded.indices.to_numpy()[num_cached:]

    def _encode_parts(self, parts: pa.Array) -> pa.ListArray:
        """Encode parts. Runs of lowercase letters skip normalization and pre-tokenization."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = self._tokenizer.model.tokenize
        alphabet = {ord(letter): pre_tokenize(letter)[0][0] for letter in _LETTERS}
        alpha_mask = pc.equal(pc.utf8_ltrim(parts, _LETTERS), "").to_numpy(
            zero_copy_only=False
        )
        ids = [
            (
                [token.id for token in tokenize(part.translate(alphabet))]
                if is_alpha
                else self._encode_text(part)
            )
            for part, is_alpha in zip(parts.to_numpy(zero_copy_only=False), alpha_mask)
        ]
        return pa.array(ids, _IDS)

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._known, self._ids = pa.array([], pa.string()), pa.array([], _IDS)


def _encodes_word_by_word(definition: dict) -> bool:
    """Check whether a tokenizer normalizes and splits exactly as `Encoder`'s cache requires."""
    normalizers = (definition["normalizer"] or {}).get("normalizers")
    pre_tokenizers = (definition["pre_tokenizer"] or {}).get("pretokenizers")
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    byte_level = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    }
    special_tokens = [token["content"] for token in definition["added_tokens"]]
    return (
        normalizers == [{"type": "NFC"}, collapse_whitespace, {"type": "Lowercase"}]
        and pre_tokenizers == [word_split, byte_level]
        and all(
            token.startswith("<") and token.split() == [token]
            for token in special_tokens
        )
    )
