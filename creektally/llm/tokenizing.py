"""Token ID and token span encoders, with tokenizer files loaded once per worker."""

import base64
import os
import re
import struct
from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

ID_BYTES = 4

# Pre-tokenization regex applied before BPE merges for byte-level tiktoken vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Default number of short words whose token IDs each worker caches, at about 150 bytes per entry.
MAX_CACHED_WORDS = 650_000
_MAX_CACHED_WORD_BYTES = 32
# Latin-1 letters, none of which are combining characters.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([.,:;!?]*)")
_PROBE_TEXT = f" It's  one, Two\t3.\n\nx: y;\r\n\x0b\x0c(end) {_LETTERS}?! "


def vocabulary_path(file_name: str) -> str:
    """Return the path of a file in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def ids_to_bytes(ids: Sequence[int]) -> bytes:
    """Pack token IDs as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def id_encoder(
    path: str, cached_words: int = MAX_CACHED_WORDS
) -> Callable[[bytes], bytes]:
    """Return a function that encodes UTF-8 text as token IDs packed by ``ids_to_bytes``.

    No special tokens are added. A tokenizer that splits on whitespace and punctuation gives a word
    the same IDs in any context, so they can be cached per word, which is several times faster. A
    probe text checks for this property; other tokenizers fall back to encoding the full text.
    """
    tokenizer = _load_json_tokenizer(path)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    cache = _WordCache(tokenizer, cached_words)
    probe = " ".join([_PROBE_TEXT, *added_tokens]).encode()
    can_encode_by_word = cache.encode_by_word(probe) == cache.encode_whole(probe)
    return cache.encode_by_word if can_encode_by_word else cache.encode_whole


@lru_cache(maxsize=1)
def span_encoder(path: str) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
    """Return a function that maps a full text to its tokens' start and end code point offsets.

    A character whose bytes are split across several tokens is included in each token's span.
    """
    if path.endswith(".tiktoken"):
        return _RankFileTokenizer(path).spans
    tokenizer = _load_json_tokenizer(path)
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = None

    def encode_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
        offsets = tokenizer.encode(text, add_special_tokens=False).offsets
        return tuple(np.array(offsets, np.int64).reshape(-1, 2).T)

    return encode_spans


def _load_json_tokenizer(path: str) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _WordCache(dict):
    """Bounded cache of token IDs per word. There is no eviction, as frequent words appear early."""

    def __init__(self, tokenizer: Tokenizer, capacity: int):
        self._tokenizer = tokenizer
        self._capacity = capacity
        self._merge = tokenizer.model.tokenize
        self._spelling = {ord(letter): self._prepared(letter) for letter in _LETTERS}

    def encode_whole(self, text: bytes) -> bytes:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return ids_to_bytes(encoding.ids)

    def encode_by_word(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        if not (match := _PLAIN_WORD_PATTERN.fullmatch(word.decode())):
            ids = self.encode_whole(word)
        elif match[2]:
            ids = self[match[1].encode()] + self[match[2].encode()]
        else:
            # Normalization and pre-tokenization cost more than merging, so they are precomputed per letter.
            ids = ids_to_bytes(
                [token.id for token in self._merge(match[1].translate(self._spelling))]
            )
        if len(self) < self._capacity and len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids

    def _prepared(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )


class _RankFileTokenizer:
    """Byte-level BPE tokenizer. Tokens cover the text exactly, so offsets are cumulative lengths."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            entries = map(bytes.split, file)
            self._ranks = {
                base64.b64decode(token): int(rank) for token, rank in entries
            }
        self._lengths = np.zeros(max(self._ranks.values()) + 1, np.int32)
        self._lengths[list(self._ranks.values())] = [
            len(token) for token in self._ranks
        ]
        self._splitting = self._encoding(SPLIT_PATTERN)

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._lengths[self._ids(text)]
        ends = np.cumsum(lengths, dtype=np.int32)
        if text.isascii():
            return ends - lengths, ends
        char_counts = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80, dtype=np.int32
        )
        return char_counts[ends - lengths] - 1, char_counts[ends - 1]

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self._splitting.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine overflows its stack on runs of about a million similar characters.
            pieces = regex.findall(SPLIT_PATTERN, text)
            return np.concatenate(
                [self._unsplitting.encode_ordinary(piece) for piece in pieces]
            )

    @cached_property
    def _unsplitting(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        ranks = self._ranks
        return tiktoken.Encoding(
            "file", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
