"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stillwatch.llm.arrays import sizes_to_offsets
from stillwatch.llm.documents import configure_session, slices, to_utf8_bytes

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
ID_BYTES = 4

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
_CACHE_BYTES = 96 * 2**20
_ENTRY_OVERHEAD_BYTES = 130
_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id``, and split it if it exceeds ``max_tokens``.

    When a document is split, the first piece holds the remainder and the others are full length.
    The ``tokenizers`` JSON file is read on the driver and broadcast. No shuffle is needed.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within
    the document), ``length`` and ``token_ids`` (unsigned 32-bit, little-endian). A null or empty
    text produces only the EOS token. Document ids are passed through and may be null; duplicate
    rows each produce their own pieces. Other columns are ignored. Empty input produces empty
    output.
    """
    configure_session(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )
    schema = StructType.fromDDL(_PIECES)
    arrow_schema = to_arrow_schema(schema)
    eos_bytes = eos_token_id.to_bytes(ID_BYTES, "little")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition.value)
        for batch in slices(batches):
            texts = [
                text.decode(errors="replace") for text in batch["text"].to_pylist()
            ]
            pieces = [
                (doc_id, *piece)
                for doc_id, ids in zip(
                    batch["doc_id"].to_pylist(), encoder.encode(texts)
                )
                for piece in _cut(ids + eos_bytes, max_tokens)
            ]
            yield pa.record_batch(list(zip(*pieces)), schema=arrow_schema)

    return docs.select(F.col("doc_id").cast("bigint"), to_utf8_bytes()).mapInArrow(
        tokenize_partition, schema
    )


class CachingEncoder:
    """A tokenizer wrapper that caches the token ids of space-prefixed words.

    Byte-level BPE never merges across the space before a word, so a text's ids are the
    concatenation of its words' ids, and most words are cache hits. Other tokenizer types bypass
    the cache and encode whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._known = {}
        self._known_bytes = 0
        pre_tokenizer = tokenizer.pre_tokenizer
        vocabulary = tokenizer.get_vocab()
        self._by_word = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and vocabulary.keys() >= set(ByteLevel.alphabet())
            and all(
                map(
                    _respects_word_boundaries,
                    tokenizer.get_added_tokens_decoder().values(),
                )
            )
        )
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Return each text's packed token ids, identical to the underlying tokenizer's output."""
        if not self._by_word:
            return self._ids(texts)
        words_per_text = [_SPACE_BEFORE_WORD.split(text) for text in texts]
        first_word_ids = self._ids([words.pop(0) for words in words_per_text])
        self._learn(list(set().union(*words_per_text).difference(self._known)))
        get_cached_ids = self._known.__getitem__
        encoded = [
            prefix + b"".join(map(get_cached_ids, words))
            for prefix, words in zip(first_word_ids, words_per_text)
        ]
        # Evict in LIFO order: the most recently added words tend to be the rarest.
        while self._known_bytes > _CACHE_BYTES:
            self._known_bytes -= _cache_entry_bytes(*self._known.popitem())
        return encoded

    def _learn(self, words: list[str]) -> None:
        """Tokenize and cache new words in batches, using token lengths to find word boundaries."""
        packed_ids = b"".join(
            self._ids([" ".join(("", *batch)) for batch in batched(words, 100)])
        )
        token_offsets = sizes_to_offsets(
            self._token_bytes[np.frombuffer(packed_ids, "<u4")]
        )
        word_offsets = sizes_to_offsets([1 + len(word.encode()) for word in words])
        split_points = (
            ID_BYTES * np.searchsorted(token_offsets, word_offsets)
        ).tolist()
        ids = [packed_ids[start:end] for start, end in pairwise(split_points)]
        self._known.update(zip(words, ids))
        self._known_bytes += sum(map(_cache_entry_bytes, words, ids))

    def _ids(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]


def _respects_word_boundaries(token: AddedToken) -> bool:
    return (
        not (token.lstrip or token.rstrip)
        and re.fullmatch("[!-~]+", token.content) is not None
    )


def _cache_entry_bytes(word: str, ids: bytes) -> int:
    return _ENTRY_OVERHEAD_BYTES + len(word) + len(ids)


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> CachingEncoder:
    """Return one encoder per worker process, so that its word cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(Tokenizer.from_buffer(definition))


def _cut(ids: bytes, max_tokens: int) -> Iterator[tuple[int, int, int, bytes]]:
    n_tokens, start = len(ids) // ID_BYTES, 0
    for piece_idx, end in enumerate(
        range((n_tokens - 1) % max_tokens + 1, n_tokens + 1, max_tokens)
    ):
        yield piece_idx, start, end - start, ids[start * ID_BYTES : end * ID_BYTES]
        start = end
