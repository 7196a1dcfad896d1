"""Tokenize texts and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelkin.llm.tasks import arrow_type, batch_by_size
from reelkin.operators.arrays import chunk_slices, index_in, to_lists

ID_BYTES = 4
_CACHE_BYTES = 40 * 2**20
_BUNDLE_BYTES = 8 * 2**20
_OUTPUT_BYTES = 2**20
_WORDS_PER_CALL = 256
_PROBE = "It's  a probe,\n with\t12 Words - ünïcode\r\ntoo. ".encode()


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each full text, append ``eos_id`` and split it only if it exceeds ``capacity`` tokens.

    Null or empty text gives one chunk containing ``eos_id``. Duplicate rows give duplicate chunks.
    ``tokenizer_file`` is read on the driver and broadcast to the executors.

    Returns:
        ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
        ``length`` and ``ids`` (little-endian unsigned 32-bit integers in one binary value).
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, ids binary"
    )
    row_type = arrow_type(schema)

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[tuple[int, int, bytes]]:
        # Workers reuse broadcast values across tasks, which also preserves the encoder's cache.
        encoder = broadcast.value.setdefault(
            "encoder", CachingTokenizer(broadcast.value["definition"])
        )
        encodings = encoder.encode(text.as_py() or b"" for text in batch["text"])
        for doc_id, encoded in zip(batch["doc_id"].to_pylist(), encodings):
            ids = encoded + struct.pack("<I", eos_id)
            for chunk_index, chunk_slice in enumerate(
                chunk_slices(len(ids), capacity * ID_BYTES)
            ):
                yield doc_id, chunk_index, ids[chunk_slice]

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = chain.from_iterable(map(tokenize_batch, batches))
        for output_rows in batch_by_size(
            chunks, lambda chunk: len(chunk[-1]), _OUTPUT_BYTES
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    texts = docs.select("doc_id", F.col("text").cast("binary"))
    return texts.mapInArrow(tokenize_partition, schema).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"octet_length(ids) div {ID_BYTES} AS length",
        "ids",
    )


class CachingTokenizer:
    """A tokenizer that encodes each distinct word once, using a size-bounded cache.

    Per-word encoding is exact for tokenizers that drop whitespace and never merge across it. This
    is checked with a probe text; other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """Encode each UTF-8 text as packed token ids, without special tokens."""
        if self._ignores_spacing:
            return chain.from_iterable(
                map(self._by_words, batch_by_size(texts, len, _BUNDLE_BYTES))
            )
        return map(self._whole, texts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ignores_spacing(self) -> bool:
        return self._by_words([_PROBE]) == [self._whole(_PROBE)]

    def _whole(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4").tobytes()

    def _by_words(self, texts: list[bytes]) -> list[bytes]:
        words = pc.ascii_split_whitespace(
            [text.decode(errors="replace") for text in texts]
        )
        dict_encoded = words.values.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary)
        pa.default_memory_pool().release_unused()
        return [
            np.asarray(ids.take(word_indices.values).flatten(), "<u4").tobytes()
            for word_indices in pa.ListArray.from_arrays(
                words.offsets, dict_encoded.indices
            )
        ]

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        # Look up cached words in the smaller requested set to avoid a hash table of the whole cache.
        request_indices = index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        new_ids = [
            self._each(misses[chunk].to_pylist())
            for chunk in chunk_slices(len(misses), _WORDS_PER_CALL)
        ]
        words = pa.concat_arrays([self._words, misses])
        ids = pa.concat_arrays([self._ids, *new_ids])
        # Frequent words tend to appear early, so evict the newest entries first.
        max_entries = len(words) * _CACHE_BYTES // (words.nbytes + ids.nbytes)
        self._words, self._ids = words[:max_entries], ids[:max_entries]
        return ids.take(cache_indices)

    def _each(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(np.array(encoding.word_ids, int), minlength=len(words))
        return to_lists(np.array(encoding.ids, np.uint32), lengths)
