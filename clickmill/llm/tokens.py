"""Tokenize documents with a byte-level BPE vocabulary and split them into pieces for packing.

A byte-level BPE tokenizer never merges across the start of a whitespace run. Each batch is
therefore split into chunks at those positions, each distinct chunk is encoded once, and the token
ids are gathered by array indexing. Plain chunks take a fast path through tiktoken, which is loaded
with the same vocabulary and is several times faster; the rest fall back to the original tokenizer.
Both paths produce the original tokenizer's ids.
"""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from clickmill.llm.words import (
    lengths_to_offsets,
    pack_uint32,
    concat_ranges,
    bytes_to_texts,
    texts_to_bytes,
    slice_text_batches,
)

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Whitespace followed by a short word in scripts that all Unicode versions classify identically.
_PLAIN_CHUNK = r"^[ \n]+[!-~\x{A1}-\x{52F}\x{2010}-\x{2027}]+$"
_PLAIN_BYTES = 200

# Possible second-to-last bytes of a non-ASCII whitespace character in UTF-8.
_BEFORE_END_OF_WIDE_SPACE = [0x80, 0x81, 0x9A, 0xC2]


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Encode each ``text``, append ``end_id``, and split into pieces of up to ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Returns ``doc_id``, ``piece``
    (zero-based), ``start``, ``length`` and the ``ids`` as little-endian unsigned 32-bit integers.

    A null text is treated as empty and produces one piece containing ``end_id``. Null document ids
    are preserved, duplicate rows produce duplicate pieces, other columns are ignored, and empty
    input produces empty output. The tokenizer file is read on the driver and broadcast to the
    executors.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    _require_byte_level_bpe(json.loads(tokenizer_json))
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_text_batches(batches):
            encoder = encoder or ChunkEncoder(broadcast_tokenizer.value)
            ids, offsets = encoder.encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield _build_pieces_batch(
                batch["doc_id"], terminated_ids, np.diff(offsets) + 1, capacity
            )

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(tokenize_batches, PIECES_SCHEMA)


def _require_byte_level_bpe(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in model.get("merges", [])
    )
    merged_ids = [model["vocab"].get("".join(pair), -1) for pair in pairs]
    is_supported = (
        model["type"] == "BPE"
        and merged_ids == sorted(merged_ids)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if not is_supported:
        raise ValueError(
            "The tokenizer must be a plain byte-level BPE with ids in merge order"
        )


class ChunkEncoder:
    """Tokenizes batches of text, encoding each distinct chunk once per batch."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._added = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        # The vocabulary maps printable bytes to themselves and the rest to code points from U+0100.
        unprintable = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(unprintable, start=256))
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in self._tokenizer.get_vocab().items()
            if token not in self._added
        }
        self._merger = tiktoken.Encoding(
            "chunks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = texts_to_bytes(texts)
        boundaries = _find_chunk_boundaries(data, text_offsets)
        chunks = bytes_to_texts(data, boundaries).dictionary_encode()
        ids, starts, lengths = self._encode_chunks(chunks.dictionary)
        codes = chunks.indices.to_numpy()
        offsets = lengths_to_offsets(lengths[codes])[
            np.searchsorted(boundaries, text_offsets)
        ]
        return ids[concat_ranges(starts[codes], lengths[codes])], offsets

    def _encode_chunks(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, and each chunk's start offset and length in it."""
        sizes = pc.binary_length(chunks).to_numpy()
        is_plain = np.array(pc.match_substring_regex(chunks, _PLAIN_CHUNK)) & (
            sizes <= _PLAIN_BYTES
        )
        for token in self._added:
            is_plain &= ~np.asarray(pc.match_substring(chunks, token))

        plain_text = texts_to_bytes(chunks.filter(is_plain))[0].tobytes().decode()
        fast_ids = self._merger.encode_to_numpy(plain_text, disallowed_special=())
        fast_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[fast_ids]),
            lengths_to_offsets(sizes[is_plain]),
        )
        fallback_ids = [
            self._tokenizer.encode(chunk, add_special_tokens=False).ids
            for chunk in chunks.filter(~is_plain).to_pylist()
        ]
        fallback_offsets = len(fast_ids) + lengths_to_offsets(
            list(map(len, fallback_ids))
        )

        starts, lengths = np.empty((2, len(chunks)), np.int64)
        for mask, offsets in ((is_plain, fast_offsets), (~is_plain, fallback_offsets)):
            starts[mask], lengths[mask] = offsets[:-1], np.diff(offsets)
        ids = np.concatenate(
            [fast_ids, np.fromiter(chain.from_iterable(fallback_ids), np.uint32)]
        )
        return ids, starts, lengths


def _find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets of text boundaries and of spaces or newlines after definite non-whitespace."""
    spaces = 2 + np.flatnonzero((data[2:] == 0x20) | (data[2:] == 0x0A))
    prev_bytes = data[spaces - 1]
    maybe_whitespace = (prev_bytes >= 0x80) & np.isin(
        data[spaces - 2], _BEFORE_END_OF_WIDE_SPACE
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[(prev_bytes > 0x20) & ~maybe_whitespace]] = is_boundary[
        text_offsets
    ] = True
    return np.flatnonzero(is_boundary)


def _build_pieces_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = doc_lengths[doc_indices] - capacity * (
        piece_counts[doc_indices] - 1 - piece_indices
    )
    length = np.minimum(end, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": pack_uint32(ids, lengths_to_offsets(length)),
        }
    )
