"""Byte-pair encoding and decoding of documents with a tokenization automaton.

The merges of a tokenizer file are compiled once into tables that are broadcast to the executors.
Their size depends on the vocabulary, not the corpus. Encoding and decoding need no shuffle.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicehouse.llm.batches import map_texts
from slicehouse.llm.documents import select_ids_and_texts
from slicehouse.llm.token_automaton import TokenAutomaton
from slicehouse.llm.word_splitting import WordSplitter
from slicehouse.sources import files

# Vocabularies represent these bytes as themselves, and all others as code points from 256 upward.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
BYTE_OF_CHARACTER = {chr(byte): byte for byte in VISIBLE_BYTES} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(VISIBLE_BYTES)))
}
# Maximum entry count and word length for the per-task token cache, which is cleared when full.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 400_000, 64


@dataclass(frozen=True)
class Tokenizer:
    """A compiled tokenizer that encodes and decodes DataFrames."""

    codec: _Codec

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Tokenizer:
        """Compile a `tokenizers` byte-level BPE file, with or without an end-of-word suffix.

        A `path` without a scheme is a local file. Truncation, padding and post-processing are never
        applied. Any other unsupported option that would change the tokens raises an error.
        """
        content = (
            files.read_text(spark, path) if "://" in path else Path(path).read_bytes()
        )
        config = json.loads(content)
        _check_supported(config)
        model = config["model"]

        characters = sorted(BYTE_OF_CHARACTER, key=BYTE_OF_CHARACTER.get)
        word_suffix = model.get("end_of_word_suffix")
        base_tokens = characters + (
            [char + word_suffix for char in characters] if word_suffix else []
        )
        token_to_index = {token: index for index, token in enumerate(base_tokens)}
        merges = []
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left not in token_to_index
                or right not in token_to_index
                or left + right in token_to_index
            ):
                raise ValueError(
                    f"The merge of {left} and {right} is out of order or repeated"
                )
            merges.append((token_to_index[left], token_to_index[right]))
            token_to_index[left + right] = len(token_to_index)
        automaton = TokenAutomaton.compile(len(base_tokens), merges)

        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        byte_level = config["decoder"] is not None
        decode_table = _build_decode_table(model["vocab"] | special_ids, byte_level)
        tables = (
            tuple(automaton),
            [model["vocab"][token] for token in token_to_index],
            decode_table,
        )
        broadcast_tables = spark.sparkContext.broadcast(tables)
        separator = b"" if byte_level else b" "
        return cls(
            _Codec(WordSplitter.of(config), special_ids, separator, broadcast_tables)
        )

    def encode(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and `token_ids` for each row. Null or empty text produces no tokens.

        Special tokens found in the text map to their ids, but none are added. Each text is encoded
        in full and independently, so null ids and duplicate rows pass through. Other columns are
        ignored, and empty input produces an empty result.
        """
        codec = self.codec
        df = select_ids_and_texts(documents)
        return map_texts(
            df, lambda texts: [codec.encode(texts)], "token_ids array<int>"
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return `doc_id` and the `text` decoded from `token_ids` for each row.

        A byte-level decoder restores the bytes, replacing malformed UTF-8 with U+FFFD. Without a
        decoder, the tokens are joined with spaces. Null and unknown ids are skipped.
        """
        codec = self.codec

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = codec.decode(batch["token_ids"])
                yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

        token_ids = (
            F.coalesce("token_ids", F.array()).cast("array<int>").alias("token_ids")
        )
        df = encoded.select(F.col("doc_id").cast("bigint"), token_ids)
        return df.mapInArrow(decode_batches, "doc_id bigint, text string")

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Encode and decode each row in one pass, returning `doc_id`, `token_ids` and `decoded`."""
        codec = self.codec

        def encode_and_decode(texts: list[bytes]) -> list:
            token_ids = codec.encode(texts)
            return [token_ids, codec.decode(token_ids)]

        return map_texts(
            select_ids_and_texts(documents),
            encode_and_decode,
            "token_ids array<int>, decoded string",
        )


@dataclass
class _Codec:
    """The executor-side part of a tokenizer.

    `shared` broadcasts the automaton, the id of each of its tokens, and the decode table. Decoding
    joins tokens with `separator`. `known` caches the token ids of recent words, packed as bytes.
    """

    splitter: WordSplitter
    special_ids: dict[str, int]
    separator: bytes
    shared: Broadcast
    known: dict[str, bytes] = field(default_factory=dict)

    @cached_property
    def special(self) -> re.Pattern:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def tables(self) -> tuple[TokenAutomaton, list[int]]:
        automaton, ids, _ = self.shared.value
        return TokenAutomaton(*automaton), ids

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        packed = [
            b"".join(self._pieces(text.decode(errors="replace"))) for text in texts
        ]
        ids = np.frombuffer(b"".join(packed), np.intc)
        offsets = np.cumsum([0, *map(len, packed)]) // ids.itemsize
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Look up each list of ids in the decode table and join the tokens into a string."""
        decode_table = self.shared.value[2]
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = decode_table.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(decode_table)))
        )
        is_valid = tokens.is_valid().to_numpy(zero_copy_only=False)
        offsets = token_ids.offsets.to_numpy()
        valid_offsets = np.append(0, np.cumsum(is_valid))[offsets - offsets[0]].astype(
            np.int32
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(valid_offsets, tokens.drop_null()), self.separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _pieces(self, text: str) -> Iterator[bytes]:
        for index, part in enumerate(self.special.split(text)):
            if index % 2:
                yield array("i", [self.special_ids[part]]).tobytes()
            else:
                get_cached, words = self.known.get, self.splitter.words(part)
                yield b"".join([get_cached(word) or self._walk(word) for word in words])

    def _walk(self, word: str) -> bytes:
        automaton, ids = self.tables
        symbols = list(word.encode())
        # If the vocabulary has an end-of-word suffix, the upper 256 symbols are the suffixed bytes.
        symbols[-1] += automaton.alphabet - 256
        packed = array(
            "i", [ids[token] for token in automaton.encode(symbols)]
        ).tobytes()
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        if len(word) <= REMEMBERED_LENGTH:
            self.known[word] = packed
        return packed


def _build_decode_table(vocab: dict[str, int], byte_level: bool) -> pa.Array:
    """Build an array of decoded bytes indexed by token id, with nulls for unused ids."""
    decode_table: list[bytes | None] = [None] * (max(vocab.values()) + 1)
    for token, token_id in vocab.items():
        is_byte_token = byte_level and all(char in BYTE_OF_CHARACTER for char in token)
        decode_table[token_id] = (
            bytes(map(BYTE_OF_CHARACTER.get, token))
            if is_byte_token
            else token.encode()
        )
    return pa.array(decode_table, pa.binary())


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    if (
        model.get("type") != "BPE"
        or decoder is not None
        and decoder["type"] != "ByteLevel"
    ):
        raise ValueError(
            "Only BPE models with a byte-level decoder, or with none, are supported"
        )
    options = [
        (model, name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        options += [
            (token, name) for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    if unsupported := sorted({name for section, name in options if section.get(name)}):
        raise ValueError(
            f"These tokenizer options aren't supported: {', '.join(unsupported)}"
        )
