"""Byte-level BPE encoding and decoding, with long texts encoded in parallel across tasks.

A long text is recursively bisected into short chunks (leaves), ignoring token boundaries. The chunks are encoded
in parallel and merged pairwise up the tree. A split only affects nearby tokens, so each merge re-encodes a window
around the boundary, doubling its size until both ends match the existing tokens.
The result is identical to encoding the whole text at once.
"""

import json
import posixpath
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shelfline.llm.documents import document_key, select_id_and_text
from shelfline.llm.workers import Batches, map_batches
from shelfline.sources.folders import Folder

LEAF_CHARS = 32_768

# Matches a whitespace run up to its last character. It matches in blocks because the regex engine stores a
# backtracking entry for each step and fails after a million of them.
_LEADING_SPACE = r"(?:\s{1024})*\s{1,1024}(?!\S)"
# The byte-level pre-tokenizer's split pattern. BPE merges never cross pre-token boundaries.
_PIECE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"
    + _LEADING_SPACE
    + r"|\s"
)
# A pre-token boundary depends on at most four surrounding characters.
_PIECE_CONTEXT_BYTES = 16


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer whose token ids follow merge order."""

    ranks: dict[bytes, int]
    special_ids: dict[str, int]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ByteBpe":
        """Load a `tokenizers` JSON file from any Spark-supported file system. Only the driver needs access."""
        folder, filename = posixpath.split(path)
        return cls.from_json(Folder(spark, folder or ".").read_text(filename))

    @classmethod
    def from_json(cls, content: str) -> "ByteBpe":
        """Parse the vocabulary from `tokenizers` JSON. Raise `ValueError` if the tokenizer is unsupported."""
        spec = json.loads(content)
        model = spec["model"]
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            model["type"] != "BPE"
            or spec.get("normalizer")
            or not is_standard
            or pre_tokenizer.get("add_prefix_space")
        ):
            raise ValueError(
                "only byte-level BPE without a normaliser or a prefix space is supported"
            )
        vocabulary = model["vocab"]
        merged_ids = [
            vocabulary["".join(merge).replace(" ", "")] for merge in model["merges"]
        ]
        if merged_ids != sorted(merged_ids):
            raise ValueError(
                "the tokenizer's ids do not follow the order of its merges"
            )
        special_ids = {
            token["content"]: token["id"] for token in spec.get("added_tokens", ())
        }
        byte_decoder = _bytes_by_symbol()
        ranks = {
            token: rank
            for token, rank in vocabulary.items()
            if token not in special_ids
        }
        return cls(
            {
                bytes(map(byte_decoder.get, token)): rank
                for token, rank in ranks.items()
            },
            special_ids,
        )

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "special_ids": self.special_ids}

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte-bpe",
            pat_str=_PIECE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.special_ids,
        )

    def encode_leaf(self, text: str) -> np.ndarray:
        """Encode a single chunk of text into token ids."""
        return self._merger.encode_to_numpy(text, allowed_special="all").view(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids into text, replacing invalid UTF-8 sequences with U+FFFD."""
        return self._merger.decode(ids.tolist())

    def concatenate(self, leaves: list[np.ndarray]) -> np.ndarray:
        """Merge the token ids of consecutive chunks into the encoding of the full text."""
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        return self._join(
            self.concatenate(leaves[:middle]), self.concatenate(leaves[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge two token sequences, re-encoding the tokens around their boundary.

        A token sequence is the correct encoding of its text if every adjacent pair is. `left`, the window and `right`
        can thus be spliced if they overlap by `margin` tokens, more than any pre-token boundary or special token needs.
        """
        margin = _PIECE_CONTEXT_BYTES + max(
            (len(token.encode()) for token in self.special_ids), default=0
        )
        radius = 2 * margin
        while True:
            start = self._character_boundary(left, max(len(left) - radius, 0), step=-1)
            stop = self._character_boundary(right, min(radius, len(right)), step=1)
            original_ids = np.concatenate([left[start:], right[:stop]])
            reencoded_ids = self.encode_leaf(self.decode(original_ids))
            left_matches = start == 0 or np.array_equal(
                reencoded_ids[:margin], original_ids[:margin]
            )
            right_matches = stop == len(right) or np.array_equal(
                reencoded_ids[-margin:], original_ids[-margin:]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], reencoded_ids, right[stop:]])
            radius *= 2

    def _character_boundary(self, ids: np.ndarray, index: int, step: int) -> int:
        """Advance `index` by `step` until its token starts on a UTF-8 character boundary."""
        while (
            0 < index < len(ids)
            and self._merger.decode_single_token_bytes(int(ids[index]))[0] & 0xC0
            == 0x80
        ):
            index += step
        return index


def _bytes_by_symbol() -> dict[str, int]:
    """Map tokenizer symbols to bytes. Printable bytes represent themselves; the rest are numbered from U+0100."""
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {
        chr(256 + unprintable.index(byte) if byte in unprintable else byte): byte
        for byte in range(256)
    }


def bisect_text(text: str, leaf_chars: int) -> list[str]:
    """Recursively split `text` in half until no chunk exceeds `leaf_chars` characters."""
    if len(text) <= leaf_chars:
        return [text]
    return bisect_text(text[: len(text) // 2], leaf_chars) + bisect_text(
        text[len(text) // 2 :], leaf_chars
    )


def encode(
    docs_df: DataFrame,
    tokenizer: ByteBpe,
    leaf_chars: int = LEAF_CHARS,
    decoded: bool = False,
) -> DataFrame:
    """Return `doc_id` and token `ids` per row, keeping duplicates and null `doc_id`s. Null or empty text has no ids.

    Special token strings are encoded as special tokens. Texts of up to `leaf_chars` characters are not shuffled.
    Set `decoded` to add the same `text` column as `decode`, without a second Python worker per task.
    """
    tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def apply_final_step(
        df: DataFrame, step: Callable[[Batches], Batches], schema: str
    ) -> DataFrame:
        if decoded:
            return map_batches(
                df,
                lambda batches: _decode_batches(step(batches), tokenizer_bc.value),
                f"{schema}, text string",
            )
        return map_batches(df, step, schema)

    def encode_texts(batches: Batches) -> Batches:
        for batch in batches:
            ids = [
                tokenizer_bc.value.encode_leaf(text)
                for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column("ids", _to_list_array(ids))

    def split_texts(batches: Batches) -> Batches:
        for batch in batches:
            leaves = pa.array(
                [bisect_text(text, leaf_chars) for text in batch["text"].to_pylist()],
                pa.list_(pa.string()),
            )
            yield batch.drop_columns("text").append_column("leaves", leaves)

    def merge_leaves(batches: Batches) -> Batches:
        for batch in batches:
            ids = [
                tokenizer_bc.value.concatenate([leaf.values.to_numpy() for leaf in row])
                for row in batch["leaves"]
            ]
            yield batch.drop_columns("leaves").append_column("ids", _to_list_array(ids))

    texts_df = select_id_and_text(docs_df)
    is_long = (F.octet_length("text") > leaf_chars) & (F.length("text") > leaf_chars)
    short_encoded_df = apply_final_step(
        texts_df.filter(~is_long), encode_texts, "doc_id bigint, ids array<int>"
    )

    long_texts_df = (
        texts_df.filter(is_long).select(document_key(), "text").select("doc.*", "text")
    )
    leaves_df = (
        map_batches(
            long_texts_df,
            split_texts,
            "doc_id bigint, digest bigint, leaves array<string>",
        )
        .select("doc_id", "digest", F.posexplode("leaves").alias("place", "text"))
        .groupBy("doc_id", "digest", "place", "text")
        .agg(F.count("*").alias("n_rows"))
    )
    grouped_df = (
        map_batches(
            leaves_df,
            encode_texts,
            "doc_id bigint, digest bigint, place int, n_rows bigint, ids array<int>",
        )
        .groupBy("doc_id", "digest", "n_rows")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "ids")))["ids"].alias(
                "leaves"
            )
        )
    )
    merged_df = apply_final_step(
        grouped_df.drop("digest"),
        merge_leaves,
        "doc_id bigint, n_rows bigint, ids array<int>",
    )
    long_encoded_df = merged_df.select("*", F.explode(F.sequence(F.lit(1), "n_rows")))
    return short_encoded_df.unionByName(
        long_encoded_df.select(short_encoded_df.columns)
    )


def _to_list_array(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, np.int32), *rows])
    )


def _decode_batches(batches: Batches, tokenizer: ByteBpe) -> Batches:
    for batch in batches:
        texts = [
            tokenizer.decode(ids.values.to_numpy()) if ids.is_valid else None
            for ids in batch["ids"]
        ]
        yield batch.append_column("text", pa.array(texts, pa.string()))


def decode(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode `ids` into `text`, including special tokens. Null `ids` give null text; unknown ids raise an error."""
    tokenizer_bc = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)
    ids_df = encoded_df.drop("text")
    schema = StructType(list(ids_df.schema)).add("text", StringType())
    return map_batches(
        ids_df, lambda batches: _decode_batches(batches, tokenizer_bc.value), schema
    )
