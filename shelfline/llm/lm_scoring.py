"""Score documents with an unpruned n-gram backoff automaton trained on the corpus.

The model grows with the corpus, so it is never materialised on a single machine (as in Brants et al., 2007):

1. Documents are tokenised into blocks of bounded size, without a shuffle.
2. Each block counts its n-grams locally, and the counts are shuffled to obtain corpus-wide totals.
3. Each block builds the part of the automaton reachable from its text, and traverses it.

Words and n-grams are identified by 64-bit hashes. Counts are shuffled one n-gram order at a time.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm import key_counts
from shelfline.llm.backoff_automaton import (
    END,
    START,
    BackoffAutomaton,
    Smoothing,
    ngram_keys,
)
from shelfline.llm.checkpoints import checkpoint
from shelfline.llm.documents import select_id_and_text
from shelfline.llm.key_counts import (
    CountRequest,
    pack,
    pack_sorted,
    unpack,
    unpack_sorted,
)
from shelfline.llm.workers import Batches, map_batches, split_text_batches

BLOCK_BYTES = 4 << 20
SHARD_TOKENS = 1_000_000

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, is_training array<boolean>, words binary, tokens binary, "
    "n_tokens bigint, train_tokens bigint"
)
_SCORE_SCHEMA = (
    "doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


def score_documents(
    docs: DataFrame,
    is_training: Column,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
    fan_out: int = key_counts.FAN_OUT,
) -> DataFrame:
    """Train on the rows where `is_training` is true, and score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. A null or empty text has only
    the end token. Duplicate rows are each trained on and scored, and ids do not affect the scores. The result has:

    - `doc_id` and `is_training`;
    - `n_tokens`, of which `n_known` occur among the `train_tokens` tokens of the training rows;
    - `score`, the log10 probability of the text, and `base_score`, the same under an add-one smoothed unigram model.

    All out-of-vocabulary words share one vocabulary entry, so both scores are 0 if there are no training rows.
    The last three arguments control task size and do not affect the result.
    """
    rows = select_id_and_text(
        docs, F.coalesce(is_training, F.lit(False)).alias("is_training")
    )

    def tokenise(batches: Batches) -> Batches:
        return map(_encode_block, split_text_batches(batches, block_bytes))

    blocks = map_batches(
        rows.withColumn("text", F.col("text").cast("binary")), tokenise, _BLOCK_SCHEMA
    )
    blocks = checkpoint(blocks.withColumn("block", F.monotonically_increasing_id()))
    n_tokens, train_tokens = (
        size or 0
        for size in blocks.agg(F.sum("n_tokens"), F.sum("train_tokens")).first()
    )
    n_shards = max(1, math.ceil(n_tokens / shard_tokens))

    def aggregate_ngram_counts(n: int) -> DataFrame:
        totals = key_counts.aggregate_counts(
            blocks, partial(_count_block_ngrams, n=n), n_shards, fan_out
        )
        return checkpoint(totals.withColumn("n", F.lit(n)))

    totals_by_order = [aggregate_ngram_counts(n) for n in range(1, smoothing.order + 1)]
    # The distinct count includes the start token, which stands in for the unknown token in the vocabulary size.
    vocab_size = totals_by_order[0].agg(F.sum("n_distinct")).first()[0] or 1

    def score(block: pa.Table, ngram_totals: pa.Table) -> pa.Table:
        return _score_block(block, ngram_totals, train_tokens, vocab_size, smoothing)

    totals_by_block = (
        reduce(DataFrame.union, totals_by_order).drop("n_distinct").groupBy("sender")
    )
    return (
        blocks.groupBy("block")
        .cogroup(totals_by_block)
        .applyInArrow(score, _SCORE_SCHEMA)
    )


def _word_hashes(texts: list[bytes]) -> Iterator[int]:
    for text in texts:
        yield START
        yield from map(xxhash.xxh3_64_intdigest, text.lower().split())
        yield END


def _encode_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Encode a batch of documents as one row. START and END sort first, so their token ids equal their hashes."""
    words, tokens = np.unique(
        np.fromiter(_word_hashes(rows["text"].to_pylist()), np.uint64),
        return_inverse=True,
    )
    is_training = rows["is_training"].to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
            "is_training": pa.ListArray.from_arrays(
                [0, len(rows)], rows["is_training"]
            ),
            "words": [pack_sorted(words)],
            "tokens": [pack(tokens, np.int32)],
            "n_tokens": [len(tokens)],
            "train_tokens": [int((_document_lengths(tokens) - 1)[is_training].sum())],
        }
    )


def _decode_block(block: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return unpack_sorted(block["words"][0].as_py()), unpack(
        block["tokens"][0].as_py(), np.int32
    )


def _document_lengths(tokens: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(tokens == START), append=len(tokens))


def _count_block_ngrams(block: pa.RecordBatch, n: int) -> CountRequest:
    """Return the sorted hashes of all n-grams in a block, with their counts in its training documents."""
    words, tokens = _decode_block(block)
    is_training = block["is_training"][0].values.to_numpy(zero_copy_only=False)
    is_training_token = np.repeat(is_training, _document_lengths(tokens))
    positions, keys = next(islice(ngram_keys(words, tokens), n - 1, None))
    distinct_keys, key_indices = (
        (words, tokens) if n == 1 else np.unique(keys, return_inverse=True)
    )
    counts = np.bincount(
        key_indices[is_training_token[positions]], minlength=len(distinct_keys)
    )
    return CountRequest(block["block"][0].as_py(), distinct_keys, counts)


def _score_block(
    block: pa.Table,
    ngram_totals: pa.Table,
    train_tokens: int,
    vocab_size: int,
    smoothing: Smoothing,
) -> pa.Table:
    def get_ngram_counts(n: int) -> np.ndarray:
        return key_counts.unpack_totals(
            ngram_totals.filter(ngram_totals["n"].to_numpy() == n)
        )

    words, tokens = _decode_block(block)
    word_counts = get_ngram_counts(1)
    unigram_probs = (word_counts + 1) / (train_tokens + vocab_size)
    counts = map(get_ngram_counts, range(1, smoothing.order + 1))
    log_probs = BackoffAutomaton.covering(
        words, tokens, counts, unigram_probs, smoothing
    ).traverse(tokens)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            np.where(tokens == START, 0, values), np.flatnonzero(tokens == START)
        )

    doc_ids = block["doc_ids"][0].values
    return pa.table(
        {
            "doc_id": doc_ids,
            "is_training": block["is_training"][0].values,
            "n_tokens": _document_lengths(tokens) - 1,
            "n_known": sum_by_document((word_counts > 0)[tokens]),
            "train_tokens": np.full(len(doc_ids), train_tokens),
            "base_score": sum_by_document(np.log10(unigram_probs)[tokens]),
            "score": sum_by_document(log_probs),
        }
    )
