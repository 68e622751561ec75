"""Detect benchmark contamination in documents, including approximate and partial matches.

The search patterns are the benchmark items and their excerpts, each with its own maximum edit distance.
A pattern that allows k edits is split into k + 1 pieces. By the pigeonhole principle, every match contains at least
one piece exactly, so a single Aho-Corasick pass over all pieces finds every candidate. Myers' algorithm then
verifies the candidates in two stages (Navarro and Baeza-Yates, 1999). In any match, some group of g adjacent pieces
has fewer than g edits; this prefilter fits in a machine word and is vectorized across hits. Only the few hits that
pass are compared with the full pattern. No match within the threshold is missed, and documents are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import batched, chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.checkpoints import checkpoint
from shelfline.llm.documents import select_id_and_text, text_or_empty
from shelfline.llm.edit_distance import (
    WORD_BITS,
    closest_substring,
    batch_min_distances,
)
from shelfline.llm.folding import NormalizedTexts, code_points, normalize_texts
from shelfline.llm.workers import prepare_workers, split_text_batches

_ALPHANUMERIC_CATEGORIES = "LMN"
_SLICE_BYTES = 1 << 20
_HITS_PER_BATCH = 16_384
# Number of character buckets in the prefilter. Collisions only add false positives, which full verification rejects.
_SYMBOL_CLASSES = 61

type _Starts = dict[str, set[int]]
type _Match = tuple[int, int, int]


@dataclass(frozen=True)
class MatchConfig:
    """Settings for leak detection. Case, punctuation and whitespace are normalized before matching.

    An item has leaked if a text contains the full item or any `excerpt_words` consecutive words of it, with an edit
    distance of at most `error_rate` times the pattern length. Patterns shorter than `min_chars` are skipped because
    they match by chance. A benchmark of up to `block_chars`, including excerpts, is broadcast as one block. A larger
    one is split into blocks of about that size, each of which requires a separate scan of the documents.
    """

    error_rate: float = 0.1
    min_chars: int = 16
    block_chars: int = 2_000_000
    excerpt_words: int = 13

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1 or min(self.min_chars, self.excerpt_words) < 1:
            raise ValueError(
                "error_rate must lie in [0, 1), and min_chars and excerpt_words be at least 1"
            )

    def budget(self, pattern: str) -> int:
        """Return the maximum edit distance allowed for a normalized item or excerpt."""
        return int(len(pattern) * self.error_rate)

    def patterns(self, item: str) -> list[str]:
        """Return a normalized item and its distinct sliding-window excerpts, skipping any below `min_chars`."""
        words, size = item.split(" "), self.excerpt_words
        excerpts = (
            " ".join(words[start : start + size])
            for start in range(len(words) - size + 1)
        )
        return [
            pattern
            for pattern in dict.fromkeys([item, *excerpts])
            if len(pattern) >= self.min_chars
        ]


class Leak(NamedTuple):
    """The best match of an item in a text, spanning `[start, end)` in code points.

    If only excerpts match, the span is the longest one obtained by merging their matches. `distance` is always
    measured against the full item, so it then includes the missing characters and exceeds the item's threshold.
    """

    item_id: int | None
    distance: int
    start: int
    end: int


class _Pattern(NamedTuple):
    """The normalized text of an item or one of its excerpts."""

    item: int
    text: str


class _PieceGroup(NamedTuple):
    """Adjacent pieces of a pattern. `cuts` holds their start offsets, followed by the group's end offset."""

    pattern: int
    cuts: list[int]


class _PieceTable(NamedTuple):
    """Per-piece arrays: pattern index, end offset, and the index, start, length and max edits of the piece's group."""

    pattern: np.ndarray
    end: np.ndarray
    stretch: np.ndarray
    stretch_start: np.ndarray
    stretch_length: np.ndarray
    stretch_budget: np.ndarray


class _PieceFinder:
    """An Aho-Corasick automaton over all pieces, deduplicated because overlapping excerpts share many of them."""

    def __init__(self, pieces: Iterable[str]):
        ids_by_piece = defaultdict(list)
        for piece_id, piece in enumerate(pieces):
            ids_by_piece[piece].append(piece_id)
        self._automaton = ahocorasick.Automaton()
        for keyword_id, piece in enumerate(ids_by_piece):
            self._automaton.add_word(piece, keyword_id)
        self._automaton.make_automaton()
        self._numbers = np.fromiter(
            chain.from_iterable(ids_by_piece.values()), np.int64
        )
        self._sizes = np.fromiter(map(len, ids_by_piece.values()), np.int64)
        self._ends = np.cumsum(self._sizes)

    def hits(self, haystack: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all hits in bounded batches, as arrays of inclusive end positions and piece ids."""
        for chunk in batched(self._automaton.iter(haystack), _HITS_PER_BATCH):
            end_positions, keyword_ids = (
                np.fromiter(chain.from_iterable(chunk), np.int64).reshape(-1, 2).T
            )
            ends = np.cumsum(self._sizes[keyword_ids])
            for offset in range(0, ends[-1], _HITS_PER_BATCH):
                hit_indices = np.arange(offset, min(offset + _HITS_PER_BATCH, ends[-1]))
                rows = np.searchsorted(ends, hit_indices, "right")
                yield end_positions[rows], self._numbers[
                    self._ends[keyword_ids[rows]] - ends[rows] + hit_indices
                ]


class ItemIndex:
    """A search index over one block of benchmark items. Each worker builds the lookup tables lazily."""

    def __init__(self, items: Sequence[tuple[int | None, str]], config: MatchConfig):
        normalized = (
            normalize_texts([text for _, text in items], _ALPHANUMERIC_CATEGORIES)
            .as_string()
            .split("\n")
        )
        ids_by_text = defaultdict(list)
        for (item_id, _), text in zip(items, map(str.strip, normalized), strict=False):
            if len(text) >= config.min_chars:
                ids_by_text[text].append(item_id)
        self._items = list(ids_by_text)
        self._ids = list(ids_by_text.values())
        self._matching = config

    @cached_property
    def _patterns(self) -> list[_Pattern]:
        by_item = map(self._matching.patterns, self._items)
        return [
            _Pattern(item_idx, text)
            for item_idx, texts in enumerate(by_item)
            for text in texts
        ]

    @cached_property
    def _stretches(self) -> list[_PieceGroup]:
        groups = []
        for pattern_idx, (_, pattern) in enumerate(self._patterns):
            n_pieces = self._matching.budget(pattern) + 1
            offsets = [
                len(pattern) * piece // n_pieces for piece in range(n_pieces + 1)
            ]
            n_groups = math.ceil(
                n_pieces / max(1, WORD_BITS // math.ceil(len(pattern) / n_pieces))
            )
            group_bounds = [
                n_pieces * group // n_groups for group in range(n_groups + 1)
            ]
            groups += [
                _PieceGroup(pattern_idx, offsets[start : end + 1])
                for start, end in pairwise(group_bounds)
            ]
        return groups

    @cached_property
    def _pieces(self) -> _PieceTable:
        rows = [
            (
                pattern_idx,
                end,
                group_idx,
                offsets[0],
                min(offsets[-1] - offsets[0], WORD_BITS),
                len(offsets) - 2,
            )
            for group_idx, (pattern_idx, offsets) in enumerate(self._stretches)
            for end in offsets[1:]
        ]
        return _PieceTable(*np.array(rows).T.copy())

    @cached_property
    def _finder(self) -> _PieceFinder:
        groups = (
            (self._patterns[pattern_idx].text, offsets)
            for pattern_idx, offsets in self._stretches
        )
        return _PieceFinder(
            text[start:end]
            for text, offsets in groups
            for start, end in pairwise(offsets)
        )

    @cached_property
    def _places(self) -> np.ndarray:
        """Flattened table of position bitmasks, indexed by piece group and character class."""
        masks = np.zeros((len(self._stretches), _SYMBOL_CLASSES), np.uint64)
        for row, (pattern, offsets) in zip(masks, self._stretches, strict=True):
            classes = (
                code_points(
                    self._patterns[pattern].text[offsets[0] : offsets[-1]][:WORD_BITS]
                )
                % _SYMBOL_CLASSES
            )
            np.bitwise_or.at(
                row, classes, 1 << np.arange(len(classes), dtype=np.uint64)
            )
        return masks.ravel()

    def search(self, texts: Sequence[str]) -> list[list[Leak]]:
        """Return the leaked items in each text. Ties in edit distance go to the first occurrence."""
        leaks: list[list[Leak]] = [[] for _ in texts]
        if not self._items:
            return leaks
        normalized = normalize_texts(texts, _ALPHANUMERIC_CATEGORIES)
        haystack = normalized.as_string()
        for (text_idx, item_idx), starts in self._promising_starts(
            normalized, haystack
        ).items():
            bounds = (
                normalized.starts[text_idx] + 1,
                normalized.starts[text_idx + 1] - 2,
            )
            if best_match := self._occurrence(
                self._items[item_idx], starts, haystack, bounds
            ):
                distance, start, end = best_match
                span = (
                    normalized.offset_in_text(start, text_idx),
                    normalized.offset_in_text(end - 1, text_idx) + 1,
                )
                leaks[text_idx] += [
                    Leak(item_id, distance, *span) for item_id in self._ids[item_idx]
                ]
        return leaks

    def _occurrence(
        self, item: str, starts: _Starts, haystack: str, bounds: tuple[int, int]
    ) -> _Match | None:
        """Return the best match of the full item, falling back to the longest merged span of excerpt matches."""

        def find_matches(pattern: str) -> list[_Match]:
            max_edits = self._matching.budget(pattern)
            windows = _candidate_windows(
                starts[pattern], len(pattern), max_edits, *bounds
            )
            best_matches = (
                _find_best_match(pattern, haystack, low, high, max_edits)
                for low, high in windows
            )
            return [match for match in best_matches if match[0] <= max_edits]

        if item in starts and (full_matches := find_matches(item)):
            return min(full_matches)
        spans = [
            (start, end)
            for excerpt in starts.keys() - {item}
            for _, start, end in find_matches(excerpt)
        ]
        if not spans:
            return None
        start, end = _longest_merged_span(spans)
        return closest_substring(item, haystack[start:end])[0], start, end

    def _promising_starts(
        self, normalized: NormalizedTexts, haystack: str
    ) -> dict[tuple[int, int], _Starts]:
        """Return candidate pattern start positions, keyed by text and item, for the hits that pass the prefilter."""
        pieces = self._pieces
        candidates = defaultdict(lambda: defaultdict(set))
        classes = (normalized.symbols % _SYMBOL_CLASSES).astype(np.uint8)
        for end_positions, piece_ids in self._finder.hits(haystack):
            pattern_starts = end_positions + 1 - pieces.end[piece_ids]
            lengths, max_edits = (
                pieces.stretch_length[piece_ids],
                pieces.stretch_budget[piece_ids],
            )
            window_starts = pattern_starts + pieces.stretch_start[piece_ids] - max_edits
            mask_offsets = pieces.stretch[piece_ids] * _SYMBOL_CLASSES
            match_masks = (
                self._places.take(
                    mask_offsets + classes.take(window_starts + step, mode="clip")
                )
                for step in range(np.max(lengths + 2 * max_edits))
            )
            hits = np.stack(
                [
                    normalized.text_of(end_positions),
                    pieces.pattern[piece_ids],
                    pattern_starts,
                ],
                axis=1,
            )
            for text_idx, pattern_idx, start in hits[
                batch_min_distances(lengths, match_masks) <= max_edits
            ].tolist():
                item_idx, pattern = self._patterns[pattern_idx]
                candidates[text_idx, item_idx][pattern].add(start)
        return candidates


def _candidate_windows(
    starts: set[int], length: int, max_edits: int, low: int, high: int
) -> Iterator[tuple[int, int]]:
    """Yield the disjoint windows within `[low, high)` that could contain a match near one of `starts`."""
    sorted_starts = sorted(starts)
    window_start = sorted_starts[0]
    for start, next_start in pairwise([*sorted_starts, math.inf]):
        if next_start - start > length + 2 * max_edits:
            yield max(window_start - max_edits, low), min(
                start + length + max_edits, high
            )
            window_start = next_start


def _find_best_match(
    pattern: str, haystack: str, low: int, high: int, max_edits: int
) -> _Match:
    """Return the distance, start and end of the best match in a window. A reverse search locates the start."""
    distance, end_offset = closest_substring(pattern, haystack[low:high])
    end = low + end_offset
    if distance == 0 or distance > max_edits:
        return distance, end - len(pattern), end
    _, length = closest_substring(
        pattern[::-1], haystack[max(low, end - len(pattern) - distance) : end][::-1]
    )
    return distance, end - length, end


def _longest_merged_span(spans: list[tuple[int, int]]) -> tuple[int, int]:
    """Merge overlapping spans and return the longest, preferring the earliest on a tie."""
    merged = [min(spans)]
    for start, end in sorted(spans):
        low, high = merged[-1]
        if start <= high:
            merged[-1] = low, max(high, end)
        else:
            merged.append((start, end))
    return max(merged, key=lambda span: span[1] - span[0])


def _leaks_by_block(benchmark: DataFrame, config: MatchConfig) -> Iterator[Column]:
    """Yield one array column per benchmark block, containing the leaks found in `text`."""
    spark = benchmark.sparkSession
    prepare_workers(spark)
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").filter(
        F.isnotnull("text")
    )
    # The index stores each character once for its item and once more for every excerpt that contains it.
    n_words = F.greatest(F.regexp_count("text", F.lit(r"[\p{L}\p{M}\p{N}]+")), F.lit(1))
    n_excerpts = F.when(
        n_words > config.excerpt_words, n_words - config.excerpt_words + 1
    ).otherwise(0)
    n_chars = F.length("text") * (1 + n_excerpts / n_words * config.excerpt_words)
    n_blocks = math.ceil(
        (items.agg(F.sum(n_chars)).first()[0] or 1) / config.block_chars
    )

    def search_block(block_idx: int) -> Column:
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_idx
        ).distinct()
        index = spark.sparkContext.broadcast(ItemIndex(block.collect(), config))

        @F.arrow_udf(
            "array<struct<item_id: bigint, distance: bigint, start: bigint, end: bigint>>"
        )
        def search(texts: pa.Array) -> pa.Array:
            batches = split_text_batches(
                [pa.record_batch({"text": texts})], _SLICE_BYTES
            )
            results = [
                leaks
                for batch in batches
                for leaks in index.value.search(batch["text"].to_pylist())
            ]
            return pa.array(
                results, pa.list_(pa.struct(dict.fromkeys(Leak._fields, pa.int64())))
            )

        return search(text_or_empty())

    return map(search_block, range(n_blocks))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `item_id`, `distance`, `start` and `end` for each item found in each row of `docs`.

    `benchmark` must have `item_id` and `text`; its duplicate rows are ignored. Null and empty texts on either side
    never match, and null ids are preserved. Uncontaminated documents are omitted. A partially matched item also
    produces one row; see `Leak`.
    """
    scans = (
        select_id_and_text(docs).select("doc_id", F.inline(leaks))
        for leaks in _leaks_by_block(benchmark, config)
    )
    return reduce(lambda acc, df: checkpoint(acc).union(df), scans)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows containing a benchmark item or excerpt, leaving the rest unchanged. An empty benchmark drops none."""
    predicates = (F.size(leaks) == 0 for leaks in _leaks_by_block(benchmark, config))
    return reduce(
        lambda acc, is_clean: checkpoint(acc).filter(is_clean),
        predicates,
        docs.filter(next(predicates)),
    )
