"""Detect benchmark items in training documents, including reformatted or lightly edited copies.

A SimHash is computed for every item-sized sliding window of words, and its 64 bits are split into four blocks. Two
fingerprints within the Hamming radius are within a quarter of it in at least one block (Norouzi et al., 2012), so
lookup tables of those block values find every such pair. Each candidate is then verified exactly: the fraction of the
item's shingle weight that the document contains at that position must reach the threshold.

A copy may be shorter than the window, or edited beyond the radius. It must still contain one of the item's *anchors*:
its highest-weight shingles, chosen so that the rest cannot reach the threshold alone. Texts containing an anchor are
searched by shingle unless a fingerprint has already produced a full match, so no qualifying match is missed.

Word comparison ignores case and punctuation.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stormwarden.llm.blocks import (
    WHITE_SPACE,
    WordSpans,
    blocks,
    hash_strings,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    window_hashes,
)
from stormwarden.llm.corpus import (
    map_text,
    broadcast_value,
    materialize_frame,
    select_texts,
    exclude_documents,
)
from stormwarden.operators.frames import aggregate, extend, union_by_name
from stormwarden.operators.joins import Lookup

MATCH_SCHEMA = "doc_id bigint, item_id bigint, start bigint, similarity double"

_SEPARATORS = WHITE_SPACE + string.punctuation.replace("'", "").encode()
_N_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
# Windows per chunk (sized so the bit counters fit in CPU cache), then batch sizes for window and shingle lookups.
_CHUNK_SIZE = 1 << 12
_PROBE_BATCH_SIZE = 1 << 14
_VERIFY_BATCH_SHINGLES = 1 << 20
# Tolerance for rounding error in cumulative sums of normalised weights. It can only admit extra candidates.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class DecontaminationConfig:
    """Contamination matching settings. Items shorter than one shingle cannot be identified and are ignored."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11
    # Each item uses the largest window that fits, so items of similar length share one. Sizes are odd to avoid tied
    # bits, and at most 255 so that each bit count fits in a byte. An item's start, middle and end are indexed.
    window_sizes: tuple[int, ...] = (
        1,
        3,
        5,
        7,
        9,
        11,
        13,
        17,
        21,
        27,
        33,
        41,
        51,
        63,
        79,
        99,
        123,
        153,
        191,
        239,
    )
    # Target number of item words per broadcast index. Larger benchmarks take one corpus scan per partition.
    index_words: int = 200_000


def hash_normalised_words(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes, ignoring case and punctuation, and the offset of each text into them."""
    words = WordSpans.of(block, _SEPARATORS)
    vocabulary, codes = words.distinct()
    casefolded = pc.replace_substring(
        pc.utf8_lower(pc.utf8_upper(vocabulary)), "ß", "ss"
    )
    normalised = pc.replace_substring_regex(casefolded, r"[^\pL\pM\pN]+", "")
    is_nonempty = (pc.binary_length(normalised).to_numpy() > 0)[codes]
    return (
        hash_strings(normalised)[codes[is_nonempty]],
        lengths_to_offsets(is_nonempty)[words.offsets],
    )


def sliding_fingerprints(hashes: np.ndarray, sizes: list[int]) -> dict[int, np.ndarray]:
    """Compute the SimHash of every sliding window, keyed by window size. All sizes share the cumulative bit counts."""
    fingerprints = {
        size: np.empty(max(0, len(hashes) - size + 1), np.uint64) for size in sizes
    }
    for start in range(0, len(hashes) if sizes else 0, _CHUNK_SIZE):
        # Eight one-byte counters are added as one integer. Overflows cancel out when the prefix sums are subtracted.
        lanes = np.unpackbits(
            hashes[start : start + _CHUNK_SIZE + max(sizes) - 1].view(np.uint8)
        ).view(np.uint64)
        prefix_sums = np.zeros((len(lanes) // 8 + 1, 8), np.uint64)
        np.cumsum(lanes.reshape(-1, 8), axis=0, out=prefix_sums[1:])
        for size in sizes:
            chunk = fingerprints[size][start : start + _CHUNK_SIZE]
            bit_counts = (
                prefix_sums[size : size + len(chunk)] - prefix_sums[: len(chunk)]
            )
            chunk[:] = np.packbits(bit_counts.view(np.uint8) > size // 2).view(
                np.uint64
            )
    return fingerprints


def _split_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS).T


class HammingIndex:
    """Multi-index hash tables over 16-bit blocks, for finding all fingerprints within a Hamming radius.

    A fingerprint within the radius is within a quarter of it in at least one block, and within a third in two. Each
    block has posting lists of the fingerprints within a quarter, and 64-bit masks that flag those within a third.
    The masks filter out most probes before any posting list is read.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        posting_flips, filter_flips = (
            values[np.bitwise_count(values) <= radius // divisor]
            for divisor in (_N_BLOCKS, _N_BLOCKS - 1)
        )
        self._lists = []
        self._marks = np.zeros((_N_BLOCKS, _BLOCK_VALUES), np.uint64)
        for block, bitmasks in zip(_split_fingerprints(fingerprints), self._marks):
            keys = (block[:, None] ^ posting_flips).reshape(-1)
            postings = np.argsort(keys, kind="stable") // len(posting_flips)
            self._lists.append(
                (
                    lengths_to_offsets(np.bincount(keys, minlength=_BLOCK_VALUES)),
                    postings.astype(np.int32),
                )
            )
            for bit in range(64):
                bitmasks[block[bit::64, None] ^ filter_flips] |= np.uint64(1 << bit)

    def _plausible(self, probes: np.ndarray) -> np.ndarray:
        seen_once, seen_twice = np.zeros((2, len(probes)), np.uint64)
        for keys, bitmasks in zip(_split_fingerprints(probes), self._marks):
            hits = bitmasks.take(keys)
            seen_twice |= seen_once & hits
            seen_once |= hits
        return np.flatnonzero(seen_twice != 0)

    def within_radius(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all distinct (probe, stored fingerprint) pairs within the radius."""
        pairs, candidates = [], self._plausible(probes)
        for batch in np.array_split(
            candidates, len(candidates) // _PROBE_BATCH_SIZE + 1
        ):
            for keys, (offsets, postings) in zip(
                _split_fingerprints(probes[batch]).astype(np.int64), self._lists
            ):
                counts = offsets[keys + 1] - offsets[keys]
                probe_idx = np.repeat(batch, counts)
                stored_idx = postings[concat_ranges(offsets[keys], counts)]
                is_match = (
                    np.bitwise_count(
                        probes[probe_idx] ^ self._fingerprints.take(stored_idx)
                    )
                    <= self._radius
                )
                pairs.append(
                    probe_idx[is_match] * len(self._fingerprints) + stored_idx[is_match]
                )
        return np.divmod(
            np.sort(pd.unique(np.concatenate(pairs))), len(self._fingerprints)
        )


class ItemIndex:
    """Search index over the fingerprints and weighted shingles of a set of benchmark items."""

    def __init__(self, items: pa.Table, settings: DecontaminationConfig):
        self._settings = settings
        self._item_ids = items["item_id"].to_numpy()
        words = items["words"].combine_chunks()
        shingles = items["shingles"].combine_chunks()
        self._lengths = words.value_lengths().to_numpy().astype(np.int64)

        hashes, weights = (column.to_numpy() for column in shingles.flatten().flatten())
        item_idx = offsets_to_run_ids(
            lengths_to_offsets(shingles.value_lengths().to_numpy())
        )
        self._shingle_keys = pd.Index(hashes ^ item_idx)
        self._shingle_shares = weights / np.bincount(item_idx, weights)[item_idx]

        by_weight_desc = np.lexsort((-weights, item_idx))
        shares = self._shingle_shares[by_weight_desc]
        # Each item's shares sum to 1, so subtracting the item index gives a per-item cumulative sum.
        anchors = by_weight_desc[
            np.cumsum(shares) - shares - item_idx
            <= 1 - settings.min_similarity + _ROUNDING_TOLERANCE
        ]
        codes, self._anchors = pd.Index(hashes[anchors]).factorize()
        self._anchor_offsets = lengths_to_offsets(np.bincount(codes))
        self._anchor_items = item_idx[anchors][np.argsort(codes)]

        window_sizes = np.array(sorted(settings.window_sizes))
        sizes = window_sizes[
            np.searchsorted(window_sizes, self._lengths, side="right") - 1
        ]
        offsets = lengths_to_offsets(self._lengths)
        fingerprints_by_size = sliding_fingerprints(
            words.flatten().to_numpy().view(np.uint64), np.unique(sizes).tolist()
        )
        self._windows = {}
        for size, fingerprints in fingerprints_by_size.items():
            max_shifts = [
                (item, self._lengths[item] - size)
                for item in np.flatnonzero(sizes == size)
            ]
            item_idx, shifts = np.array(
                [
                    (item, shift)
                    for item, max_shift in max_shifts
                    for shift in {0, max_shift // 2, max_shift}
                ]
            ).T
            self._windows[size] = (
                HammingIndex(fingerprints[offsets[item_idx] + shifts], settings.radius),
                item_idx,
                shifts,
            )

    def _candidates(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return distinct (text index, item index, start position) candidates from fingerprint matches."""
        candidates = [np.empty((0, 3), np.int64)]
        for size, fingerprints in sliding_fingerprints(
            hashes, list(self._windows)
        ).items():
            index, item_idx, shifts = self._windows[size]
            positions, entries = index.within_radius(fingerprints)
            text_idx = np.searchsorted(offsets, positions, side="right") - 1
            rows = np.column_stack(
                [text_idx, item_idx[entries], positions - shifts[entries]]
            )
            candidates.append(rows[positions + size <= offsets[text_idx + 1]])
        return pd.DataFrame(np.concatenate(candidates)).drop_duplicates().to_numpy()

    def _similarities(
        self, candidates: np.ndarray, shingles: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        text_idx, item_idx, starts = candidates.T
        first_positions = np.maximum(starts, offsets[text_idx])
        last_positions = (
            np.minimum(starts + self._lengths[item_idx], offsets[text_idx + 1])
            - self._settings.shingle_words
        )
        counts = np.maximum(last_positions - first_positions + 1, 0)
        rows = np.repeat(np.arange(len(candidates)), counts)
        slots = self._shingle_keys.get_indexer(
            shingles[concat_ranges(first_positions, counts)] ^ item_idx[rows]
        )
        n_slots = len(self._shingle_keys)
        rows, slots = np.divmod(
            pd.unique((rows * n_slots + slots)[slots >= 0]), n_slots
        )
        return np.bincount(rows, self._shingle_shares[slots], len(candidates)).round(9)

    def _verified(
        self, candidates: np.ndarray, shingles: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        batches = np.array_split(
            candidates,
            self._lengths[candidates[:, 1]].sum() // _VERIFY_BATCH_SHINGLES + 1,
        )
        return np.concatenate(
            [self._similarities(batch, shingles, offsets) for batch in batches]
        ).astype(float)

    def _places(
        self, pairs: np.ndarray, shingles: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """For (text, item) pairs, return a candidate at each matching shingle whose window may reach the threshold."""
        text_idx, item_idx = pairs.T
        counts = np.maximum(
            np.diff(offsets)[text_idx] - self._settings.shingle_words + 1, 0
        )
        bounds = lengths_to_offsets(counts)
        positions = concat_ranges(offsets[text_idx], counts)
        rows = offsets_to_run_ids(bounds)
        slots = self._shingle_keys.get_indexer(shingles[positions] ^ item_idx[rows])
        hits = np.flatnonzero(slots >= 0)
        rows = rows[hits]
        prefix_sums = np.append(0, np.cumsum(self._shingle_shares[slots[hits]]))
        ends = np.minimum(
            hits + self._lengths[item_idx[rows]] - self._settings.shingle_words + 1,
            bounds[rows + 1],
        )
        meets_threshold = (
            prefix_sums[np.searchsorted(hits, ends)] - prefix_sums[:-1]
            >= self._settings.min_similarity - _ROUNDING_TOLERANCE
        )
        return np.column_stack([pairs[rows], positions[hits]])[meets_threshold]

    def _anchored(
        self, full_matches: np.ndarray, shingles: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return candidates from texts containing an anchor, skipping the (text, item) pairs in ``full_matches``."""
        n_anchors = len(self._anchors)
        n_items = len(self._item_ids)
        slots = self._anchors.get_indexer(shingles)
        positions = np.flatnonzero(slots >= 0)
        text_idx = np.searchsorted(offsets, positions, side="right") - 1
        text_idx, slots = np.divmod(
            pd.unique(text_idx * n_anchors + slots[positions]), n_anchors
        )
        counts = np.diff(self._anchor_offsets)[slots]
        keys = (
            np.repeat(text_idx, counts) * n_items
            + self._anchor_items[concat_ranges(self._anchor_offsets[slots], counts)]
        )
        pairs = np.column_stack(
            np.divmod(
                np.setdiff1d(keys, full_matches[:, 0] * n_items + full_matches[:, 1]),
                n_items,
            )
        )
        batches = np.array_split(
            pairs, np.diff(offsets)[pairs[:, 0]].sum() // _VERIFY_BATCH_SHINGLES + 1
        )
        return np.concatenate(
            [self._places(batch, shingles, offsets) for batch in batches]
        )

    def matches(self, block: pa.RecordBatch) -> pa.RecordBatch:
        """Return the best verified match for each (document, item) pair in a block."""
        hashes, offsets = hash_normalised_words(block["text"])
        shingles = window_hashes(hashes, self._settings.shingle_words).view(np.int64)
        candidates = self._candidates(hashes, offsets)
        similarities = self._verified(candidates, shingles, offsets)
        anchor_candidates = self._anchored(
            candidates[similarities == 1], shingles, offsets
        )
        candidates = np.concatenate([candidates, anchor_candidates])
        similarities = np.concatenate(
            [similarities, self._verified(anchor_candidates, shingles, offsets)]
        )
        text_idx, item_idx, starts = candidates.T
        matches_pdf = pd.DataFrame(
            {
                "doc_id": block["doc_id"].to_numpy()[text_idx],
                "item_id": self._item_ids[item_idx],
                "start": np.maximum(starts - offsets[text_idx], 0),
                "similarity": similarities,
            }
        )[similarities >= self._settings.min_similarity]
        ranked_pdf = matches_pdf.sort_values(
            ["similarity", "start"], ascending=[False, True]
        )
        return pa.RecordBatch.from_pandas(
            ranked_pdf.drop_duplicates(["doc_id", "item_id"]), preserve_index=False
        )


def _weight_item_shingles(
    benchmark: DataFrame, settings: DecontaminationConfig
) -> DataFrame:
    """Return ``item_id``, ``words`` and IDF-weighted ``shingles``, down-weighting shared text such as instructions."""

    def hash_words_and_shingles(block: pa.Array) -> pa.Array:
        hashes, offsets = hash_normalised_words(block)
        counts = np.maximum(np.diff(offsets) - settings.shingle_words + 1, 0)
        shingles = window_hashes(hashes, settings.shingle_words)[
            concat_ranges(offsets[:-1], counts)
        ]
        fields = (offsets, hashes), (lengths_to_offsets(counts), shingles)
        arrays = [
            pa.ListArray.from_arrays(bounds.astype(np.int32), values.view(np.int64))
            for bounds, values in fields
        ]
        return pa.StructArray.from_arrays(arrays, ["words", "shingles"])

    texts_df = select_texts(
        benchmark.selectExpr("item_id AS doc_id", "text")
    ).distinct()
    hashed_df = texts_df.withColumn(
        "item",
        map_text(
            "text",
            "words array<bigint>, shingles array<bigint>",
            hash_words_and_shingles,
        ),
    )
    items_df = materialize_frame(
        hashed_df.selectExpr("doc_id AS item_id", "xxhash64(text) AS wording", "item.*")
    )
    items_df = items_df.where("size(shingles) > 0")
    exploded_df = items_df.selectExpr(
        "item_id", "wording", "explode(array_distinct(shingles)) AS shingle"
    )
    idf_df = aggregate(
        exploded_df,
        ["shingle"],
        n="count(*)",
        weight=f"ln(1 + {items_df.count()} / count(*))",
    )
    weighted_df = Lookup(idf_df, ["shingle"], size="n").attach(exploded_df, "inner")
    join_keys = ["item_id", "wording"]
    shingles_df = aggregate(
        weighted_df,
        join_keys,
        shingles="sort_array(collect_list(struct(shingle, weight)))",
    )
    return materialize_frame(items_df.drop("shingles").join(shingles_df, join_keys))


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found anywhere in it.

    ``similarity`` is the fraction of the item's shingle weight in the best match, and ``start`` is that match's word
    offset. Ties go to the earliest match. Items without an id or text are ignored.
    """
    items_df = _weight_item_shingles(benchmark, settings)
    n_partitions = max(
        1,
        math.ceil(
            items_df.selectExpr("coalesce(sum(size(words)), 0)").first()[0]
            / settings.index_words
        ),
    )

    def match_partition(partition_id: int) -> DataFrame:
        index = broadcast_value(
            ItemIndex(
                items_df.where(
                    f"pmod(xxhash64(item_id), {n_partitions}) = {partition_id}"
                ).toArrow(),
                settings,
            )
        )
        matches_df = select_texts(documents).mapInArrow(
            lambda batches: map(index.value.matches, blocks(batches)), MATCH_SCHEMA
        )
        materialized_df = materialize_frame(matches_df)
        index.unpersist()
        return materialized_df

    return union_by_name(map(match_partition, range(n_partitions))).distinct()


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag, matched ``item_ids`` and highest ``similarity``."""
    matches_df = find_benchmark_matches(documents, benchmark, settings)
    summary_df = aggregate(
        matches_df,
        ["doc_id"],
        item_ids="sort_array(collect_list(item_id))",
        similarity="max(similarity)",
    )
    report_df = extend(
        select_texts(documents).select("doc_id").join(summary_df, "doc_id", "left"),
        contaminated="item_ids IS NOT NULL",
        item_ids="coalesce(item_ids, array())",
        similarity="coalesce(similarity, 0)",
    )
    return report_df.select("doc_id", "contaminated", "item_ids", "similarity")


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    return exclude_documents(
        documents, find_benchmark_matches(documents, benchmark, settings)
    )
