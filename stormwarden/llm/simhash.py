"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Exact Hamming distances between distinct fingerprints are computed tile by tile, using XOR and popcount. A tile holds
fingerprints with the same popcount. Tile pairs whose popcounts differ by more than the radius are skipped, since
none of their fingerprint pairs can be within it.

To avoid work that is quadratic in the corpus size, tiles are formed within groups. The bits are split into
``radius + k`` bands, and two fingerprints within the radius match on ``k`` whole bands (Manku et al., 2007), so
hashing those bands assigns them to the same group. No matching pair is missed. A larger corpus uses a larger ``k``,
giving more groups of the same size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from stormwarden.llm.blocks import WordSpans, lengths_to_offsets, concat_ranges
from stormwarden.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from stormwarden.llm.corpus import (
    map_text,
    materialize_frame,
    select_texts,
    exclude_documents,
)
from stormwarden.operators.frames import aggregate, extend
from stormwarden.operators.joins import Lookup

SEED = 42

# Pairs compared per chunk; small enough to fit in the CPU cache.
_CHUNK_PAIRS = 1 << 15

# At a radius of 3, three matching bands can distinguish two billion groups.
_MAX_MATCHING_BANDS = 3


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: the shingle length in words and the maximum Hamming distance between near duplicates.

    Group and tile sizes, measured in fingerprints, control how work is partitioned and never affect the result.
    """

    shingle_words: int = 3
    radius: int = 3
    group_size: int = 16_384
    tile_size: int = 2048


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of hashes, return the bits that are set in more than half of them."""
    # Eight one-byte counters are summed as one integer, so partial sums are limited to 255 hashes to avoid overflow.
    offsets = lengths_to_offsets(counts)
    chunk_starts = np.union1d(offsets[:-1][counts > 0], np.arange(0, len(hashes), 255))
    lanes = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    partial_sums = np.add.reduceat(lanes, chunk_starts, axis=0).view(np.uint8)
    prefix_sums = np.concatenate(
        [np.zeros((1, 64), np.int64), np.cumsum(partial_sums, axis=0, dtype=np.int64)]
    )
    bit_counts = np.diff(prefix_sums[np.searchsorted(chunk_starts, offsets)], axis=0)
    return np.packbits(2 * bit_counts > counts[:, None]).view(np.int64)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text from its XXH64 shingle hashes, as a signed 64-bit integer.

    Words are split on ASCII whitespace, A to Z are lowercased, and each shingle joins its words with single spaces.
    A text shorter than a shingle is treated as one shingle. Tied bits are 0, and a text with no words hashes to 0.
    """

    def compute_fingerprints(block: pa.Array) -> pa.Array:
        raw_words = WordSpans.of(pc.ascii_lower(block))
        words = WordSpans.of(raw_words.joined(raw_words.column(), " "))
        widths = np.minimum(words.counts, shingle_words)
        shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
        first_idx = concat_ranges(words.offsets[:-1], shingle_counts)
        last_idx = first_idx + np.repeat(widths, shingle_counts) - 1
        shingles = map(
            words.data.__getitem__,
            map(slice, words.starts[first_idx].tolist(), words.ends[last_idx].tolist()),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)),
            np.uint64,
            len(first_idx),
        )
        return pa.array(_majority_bits(hashes, shingle_counts))

    return map_text(text, "bigint", compute_fingerprints, 256 << 10)


def find_hamming_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of unsigned fingerprint pairs within Hamming distance ``radius``, one chunk at a time."""
    chunk_rows = max(1, _CHUNK_PAIRS // len(right))
    for start in range(0, len(left), chunk_rows):
        distances = np.bitwise_count(left[start : start + chunk_rows, None] ^ right)
        if distances.min() <= radius:
            rows, columns = np.nonzero(distances <= radius)
            yield start + rows, columns


def grouping_masks(n_groups: int, radius: int) -> list[int]:
    """Return bitmasks such that any two fingerprints within the radius are equal under at least one mask.

    Each fingerprint is compared against one group per mask. Groups are oversized if a mask has fewer possible values
    than ``n_groups``, but wider masks are more numerous, so the layout with the fewest comparisons is chosen.
    """

    def build_masks(n_matching: int) -> list[int]:
        n_bands = radius + n_matching
        boundaries = (64 * band // n_bands for band in range(n_bands + 1))
        bands = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
        return [sum(subset) for subset in combinations(bands, n_matching)]

    def estimate_cost(masks: list[int]) -> float:
        return sum(max(1, n_groups / 2 ** mask.bit_count()) for mask in masks)

    return min(map(build_masks, range(1, _MAX_MATCHING_BANDS + 1)), key=estimate_cost)


def _build_tiles(fingerprints: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Split distinct fingerprints into tiles, one row each: ``group``, ``ones`` (popcount), ``part``, ``members``."""
    n_groups = math.ceil(fingerprints.count() / settings.group_size)
    masks = np.array(grouping_masks(n_groups, settings.radius), np.uint64).view(
        np.int64
    )
    group_exprs = [
        f"{i * n_groups} + pmod(xxhash64(bits & {mask}L), {n_groups})"
        for i, mask in enumerate(masks)
    ]
    # With one group per mask, all masks would repeat the same comparisons.
    with_groups = extend(
        fingerprints,
        group=f"explode(array({', '.join(group_exprs) if n_groups > 1 else '0L'}))",
    )
    with_groups = extend(with_groups, ones="bit_count(bits)")
    keys = ["group", "ones"]
    sizes = aggregate(
        with_groups, keys, n="count(*)", parts=f"ceil(count(*) / {settings.tile_size})"
    )
    with_parts = extend(
        Lookup(sizes, keys, size="n").attach(with_groups, "inner"),
        part="pmod(xxhash64(bits), parts)",
    )
    return materialize_frame(
        aggregate(
            with_parts, [*keys, "part"], members="collect_list(struct(bits, node))"
        )
    )


def links(fingerprints: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Return edges connecting, directly or transitively, all ``node`` pairs whose ``bits`` are within the radius."""

    def find_edges(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for tile_pair in zip(batch["left"], batch["right"]):
            bits = [
                tile.values.field("bits").to_numpy().view(np.uint64)
                for tile in tile_pair
            ]
            left_nodes, right_nodes = (
                tile.values.field("node").to_numpy() for tile in tile_pair
            )
            for rows, columns in find_hamming_pairs(*bits, settings.radius):
                yield np.stack([left_nodes[rows], right_nodes[columns]])

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield contract_edges(edges for batch in batches for edges in find_edges(batch))

    tiles = _build_tiles(fingerprints, settings)
    tile_key = "struct(group, ones, part)"
    popcount_range = f"explode(sequence(ones, ones + {settings.radius})) AS reached"
    # Pair tiles by key only; their members are joined in once the pairs are distributed across tasks.
    pairs = (
        tiles.selectExpr("group", popcount_range, f"{tile_key} AS left_tile")
        .join(
            tiles.selectExpr("group", "ones AS reached", f"{tile_key} AS right_tile"),
            ["group", "reached"],
        )
        .filter("left_tile <= right_tile")
        .join(
            tiles.selectExpr(f"{tile_key} AS left_tile", "members AS left"), "left_tile"
        )
    )
    # An explicit partition count stops Spark from coalescing partitions that are small but expensive to process.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    right_tiles = tiles.selectExpr(f"{tile_key} AS right_tile", "members AS right")
    with_members = pairs.repartition(n_partitions, "right_tile").join(
        right_tiles, "right_tile"
    )
    return with_members.select("left", "right").mapInArrow(compare_tiles, EDGE_SCHEMA)


def near_duplicate_groups(
    documents: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Fingerprints are deduplicated before comparison, so any number of identical documents costs only one row.
    Texts with no words have fingerprint zero and are grouped like any others.
    """
    hashed = materialize_frame(
        select_texts(documents).select(
            "doc_id", fingerprint("text", settings.shingle_words).alias("bits")
        )
    )
    distinct = materialize_frame(
        aggregate(hashed, ["bits"], node="min(doc_id)", copies="count(*)")
    )
    components = connected_components(links(distinct.select("bits", "node"), settings))
    duplicates = distinct.join(components, "node", "left").filter(
        "copies > 1 OR parent IS NOT NULL"
    )
    lookup = Lookup(
        duplicates.selectExpr("bits", "copies", "coalesce(parent, node) AS least"),
        ["bits"],
        size="copies",
    )
    return lookup.attach(hashed).selectExpr(
        "doc_id",
        "lower(lpad(hex(bits), 16, '0')) AS fingerprint",
        "coalesce(least, doc_id) AS component_id",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns."""
    return exclude_documents(
        documents,
        near_duplicate_groups(documents, settings).filter("doc_id != component_id"),
    )
