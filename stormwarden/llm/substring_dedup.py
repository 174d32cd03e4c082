"""Deduplicate substrings across a corpus by removing every word window that has an earlier occurrence.

An occurrence is earlier if it has a smaller document id, or a smaller offset in the same document. Windows are
matched against the original input, before any removal.

Passages are grouped into *reference shards*, each indexed by a suffix automaton. Streaming a text through an
automaton gives its matching statistics, which identify the maximal duplicate spans of at least one window in length.
Streaming every text through every shard would be quadratic, so the job runs in three stages:

1. Routing. Texts are split into overlapping segments. Window fingerprints link each query segment (a *visitor*) to
   the earlier source segments that may share a window with it. Only sources are indexed, and a query is routed
   only to the shards containing its sources.
2. Matching. The automata of the hottest shards are broadcast, so their queries are matched without a shuffle.
   The number of other shards grows with the corpus, so each is built in the task that receives its queries.
3. Removal. Each document's duplicate spans are merged and removed from its text.

Words and windows are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast

from stormwarden.llm.blocks import (
    WordSpans,
    block_slices,
    blocks,
    lengths_to_offsets,
    to_binary_array,
    concat_ranges,
    run_offsets,
    to_string_array,
    unpacked,
    window_hashes,
)
from stormwarden.llm.corpus import (
    sanitise_text,
    broadcast_value,
    materialize_frame,
    total_text_bytes,
    select_texts,
)
from stormwarden.llm.suffix_automaton import SuffixAutomaton
from stormwarden.operators.frames import aggregate, extend, union_by_name
from stormwarden.operators.ordering import top_rows

# Any earlier occurrence of a window is a valid source, so at most this many occurrences link to the same one.
FAN_IN = 4096

# Bytes of text per fingerprint bucket, and the number of fingerprints a task buffers before deduplicating them.
BUCKET_BYTES = 8 << 20
HELD_WINDOWS = 1 << 21
_MIN_BUCKETS = 128

_LINK_SCHEMA = "doc_id bigint, segment int, source_id bigint, source_segment int"
_SPAN_SCHEMA = "doc_id bigint, start bigint, end bigint"
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """``window`` is the minimum match length in words. The other settings affect partitioning, never the result."""

    window: int = 20
    segment_windows: int = 256
    shard_segments: int = 256
    broadcast_shards: int = 2


class _FingerprintPostings(NamedTuple):
    """Window fingerprints and the segments they occur in."""

    fingerprints: np.ndarray
    doc_ids: np.ndarray
    segments: np.ndarray

    def take(self, rows: np.ndarray) -> _FingerprintPostings:
        return _FingerprintPostings(*(column[rows] for column in self))

    def linked(self) -> tuple[_FingerprintPostings, pd.DataFrame]:
        """Return the earliest posting per fingerprint, and a link from every other posting to an earlier one."""
        codes, uniques = pd.factorize(self.fingerprints)
        duplicates = np.flatnonzero(
            np.bincount(codes, minlength=len(uniques))[codes] > 1
        )
        duplicates = duplicates[
            np.lexsort(
                (self.segments[duplicates], self.doc_ids[duplicates], codes[duplicates])
            )
        ]
        group_offsets = run_offsets(codes[duplicates])
        group_starts = np.repeat(group_offsets[:-1], np.diff(group_offsets))
        query_idx = np.flatnonzero(np.arange(len(duplicates)) > group_starts)
        queries = self.take(duplicates[query_idx])
        sources = self.take(
            duplicates[
                group_starts[query_idx]
                + (query_idx - group_starts[query_idx] - 1) // FAN_IN
            ]
        )
        links = {
            "doc_id": queries.doc_ids,
            "segment": queries.segments,
            "source_id": sources.doc_ids,
            "source_segment": sources.segments,
        }
        is_earliest = np.ones(len(codes), bool)
        is_earliest[duplicates[query_idx]] = False
        return self.take(is_earliest), pd.DataFrame(links).drop_duplicates()


def _links(documents: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Link segments to earlier ones (or themselves) so that every duplicate window has an earlier source."""
    n_buckets = max(_MIN_BUCKETS, math.ceil(total_text_bytes(documents) / BUCKET_BYTES))

    def fingerprint_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Bucket window fingerprints, deduplicating per block so that even hot keys are emitted once per block."""
        for block in blocks(batches, 4 << 20):
            words = WordSpans.of(block["text"])
            n_windows = np.maximum(words.counts - config.window + 1, 0)
            starts = concat_ranges(np.zeros_like(n_windows), n_windows)
            earliest, links = _FingerprintPostings(
                window_hashes(words.hashes(), config.window)[
                    np.repeat(words.offsets[:-1], n_windows) + starts
                ],
                np.repeat(block["doc_id"].to_numpy(), n_windows),
                (starts // config.segment_windows).astype(np.int32),
            ).linked()
            buckets = ((earliest.fingerprints >> 24) % n_buckets).astype(
                np.min_scalar_type(n_buckets)
            )
            order = np.argsort(buckets, kind="stable")
            offsets = run_offsets(buckets[order])
            packed = {
                name: to_binary_array(column, offsets)
                for name, column in earliest.take(order)._asdict().items()
            }
            # Include the links found within this block, distributed evenly across its output rows.
            flat_links = links.to_numpy(np.int64).reshape(-1)
            packed["links"] = to_binary_array(
                flat_links,
                4 * np.linspace(0, len(links), len(offsets)).astype(np.int64),
            )
            yield pa.record_batch(
                {"bucket": buckets[order[offsets[:-1]]].astype(np.int64), **packed}
            )

    def link_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtypes = {
            "doc_id": np.int64,
            "segment": np.int32,
            "source_id": np.int64,
            "source_segment": np.int32,
        }
        buffer, limit = [], HELD_WINDOWS
        for batch in chain(batches, [None]):
            link_dfs = []
            if batch is not None:
                link_dfs.append(
                    pd.DataFrame(
                        unpacked(batch["links"], np.int64).reshape(-1, 4),
                        columns=list(dtypes),
                    )
                )
                buffer.append(
                    _FingerprintPostings(
                        *map(
                            unpacked,
                            batch.select(_FingerprintPostings._fields),
                            (np.uint64, np.int64, np.int32),
                        )
                    )
                )
            if (
                batch is None
                or sum(len(postings.doc_ids) for postings in buffer) > limit
            ):
                earliest, links = _FingerprintPostings(
                    *map(np.concatenate, zip(*buffer))
                ).linked()
                buffer, limit = [earliest], len(earliest.doc_ids) + HELD_WINDOWS
                link_dfs.append(links)
            yield pa.RecordBatch.from_pandas(
                pd.concat(link_dfs).astype(dtypes), preserve_index=False
            )

    schema = "bucket bigint, fingerprints binary, doc_ids binary, segments binary, links binary"
    bucket_postings = select_texts(documents).mapInArrow(fingerprint_windows, schema)
    # A retried task may choose different, equally valid links, so fully materialize the output before any shuffle.
    bucket_links = materialize_frame(
        bucket_postings.groupBy("bucket").applyInArrow(link_bucket, _LINK_SCHEMA)
    )
    return materialize_frame(bucket_links.distinct(), instead_of=[bucket_links])


def _route_segments(
    links: DataFrame, config: SubstringDedupConfig
) -> tuple[DataFrame, int]:
    """Return the ``is_source`` and ``is_visitor`` flags per segment and ``shard``, along with the shard count.

    Broadcast shards have negative ids and are excluded from the count.
    """
    source_keys = ["source_id", "source_segment"]
    sources = materialize_frame(aggregate(links, source_keys, visitors="count(*)"))
    n_shards = max(1, math.ceil(sources.count() / config.shard_segments))
    n_hot_sources = config.broadcast_shards * config.shard_segments
    hot_sources = top_rows(
        sources, ["visitors DESC", *source_keys], n_hot_sources
    ).select(*source_keys, "rank")
    # Co-locate adjacent segments in one shard, since a long duplicate span needs all of them.
    hash_expr = f"pmod(xxhash64(source_id, source_segment div 16), {n_shards})"
    shard_expr = (
        f"int(coalesce(-1 - (rank - 1) div {config.shard_segments}, {hash_expr}))"
    )
    routed = extend(
        links.join(broadcast(hot_sources), source_keys, "left"), shard=shard_expr
    )
    roles = routed.selectExpr(
        "shard",
        "stack(2, doc_id, segment, false, source_id, source_segment, true) AS (doc_id, segment, is_source)",
    )
    keys = ["doc_id", "segment", "shard"]
    return (
        aggregate(
            roles, keys, is_source="max(is_source)", is_visitor="NOT min(is_source)"
        ),
        n_shards,
    )


def _load_passages(
    documents: DataFrame, routes: DataFrame, config: SubstringDedupConfig
) -> DataFrame:
    """Return each route with its segment's ``start`` offset and hashed ``words``."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = WordSpans.of(block["text"])
            flat_routes = pa.RecordBatch.from_struct_array(block["routes"].flatten())
            doc_indices = np.repeat(
                np.arange(len(block)), block["routes"].value_lengths()
            )
            starts = (
                flat_routes["segment"].to_numpy().astype(np.int64)
                * config.segment_windows
            )
            lengths = np.clip(
                words.counts[doc_indices] - starts,
                0,
                config.segment_windows + config.window - 1,
            )
            hashes = words.hashes()[
                concat_ranges(words.offsets[doc_indices] + starts, lengths)
            ]
            yield pa.record_batch(
                {
                    **{
                        name: flat_routes[name]
                        for name in ("shard", "is_source", "is_visitor")
                    },
                    "doc_id": block["doc_id"].take(doc_indices),
                    "start": starts,
                    "words": to_binary_array(hashes, lengths_to_offsets(lengths)),
                }
            )

    doc_routes = aggregate(
        routes,
        ["doc_id"],
        routes="collect_list(struct(segment, shard, is_source, is_visitor))",
    )
    schema = "shard int, is_source boolean, is_visitor boolean, doc_id bigint, start bigint, words binary"
    return materialize_frame(
        select_texts(documents)
        .join(doc_routes, "doc_id")
        .mapInArrow(extract_passages, schema)
    )


class _PassageStream(NamedTuple):
    """Concatenated sentinel-terminated passages, with the document id and word offset of every symbol."""

    symbols: list[int]
    doc_ids: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, passages: pa.RecordBatch, mark: int) -> _PassageStream:
        lengths = pc.binary_length(passages["words"]).to_numpy() // 8
        return cls(
            np.insert(
                unpacked(passages["words"], np.int64), np.cumsum(lengths), mark
            ).tolist(),
            np.repeat(passages["doc_id"].to_numpy(), lengths + 1),
            concat_ranges(passages["start"].to_numpy(), lengths + 1),
        )


class ReferenceShard:
    """A suffix automaton over source passages, indexed in corpus order so the first occurrence is the earliest."""

    def __init__(self, passages: Iterable[pa.RecordBatch], window: int):
        ordered = pa.concat_batches(list(passages)).sort_by(
            [("doc_id", "ascending"), ("start", "ascending")]
        )
        # Sources and queries end with different sentinels, so a match cannot cross a passage boundary.
        sources = _PassageStream.of(ordered, mark=0)
        self._window = window
        self._automaton = SuffixAutomaton(sources.symbols)
        first_ends = self._automaton.first_ends(window)
        self._first_ids = sources.doc_ids[first_ends]
        self._first_places = sources.places[first_ends]

    def repeated_spans(self, passages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the maximal spans in ``passages`` whose windows have an earlier occurrence in this shard."""
        for chunk in block_slices(passages["words"], 1 << 20):
            symbols, doc_ids, positions = _PassageStream.of(passages[chunk], mark=1)
            lengths, states = self._automaton.matching_statistics(symbols)
            first_ids = self._first_ids[states]
            first_positions = self._first_places[states]
            occurs_earlier = (first_ids < doc_ids) | (first_ids == doc_ids) & (
                first_positions < positions
            )
            boundaries = np.flatnonzero(
                np.diff((lengths >= self._window) & occurs_earlier, prepend=False)
            )
            starts, ends = boundaries[0::2], boundaries[1::2]
            spans = {
                "doc_id": doc_ids[starts],
                "start": positions[starts] + 1 - self._window,
                "end": positions[ends],
            }
            yield pa.record_batch(spans)


def _find_duplicate_spans(
    passages: DataFrame, n_shards: int, config: SubstringDedupConfig
) -> DataFrame:
    """Return word spans ``[start, end)`` per ``doc_id`` that together cover all duplicates. Spans may overlap."""
    # Safe to collect: at most ``broadcast_shards * shard_segments`` segments, each with a bounded word count.
    hot_sources = (
        passages.where("shard < 0 AND is_source")
        .dropDuplicates(["doc_id", "start"])
        .toArrow()
    )
    shard_ids = hot_sources["shard"].to_numpy()
    by_shard = {
        shard_id: hot_sources.filter(shard_ids == shard_id).to_batches()
        for shard_id in set(shard_ids)
    }
    automata = broadcast_value(
        {
            shard_id: ReferenceShard(sources, config.window)
            for shard_id, sources in by_shard.items()
        }
    )

    def match_broadcast_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id, shard in automata.value.items():
                yield from shard.repeated_spans(
                    batch.filter(batch["shard"].to_numpy() == shard_id)
                )

    def match_shuffled_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Build and query each shard. Rows are sorted by shard with sources first, so queries are never buffered."""
        sources, shard = [], None
        for batch in batches:
            is_query = batch["is_visit"].to_numpy(zero_copy_only=False)
            offsets = run_offsets(
                2 * batch["shard"].to_numpy().astype(np.int64) + is_query
            )
            for start, end in zip(offsets[:-1], offsets[1:]):
                if not is_query[start]:
                    sources.append(batch[start:end])
                    continue
                if sources:
                    shard = ReferenceShard(sources, config.window)
                    sources = []
                yield from shard.repeated_spans(batch[start:end])

    role_expr = "explode(array_compact(array(if(is_source, false, NULL), if(is_visitor, true, NULL))))"
    n_partitions = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shuffled = extend(passages.where("shard >= 0"), is_visit=role_expr).repartition(
        min(n_partitions, n_shards), "shard"
    )
    return union_by_name(
        [
            passages.where("shard < 0 AND is_visitor").mapInArrow(
                match_broadcast_shards, _SPAN_SCHEMA
            ),
            shuffled.sortWithinPartitions("shard", "is_visit").mapInArrow(
                match_shuffled_shards, _SPAN_SCHEMA
            ),
        ]
    )


def _remove_spans(block: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Remove the given word spans from each text, including the whitespace after each removed word."""
    words = WordSpans.of(block)
    flat_spans = spans.flatten()
    span_docs = np.repeat(np.arange(len(block)), spans.value_lengths().fill_null(0))
    # One padding slot after each text prevents spans in adjacent texts from merging.
    doc_offsets = words.offsets + np.arange(len(block) + 1)
    start_counts, end_counts = (
        np.bincount(
            doc_offsets[span_docs]
            + np.minimum(flat_spans.field(name), words.counts[span_docs]),
            minlength=doc_offsets[-1],
        )
        for name in ("start", "end")
    )
    boundaries = np.flatnonzero(
        np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
    )
    doc_indices = np.searchsorted(doc_offsets, boundaries[0::2], side="right") - 1
    starts = boundaries[0::2] - doc_offsets[doc_indices]
    ends = boundaries[1::2] - doc_offsets[doc_indices]

    text_ends = np.cumsum(pc.binary_length(block).to_numpy() + 1) - 1
    first_words = words.offsets[doc_indices] + starts
    next_words = words.offsets[doc_indices] + ends
    # For a span at the end of a text, also remove the preceding whitespace.
    is_trailing = ends == words.counts[doc_indices]
    previous_ends = np.where(
        starts > 0,
        words.ends[first_words - 1],
        np.append(0, text_ends + 1)[doc_indices],
    )
    byte_starts = np.where(is_trailing, previous_ends, words.starts[first_words])
    byte_ends = np.where(
        is_trailing, text_ends[doc_indices], np.append(words.starts, 0)[next_words]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = keep_mask[
        concat_ranges(byte_starts, byte_ends - byte_starts)
    ] = False
    sizes = (
        np.diff(text_ends, prepend=-1)
        - 1
        - np.bincount(doc_indices, byte_ends - byte_starts, len(block)).astype(np.int64)
    )
    removed = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.StructArray.from_arrays(
        [
            to_string_array(
                np.frombuffer(words.data, np.uint8)[keep_mask].tobytes(),
                lengths_to_offsets(sizes),
            ),
            words.counts,
            np.bincount(doc_indices, ends - starts, len(block)).astype(np.int64),
            pa.ListArray.from_arrays(
                np.searchsorted(doc_indices, np.arange(len(block) + 1)).astype(
                    np.int32
                ),
                removed,
            ),
        ],
        ["text", "n_words", "n_removed", "removed_spans"],
    )


def deduplicate_substrings(
    documents: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove duplicate substrings from each document, keeping the earliest occurrence.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed``, ``removed_spans`` and the input ``row``.

    Words are split on ASCII whitespace and compared without normalisation. Spans are maximal, sorted, zero-based word
    ranges with exclusive ends. Whitespace in the remaining text is preserved, so a text with no duplicates, such as
    one shorter than a window, is returned unchanged. Copies of a row do not count as earlier occurrences of each other.
    """

    @arrow_udf(_RESULT_SCHEMA)
    def remove_spans_udf(batch: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_remove_spans(batch[chunk], spans[chunk]) for chunk in block_slices(batch)]
        )

    links = _links(documents, config)
    routes, n_shards = _route_segments(links, config)
    passages = _load_passages(documents, routes, config)
    doc_spans = aggregate(
        _find_duplicate_spans(passages, n_shards, config),
        ["doc_id"],
        spans="collect_set(struct(start, end))",
    )
    spans = materialize_frame(doc_spans, instead_of=[links, passages])
    rows = documents.where("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "struct(*) AS row"
    )
    result = rows.join(spans, "doc_id", "left").withColumn(
        "cut", remove_spans_udf(sanitise_text("row.text"), "spans")
    )
    return result.select("doc_id", "cut.*", "row")
