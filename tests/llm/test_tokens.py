"""Test encoding, sequence packing and the token store against full-text tokenization."""

import functools
import itertools
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from stormwarden.llm import encoding, jobs
from stormwarden.llm.encoding import Encoder, resolve_vocabulary_path
from stormwarden.llm.packing import (
    PackingConfig,
    find_optimal_cuts,
    pack,
    assemble_sequences,
)
from stormwarden.llm.token_store import StorageLayout, TokenStore
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"


@functools.cache
def plain_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_vocabulary_path(name))


def encode_full_texts(
    name: str, texts: dict[int, str | None], end_id: int
) -> dict[int, list[int]]:
    tokenizer = plain_tokenizer(name)
    return {
        doc_id: [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            end_id,
        ]
        for doc_id in sorted(texts)
    }


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def assert_packed_in_order(pieces, doc_sizes, capacity):
    """Assert that pieces are contiguous, fit within ``capacity`` per sequence and cover every token in order.

    ``doc_sizes`` is an ordered list of ``(doc_id, token_count)`` pairs.
    """
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    for _, sequence in itertools.groupby(pieces, key=lambda piece: piece.sequence_id):
        n_tokens = 0
        for piece in sequence:
            assert piece.offset == n_tokens and piece.length > 0
            n_tokens += piece.length
        assert n_tokens <= capacity
    positions = [
        (piece.doc_id, piece.doc_tokens, piece.start + i)
        for piece in pieces
        for i in range(piece.length)
    ]
    assert positions == [
        (doc_id, size, position)
        for doc_id, size in doc_sizes
        for position in range(size)
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(encoding, "_MOST_WORDS", 50)
    rng = random.Random(1)
    fragments = [
        *"ab Z \n\t.,!'1é\u0301\xa0\u2003\u3000\x85\x1c\x01\x02Σ—",
        "'s",
        "  ",
        "<|endoftext|>",
    ]
    encoder = Encoder(resolve_vocabulary_path(name), end_id=7)
    for _ in range(30):
        texts = {
            doc_id: "".join(rng.choices(fragments, k=rng.randint(0, 25)))
            for doc_id in range(60)
        }
        encoded = encoder.encode(pa.array(texts.values()))
        ids_per_text = [
            ids.tolist() for ids in np.split(encoded.ids, encoded.offsets[1:-1])
        ]
        assert ids_per_text == [*encode_full_texts(name, texts, 7).values()]


def test_encoder_detects_sentence_boundaries():
    encoded = Encoder(resolve_vocabulary_path(WORD_LEVEL), 2).encode(
        pa.array(["one two. three\nfour", "five! six"])
    )
    assert encoded.offsets.tolist() == [0, 6, 10]
    assert encoded.sentence_ends.tolist() == [3, 4, 8]


def test_encoder_rejects_context_dependent_tokenizer(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(BYTE_LEVEL))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="independently"):
        Encoder(str(tmp_path / "prefixed.json"), 0)


def test_optimal_cuts_match_brute_force_minimum_cost():
    rng = random.Random(2)
    for _ in range(200):
        positions = [
            0,
            *itertools.accumulate(rng.choices(range(1, 9), k=rng.randint(1, 9))),
        ]
        penalties = {position: rng.choice([0, 2, 15]) for position in positions}

        def compute_cost(cuts):
            return sum(
                12 - (b - a) + penalties[b] if b - a <= 12 else np.inf
                for a, b in itertools.pairwise(cuts)
            )

        candidates = (
            c
            for size in range(len(positions))
            for c in itertools.combinations(positions[1:-1], size)
        )
        optimal_cuts = find_optimal_cuts(positions, list(penalties.values()), 12)
        assert (optimal_cuts[0], optimal_cuts[-1]) == (0, positions[-1])
        assert compute_cost(optimal_cuts) == min(
            compute_cost([0, *inner_cuts, positions[-1]]) for inner_cuts in candidates
        )


def test_packing_prefers_document_then_sentence_boundaries(spark):
    texts = {1: "a b c. d e", 2: "f g h i. j k l m. n o p"}
    pieces_df = pack(
        make_corpus_df(spark, texts.items()),
        jobs.load_training_encoder(),
        PackingConfig(sequence_length=10),
    )
    assert sorted(
        pieces_df.select("sequence_id", "doc_id", "start", "length").collect()
    ) == [
        (0, 1, 0, 7),
        (1, 2, 0, 10),
        (2, 2, 10, 4),
    ]


def test_packing_preserves_all_tokens_for_edge_case_inputs(odd, nothing):
    config = PackingConfig(sequence_length=48, shard_bytes=100)
    expected = encode_full_texts(WORD_LEVEL, EDGE_CASE_TEXTS, 2)
    pieces_df = pack(odd, jobs.load_training_encoder(), config)
    doc_ids = sorted([*expected, 3])
    assert_packed_in_order(
        pieces_df.collect(), [(doc_id, len(expected[doc_id])) for doc_id in doc_ids], 48
    )
    token_stream = []
    for row in sorted(assemble_sequences(pieces_df, 99, config).collect()):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        n_tokens = len(ids) - row.padding
        assert len(ids) == (n_tokens if n_tokens.bit_count() == 1 else 48) and set(
            ids[n_tokens:]
        ) <= {99}
        token_stream += ids[:n_tokens]
    assert token_stream == [token for doc_id in doc_ids for token in expected[doc_id]]
    assert pack(nothing, jobs.load_training_encoder()).count() == 0


def test_packing_does_not_depend_on_partitions(sample):
    encoder = jobs.load_training_encoder()
    config = PackingConfig(shard_bytes=1 << 19)
    original, repartitioned = (
        sorted(pack(df, encoder, config).collect())
        for df in (sample, sample.repartition(7))
    )
    assert original == repartitioned


def test_packing_job_keeps_padding_below_two_percent(spark, small_data, sample_texts):
    pieces = jobs.pack_documents(spark, small_data).collect()
    expected = encode_full_texts(WORD_LEVEL, sample_texts, 2)
    assert_packed_in_order(
        pieces, [(doc_id, len(ids)) for doc_id, ids in expected.items()], 4096
    )
    assert all(
        p.ids_crc32 == checksum(expected[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    assert sum(piece.length for piece in pieces) > 0.98 * 4096 * len(
        {piece.sequence_id for piece in pieces}
    )


@pytest.mark.parametrize(
    ("kind", "used"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_files_use_configured_layout(
    sample, sample_texts, tmp_path, kind, used
):
    layout = StorageLayout(
        kind, shard_bytes=1 << 20, row_group_bytes=1 << 17, page_bytes=1 << 14
    )
    TokenStore.write(
        sample, Encoder(resolve_vocabulary_path(BYTE_LEVEL), 0), str(tmp_path), layout
    )
    paths = sorted(Path(tmp_path, "tokens").glob("*.parquet"))
    rows = [row for path in paths for row in pq.read_table(path).to_pylist()]
    assert [(row["doc_id"], row["token_ids"]) for row in rows] == [
        *encode_full_texts(BYTE_LEVEL, sample_texts, 0).items()
    ]
    footer = pq.read_metadata(paths[0])
    assert len(paths) == 3 and footer.num_row_groups > 2
    doc_id_column = footer.row_group(0).column(1)
    token_ids_column = footer.row_group(0).column(4)
    assert (
        used in token_ids_column.encodings
        and "DELTA_BINARY_PACKED" in doc_id_column.encodings
    )
    assert doc_id_column.has_column_index and token_ids_column.has_offset_index


def test_range_reads_and_predicate_pushdown_on_edge_case_inputs(odd, tmp_path):
    store = TokenStore.write(
        odd,
        Encoder(resolve_vocabulary_path(BYTE_LEVEL), 0),
        str(tmp_path),
        StorageLayout(shard_bytes=100),
    )
    expected = encode_full_texts(BYTE_LEVEL, EDGE_CASE_TEXTS, 0)
    token_stream = [
        token for doc_id in sorted([*expected, 3]) for token in expected[doc_id]
    ]
    for start, stop in [
        (0, len(token_stream)),
        (2, 3),
        (20, 5000),
        (len(token_stream) - 9, 10**9),
        (10**9, 10**9 + 1),
        (7, 7),
    ]:
        rows = store.token_range(start, stop).orderBy("start").collect()
        assert [token for row in rows for token in row.token_ids] == token_stream[
            start:stop
        ]
    plan = (
        store.metadata()
        .filter("doc_id = 5")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "token_ids" not in plan and "EqualTo(doc_id,5)" in plan


def test_empty_token_store_returns_no_rows(nothing, tmp_path):
    store = TokenStore.write(
        nothing, Encoder(resolve_vocabulary_path(BYTE_LEVEL), 0), str(tmp_path)
    )
    assert store.checksums().count() == store.token_range(0, 10).count() == 0


def test_token_store_job_round_trips_all_documents(spark, small_data, sample_texts):
    expected = encode_full_texts(BYTE_LEVEL, sample_texts, 0)
    offsets = itertools.accumulate(map(len, expected.values()), initial=0)
    expected_rows = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(expected.items(), offsets)
    ]
    assert sorted(jobs.write_token_store(spark, small_data).collect()) == expected_rows
