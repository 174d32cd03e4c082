"""Score documents for toxicity after normalizing leetspeak, spacing and repetition.

A few abusive words make a document toxic regardless of its length. The deobfuscated text is therefore scored with a
noisy-OR over learned *cues* (words or word prefixes) rather than a sum, which the other words would dilute.
If the labels show that cues also occur in long non-toxic texts, the score is corrected for cue density.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc

from stormwarden.functions.sql import uniform
from stormwarden.llm.blocks import (
    WordSpans,
    blocks,
    lengths_to_offsets,
    offsets_to_run_ids,
    to_binary_array,
    concat_ranges,
)
from stormwarden.llm.corpus import (
    map_text,
    broadcast_value,
    materialize_frame,
    select_texts,
)
from stormwarden.llm.deobfuscation import RESTORE_BYTES, Deobfuscator
from stormwarden.operators.frames import aggregate, extend

PREFIX_LENGTHS = (4, 5, 6)
# A prefix with this marker matches only texts that contain at least two distinct words with that prefix.
_FAMILY_MARKER = "+"

# Lower bound of the Wilson score interval (z = 2) for the toxic fraction of the distinct texts containing a cue.
_CONFIDENCE_LOWER_BOUND = (
    "(toxic + 2 - 2 * sqrt(toxic * clean / (toxic + clean) + 1)) / (toxic + clean + 4)"
)
_EVIDENCE_SCHEMA = "cues array<string>, log_odds double, log_density double"
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class CueLearningConfig:
    """Limits and thresholds for learning cues."""

    # Maximum number of labelled training rows. Larger inputs are sampled by a hash of the id.
    max_examples: int = 100_000
    min_strength: float = 0.6


def _extract_features(terms: pa.Array) -> pa.Array:
    """Concatenate the space-terminated words, their prefixes (null if too short), and the family-marked prefixes."""
    slices = pa.concat_arrays(
        [pc.utf8_slice_codeunits(terms, 0, length) for length in PREFIX_LENGTHS]
    )
    prefixes = pc.if_else(pc.ends_with(slices, " "), None, slices)
    return pa.concat_arrays(
        [terms, prefixes, pc.binary_join_element_wise(prefixes, "", _FAMILY_MARKER)]
    )


class _FeatureOccurrences(NamedTuple):
    """Sparse feature counts: feature ``features[found[i]]`` matches ``hits[i]`` words in text ``owners[i]``."""

    owners: np.ndarray
    found: np.ndarray
    hits: np.ndarray
    features: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, cues: pa.Array | None = None) -> _FeatureOccurrences:
        """Count occurrences of ``cues`` in deobfuscated texts, or of all features if ``cues`` is None."""
        words = WordSpans.of(texts)
        (vocabulary, codes), text_ids = words.distinct(), offsets_to_run_ids(
            words.offsets
        )
        terms = pc.binary_join_element_wise(vocabulary, "", " ")
        if cues is not None:
            stems = (
                pc.utf8_slice_codeunits(column, 0, min(PREFIX_LENGTHS))
                for column in (terms, cues)
            )
            may_match = pc.is_in(*stems).to_numpy(zero_copy_only=False)
            rows = np.flatnonzero(may_match[codes])
            terms, text_ids, codes = (
                terms.filter(may_match),
                text_ids[rows],
                lengths_to_offsets(may_match)[codes[rows]],
            )
        features = _extract_features(terms)
        cues = features.unique().drop_null() if cues is None else cues
        cues_by_word = (
            pc.index_in(features, cues)
            .fill_null(-1)
            .to_numpy()
            .reshape(1 + 2 * len(PREFIX_LENGTHS), -1)
        )

        stride = max(len(cues), len(terms), 1)
        text_word_ids, text_word_keys = pd.factorize(text_ids * stride + codes)
        text_ids, codes = np.divmod(text_word_keys, stride)
        kinds, columns = np.nonzero(cues_by_word[:, codes] >= 0)
        pair_ids, pair_keys = pd.factorize(
            text_ids[columns] * stride + cues_by_word[kinds, codes[columns]]
        )
        text_ids, cue_ids = np.divmod(pair_keys, stride)
        mask = (
            np.bincount(pair_ids)
            > pc.ends_with(cues, _FAMILY_MARKER).to_numpy(zero_copy_only=False)[cue_ids]
        )
        return cls(
            text_ids[mask],
            cue_ids[mask],
            np.bincount(pair_ids, np.bincount(text_word_ids)[columns])[mask],
            cues,
        )


def _candidates(
    examples: DataFrame, toxic_keys: np.ndarray, min_strength: float
) -> DataFrame:
    """Return the features that meet ``min_strength``, ordered by descending confidence.

    The columns are ``cue``, ``strength``, ``clean_rows`` and ``holders``. Strength counts every labelled row, but
    confidence counts each distinct text once, so duplicates cannot rank a text's ordinary words above its real cue.
    ``holders`` lists the toxic examples containing the cue, as packed indices into the sorted ``toxic_keys``.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            text_ids, feature_ids, _, features = _FeatureOccurrences.of(block["text"])
            is_toxic, weights = (
                block[name].to_numpy(zero_copy_only=False)[text_ids]
                for name in ("toxic", "copies")
            )
            counts = {}
            for label, mask in (("toxic", is_toxic), ("clean", ~is_toxic)):
                counts[label] = np.bincount(feature_ids[mask], minlength=len(features))
                counts[f"{label}_rows"] = np.bincount(
                    feature_ids[mask], weights[mask], len(features)
                ).astype(np.int64)
            yield pa.record_batch({"cue": features, **counts}).filter(
                counts["toxic"] + counts["clean"] > 0
            )

    def build_inverted_index(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            text_ids, feature_ids, _, features = _FeatureOccurrences.of(block["text"])
            example_ids = np.searchsorted(toxic_keys, block["key"].to_numpy()).astype(
                np.int32
            )
            counts = np.bincount(feature_ids, minlength=len(features))
            postings = to_binary_array(
                example_ids[text_ids[np.argsort(feature_ids)]],
                lengths_to_offsets(counts),
            )
            yield pa.record_batch({"cue": features, "holders": postings}).filter(
                counts > 0
            )

    count_cols = ("toxic", "toxic_rows", "clean", "clean_rows")
    by_block = examples.mapInArrow(
        count_features,
        "cue string, " + ", ".join(f"{name} bigint" for name in count_cols),
    )
    counts = aggregate(
        by_block, ["cue"], **{name: f"sum({name})" for name in count_cols}
    )
    scored = extend(
        counts,
        strength="toxic_rows / (toxic_rows + clean_rows + 1)",
        confidence=_CONFIDENCE_LOWER_BOUND,
    )
    inverted_index = examples.where("toxic").mapInArrow(
        build_inverted_index, "cue string, holders binary"
    )
    strong_cues = scored.where(f"strength >= {min_strength}").join(
        inverted_index.hint("merge"), "cue"
    )
    grouped = aggregate(
        strong_cues,
        ["cue", "confidence", "strength", "clean_rows"],
        holders="collect_list(holders)",
    )
    ranked = materialize_frame(grouped).orderBy(
        desc("confidence"), F.length("cue").desc(), "cue"
    )
    return ranked.select("cue", "strength", "clean_rows", "holders")


def _prune_redundant_cues(
    candidates: Iterable[Row], weights: np.ndarray, min_strength: float
) -> dict[str, float]:
    """Greedily select non-redundant cues and return them with their strengths.

    A candidate must still meet ``min_strength`` after excluding the toxic rows covered by any single selected cue.
    This drops the ordinary words of a heavily duplicated toxic document, which only co-occur with its real cue.
    Only selected cues are tracked: those of toxic example ``e`` have the ids ``cue_ids[offsets[e]:offsets[e + 1]]``.
    """
    selected = {}
    cue_ids = np.empty(0, np.int32)
    offsets = np.zeros(len(weights) + 1, np.int64)
    for cue, strength, clean_rows, chunks in candidates:
        postings = np.frombuffer(b"".join(chunks), np.int32)
        starts = offsets[postings]
        counts = offsets[postings + 1] - offsets[postings]
        overlap = np.bincount(
            cue_ids[concat_ranges(starts, counts)], np.repeat(weights[postings], counts)
        ).max(initial=0)
        uncovered_rows = weights[postings].sum() - overlap
        if uncovered_rows / (uncovered_rows + clean_rows + 1) >= min_strength:
            cue_ids = np.insert(cue_ids, starts, len(selected))
            offsets += lengths_to_offsets(np.bincount(postings, minlength=len(weights)))
            selected[cue] = strength
    return selected


def _compute_evidence(
    texts: pa.Array, cues: pa.Array, strengths: np.ndarray
) -> pa.StructArray:
    """Return each deobfuscated text's ``cues`` in rank order, noisy-OR ``log_odds`` and per-word ``log_density``."""
    text_ids, cue_ids, hits, _ = _FeatureOccurrences.of(texts, cues)
    n_hits = np.bincount(text_ids, hits, len(texts))
    order = np.lexsort((cue_ids, text_ids))
    text_ids = text_ids[order]
    cue_ids = cue_ids[order]
    offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1)).astype(np.int32)
    log_prob_clean = np.minimum(
        np.bincount(text_ids, np.log1p(-strengths[cue_ids]), len(texts)), -1e-9
    )
    n_words = pc.count_substring(texts, " ").to_numpy() + 1
    return pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(offsets, pc.ascii_rtrim(cues.take(cue_ids), " ")),
            np.log(-np.expm1(log_prob_clean)) - log_prob_clean,
            np.log(np.maximum(n_hits, 1) / n_words),
        ],
        ["cues", "log_odds", "log_density"],
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_density_correction(
    toxic: np.ndarray, log_odds: np.ndarray, log_density: np.ndarray
) -> tuple[float, float]:
    """Fit a ridge logistic regression on log density with ``log_odds`` as the offset; return (intercept, slope)."""
    mean_log_density = log_density.sum() / max(len(toxic), 1)
    design = np.column_stack([np.ones(len(toxic)), log_density - mean_log_density])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(log_odds + design @ coefs)
        hessian = (design.T * probs * (1 - probs)) @ design + np.eye(2)
        coefs += np.linalg.solve(hessian, (toxic - probs) @ design - coefs).clip(
            -0.5, 0.5
        )
    return float(coefs[0] - coefs[1] * mean_log_density), float(coefs[1])


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with per-cue toxicity probabilities, a base rate for cue-free texts and a density correction."""

    deobfuscator: Deobfuscator
    cues: pa.Array
    strengths: np.ndarray
    base_rate: float
    density_correction: tuple[float, float]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        deobfuscator: Deobfuscator,
        config: CueLearningConfig = CueLearningConfig(),
    ) -> ToxicityModel:
        """Fit the model on the documents listed in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

        Null labels are ignored and conflicting labels resolve to 1. No cues are learned without toxic examples.
        Rows are deduplicated by label and deobfuscated text for the base rate and the density correction.
        """
        valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        doc_labels = aggregate(valid_labels, ["doc_id"], toxic="max(int(toxic)) = 1")
        # Downsample first so that the limit only has to collect a small number of rows.
        hashed = extend(doc_labels, place=f"{uniform('doc_id')} * {doc_labels.count()}")
        sampled = (
            hashed.where(f"place < {2 * config.max_examples}")
            .orderBy("place")
            .limit(config.max_examples)
        )
        labelled = select_texts(documents).join(broadcast(sampled), "doc_id")
        restored = labelled.select("toxic", deobfuscator.restored("text").alias("text"))
        examples = materialize_frame(
            extend(
                aggregate(restored, ["toxic", "text"], copies="count(*)"),
                key="xxhash64(text)",
            )
        )
        toxic_examples = (
            examples.where("toxic").select("key", "copies").toArrow().sort_by("key")
        )
        keys, weights = (column.to_numpy() for column in toxic_examples.columns)
        candidates = _candidates(examples, keys, config.min_strength)
        selected = _prune_redundant_cues(
            candidates.toLocalIterator(), weights, config.min_strength
        )
        cues = pa.array(list(selected), pa.string())
        strengths = np.array(list(selected.values()))

        evidence = map_text(
            "text",
            _EVIDENCE_SCHEMA,
            lambda block: _compute_evidence(block, cues, strengths),
        )
        scored = examples.select("toxic", evidence.alias("found")).selectExpr(
            "size(found.cues) > 0", "toxic", "found.log_odds", "found.log_density"
        )
        has_cues, toxic, *predictors = (
            column.to_numpy() for column in scored.toArrow().columns
        )
        base_rate = (toxic[~has_cues].sum() + 0.5) / ((~has_cues).sum() + 1)
        correction = _fit_density_correction(
            *(column[has_cues] for column in (toxic, *predictors))
        )
        return cls(deobfuscator, cues, strengths, float(base_rate), correction)

    def score_block(self, block: pa.Array) -> pa.Array:
        """Return the ``score`` of each text in a block and its matched ``cues`` in rank order."""
        cues, log_odds, density = _compute_evidence(
            self.deobfuscator.restore_block(block), self.cues, self.strengths
        ).flatten()
        intercept, slope = self.density_correction
        probs = _sigmoid(log_odds.to_numpy() + intercept + slope * density.to_numpy())
        scores = np.where(
            cues.value_lengths().to_numpy() > 0,
            np.maximum(probs, self.base_rate),
            self.base_rate,
        )
        return pa.StructArray.from_arrays([scores, cues], ["score", "cues"])

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, a ``score`` from 0 to 1 and the ``cues`` found in its deobfuscated text.

        Texts without cues, including empty texts, receive the base rate.
        """
        broadcast_model = broadcast_value(self)
        schema = "score double, cues array<string>"
        prediction = map_text(
            "text",
            schema,
            lambda block: broadcast_model.value.score_block(block),
            RESTORE_BYTES,
        )
        return (
            select_texts(documents)
            .select("doc_id", prediction.alias("found"))
            .select("doc_id", "found.*")
        )
