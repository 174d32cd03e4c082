"""Detect the license of each file in a corpus using only built-in Spark functions.

Legal notices, and the full text of license files, are matched against templates by cosine similarity of sparse
TF-IDF vectors of word unigrams and bigrams. A file that declares no license inherits one from the nearest license
file in its own or an ancestor directory.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    split,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from stormwarden.llm.corpus import sanitise_text, materialize_frame
from stormwarden.llm.license_templates import TEMPLATES
from stormwarden.operators.frames import aggregate, extend
from stormwarden.operators.joins import Lookup

# Patterns for license file names and for the keywords that locate a legal notice in lower-cased text.
LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying|copyright)([-_][^/.]*)?(\.(txt|md|rst|lesser))?$"
LEGAL_KEYWORD_PATTERN = "licen[cs]|copyright|rights reserved|permission|permitted|warrant|distribut|public domain|proprietary"

_WORD_PATTERN = r"\d+(?:\.\d+)*|\p{L}+"


def build_template_table(
    spark: SparkSession, templates: Mapping[str, Sequence[str]] = TEMPLATES
) -> DataFrame:
    """Build a DataFrame with the ``license`` and ``text`` of each template, including each license's SPDX tag."""
    rows = [
        struct(lit(spdx_id).alias("license"), lit(text).alias("text"))
        for spdx_id, template_texts in templates.items()
        for text in (f"SPDX-License-Identifier: {spdx_id}", *template_texts)
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*rows)))


def _term_frequencies(passages: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each ``term`` in each passage's ``text``."""
    words = passages.select(
        *keys, regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0).alias("words")
    )
    bigrams = "array_compact(transform(words, (word, place) -> word || ' ' || get(words, place + 1)))"
    terms = words.selectExpr(*keys, f"explode(concat(words, {bigrams})) AS term")
    return aggregate(terms, [*keys, "term"], tf="1 + ln(count(*))")


def _build_postings(templates: DataFrame) -> DataFrame:
    """Build an inverted index with each ``term``, its ``idf`` across licenses and its ``postings``.

    The postings hold the term's weight in each template's L2-normalised TF-IDF vector.
    """
    hashed_templates = templates.filter("license IS NOT NULL").selectExpr(
        "license", "xxhash64(text) AS wording", "text"
    )
    frequencies = materialize_frame(
        _term_frequencies(hashed_templates.distinct(), ["license", "wording"])
    )
    n_licenses = frequencies.select("license").distinct().count()
    idf = aggregate(
        frequencies, ["term"], idf=f"1 + ln({n_licenses} / count(DISTINCT license))"
    )
    norm = "sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY license, wording))"
    weights = extend(frequencies.join(idf, "term"), weight=f"tf * idf / {norm}")
    return aggregate(
        weights,
        ["term", "idf"],
        postings="collect_list(struct(license, wording, weight))",
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without re-evaluating ``value`` for each array element that ``func`` iterates over."""
    return transform(array(value), func)[0]


def _cluster_hits(hits: Column) -> Column:
    """Cluster sorted hit positions by the gaps between them, encoding each cluster as ``first << 32 | last``.

    Every observed gap is tried as the threshold, so clusters range from runs of adjacent hits to all hits together.
    """

    def cluster_by_gap(max_gap: Column) -> Column:
        starts = F.filter(
            hits, lambda hit, i: coalesce(hit - get(hits, i - 1) > max_gap, lit(True))
        )
        ends = F.filter(
            hits, lambda hit, i: coalesce(get(hits, i + 1) - hit > max_gap, lit(True))
        )
        return zip_with(
            starts, ends, lambda first, last: shiftleft(first.cast("bigint"), 32) + last
        )

    gaps = array_distinct(
        transform(hits, lambda hit, i: coalesce(hit - get(hits, i - 1), lit(1)))
    )
    return array_distinct(flatten(transform(gaps, cluster_by_gap)))


def _candidate_blocks(segments: Column, margins: Sequence[int]) -> Column:
    """Extract the contiguous text spanning each cluster of segments (lines or paragraphs) with legal keywords.

    Each cluster yields one block per margin, padded with that many segments on either side.
    """

    def extract_span(segments: Column, span: Column, margin: int) -> Column:
        first = greatest(shiftright(span, 32) - margin, lit(0))
        last = span % (1 << 32) + margin
        return array_join(
            F.slice(segments, (first + 1).cast("int"), (last - first + 1).cast("int")),
            " ",
        )

    def extract_blocks(segments: Column) -> Column:
        hits = array_compact(
            transform(
                segments,
                lambda segment, i: when(segment.rlike(LEGAL_KEYWORD_PATTERN), i),
            )
        )
        blocks = transform(
            _evaluate_once(hits, _cluster_hits),
            lambda span: array(
                *(extract_span(segments, span, margin) for margin in margins)
            ),
        )
        return flatten(blocks)

    return _evaluate_once(segments, extract_blocks)


def _candidate_passages(text: Column, is_license_file: Column) -> Column:
    """Extract candidate passages from lower-cased text: the contiguous blocks spanning its legal keywords.

    The first and last lines of a wrapped notice may lack keywords, so blocks are also extended to adjacent lines or
    whole paragraphs. License files are also matched in full and by paragraph, since a long license's name appears
    only in its title.
    """
    paragraphs = split(regexp_replace(text, r"\R", "\n"), r"\n[^\p{L}\p{N}]*\n")
    license_file_passages = when(
        is_license_file, array_prepend(split(text, r"\R\s*\R"), text)
    ).otherwise(array())
    candidates = concat(
        _candidate_blocks(split(text, r"\R"), margins=(0, 1)),
        _candidate_blocks(paragraphs, margins=(0,)),
        license_file_passages,
    )
    return array_distinct(
        F.filter(
            transform(candidates, lambda passage: trim(passage)),
            lambda passage: passage != "",
        )
    )


def detect_declared_licenses(
    files: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return ``doc_id``, ``license`` and ``similarity`` for files matching a template with at least ``min_similarity``.

    Terms absent from all templates get an IDF of 1. The most similar passage is used, with ties broken by license name.
    """
    lowercased = files.select(
        "doc_id", "is_license_file", lower(sanitise_text("text")).alias("text")
    )
    candidate_files = lowercased.filter(
        col("is_license_file") | col("text").rlike(LEGAL_KEYWORD_PATTERN)
    )
    exploded_passages = posexplode(
        _candidate_passages(col("text"), col("is_license_file"))
    ).alias("passage", "text")
    passages = (
        candidate_files.select("doc_id", exploded_passages)
        .repartition("doc_id")
        .dropDuplicates(["doc_id", "passage"])
    )
    terms = Lookup(_build_postings(templates), ["term"]).attach(
        _term_frequencies(passages, ["doc_id", "passage"])
    )
    tf_idf = "tf * coalesce(idf, 1)"
    weighted = extend(
        terms,
        own=f"{tf_idf} / sqrt(sum(pow({tf_idf}, 2)) OVER (PARTITION BY doc_id, passage))",
    )
    weight_pairs = weighted.selectExpr("doc_id", "passage", "own", "inline(postings)")
    similarities = aggregate(
        weight_pairs,
        ["doc_id", "passage", "license", "wording"],
        similarity="round(sum(own * weight), 9)",
    )
    matches = similarities.filter(f"similarity >= {min_similarity}")
    # Many open-source licenses also start with "All rights reserved", so use it only if no other license matches.
    best_matches = aggregate(
        matches,
        ["doc_id"],
        best="min(struct(license LIKE 'LicenseRef-%', -similarity AS gap, license))",
    )
    return best_matches.selectExpr("doc_id", "best.license", "-best.gap AS similarity")


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """For each ``directory`` with files, return ``n_files`` and the nearest recognised license file at or above it."""
    license_files = files.filter(
        "is_license_file AND license IS NOT NULL"
    ).withColumnRenamed("directory", "ancestor")
    directory_licenses = aggregate(
        license_files,
        ["ancestor"],
        above="min(struct(-similarity AS gap, license, path))",
    )
    directories = aggregate(
        files.filter("directory IS NOT NULL"), ["directory"], n_files="count(*)"
    )
    ancestors = (
        "transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth))"
    )
    directory_ancestors = directories.selectExpr(
        "*", f"explode({ancestors}) AS ancestor"
    )
    licensed_ancestors = Lookup(directory_licenses, ["ancestor"]).attach(
        directory_ancestors, "inner"
    )
    return aggregate(
        licensed_ancestors,
        ["directory", "n_files"],
        above="max_by(above, size(ancestor))",
    )


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.5
) -> DataFrame:
    """Detect the license of every row in ``files`` (``doc_id``, ``/``-separated ``path``, ``text``).

    The result has ``doc_id``, ``path``, ``license``, its cosine ``similarity``, and ``declared_in``, the path of the
    declaring file. ``origin`` is ``license_file``, ``notice``, ``inherited``, or ``none`` (with null license columns).
    Notices are detected anywhere in the text. A file without a path neither inherits nor propagates a license. If a
    directory has several license files, the most similar takes precedence; any that match no template are ignored.
    """
    templates = (
        build_template_table(files.sparkSession) if templates is None else templates
    )
    path_parts = "filter(split(path, '/'), part -> part NOT IN ('', '.'))"
    parsed_files = files.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"),
        "path",
        "text",
        expr(f"slice({path_parts}, 1, greatest(size({path_parts}) - 1, 0))").alias(
            "directory"
        ),
        coalesce(col("path").rlike(LICENSE_FILE_PATTERN), lit(False)).alias(
            "is_license_file"
        ),
    )
    declared = materialize_frame(
        parsed_files.drop("text").join(
            detect_declared_licenses(parsed_files, templates, min_similarity),
            "doc_id",
            "left",
        )
    )
    return (
        Lookup(_resolve_inherited_licenses(declared), ["directory"], size="n_files")
        .attach(declared)
        .selectExpr(
            "doc_id",
            "path",
            "coalesce(license, above.license) AS license",
            "coalesce(similarity, -above.gap) AS similarity",
            "CASE WHEN license IS NULL THEN if(above IS NULL, 'none', 'inherited')"
            " WHEN is_license_file THEN 'license_file' ELSE 'notice' END AS origin",
            "if(license IS NULL, above.path, path) AS declared_in",
        )
    )
