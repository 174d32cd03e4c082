"""Pipeline that converts raw documents into packed training sequences.

Cheap filters run first, and each stage processes only the output of the previous one. Every stage is materialized as
Parquet in shared storage, so losing an executor requires recomputing at most part of one stage.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, length, when

from stormwarden.llm import decontamination, jobs, packing, simhash, substring_dedup
from stormwarden.llm.corpus import materialize_frame
from stormwarden.llm.language import LanguageProfiles

# Text in a known language scores well above this threshold; text in another script or without letters scores near 0.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages."""
    return LanguageProfiles.fit(docs).recognised(docs, MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (3-word shingles, linked by Hamming distance <= 3)."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=3, radius=3)
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 20 or more words that occurred earlier, and drop documents that lose all their words."""
    deduped_df = substring_dedup.deduplicate_substrings(docs)
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    # Avoid a filter: Spark would copy the removal expression into the predicate and evaluate it twice per text.
    output_rows = when(expr("n_removed = 0"), array("row")).when(
        expr("n_removed < n_words"), array(updated_row)
    )
    return deduped_df.select(inline(output_rows))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return decontamination.decontaminate(docs, jobs.read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the segments with their token ids."""
    return packing.pack(docs, jobs.load_training_encoder())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = jobs.read(spark, sf_dir, "documents")
    stale_dfs = []
    for _, stage in STAGES:
        docs = materialize_frame(stage(spark, docs, sf_dir), instead_of=stale_dfs)
        stale_dfs = [docs]
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its padded training sequences."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="DIR",
        help="folder of the tables documents and benchmark",
    )
    parser.add_argument(
        "--output", required=True, metavar="DIR", help="new folder for the sequences"
    )
    parser.add_argument(
        "--pad-id",
        type=int,
        default=0,
        metavar="ID",
        help="token that fills a sequence",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    packing.assemble_sequences(run(spark, args.data), args.pad_id).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
