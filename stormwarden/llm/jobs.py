"""Jobs that run the text operators on the tables in a data directory and return compact, auditable results.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``toxic``), ``benchmark``
(``item_id``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``). Jobs that train a model flag the documents
excluded from training as ``held_out``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, trim

from stormwarden.llm import decontamination, packing, simhash, substring_dedup
from stormwarden.llm.bit_slices import BitSlicedIndex, quantise_embeddings
from stormwarden.llm.deobfuscation import CharacterModel, Deobfuscator
from stormwarden.llm.encoding import Encoder, resolve_vocabulary_path
from stormwarden.llm.language import LanguageProfiles
from stormwarden.llm.lattice import read_pieces
from stormwarden.llm.likelihood import LanguageModel
from stormwarden.llm.token_store import TokenStore
from stormwarden.llm.toxicity import ToxicityModel
from stormwarden.sources.storage import new_scratch_path
from stormwarden.sources.tables import get_table_path

TOXICITY_THRESHOLD = 0.7
N_NEIGHBOURS = 5
QUERY_ID_STRIDE = 50


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the fold. Folds depend only on the id, so they are stable as the corpus grows."""
    return (crc32(col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def load_training_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the encoder used for packed training sequences."""
    return Encoder(
        resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir), end_id=2
    )


def score_document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log probability under subword lattice and word models trained on 80% of the corpus."""
    documents = read(spark, data_dir, "documents")
    held_out = in_fold(1, 5)
    vocabulary = read_pieces(
        resolve_vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    )
    scores = LanguageModel.fit(documents.filter(~held_out), vocabulary).score(documents)
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity after deobfuscation, using a model trained on two thirds of the labels."""
    documents = read(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    labels = read(spark, data_dir, "labels").filter(~held_out)
    scores = ToxicityModel.fit(
        documents, labels, Deobfuscator(CharacterModel.fit(documents))
    ).score(documents)
    return scores.select(
        "doc_id",
        held_out,
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20+ words, keeping the first occurrence, and count the words removed per document."""
    deduplicated = substring_dedup.deduplicate_substrings(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalised_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token training sequences and return each chunk's position and token id checksum."""
    chunks = packing.pack(
        read(spark, data_dir, "documents"), load_training_encoder(tokenizer_dir)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 50, find the top five other vectors by quantised inner product."""
    vectors = quantise_embeddings(read(spark, data_dir, "embeddings"))
    return BitSlicedIndex.build(vectors).search(
        vectors.filter(f"vec_id % {QUERY_ID_STRIDE} = 0"), N_NEIGHBOURS
    )


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    return decontamination.contamination_report(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component of near duplicates."""
    return simhash.near_duplicate_groups(read(spark, data_dir, "documents"))


def detect_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using rank-order profiles trained on 80% of the documents."""
    documents = read(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    predictions = LanguageProfiles.fit(documents.filter(~held_out)).identify(documents)
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def write_token_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids as Parquet (to scratch storage by default) and return checksums of the output."""
    encoder = Encoder(
        resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )
    return TokenStore.write(
        read(spark, data_dir, "documents"),
        encoder,
        output_dir or new_scratch_path(spark),
    ).checksums()
