"""Jobs that run each operator on a corpus folder: documents, labels, pages and embeddings as ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.ball_tree import exact_top_k
from tierhouse.llm.boilerplate import remove_boilerplate
from tierhouse.llm.domains import DomainClassifier
from tierhouse.llm.language_id import LanguageFilters
from tierhouse.llm.licenses import scan_licenses
from tierhouse.llm.mixing import fit_mixture
from tierhouse.llm.multi_index import approximate_top_k
from tierhouse.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tierhouse.llm.repeated_spans import remove_repeated_spans
from tierhouse.llm.tables import has_table, read_table
from tierhouse.llm.tokenization import Tokenizer
from tierhouse.llm.warc import read_archives, write_archives
from tierhouse.operators.keysets import flag_table_membership
from tierhouse.runtime.folders import create_scratch_folder
from tierhouse.runtime.lineage import materialize

# Target fraction of training tokens for each domain derived from the labels table.
DOMAIN_WEIGHTS = {"clean": 0.92, "low_quality": 0.05, "toxic": 0.03}
# A labelled document is assigned to the first domain whose condition it matches.
_DOMAIN_LABELS = {
    "toxic": "toxic = 1",
    "low_quality": "quality = 0",
    "clean": "quality = 1 AND toxic = 0",
}


def default_tokenizer(spark: SparkSession, folder: str | None = None) -> Tokenizer:
    """Load the byte-level tokenizer with 50,000 merges from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def train_domain_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Train a classifier on all documents whose labels map to a domain in :data:`DOMAIN_WEIGHTS`.

    If the corpus has no labels, every document is classified as clean.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    if not has_table(spark, data_dir, "labels"):
        return DomainClassifier.learn(
            documents.withColumn("domain", F.lit(None)), list(DOMAIN_WEIGHTS)
        )
    labels = read_table(spark, data_dir, "labels")
    ids_by_domain = {
        domain: labels.filter(condition).select("doc_id")
        for domain, condition in _DOMAIN_LABELS.items()
    }
    # Bit-packed labels can be broadcast for a much larger corpus, which avoids shuffling the text.
    flagged = flag_table_membership(documents, "doc_id", ids_by_domain)
    domain = F.coalesce(*[F.when(F.col(name), name) for name in ids_by_domain])
    return DomainClassifier.learn(
        flagged.withColumn("domain", domain), list(DOMAIN_WEIGHTS)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the ids and decoded text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokenized = default_tokenizer(spark).with_lexicon(documents).round_trip(documents)
    return tokenized.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the record metadata."""
    archive_dir = f"{create_scratch_folder(spark)}/archives"
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "segments",
        "problem",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document, if any."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn("licenses", F.array_join("licenses", ","))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their word bigrams, and identify the one to keep in each group."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=2, threshold=0.8),
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other vectors by quantized inner product for every vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_top_k(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5, scale=256
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of every vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return approximate_top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third from training to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    filters = LanguageFilters.learn(documents.filter(~F.col("held_out")))
    return filters.identify(documents.drop("lang")).drop("text")


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that match :data:`DOMAIN_WEIGHTS` while preserving the corpus size."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    classified = materialize(
        train_domain_classifier(spark, data_dir).classify(documents).drop("text")
    )
    rates = fit_mixture(classified, list(DOMAIN_WEIGHTS.values())).with_rates(
        classified
    )
    posteriors = [
        F.col("posteriors")[i].alias(f"p_{domain}")
        for i, domain in enumerate(DOMAIN_WEIGHTS)
    ]
    return rates.select("doc_id", "source", "n_tokens", *posteriors, "rate", "copies")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources from every document."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return remove_boilerplate(documents).select(
        "doc_id", "n_lines", "n_removed_lines", "text"
    )


def repeated_span_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings, returning removal counts and a digest of each remaining text."""
    cleaned = remove_repeated_spans(
        read_table(spark, data_dir, "documents"), length=100
    )
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


JOBS = (
    archived_pages,
    document_languages,
    document_licenses,
    texts_without_boilerplate,
    near_duplicate_groups,
    repeated_span_digests,
    mixing_rates,
    token_digests,
    exact_neighbours,
    approximate_neighbours,
)
