"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the corpus
directory containing any other tables it needs. All stages except the last return the ``documents`` schema; extra columns
are dropped, and empty input produces empty output. Each result is materialized before the next stage starts, so losing
an executor only reruns its tasks from the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.boilerplate import remove_boilerplate
from tierhouse.llm.jobs import (
    DOMAIN_WEIGHTS,
    default_tokenizer,
    train_domain_classifier,
)
from tierhouse.llm.language_id import UNDETERMINED, LanguageFilters
from tierhouse.llm.mixing import domain_tokens, fit_mixture
from tierhouse.llm.near_duplicates import drop_near_duplicates
from tierhouse.llm.tables import DOCUMENT_COLUMNS, keep_ids, read_table
from tierhouse.runtime.lineage import intermediate_tables, materialize

MIN_LANGUAGE_SCORE = 0.4
# Any dropped document has some probability of being clean, so the target of keeping all clean tokens is only approximate.
MIXING_TOLERANCE = 0.005


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on the labelled documents and drop documents that match no known language.

    Texts that are null or contain no letters are also dropped. A null ``lang`` is filled with the prediction. If no
    document is labelled, there is no training data and every text containing a letter is kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    filters = LanguageFilters.learn(docs)
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_known_language = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    identified_df = filters.identify(docs).filter(is_known_language)
    return identified_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, keeping each only in the first document that contains it.

    Documents whose text ends up null or blank are dropped, and ``n_chars`` is recomputed.
    """
    cleaned_df = remove_boilerplate(
        docs.select(*DOCUMENT_COLUMNS), spare_first=True
    ).filter(F.col("text").rlike(r"\S"))
    return cleaned_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles, keeping the smallest id per group.

    Output ids are unique and non-null. Texts without words never count as duplicates and are kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample low-quality and toxic documents to their target shares relative to all clean text, without upsampling.

    The domain classifier is trained on the labels in the corpus directory. Documents with a null id are dropped, and
    rows with the same id are kept or dropped together.
    """
    classified_df = materialize(
        train_domain_classifier(spark, sf_dir)
        .classify(docs.select("doc_id", "text"))
        .drop("text")
    )
    available_tokens = dict(
        zip(
            DOMAIN_WEIGHTS,
            domain_tokens(classified_df, len(DOMAIN_WEIGHTS)),
            strict=True,
        )
    )
    total_tokens = available_tokens["clean"] / DOMAIN_WEIGHTS["clean"]
    # A domain below its target share keeps all its tokens. Clean text is not downsampled to compensate.
    target_tokens = [
        min(available_tokens[domain], weight * total_tokens)
        for domain, weight in DOMAIN_WEIGHTS.items()
    ]
    mixture = fit_mixture(
        classified_df,
        target_tokens,
        sum(target_tokens),
        highest_rate=1,
        tolerance=MIXING_TOLERANCE,
    )
    return keep_ids(
        docs.select(*DOCUMENT_COLUMNS), "doc_id", mixture.sample(classified_df)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return doc_id, lang, source, token ``ids``, n_tokens and round_trips.

    ``round_trips`` is true if decoding reproduces the text. Null text is encoded as an empty string.
    """
    docs = docs.select("doc_id", "lang", "source", "text")
    encoded_df = default_tokenizer(spark).with_lexicon(docs).round_trip(docs)
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("mixing", mix_domains),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with intermediate_tables() as materialize_output:
            docs = materialize_output(stage(spark, docs, sf_dir))
    return docs
