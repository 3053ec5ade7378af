"""Jobs that apply each text operator to the full ``documents`` table and return one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from fitloom.llm import bpe
from fitloom.llm.decontamination import flag_contaminated
from fitloom.llm.exact_dedup import find_exact_duplicates
from fitloom.llm.language_id import fit_languages, identify_languages
from fitloom.llm.minhash import MinHash
from fitloom.llm.near_dedup import find_near_duplicates
from fitloom.llm.secret_scan import SECRET_KINDS, RANDOM, find_secrets
from fitloom.llm.surrogates import replace_personal_data
from fitloom.llm.tables import held_out, load_vocabulary, read_text_table
from fitloom.llm.token_counts import count_tokens
from fitloom.llm.toxicity import fit_toxicity, score_toxicity
from fitloom.session import repartition_if_small

SURROGATE_KEY_SETTING = "spark.fitloom.surrogates.secret"
PUBLIC_DEMO_KEY = "for trials only"


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and select one survivor per group."""
    return find_exact_duplicates(read_text_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    context: int = 2048,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the model's ``context`` length."""
    counts = count_tokens(_read_documents(spark, data_dir), load_vocabulary(tokenizer))
    return counts.withColumn("over_limit", col("n_tokens") > context)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests for comparison with another tokenizer's output."""
    return bpe.encode(
        _read_documents(spark, data_dir), load_vocabulary(tokenizer), round_trip=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels outside the 20% holdout set, and score every document."""
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity(
        docs, read_text_table(spark, data_dir, "labels").where(~held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out(), "score", "predicted"
    )


def near_dedup(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """Group near-duplicate documents by five-word shingle similarity, and select one survivor per group."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), MinHash(percent)
    ).drop("text_hash")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on documents outside the 20% holdout set, and label every document and its spans."""
    docs = _read_documents(spark, data_dir)
    predictions = identify_languages(docs, fit_languages(docs.where(~held_out())))
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "spans")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count secrets of known formats per document, and list their spans and those of any random-looking tokens."""

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("findings", lambda finding: finding.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return array_join(spans, ",")

    return find_secrets(read_text_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_findings(kind) for kind in SECRET_KINDS if kind != RANDOM),
        sha2(
            format_spans(F.filter("findings", lambda finding: finding.kind != RANDOM)),
            256,
        ).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a passage from ``benchmark``, and report the longest overlap for each."""
    return flag_contaminated(
        _read_documents(spark, data_dir), read_text_table(spark, data_dir, "benchmark")
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace names, addresses and numbers in every document with surrogate values.

    The key is read from the session config ``spark.fitloom.surrogates.secret``. If it is unset, a public demo key is
    used, which lets anyone test guesses of the original values.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, PUBLIC_DEMO_KEY)
    return replace_personal_data(read_text_table(spark, data_dir, "documents"), key)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_text_table(spark, data_dir, "documents"), "doc_id")
