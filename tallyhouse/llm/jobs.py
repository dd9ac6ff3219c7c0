"""Jobs that run the operators on the ``documents``, ``labels`` and ``pages`` tables with production settings.

All jobs except ``leading_phrases`` return one row per input row. Large outputs, such as token ids, are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from tallyhouse.llm import corpus
from tallyhouse.llm.captures import read_capture_runs, merge_runs
from tallyhouse.llm.collocations import mine_collocations
from tallyhouse.llm.jaccard import cluster_by_jaccard
from tallyhouse.llm.language import identify_languages
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.manifest import (
    build_manifest,
    compute_root_from_proof,
    proof_digest,
    record_digest,
)
from tallyhouse.llm.mixing import cyclic_weights, mix_sources
from tallyhouse.llm.personal_data import PII_KINDS, find_personal_data
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.texts import count_words
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tallyhouse.llm.url_filters import filter_urls, create_rules_df
from tallyhouse.llm.warc import write_archives
from tallyhouse.sources.workspace import new_folder, materialize

TOXICITY_THRESHOLD = 0.3
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, with source weights cycling 1, 2, 3.

    No source is repeated more than three times.
    """
    docs = corpus.read(spark, data_dir, "documents")
    word_counts = materialize(
        docs.select("doc_id", "source", count_words(col("text")).alias("n_words")),
        "word-counts",
    )
    weights = cyclic_weights(word_counts, corpus.SOURCE_WEIGHTS)
    mixed = mix_sources(word_counts, weights, col("n_words"), keep=["doc_id", "source"])
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked, directly or transitively, by at least 80% Jaccard similarity on five-word shingles."""
    clusters = cluster_by_jaccard(
        corpus.repartition_small_input(corpus.read(spark, data_dir, "documents"))
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and list its toxic passages. A quarter of the labels is held out."""
    docs = corpus.read(spark, data_dir, "documents")
    labels = corpus.read(spark, data_dir, "labels")
    held_out = corpus.in_fold(2, of=4)
    scored = score_toxicity(
        corpus.repartition_small_input(docs),
        train_toxicity_model(docs, labels.filter(~held_out)),
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's unobfuscated PII spans by kind, and list all spans, including obfuscated ones."""
    detections = find_personal_data(
        corpus.repartition_small_input(corpus.read(spark, data_dir, "documents"))
    )
    plain_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detections.select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(plain_spans)).cast("bigint").alias("n_disguised"),
    )


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict the language of every document. A fifth of the documents is held out from training."""
    docs = corpus.read(spark, data_dir, "documents")
    predictions = identify_languages(
        corpus.repartition_small_input(docs),
        corpus.fit_corpus_language_model(docs, tokenizer_dir),
    )
    return predictions.select(
        "doc_id", corpus.is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and a keep/drop verdict per document. Documents have no URL, so ``source`` is the host."""
    return evaluate_quality(
        corpus.repartition_small_input(corpus.read(spark, data_dir, "documents")),
        col("source"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token ids and decoded text."""
    docs = corpus.repartition_small_input(corpus.read(spark, data_dir, "documents"))
    return corpus.tokenise_documents(docs, ["doc_id"], tokenizer_dir).drop("token_ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using its matching rule, falling back to the rules that match its aliases."""
    return filter_urls(
        corpus.read(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in the new ``folder``, read them back, and return their merged capture index."""
    folder = folder or new_folder(spark, "archives")
    write_archives(
        corpus.repartition_small_input(corpus.read(spark, data_dir, "pages")), folder
    )
    leading_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return merge_runs(read_capture_runs(spark, folder)).select(
        *leading_cols, "url_key", "captured_at", "shard", "position"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text and title of every page."""
    return extract_main_text(
        corpus.repartition_small_input(corpus.read(spark, data_dir, "pages"))
    )


def audit_copies(docs: DataFrame, copied_text: str) -> DataFrame:
    """Build the Merkle manifest and verify each document's proof with the ``copied_text`` column in place of its text."""
    copied_leaf = record_digest(
        [col(copied_text if name == "text" else name) for name in MANIFEST_FIELDS]
    )
    manifest = build_manifest(
        docs.withColumn("copy", copied_leaf), MANIFEST_FIELDS, keep=["doc_id", "copy"]
    )
    return manifest.select(
        *("doc_id", "leaf", "subroot", "root"),
        proof_digest(col("proof")).alias("proof_sha256"),
        compute_root_from_proof(col("copy"), col("proof")).alias("folded_root"),
    ).withColumn("verified", col("folded_root") == col("root"))


def leading_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations by cohesion, among two- to five-word phrases seen at least 100 times."""
    return mine_collocations(
        corpus.repartition_small_input(corpus.read(spark, data_dir, "documents"))
    )
