"""Queries that run the operators with production settings on a folder of ``<name>.parquet`` tables.

Each query flattens its operator's output into columns that are easy to store and compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import files
from tickerloom.llm.chat import render_conversations
from tickerloom.llm.class_model import fit_class_model, score_documents
from tickerloom.llm.decontamination import find_contamination
from tickerloom.llm.language import fit_languages, identify_languages
from tickerloom.llm.mixing import Mix, mix_sources, round_robin_weights
from tickerloom.llm.pii import detect_pii, fit_detector
from tickerloom.llm.pii_candidates import PII_KINDS
from tickerloom.llm.pii_examples import generate_synthetic_examples
from tickerloom.llm.quality import evaluate_quality
from tickerloom.llm.repeats import remove_repeats
from tickerloom.llm.rows import text_bytes
from tickerloom.llm.sharding import write_shards
from tickerloom.llm.simhash import near_duplicate_groups
from tickerloom.workspace import generate_folder_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SHARDS = 8


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def build_standard_mix(docs: DataFrame) -> Mix:
    """Mix sources with a 150% word budget, round-robin weights 3, 1, 2 and at most two epochs."""
    return mix_sources(docs, round_robin_weights(3, 1, 2), budget=1.5, max_epochs=2)


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold; null ids are always held out."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % n_folds == fold, F.lit(True))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return (
        evaluate_quality(read_corpus(spark, data_dir), measures=measures)
        .select("doc_id", "quality.*")
        .withColumn(
            "base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
        )
        .select("doc_id", *measures, "base_failed", "kept")
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations with their loss masks, excluding snapshots of longer conversations."""
    rendered = render_conversations(read_corpus(spark, data_dir, "conversations"))
    spans_sql = (
        "array_join(transform(trained_spans, s -> concat(s.start, ':', s.end)), ',')"
    )
    return rendered.withColumn("trained_spans", F.expr(spans_sql))


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-based language model on a 90% training split and score all documents."""
    docs = read_corpus(spark, data_dir)
    model = fit_class_model(docs, training=~_is_held_out(10, 0))
    return score_documents(docs, model).select(
        "doc_id",
        _is_held_out(10, 0).alias("held_out"),
        *("n_tokens", "n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        *("score", "perplexity"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to eight shuffled shards and return a manifest of their contents."""
    shards = write_shards(
        read_corpus(spark, data_dir), generate_folder_path(spark, "shards"), SHARDS
    )
    return shards.select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by SimHash of four-word shingles, within a Hamming distance of 4."""
    groups = near_duplicate_groups(
        read_corpus(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeats of 400 bytes or more and summarize the result for each document."""
    return remove_repeats(read_corpus(spark, data_dir), min_length=400).selectExpr(
        *("doc_id", "n_bytes"),
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _span_list_sql(spans: str) -> str:
    """Build SQL for a comma-separated list of ``kind:start:end``, sorted by kind and then start."""
    rank = f"find_in_set(s.kind, '{','.join(PII_KINDS)}')"
    fields = "s.start AS start, s.end AS end, s.kind AS kind"
    ranked = f"transform({spans}, s -> struct({rank}, {fields}))"
    labels = f"transform(sort_array({ranked}), s -> concat(s.kind, ':', s.start, ':', s.end))"
    return f"array_join({labels}, ',')"


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document and count those detected by format alone."""
    pii_df = detect_pii(
        read_corpus(spark, data_dir), fit_detector(generate_synthetic_examples(spark))
    )
    format_matches = "filter(pii, s -> NOT s.learned)"
    counts = [
        f"bigint(size(filter({format_matches}, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in ("email", "ip", "card", "phone")
    ]
    digest = f"sha2({_span_list_sql(format_matches)}, 256) AS base_sha256"
    return pii_df.selectExpr(
        "doc_id", *counts, digest, f"{_span_list_sql('pii')} AS spans"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to their targets and count the words sampled from each document."""
    return build_standard_mix(read_corpus(spark, data_dir)).usage()


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the language classifier on a 75% training split and predict on all documents."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", _is_held_out(4, 2))
    model = fit_languages(docs.filter("NOT held_out"))
    return identify_languages(docs, model).selectExpr(
        "doc_id", "held_out", "language.label AS lang_pred", "language.score AS score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by word 10-grams from the benchmark."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(read_corpus(spark, data_dir), benchmark).selectExpr(
        *("doc_id", "n_words", "n_hit"),
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
