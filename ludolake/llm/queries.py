"""Queries that run each operator with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.llm.corpus import in_fold, read_table
from ludolake.llm.decontamination import scan_for_contamination
from ludolake.llm.language_id import fit_language_identifier
from ludolake.llm.language_model import fit_language_model
from ludolake.llm.licenses import scan_licenses
from ludolake.llm.line_frequency import evaluate_documents
from ludolake.llm.near_duplicates import SimilarityRule, find_near_duplicate_components
from ludolake.llm.recipe import (
    MIN_QUALITY,
    has_held_out_label,
    build_packed_pieces,
    fit_quality_score,
    configure_arrow_batch_size,
)
from ludolake.llm.token_store import read_tokens, read_token_index, write_token_store
from ludolake.llm.tokens import default_tokenizer_path
from ludolake.llm.warc_bundles import read_bundle_index, read_records, write_bundles
from ludolake.storage.scratch import Scratch


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return read_table(spark, sf_dir, "documents")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the corpus."""
    documents = _read_documents(spark, sf_dir)
    held_out = in_fold(5, 1)
    model = fit_language_model(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licenses that each document mentions or contains.

    The base columns cover license name matches only. ``labels`` also includes notices and license
    texts, and ``score`` is the fraction of the document that is license wording.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    name_matches = F.filter("matches", lambda match: match["kind"] == "name")
    return scan_licenses(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["start"]).alias("first_word"),
        F.array_max(name_matches["start"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.col("coverage").alias("score"),
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to seekable WARC bundles, read them back, and return each record's metadata."""
    path = Scratch(spark).uri
    write_bundles(read_table(spark, sf_dir, "pages"), path)
    records = read_records(read_bundle_index(spark, path), path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def retrieval_packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack lexically related documents into sequences and return the location of each piece."""
    pieces = build_packed_pieces(_read_documents(spark, sf_dir))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def token_store_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write documents as bit-packed token ids, read them back, and return offsets and checksums."""
    path = Scratch(spark).uri
    documents = _read_documents(spark, sf_dir)
    write_token_store(documents, path, default_tokenizer_path(), end_id=2)
    return read_tokens(read_token_index(spark, path), path).select(
        "doc_id",
        "start",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity and flag the one to keep in each component."""
    documents = _read_documents(spark, sf_dir)
    components = find_near_duplicate_components(
        documents, SimilarityRule(min_percent=85)
    )
    return components.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus from training."""
    documents = _read_documents(spark, sf_dir)
    held_out = in_fold(3, 1)
    model = fit_language_identifier(documents.filter(~held_out))
    return model.predict(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
        "runner_up",
        "ambiguous",
    )


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics, removed boilerplate counts, and filter results."""
    evaluated = evaluate_documents(_read_documents(spark, sf_dir))
    return evaluated.withColumn("removed_lines", F.size("removed_lines").cast("long"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matched items."""
    tables = (read_table(spark, sf_dir, name) for name in ("documents", "benchmark"))
    return scan_for_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the threshold."""
    documents = _read_documents(spark, sf_dir)
    score = fit_quality_score(documents, read_table(spark, sf_dir, "labels")).alias(
        "score"
    )
    scored = documents.select("doc_id", has_held_out_label().alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))
