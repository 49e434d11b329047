"""Production settings shared by the queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.llm.corpus import in_fold
from ludolake.llm.quality_classifier import fit_quality_classifier
from ludolake.llm.retrieval_packing import PackingSettings, pack_by_retrieval
from ludolake.llm.tokens import default_tokenizer_path

MIN_QUALITY = 0.7


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB, unless the session already configures a limit.

    Executors and their idle Python workers retain the memory allocated for their largest batch.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, spark.conf.get(config_key, None) or "8m")


def has_held_out_label() -> Column:
    """Return a predicate for the 25% of labels held out from training for evaluation."""
    return in_fold(4, 2)


def fit_quality_score(documents: DataFrame, labels: DataFrame) -> Column:
    """Fit the classifier and return its score column. ``n_chars`` is the only metadata feature.

    Language and source are excluded so that no document is rejected because of its origin.
    """
    metadata_cols = [name for name in documents.columns if name == "n_chars"]
    model = fit_quality_classifier(
        documents, labels.filter(~has_held_out_label()), metadata_cols
    )
    return model.probability(documents)


def build_packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and add a checksum of each piece's token ids."""
    pieces = pack_by_retrieval(
        documents, default_tokenizer_path(), PackingSettings(end_id=1)
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))
