"""Store a tokenized corpus as bit-packed files in ``doc_id`` order, with a document index."""

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludolake.frames import get_shuffle_partitions
from ludolake.llm import shared_files
from ludolake.llm.bit_packing import PackedReader, PackedWriter, bits_per_id
from ludolake.llm.corpus import deduplicate_texts_by_id
from ludolake.llm.tokens import SLICE_BYTES, broadcast_encoder
from ludolake.llm.words import iter_text_slices
from ludolake.storage.files import Location

_INDEX_SCHEMA = "doc_id long, file string, offset long, n_tokens long"
_IDS_PER_RUN = 2**19


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = 2**16,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids to a new directory at ``path``.

    Each shuffle partition writes one ``doc_id`` range to one file. A null or empty text encodes to
    just the end id, and a long text spans blocks. Rows with a null id are dropped, duplicate ids
    keep the greatest text, and other columns are ignored. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    ids_dir = (Location(spark, path) / "ids").qualified()
    encoder_broadcast = broadcast_encoder(spark, tokenizer_path, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        encoder = encoder_broadcast.value
        file_name = shared_files.generate_file_name(".bits")
        with shared_files.create(ids_dir, file_name) as sink:
            writer = PackedWriter(sink, bits_per_id(encoder.vocabulary_size), block_ids)
            for batch in iter_text_slices(chain([first_batch], batches), SLICE_BYTES):
                ids, offsets = encoder.encode(batch["text"])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "file": pa.repeat(file_name, len(batch)),
                        "offset": writer.count + offsets[:-1],
                        "n_tokens": offsets[1:] - offsets[:-1],
                    }
                )
                writer.append(ids)
            writer.finish()

    partitioned = deduplicate_texts_by_id(documents).repartitionByRange(
        get_shuffle_partitions(spark), "doc_id"
    )
    entries = partitioned.sortWithinPartitions("doc_id").mapInArrow(
        write_partition, _INDEX_SCHEMA
    )
    entries.write.parquet(f"{path}/index")


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``file``, ``offset`` within it, ``n_tokens`` and global ``start``."""
    entries = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    # The unpartitioned window is safe because it only processes one row per file.
    running_total = F.sum("ids").over(Window.orderBy("first_id"))
    file_starts = (
        entries.groupBy("file")
        .agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("ids"))
        .select("file", (running_total - F.col("ids")).alias("start"))
    )
    return entries.join(file_starts, "file").withColumn(
        "start", F.col("start") + F.col("offset")
    )


def read_tokens(entries: DataFrame, path: str) -> DataFrame:
    """Read the tokens for any rows of :func:`read_token_index`, loading only the blocks needed.

    Returns ``doc_id``, ``start`` and ``token_ids`` (little-endian unsigned 32-bit integers).
    """
    spark = entries.sparkSession
    ids_dir = (Location(spark, path) / "ids").qualified()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for (file_name, _), group in groupby(
            partition_entries, itemgetter("file", "run")
        ):
            with shared_files.open_seekable(ids_dir, file_name) as source:
                reader = PackedReader(source)
                records = [
                    {
                        "doc_id": entry["doc_id"],
                        "start": entry["start"],
                        "token_ids": reader.read(
                            entry["offset"], entry["n_tokens"]
                        ).tobytes(),
                    }
                    for entry in group
                ]
            yield pa.RecordBatch.from_pylist(records)

    return (
        entries.withColumn("run", F.floor(F.col("offset") / _IDS_PER_RUN))
        .repartition(get_shuffle_partitions(spark), "file", "run")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, "doc_id long, start long, token_ids binary")
    )
