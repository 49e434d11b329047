"""Find license names, notices and texts in documents using word-level template matching."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ludolake.llm.license_templates import LICENSE_TEMPLATES, Template
from ludolake.llm.template_automaton import TemplateAutomaton
from ludolake.llm.words import (
    NOT_PUNCTUATION,
    TokenizedTexts,
    segment_sums,
    iter_text_slices,
)

_SCAN_SCHEMA = (
    "doc_id long, n_words long, "
    "matches array<struct<label: string, kind: string, start: long, end: long>>, coverage double"
)


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = LICENSE_TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches`` and ``coverage`` (the fraction of words matched).

    A match has its template's ``label`` and ``kind``, and spans the zero-based word range
    ``[start, end)``. Matches nested within another match of the same template are dropped.

    Texts of any length are scanned in full, without a shuffle. Each input row produces one output
    row, including duplicates and null ids. A null or empty text has no words or matches and a
    coverage of 0. Other columns are ignored.
    """
    automaton = TemplateAutomaton([template.markup for template in templates])
    metadata = [(template.label, template.kind) for template in templates]
    schema = to_arrow_schema(StructType.fromDDL(_SCAN_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_text_slices(batches, 2**21):
            words = TokenizedTexts(rows["text"], NOT_PUNCTUATION)
            matches = [[] for _ in range(len(rows))]
            covered = np.zeros(len(words.starts), bool)
            for template_id, start, end in _drop_nested_matches(automaton.find(words)):
                row = np.searchsorted(words.offsets, start, "right") - 1
                row_offset = words.offsets[row]
                matches[row].append(
                    (*metadata[template_id], start - row_offset, end - row_offset)
                )
                covered[start:end] = True
            coverage = segment_sums(covered, words.offsets, np.int64) / np.maximum(
                words.counts, 1
            )
            yield pa.record_batch(
                [rows["doc_id"], words.counts, matches, coverage], schema=schema
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(scan_partition, _SCAN_SCHEMA)


def _drop_nested_matches(matches: np.ndarray) -> Iterator[tuple[int, int, int]]:
    max_end_by_template: dict[int, int] = {}
    for template_id, start, end in matches[
        np.lexsort((-matches[:, 2], matches[:, 1]))
    ].tolist():
        if end > max_end_by_template.get(template_id, 0):
            max_end_by_template[template_id] = end
            yield template_id, start, end
