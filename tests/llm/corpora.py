"""Small test corpora. All texts, addresses and labels are synthetic."""

import os
import random
import re
import string
from functools import cache

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ludolake.llm.tokens import default_tokenizer_path
from tests.builders import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "count",
    "score",
    "row",
    "order",
    "words",
    "kept",
    "lines",
    "label",
    "start",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, n_words: int, alphabet: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 6))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = {
    -5: None,
    0: "",
    1: " \t\r\n\x0b\x0c",
    2: "One",
    3: "ONE",
    4: "École İSTANBUL 🎲 non breaking\x00nul J̌ <|endoftext|> <|ENDOFTEXT|> It's 3.5%. Σ,",
    5: "a b c a b c\n\na b c a b c\r\na b c a b c\n# | $",
    6: "x" * 3000 + " " + "x" * 2999 + "y",
    7: random_text(7, 20_000),
    8: random_text(8, 80),
    9: random_text(8, 80),
    2**62: "12345 !!!",
}


def documents(
    spark: SparkSession, texts: dict[int, str | None], source: str = "s"
) -> DataFrame:
    rows = [
        (doc_id, text, "en", source, text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    return frame(spark, DOCUMENTS_SCHEMA, rows).coalesce(2)


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents from :data:`EDGE_CASE_TEXTS` with null metadata and conflicting columns.

    Adds three rows: an exact duplicate, a duplicate id whose text sorts first, and a null id.
    """
    rows = [
        *EDGE_CASE_TEXTS.items(),
        (8, EDGE_CASE_TEXTS[8]),
        (2, "A smaller text"),
        (None, "no id"),
    ]
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    return frame(spark, DOCUMENTS_SCHEMA, rows).withColumns(extra_columns).coalesce(2)


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def spaced_words(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_LOWER if lower else {}))


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").translate(_LOWER))


def tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizers")
    return default_tokenizer_path()


_tokenizer = cache(Tokenizer.from_file)


def token_ids(text: str | None, eos_id: int, path: str | None = None) -> list[int]:
    encoded = _tokenizer(path or tokenizer_path()).encode(
        text or "", add_special_tokens=False
    )
    return [*encoded.ids, eos_id]


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()
