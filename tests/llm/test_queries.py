"""Test the corpus queries on sample tables using reference SQL, round trips and held-out data."""

import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from ludolake.llm import queries, statements
from ludolake.llm.__main__ import main
from tests.comparison import assert_same_table
from tests.llm.corpora import token_ids


@pytest.fixture
def sample(data_dir):
    return data_dir / "sf0.01"


def verify_against_sql(result_df, statement: str, tables_dir) -> pd.DataFrame:
    """Assert that the columns returned by ``statement`` match, then return all of ``result_df``."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda s: zlib.crc32(s.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{tables_dir / name}.parquet'"
            )
        expected = connection.sql(statement).to_arrow_table()
    actual = result_df.toArrow()
    assert_same_table(actual.select(expected.column_names), expected)
    return actual.to_pandas()


def join_with_table(result_df, tables_dir, name: str = "documents") -> pd.DataFrame:
    return result_df.toPandas().merge(
        pd.read_parquet(tables_dir / f"{name}.parquet"), on="doc_id"
    )


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.license_scan, statements.LICENSE_NAMES_SQL),
        (queries.warc_round_trip, statements.REVISITS_SQL),
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.quality_rule_verdicts, statements.TEXT_STATISTICS_SQL),
        (queries.benchmark_contamination, statements.CONTAMINATION_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    verify_against_sql(query(spark, str(sample)), statement, sample)


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample
):
    result_df = queries.language_model_scores(spark, str(sample))
    held_out = verify_against_sql(
        result_df, statements.UNIGRAM_SCORES_SQL, sample
    ).query("held_out")
    assert (held_out.score > held_out.base_score).mean() > 0.95
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.2


def test_language_id_accuracy_on_held_out_documents(spark, sample):
    held_out = join_with_table(
        queries.language_predictions(spark, str(sample)), sample
    ).query("held_out")
    assert len(held_out) > 200 and (held_out.lang_pred == held_out.lang).mean() > 0.97


def test_quality_classifier_recall_on_held_out_documents(spark, sample):
    scores_df = queries.quality_scores(spark, str(sample))
    held_out = join_with_table(scores_df, sample, "labels").query("held_out")
    recalls = (held_out.predicted == held_out.quality).groupby(held_out.quality).mean()
    assert recalls[0] > 0.8 and recalls[1] > 0.95


def test_stored_tokens_match_tokenizer_output(spark, sample):
    result_df = queries.token_store_round_trip(spark, str(sample))
    stored = join_with_table(result_df, sample).sort_values("doc_id")
    ids = [token_ids(text, 2) for text in stored.text]
    assert len(stored) == len(pd.read_parquet(sample / "documents.parquet"))
    assert stored.ids_crc32.tolist() == list(map(checksum, ids))
    assert (stored.start + stored.n_tokens).tolist() == np.cumsum(
        list(map(len, ids))
    ).tolist()


def test_packed_chunks_match_tokenizer_output_with_low_padding(spark, sample):
    chunks = queries.retrieval_packed_pieces(spark, str(sample)).toPandas()
    texts = pd.read_parquet(sample / "documents.parquet").set_index("doc_id").text
    ids = {doc_id: token_ids(text, 1) for doc_id, text in texts.items()}
    for chunk in chunks.itertuples():
        assert chunk.ids_crc32 == checksum(
            ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
    assert chunks.length.sum() == sum(map(len, ids.values()))
    assert chunks.length.sum() > 0.99 * 2048 * chunks.sequence_id.nunique()


def test_cli_lists_and_runs_queries(spark, sample, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicate_groups" in capsys.readouterr().out
    main(["license_scan", "--tables", str(sample), "--output", str(tmp_path / "out")])
    assert len(pd.read_parquet(tmp_path / "out").query("base_labels == 'mit'")) > 0
