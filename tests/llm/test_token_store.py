import numpy as np
import pyarrow as pa
import pytest

from ludolake.llm.bit_packing import PackedReader, PackedWriter, bits_per_id, pack
from ludolake.llm.token_store import read_tokens, read_token_index, write_token_store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    edge_case_documents,
    token_ids,
    tokenizer_path,
    unpack_token_ids,
)


def test_bit_width_is_minimum_that_fits_every_id():
    vocab_sizes = (1, 2, 3, 32_000, 49_408, 65_536, 65_537)
    assert list(map(bits_per_id, vocab_sizes)) == [1, 1, 2, 15, 16, 16, 17]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


@pytest.mark.parametrize("width", range(1, 33))
def test_id_ranges_round_trip_at_every_bit_width(width):
    rng = np.random.default_rng(width)
    ids = np.append(rng.integers(0, 2**width, 100), 2**width - 1)
    packed_int = sum(
        int(value) << width * position for position, value in enumerate(ids)
    )
    assert pack(ids, width) == packed_int.to_bytes(-(-101 * width // 8), "little")

    sink = pa.BufferOutputStream()
    writer = PackedWriter(sink, width, block_ids=13)
    for chunk in np.split(ids, [0, 5, 60]):
        writer.append(chunk)
    writer.finish()
    data = sink.getvalue()
    reader = PackedReader(pa.BufferReader(data))
    for start, stop in [
        (0, 101),
        (101, 101),
        *np.sort(rng.integers(0, 102, (20, 2))).tolist(),
    ]:
        assert reader.read(start, stop - start).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        reader.read(100, 2)
    with pytest.raises(ValueError, match="not a complete file"):
        PackedReader(pa.BufferReader(data[:-1]))


def test_edge_case_documents_are_stored_in_doc_id_order(spark, tmp_path):
    path = str(tmp_path / "a store")
    write_token_store(
        edge_case_documents(spark), path, tokenizer_path(), end_id=2, block_ids=100
    )
    expected = {
        doc_id: token_ids(EDGE_CASE_TEXTS[doc_id], 2)
        for doc_id in sorted(EDGE_CASE_TEXTS)
    }
    expected_tokens = [token for ids in expected.values() for token in ids]

    index = read_token_index(spark, path)
    stored_tokens = []
    for file_name in dict.fromkeys(
        entry.file for entry in index.orderBy("start").collect()
    ):
        reader = PackedReader(pa.OSFile(f"{path}/ids/{file_name}"))
        assert reader.width == 16
        stored_tokens += reader.read(0, reader.count).tolist()
    assert stored_tokens == expected_tokens

    rows_by_id = by_id(read_tokens(index, path))
    assert {
        doc_id: unpack_token_ids(row.token_ids) for doc_id, row in rows_by_id.items()
    } == expected
    start_offsets = np.cumsum([0, *map(len, expected.values())])[:-1]
    assert [rows_by_id[doc_id].start for doc_id in expected] == start_offsets.tolist()
    assert read_tokens(index.filter("doc_id = 8"), path).collect() == [rows_by_id[8]]


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(
        edge_case_documents(spark).limit(0), str(tmp_path), tokenizer_path(), end_id=2
    )
    assert read_tokens(read_token_index(spark, str(tmp_path)), str(tmp_path)).isEmpty()
