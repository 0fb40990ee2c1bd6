import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    load_fixture_texts,
)
from tests.support import collect_rows, get_fixture_dir
from wardlake.llm.packed_shard import ShardReader, ShardWriter, id_width, pack, unpack
from wardlake.llm.queries import WORD_TOKENIZER, packed_token_report, tokenizer_file
from wardlake.llm.token_files import read_document, read_token_files, write_token_files


def expected_documents(texts, tokenizer_name=WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    start = 0
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text in texts):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        yield {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(token_ids),
            "ids": np.array(token_ids, "<u4").tobytes(),
        }
        start += len(token_ids)


def round_trip(docs, output_dir, tokenizer_name=WORD_TOKENIZER):
    write_token_files(docs, str(output_dir), tokenizer_file(tokenizer_name), end_id=2)
    return collect_rows(
        read_token_files(docs.sparkSession, str(output_dir)).orderBy("start")
    )


@pytest.mark.parametrize("width", range(1, 33))
def test_token_ids_are_bit_packed_contiguously_at_any_width(width):
    token_ids = np.append(
        np.random.default_rng(width).integers(1 << width, size=20), (1 << width) - 1
    )
    expected_bits = sum(
        int(value) << (index * width) for index, value in enumerate(token_ids)
    )
    assert pack(token_ids, width) == expected_bits.to_bytes(3 * width, "little")
    assert unpack(pack(token_ids, width), width)[:21].tolist() == token_ids.tolist()


def test_id_width_is_minimum_bit_width_for_vocabulary():
    assert [id_width(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


def test_shard_supports_arbitrary_range_reads():
    token_ids = np.random.default_rng(0).integers(1 << 11, size=45)
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, 11)
    for doc_id, block in enumerate(np.split(token_ids, [13, 14, 30])):
        writer.add_block(np.array([doc_id]), block, np.array([0, len(block)]))
    writer.finish()
    content = stream.getvalue()
    shard = ShardReader(pa.BufferReader(content))
    assert shard.bounds.tolist() == [0, 13, 14, 30, 45]
    for start in range(46):
        for stop in range(start, 46):
            assert shard.read(start, stop).tolist() == token_ids[start:stop].tolist()
    with pytest.raises(ValueError, match="Not a complete"):
        ShardReader(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_shards_match_full_text_tokenization(spark, tmp_path, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 50) for seed in range(60)),
        prose(99, 50_000),
    ]
    doc_ids = random.Random(0).sample(range(-50, 1 << 40), len(texts) - 2) + [7, 7]
    stored_rows = round_trip(
        documents(spark, texts, doc_ids), tmp_path / "tokens", name
    )
    assert stored_rows == list(expected_documents(zip(doc_ids, texts), name))
    assert len(list((tmp_path / "tokens").glob("*.bin"))) > 1
    for row in stored_rows[::25]:
        assert (
            read_document(spark, str(tmp_path / "tokens"), row["doc_id"]).tobytes()
            == row["ids"]
        )
    with pytest.raises(KeyError):
        read_document(spark, str(tmp_path / "tokens"), 8)


def test_ignores_orphaned_shards_and_null_doc_ids(spark, tmp_path):
    (tmp_path / "shard-000000-abandoned.bin").write_bytes(b"half a file")
    docs = documents(spark, ["kept", "no id"], [1, None]).withColumn(
        "start", F.lit("x")
    )
    assert round_trip(docs, tmp_path) == list(expected_documents([(1, "kept")]))


def test_empty_corpus_has_no_shards(spark, tmp_path):
    assert round_trip(documents(spark, []), tmp_path) == []


def test_report_returns_offsets_and_checksums(spark):
    actual = collect_by_doc_id(packed_token_report(spark, get_fixture_dir("sf0.01")))
    for row in expected_documents(load_fixture_texts().items()):
        checksum = zlib.crc32(row.pop("ids"))
        assert actual[row["doc_id"]] == row | {"ids_crc32": checksum}
