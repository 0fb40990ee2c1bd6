import base64
import hashlib
import random

import pytest
import sentencepiece
import tiktoken

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    load_fixture_texts,
)
from tests.support import get_fixture_dir, collect_sorted_tuples
from wardlake.llm import byte_bpe
from wardlake.llm.queries import BYTE_RANKS, byte_bpe_report, tokenizer_file


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.from_rank_file(tokenizer_file(BYTE_RANKS))


def tiktoken_encoder(path):
    with open(path, "rb") as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def write_ranks(path, tokens):
    path.write_bytes(
        b"".join(b"%s %d\n" % (base64.b64encode(t), n) for n, t in enumerate(tokens))
    )
    return str(path)


def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary):
    rng = random.Random(1)
    alphabet = "ab's  \n\t\x1c  　é語😀19.,—"
    random_texts = ["".join(rng.choices(alphabet, k=60)) for _ in range(400)]
    texts = [*EDGE_CASE_TEXTS, *random_texts, prose(1, 400_000)]
    encoded_df = byte_bpe.encode(documents(spark, texts), vocabulary)
    actual = collect_by_doc_id(byte_bpe.decode(encoded_df, vocabulary))
    reference_encode = tiktoken_encoder(tokenizer_file(BYTE_RANKS))
    for doc_id, text in enumerate(texts):
        assert actual[doc_id]["ids"] == reference_encode(text or ""), repr(text)
        assert actual[doc_id]["decoded"] == (text or "").encode()


def test_trailing_whitespace_is_tokenized_independently_of_next_document(
    spark, vocabulary
):
    texts = ["a   ", "b\n\n", "c"]
    docs = documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    expected = map(tiktoken_encoder(tokenizer_file(BYTE_RANKS)), texts)
    assert collect_sorted_tuples(
        byte_bpe.encode(docs, vocabulary).drop("text")
    ) == list(enumerate(expected))


def test_sentencepiece_scores_are_negative_ranks(vocabulary):
    model = sentencepiece.SentencePieceProcessor(
        model_proto=vocabulary.sentencepiece_model()
    )
    assert [model.get_score(rank) for rank in (0, 300, 50_255)] == [0, -300, -50_255]


def test_token_unreachable_by_merges_matches_as_whole_word(spark, tmp_path):
    path = write_ranks(
        tmp_path / "ranks", [*(bytes([b]) for b in range(256)), b"xyz", b"aa"]
    )
    encoded_df = byte_bpe.encode(
        documents(spark, ["xyz.xyzaaa"]), byte_bpe.Vocabulary.from_rank_file(path)
    )
    assert encoded_df.first().ids == [256, *b".xyz", 257, *b"a"]
    assert encoded_df.first().ids == tiktoken_encoder(path)("xyz.xyzaaa")


def test_rejects_vocabulary_missing_single_byte_tokens(tmp_path):
    with pytest.raises(ValueError, match="each single byte"):
        byte_bpe.Vocabulary.from_rank_file(
            write_ranks(tmp_path / "ranks", [b"a", b"b"])
        )


def test_null_or_empty_ids_decode_to_empty_bytes(spark, vocabulary):
    encoded_df = spark.createDataFrame(
        [(0, None), (1, [])], "doc_id long, ids array<int>"
    )
    assert collect_sorted_tuples(
        byte_bpe.decode(encoded_df, vocabulary).drop("ids")
    ) == [(0, b""), (1, b"")]


def test_report_hashes_token_ids_and_decoded_bytes(spark):
    actual = collect_by_doc_id(byte_bpe_report(spark, get_fixture_dir("sf0.01")))
    reference_encode = tiktoken_encoder(tokenizer_file(BYTE_RANKS))
    for doc_id, text in load_fixture_texts().items():
        token_ids = reference_encode(text)
        assert actual[doc_id] == {
            "doc_id": doc_id,
            "n_tokens": len(token_ids),
            "ids_sha256": hashlib.sha256(
                ",".join(map(str, token_ids)).encode()
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
