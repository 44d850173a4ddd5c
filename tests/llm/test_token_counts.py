"""Test token counts against Hugging Face and SentencePiece unigram models of the same vocabulary."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from sentencepiece import sentencepiece_model_pb2

from ledgerloom.llm import queries
from ledgerloom.llm.token_counts import SPACE, PieceCounter, UnigramModel, count_tokens
from tests.llm.support import make_documents_df
from tests.support import collect_sorted_rows


def make_reference_tokenizer(model):
    vocabulary = [("<unk>", 0.0), *model.scores.items()]
    if model.byte_fallback:
        vocabulary += [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    return tokenizers.Tokenizer(
        tokenizers.models.Unigram(vocabulary, 0, model.byte_fallback)
    )


@pytest.fixture(scope="module")
def public_model():
    return UnigramModel.from_sentencepiece(
        queries.tokenizer_path(queries.COUNTING_VOCABULARY)
    )


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {SPACE: -1, "a": -1, "b": -1, "c": -9, "d": -1, "abc": -3, "cd": -2}
    assert PieceCounter(UnigramModel(scores)).count(pa.array(["abcd"])).to_pylist() == [
        4
    ]


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_counts_match_reference_with_ties_and_unknown_characters(byte_fallback):
    rng = random.Random(1)
    for _ in range(25):
        pieces = [
            "".join(rng.choices(f"abé{SPACE}", k=rng.randint(1, 4))) for _ in range(25)
        ]
        model = UnigramModel(
            {piece: -float(rng.randint(1, 4)) for piece in pieces}, byte_fallback
        )
        texts = [
            "".join(rng.choices("aabbé  ß🎁", k=rng.randint(1, 30))) for _ in range(40)
        ]
        tokenizer = make_reference_tokenizer(model)
        expected = [
            len(tokenizer.encode(SPACE + text.replace(" ", SPACE))) for text in texts
        ]
        assert PieceCounter(model).count(pa.array(texts)).to_pylist() == expected


def test_counts_match_sentencepiece_in_unigram_mode(public_model):
    proto = sentencepiece_model_pb2.ModelProto.FromString(public_model.normalizer)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=proto.SerializeToString()
    )
    texts = [
        "Unbelievably quick foxes.",
        "Größenwahn\nüberall",
        "a𝔘b",
        "<s>x</s>",
        "",
        "слово",
    ]
    expected = [len(ids) for ids in tokenizer.encode(texts, num_threads=1)]
    assert PieceCounter(public_model).count(pa.array(texts)).to_pylist() == expected


def test_document_token_counts_match_reference(spark, small_tables, public_model):
    rows = pq.read_table(f"{small_tables}/documents.parquet").to_pylist()
    tokenizer = make_reference_tokenizer(public_model)
    normalized_texts = [SPACE + row["text"].replace(" ", SPACE) for row in rows]
    expected = [
        (row["doc_id"], len(tokenizer.encode(text)))
        for row, text in zip(rows, normalized_texts)
    ]
    assert collect_sorted_rows(queries.token_counts(spark, small_tables)) == expected


def test_handles_edge_case_rows_and_empty_table(spark):
    model = UnigramModel({SPACE: -1, "a": -2, "aa": -3})
    rows = [(None, "a"), (1, None), (2, ""), (3, "a a"), (3, "a a"), (4, "a" * 300_001)]
    expected = [(None, 2), (1, 0), (2, 0), (3, 4), (3, 4), (4, 150_002)]
    assert (
        collect_sorted_rows(count_tokens(make_documents_df(spark, rows), model))
        == expected
    )
    assert collect_sorted_rows(count_tokens(make_documents_df(spark, []), model)) == []
