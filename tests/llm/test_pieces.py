import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from shoptrail.llm.piece_model import load_piece_model
from shoptrail.llm.pieces import decode, decode_lists, encode, encode_texts
from shoptrail.llm.queries import PIECE_MODEL_FILE
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import make_df

MODEL_FILE = Path(os.environ["TOKENIZER_DIR"]) / PIECE_MODEL_FILE
FRAGMENTS = [*" \na=*0é语🦜\0▁", "   ", "aa", "ab", "the", "ing", "tion", "--", "<s>"]


@pytest.fixture(scope="module")
def model():
    return load_piece_model(MODEL_FILE)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(MODEL_FILE))


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.lists(
        st.one_of(
            st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
        ),
        max_size=40,
    )
)
def test_encoding_matches_sentencepiece_on_arbitrary_text(model, library, texts):
    ids = encode_texts(model, pa.array(texts, pa.string()))
    assert ids.to_pylist() == [*map(library.encode, texts)]
    assert decode_lists(model, ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_encoding_matches_sentencepiece_on_sample_docs_vocabulary_and_long_repeats(
    model, library, sample_shop
):
    texts = pq.read_table(f"{sample_shop}/documents.parquet")["text"].to_pylist()
    vocabulary = [*map(library.id_to_piece, range(len(library)))]
    texts += [" ".join(vocabulary), "".join(vocabulary)]
    texts += [
        pattern * count + "z"
        for pattern in (" ", "a", "ab", "=", "the")
        for count in (63, 64, 65, 66, 1_001)
    ]
    assert encode_texts(model, pa.array(texts)).to_pylist() == library.encode(texts)


def test_unigram_model_selects_highest_scoring_segmentation(tmp_path):
    proto = ModelProto.FromString(MODEL_FILE.read_bytes())
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        False,
    )
    proto.normalizer_spec.remove_extra_whitespaces = True
    del proto.pieces[3:259]
    # The scores are synthetic test data.
    for piece, score in zip(
        proto.pieces, np.random.default_rng(0).uniform(-12, -2, len(proto.pieces))
    ):
        piece.score = score
    (path := tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    model = load_piece_model(path)
    library = SentencePieceProcessor(model_file=str(path))
    texts = [
        *(prose(seed, 12) for seed in range(40)),
        "  wide   gaps ",
        "lost 🦜🦜 birds\n",
        "",
    ]
    ids = encode_texts(model, pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert decode_lists(model, ids).to_pylist() == library.decode(ids.to_pylist())


@pytest.mark.parametrize("kind", [TrainerSpec.BPE, TrainerSpec.UNIGRAM])
def test_encoding_matches_sentencepiece_on_user_defined_pieces(tmp_path, kind):
    proto = ModelProto.FromString(MODEL_FILE.read_bytes())
    rng = np.random.default_rng(0)
    proto.trainer_spec.model_type = kind
    # The scores and the overlapping special tokens are synthetic test data.
    for piece in proto.pieces if kind == TrainerSpec.UNIGRAM else ():
        piece.score = rng.uniform(-12, -2)
    special_tokens = ["<turn>", "<turn>user", "user:", "▁<sep>", "🦜", "\n"]
    for token in special_tokens:
        proto.pieces.add(piece=token, type=ModelProto.SentencePiece.USER_DEFINED)
    (path := tmp_path / "markers.model").write_bytes(proto.SerializeToString())
    model = load_piece_model(path)
    library = SentencePieceProcessor(model_file=str(path))
    fragments = [
        *special_tokens,
        " ",
        "<sep>",
        "<tu",
        "rn>",
        "user",
        ":",
        "the",
        "ing",
        "é",
        "🦉",
    ]
    texts = [
        "".join(rng.permutation(fragments)[: rng.integers(12)]) for _ in range(2_000)
    ]
    ids = encode_texts(model, pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert decode_lists(model, ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]
    assert encode_texts(
        model, pa.array(["no marker", None])
    ).to_pylist() == library.encode(["no marker", ""])


def test_edge_case_rows_round_trip_through_spark(spark, model, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    docs = with_conflicting_columns(documents(spark, rows), "piece_ids", "decoded_text")
    actual = decode(encode(docs, model), model).collect()
    assert len(actual) == len(rows)
    for row in actual:
        ids = library.encode(row.text or "")
        assert (row.piece_ids, row.n_pieces, row.decoded_text, row.round_trips) == (
            ids,
            len(ids),
            row.text or "",
            True,
        )
    assert encode(documents(spark, []), model).collect() == []


def test_handles_invalid_ids_and_malformed_utf8(spark, model, library):
    # The IDs and bytes are synthetic and deliberately corrupted.
    ids_df = make_df(
        spark,
        [(None,), ([1, 272, 2],), ([None, -1, 99_999],), ([258],)],
        "piece_ids array<int>",
    )
    assert [row.decoded_text for row in decode(ids_df, model).collect()] == [
        "",
        "the",
        " ⁇ " * 3,
        "�",
    ]
    malformed_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert encode(malformed_df, model).select("piece_ids").first()[0] == library.encode(
        "a�b"
    )
