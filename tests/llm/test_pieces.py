"""Piece encoding against the SentencePiece library itself, with several character maps."""

from __future__ import annotations

import hashlib
import os

import pytest
import sentencepiece
from corpus import ODD_TEXTS, documents
from sentencepiece import sentencepiece_model_pb2 as messages

from riskloom.llm.pieces import PieceEncoder, decode_pieces, encode_texts, encoded_documents

TEXTS = [t for t in ODD_TEXTS.values() if t is not None] + [
    " leading and  double  spaces ", "ﬁne ＦＵＬＬ width Ａ̊ é Å ½ ㍿　x\tTab\r\n", "▁mark <s> </s> <unk> <0x41> \x00 end",
    "👩‍👩‍👧 \U0001f9ff ﷺ ¨", "́ starts with an accent", "x", " ", "   ", "ÅÅ" * 5, "É" * 3000 + " " * 50 + "end"]


def model_file() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def model_with(rule: str | None, extra_spaces: bool, prefix: bool = True) -> bytes:
    """The public model with another character map and other handling of spaces."""
    proto = messages.ModelProto.FromString(model_file())
    if rule:
        other = messages.ModelProto.FromString(sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
        proto.normalizer_spec.precompiled_charsmap = other.normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = not extra_spaces
    proto.normalizer_spec.add_dummy_prefix = prefix
    return proto.SerializeToString()


@pytest.mark.parametrize("rule,extra_spaces,prefix", [
    (None, True, True), (None, False, True), (None, False, False), ("nfkc", True, True), ("nmt_nfkc", False, True), ("nmt_nfkc_cf", True, False)])
def test_ids_and_spans_are_those_of_the_library(rule, extra_spaces, prefix):
    model = model_with(rule, extra_spaces, prefix)
    encoder, library = PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in TEXTS:
        ids, starts, ends = encoder.encode(text)
        assert ids.tolist() == library.encode(text), text[:50]
        source = text.encode()
        assert (starts <= ends).all() and (starts[1:] >= starts[:-1]).all()
        expected = library.encode_as_offset_mapping(text)
        for piece, (first, last), start, end in zip(expected["pieces"], expected["offsets"], starts, ends):
            if not piece.startswith("<0x") and first < last:
                assert source[start:end].decode() == text[first:last], (text[:50], piece)
        if len(ids) and extra_spaces and not rule:
            assert starts[0] == 0 and ends[-1] == len(source) and (starts[1:] == ends[:-1]).all()


def test_tables_keep_their_rows_and_texts_come_back(spark):
    model = model_file()
    docs = documents(spark, ODD_TEXTS).unionByName(documents(spark, {3: "one", None: "no id"}))
    encoded = encode_texts(docs, model)
    assert encoded.columns == ["doc_id", "lang", "source", "n_chars", "_row", "size", "id", "ids", "starts", "ends"]
    decoded = decode_pieces(encoded, model).select("doc_id", "text").collect()
    want = [(k, t or "") for k, t in [*ODD_TEXTS.items(), (3, "one"), (None, "no id")]]
    assert sorted(map(str, map(tuple, decoded))) == sorted(map(str, want))
    assert encode_texts(docs.where("false"), model).count() == 0


def test_registered_columns_equal_a_plain_loop(spark, root):
    folder = os.path.join(root, "odd")
    library = sentencepiece.SentencePieceProcessor(model_proto=model_file())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    rows = encoded_documents(spark, folder).collect()
    assert len(rows) >= len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id])
        assert row.n_tokens == len(ids) and row.covered_bytes == len(texts[row.doc_id].encode())
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((library.decode(ids) if ids else "").encode()).hexdigest()
