"""SentencePiece ids with places in the original text, against the sentencepiece library."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from flightlens.llm import pieces, queries

#: Made-up texts: odd spaces, marks, control characters, words of the model's own control symbols, other scripts.
TEXTS = ["", " ", "Two  words", " a b ", "▁ a▁b", "tab\tline\nend \x00", "é é 漢字 \U0001F600", "</s> <s> <0x0A> <unk>", "x" * 5000]


@pytest.fixture(scope="module")
def model() -> str:
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_ids_places_and_decoded_texts_equal_the_library(spark, model):
    long = " ".join(f"word{i} ünd 漢" for i in range(80_000))  # over 1 MB
    texts = [*TEXTS, TEXTS[2], None, long]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, ids string, Pieces string")
    encoded = pieces.encode_texts(docs, model)
    assert encoded.columns == ["doc_id", "ids", "pieces"]
    got = encoded.select("doc_id", "pieces.*", pieces.decode("pieces.ids", model).alias("text"))
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = {r["doc_id"]: r for r in got.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = library.encode(text or "", return_type="proto").pieces
        assert rows[i]["ids"] == [*[p.id for p in want], library.eos_id()]
        assert rows[i]["ends"] == [*[p.end for p in want], len((text or "").encode())]
        assert rows[i]["text"] == library.decode(rows[i]["ids"])


def test_no_documents_give_no_rows(spark, model):
    docs = spark.createDataFrame([], "doc_id long, text string, ids int")
    assert pieces.encode_texts(docs, model).select(pieces.decode("pieces.ids", model)).count() == 0


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("spaces", [True, False])
def test_compiled_character_maps_rewrite_as_the_library_does(rule, spaces):
    library = sentencepiece.SentencePieceNormalizer(
        rule_name=rule, remove_extra_whitespaces=spaces, add_dummy_prefix=spaces, escape_whitespaces=True
    )
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(library.serialized_model_proto())
    characters, rng = pieces.CharacterMap(proto.normalizer_spec), random.Random(3)
    for _ in range(400):
        # Letters with loose accents, ligatures, wide forms, Hangul parts and many kinds of spaces.
        text = "".join(rng.choice("a b  ćé ｱﾞ ﬁ①½ 　 ​ é Ａ 한 \t\n\u0085漢") for _ in range(rng.randint(0, 12)))
        normal, places = library.normalize(text, with_offsets=True)
        got = characters.rewrite(text)
        assert got.data.tobytes().decode() == normal
        begins = [len(normal[:i].encode()) for i in range(len(normal) + 1)]
        assert got.source[begins].tolist() == [len(text[:i].encode()) for i in places]


def test_symbols_of_the_user_stay_as_they_are():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nfkc", add_dummy_prefix=False, remove_extra_whitespaces=False, escape_whitespaces=False)
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(library.serialized_model_proto())
    got = pieces.CharacterMap(proto.normalizer_spec, ["①①", "①"]).rewrite("①①½ ﬁ①")
    assert got.data.tobytes().decode() == "①①1⁄2 fi①"


def test_the_query_covers_every_byte_of_every_text(spark, sf0001, model):
    rows = queries.sentence_pieces(spark, sf0001)
    texts = spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr("doc_id", "coalesce(octet_length(text), 0) as size")
    assert rows.join(texts, "doc_id").where("n_bytes = size").count() == texts.count() == rows.count()
