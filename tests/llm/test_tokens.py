import os
import zlib

import numpy as np
import sentencepiece

from appgrove.llm import sentencepiece_codec, token_counts


def _library(tokenizer_dir):
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model"))


def test_counts_equal_the_models_own_library(odd_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library = _library(tokenizer_dir)
    expected = sorted(
        (r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or ""))) for r in odd_documents.collect()
    )
    found = token_counts.document_token_counts(odd_documents, path, limit=3000).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == expected
    assert all(r.over_limit == (r.n_tokens > 3000) for r in found)
    assert token_counts.document_token_counts(odd_documents.limit(0), path).count() == 0


def test_single_token_units_are_single_tokens(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as file:
        counter = token_counts.TokenCounter(file.read())
    assert counter.in_units and len(counter.single) > 10_000
    assert all(len(counter.processor.encode("x" + word.as_py())) == 2 for word in counter.single[:2000])


def test_encoding_equals_the_library_and_round_trips(odd_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library = _library(tokenizer_dir)
    ids = odd_documents.select("text", sentencepiece_codec.encode_text("text", path).alias("ids"))
    back = ids.select("text", "ids", sentencepiece_codec.decode_ids("ids", path).alias("decoded")).collect()
    for row in back:
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")


def test_encoding_report_has_checksums(odd_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library = _library(tokenizer_dir)
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    rows = sentencepiece_codec.encoding_report(odd_documents, path).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        ids = np.array(library.encode(texts[row.doc_id]), "<u4")
        assert (row.n_tokens, row.ids_crc32, row.parity) == (len(ids), zlib.crc32(ids.tobytes()), True)
        assert row.round_trip == ("▁" not in texts[row.doc_id])


def test_unigram_model_is_rebuilt():
    from appgrove.llm import sentencepiece_model as spm

    pieces = [("<unk>", 0.0, spm.UNKNOWN), ("▁ab", -1.0, 1), ("▁a", -2.0, 1), ("b", -2.5, 1), ("▁", -3.0, 1), ("a", -3.0, 1)]
    model = spm.Model(pieces=pieces, kind=spm.UNIGRAM, collapse_spaces=False)
    tokenizer = sentencepiece_codec.build_tokenizer(model)
    assert tokenizer.encode("ab aab", add_special_tokens=False).tokens == ["▁ab", "▁a", "a", "b"]
