import os

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from fleetscope.llm.tables import read_documents, tokenizer_file


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = read_documents(spark, sf001).cache()
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf001).cache()
        assert out.columns == columns, name
        gone = before - out.select("doc_id").distinct().count()
        assert gone <= {"language": 0.005, "near_duplicates": 0.15}.get(name, 0) * before, name
        docs, before = out, out.select("doc_id").distinct().count()


def test_texts_of_82_percent_similarity_are_near_duplicates(spark, documents):
    words = [f"word{i}" for i in range(104)]
    edited = [*words[:50], "other", *words[51:95]]  # 86 of 105 shingles in common
    docs = documents((1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(words[::-1])))
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()) == [1, 3]


def test_run_returns_ids_that_decode(spark, documents, tmp_path):
    # Made-up texts; the credential is not real.
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text, "en", "a"), (2, text.upper(), "en", "b"), (3, "12 34", "en", "a"), (4, None, None, None), (5, 'the token = "abcdef123456" here', None, "a")]
    documents(*rows).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {i: r.decoded for i, r in found.items()} == {1: text, 5: "the " + "*" * 21 + '" here'}
    assert found[1].ids == SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model")).encode(text, add_eos=True)
