"""Token counts against the sentencepiece library on whole texts."""

from __future__ import annotations

import sentencepiece

from cratedig.llm.token_counts import count_tokens, model_path
from tests.llm.texts import documents, made_up_texts


def test_counts_match_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path())
    texts = made_up_texts(300)
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in count_tokens(docs, limit=300).collect()}
    for i, text in enumerate(texts):
        count = len(library.encode(text or ""))
        assert (got[i].n_tokens, got[i].n_bytes) == (count, len((text or "").encode())), text
        assert got[i].over_limit == (count > 300)
    assert count_tokens(docs.limit(0)).count() == 0
