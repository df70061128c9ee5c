"""Test that every block receives corpus-wide counts, regardless of how many blocks share a task."""

from collections import Counter

import numpy as np
import pyarrow as pa

from ebbtide.llm.counting import map_with_corpus_counts
from tests.comparison import assert_same_rows
from tests.llm.samples import make_documents_df, generate_text


def test_each_block_receives_corpus_counts_for_its_keys(spark):
    class WordCountBlock:
        def __init__(self, batch, n_owners):
            word_counts = Counter(" ".join(batch["text"].to_pylist()).split())
            owners, words = zip(
                *sorted((sum(word.encode()) % n_owners, word) for word in word_counts)
            )
            self.owners = np.array(owners)
            self.keys = pa.array(words)
            self.counts = np.array([word_counts[word] for word in words])

        def result(self, totals, n_attributed_keys):
            distinct_key_counts = [n_attributed_keys] + [0] * (len(totals) - 1)
            return pa.table(
                {"word": self.keys, "total": totals, "credits": distinct_key_counts}
            )

    texts = [generate_text(seed, 30) for seed in range(60)]
    schema = "word string, total long, credits long"
    docs_df = make_documents_df(spark, enumerate(texts))
    rows = map_with_corpus_counts(
        docs_df, WordCountBlock, "string", schema, block_bytes=500
    ).collect()
    expected = Counter(" ".join(texts).split())
    assert_same_rows({row[:2] for row in rows}, expected.items())
    assert sum(row.credits for row in rows) == len(expected)
