import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from starmart.llm import batches
from starmart.llm.tally import FingerprintBatch, tally
from tests.llm.corpus import documents, generate_words, text
from tests.support import rows


@pytest.mark.parametrize("max_fan_out", [2, 3, 100])
def test_totals_are_exact_for_any_fan_out_with_task_retries(
    spark, like_a_cluster, max_fan_out
):
    def extract_fingerprints(batch):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        words = batches.split_words(batch["text"])
        return FingerprintBatch(
            words.offsets, batches.hash_words(words, 2), np.ones(len(words.codes), int)
        )

    def append_counts(id_batch, offsets, totals):
        return id_batch.append_column(
            "counts", pa.ListArray.from_arrays(offsets, totals)
        )

    texts = [
        generate_words(n, random.Random(n).randrange(30)) + ["hot"] * (n % 3)
        for n in range(200)
    ]
    counts = Counter(word for words in texts for word in words)
    docs = documents(spark, list(enumerate(map(text, texts)))).select("doc_id", "text")
    result = tally(
        docs,
        extract_fingerprints,
        np.add,
        append_counts,
        "doc_id bigint, counts array<bigint>",
        max_fan_out,
    )
    assert rows(result) == [
        (n, [counts[word] for word in words]) for n, words in enumerate(texts)
    ]
