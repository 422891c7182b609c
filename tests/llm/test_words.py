import numpy as np
import pyarrow as pa
from pyspark.sql.functions import floor, sqrt

from tests.support import collect_sorted_rows, settings
from wayfold.llm.batches import map_groups
from wayfold.llm.words import TokenizedTexts


def test_tokenization_ignores_case_and_punctuation_and_respects_text_boundaries():
    texts = ["Éa, b-12!", "", "éA", "漢字ab ಕನ್ನಡ"]
    tokenized = TokenizedTexts(texts)
    spans = zip(tokenized.starts, tokenized.ends, strict=True)
    tokens = ["".join(map(chr, tokenized.points[start:end])) for start, end in spans]
    assert tokens == ["Éa", "b", "12", "éA", "漢", "字", "ab", "ಕನ್ನಡ"]
    assert tokenized.edges.tolist() == [0, 3, 3, 4, 8]
    assert (
        tokenized.hashes[0] == tokenized.hashes[3] == TokenizedTexts(["x éa"]).hashes[1]
    )
    assert len(set(tokenized.hashes)) == 7


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark):
    def count_rows_per_key(batch):
        keys, counts = np.unique(batch["key"], return_counts=True)
        return pa.record_batch({"key": keys, "rows": counts})

    df = spark.range(400).select(floor(sqrt("id")).alias("key"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = collect_sorted_rows(
            map_groups(
                df, "key", count_rows_per_key, "key long, rows long", chunk_bytes=64
            )
        )
    assert result == [(key, 2 * key + 1) for key in range(20)]
