"""The whole corpus pipeline over a table with missing and repeated rows."""

import os
from collections import Counter
from hashlib import sha256

import corpus_pipeline

# Made up for the test, the credential included.
CLEAN = "the gardener planted seven rows of beans beside the old stone wall in early spring"
SECRET = "remember to rotate this before the harvest festival begins password=hunter22 and tell everyone about the new gate"


def test_all_stages_handle_missing_and_repeated_rows(spark, tiny_dir, tmp_path):
    docs = spark.read.parquet(os.path.join(tiny_dir, "documents.parquet"))
    added = [(None, CLEAN), (None, CLEAN), (900_001, SECRET), (900_001, SECRET), (900_002, None), (900_003, "")]
    extra = spark.createDataFrame(added, "doc_id bigint, text string")
    docs.unionByName(docs.limit(20)).unionByName(extra, allowMissingColumns=True).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        spark.read.parquet(os.path.join(tiny_dir, f"{name}.parquet")).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "decoded_sha256").collect()
    assert max(Counter(got).values()) == 1
    digests = {(r["doc_id"], r["decoded_sha256"]) for r in got}
    assert (None, sha256(CLEAN.encode()).hexdigest()) in digests
    assert (900_001, sha256(SECRET.replace("password=hunter22", "[SECRET]").encode()).hexdigest()) in digests
    # Texts without words are one group.
    assert sum(r["doc_id"] in (900_002, 900_003) for r in got) <= 1
    assert len(got) > 0.5 * docs.count()
