"""The corpus pipeline stage by stage on small invented documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

import corpus_pipeline
from tidemark.session import BATCH_BYTES


def test_stages_apply_their_decisions(spark, tmp_folder):
    rng = np.random.default_rng(12)
    prose = lambda n: " ".join(f"w{i}" for i in rng.integers(0, 5000, n))
    passage = prose(120)
    rows = [(i, prose(200), "en", f"s{i % 3}", 0) for i in range(60)]
    rows += [(100, rows[0][1], "en", "s1", 0), (101, "too short", "en", "s1", 0), (102, None, None, None, None), (103, "", "en", "s0", 0)]
    rows += [(110 + i, f"{prose(150)} {passage} {prose(150)}", "en", "s2", 0) for i in range(2)]
    short = prose(55)
    rows += [(120 + i, f"{prose(150)} {short} {prose(150)}", "en", "s1", 0) for i in range(2)]
    rows = [(*row, row[0], "a", 0.5, None) for row in rows]
    schema = "doc_id long, text string, lang string, source string, n_chars int, _id1 long, _text string, symbol_share_low double, spans string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_folder}/documents.parquet")
    docs, kept = spark.read.parquet(f"{tmp_folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tmp_folder)
        assert docs.schema == spark.createDataFrame([], schema).schema
        kept[name] = docs.collect()
        docs = spark.createDataFrame(kept[name], schema)
    ids = [{r.doc_id for r in found} for found in kept.values()]
    assert ids[0] == {*range(60), 100, 110, 111, 120, 121}
    assert ids[1] == ids[2] == {*range(60), 110, 111, 120, 121}
    assert all((r._id1, r._text, r.symbol_share_low, r.spans) == (r.doc_id, "a", 0.5, None) for found in kept.values() for r in found)
    texts = {r.doc_id: r.text for r in kept["suffix-array dedup"]}
    assert passage[50:-50] not in texts[110] + texts[111]
    assert short[20:-20] not in texts[120] + texts[121]
    assert texts[5] == rows[5][1]
    packed = corpus_pipeline.run(spark, tmp_folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} <= ids[2]
    assert packed.count() > 60


def test_workers_get_small_batches(spark, tmp_folder, monkeypatch):
    def sizes(spark, docs, tables_dir):
        return docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes], "rows": [b.num_rows]}) for b in batches), "size long, rows long")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", sizes)])
    spark.range(0, 3000, 1, 1).selectExpr("id doc_id", "repeat('some words ', 400) text").write.parquet(f"{tmp_folder}/documents.parquet")
    before = spark.conf.get(BATCH_BYTES)
    found = corpus_pipeline.run(spark, tmp_folder).collect()
    assert sum(r.rows for r in found) == 3000
    assert max(r.size for r in found) < 5 << 20
    assert spark.conf.get(BATCH_BYTES) == before
