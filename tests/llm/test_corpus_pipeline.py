import importlib.util
import pathlib
from collections import Counter

SPEC = importlib.util.spec_from_file_location(
    "corpus_pipeline", pathlib.Path(__file__).parents[2] / "corpus_pipeline.py")


def test_stages_keep_clean_documents_and_odd_rows(spark, scratch):
    pipeline = importlib.util.module_from_spec(SPEC)
    SPEC.loader.exec_module(pipeline)
    words = [f"{a}{b}" for a in "bcdfghjklm" for b in ("an", "or", "it", "es", "um")]
    # invented texts: distinct prose, one copied twice, one that holds a benchmark passage, odd rows
    rows = [(k, " ".join(words[(i * (k + 3) + i * i * (k % 7 + 1)) % 50] for i in range(60)), "en", f"s{k % 2}", 9)
            for k in range(20)]
    rows += [(50, rows[3][1], "en", "s0", 9), (51, "q1 q2 q3 q4 q5 q6 q7 q8 q9 q10 q11", None, None, None),
             (52, None, None, None, None), (53, "", "en", "s1", 0)]
    # without an id, or with one that repeats: copies of each other, a benchmark passage, and a text of its own
    alone = " ".join(f"u{k}" for k in range(30))
    rows += [(None, rows[5][1], "en", "s0", 9), (7, rows[7][1], "en", "s0", 9), (None, rows[21][1], "en", "s0", 9),
             (7, alone, "en", "s0", 9)]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, "q2 q3 q4 q5 q6 q7 q8 q9 q10 q11 q12 q13")], "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = []
    for _, stage in pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == tables["documents"].columns
        kept.append(Counter((r.doc_id, r.text) for r in docs.collect()))
    everything = Counter(r[:2] for r in rows)
    assert kept[0] == everything
    assert Counter(text for _, text in kept[1].elements()) == Counter({r[1] for r in rows} | {None, ""})
    assert kept[1] - kept[2] == Counter([row for row in kept[1] if row[1] == rows[21][1]])
    assert (7, alone) in kept[2] and (52, None) in kept[2] and (53, "") in kept[2]
    assert set(pipeline.run(spark, scratch).columns) == {"doc_id", "start", "n_tokens", "ids_crc32"}
