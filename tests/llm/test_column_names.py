"""Extra columns named like an operator's own ones neither disturb it nor get lost."""
from pyspark.sql import functions as F
from pawprint.llm.source_mixing import mix

NAMES = ["removed", "row", "row_number", "hash", "line", "line_no", "id", "doc", "kept_row", "listed", "mined", "best", "key", "page",
         "domain", "url_tokens", "tokens", "place", "weight", "whole", "until", "large", "mix_source", "component", "node", "class"]


def _with_names(df):
    return df.withColumns({name: F.lit(f"own {name}") for name in NAMES})


def _unharmed(plain, named):
    """Whether both results agree and the second still has the extra columns."""
    assert {tuple(r[name] for name in NAMES) for r in named.collect()} == {tuple(f"own {name}" for name in NAMES)}
    key = F.struct(*plain.columns)
    return sorted(map(str, plain.select(key).collect())) == sorted(map(str, named.select(key).collect()))


def test_result_columns_replace_those_of_the_same_name(spark):
    docs = spark.createDataFrame([(1, "a b", "x", "old")], "doc_id long, text string, source string, target string")
    assert mix(docs).columns == ["doc_id", "text", "source", "size", "source_size", "target", "repeats"]
    assert mix(docs).first()["target"] == 2.0
