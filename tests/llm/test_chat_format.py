import hashlib
import random

from pyspark.sql import functions as F

from pawprint.llm.chat_format import conversation_digests, format_conversations, parse


def _rows():
    """Made-up turns, many of them built from the control strings of the format."""
    rng = random.Random(4)
    pieces = ["[INST]", "[/INST]", "</s>", "[\\INST]", "[\\\\/INST]", "<\\/s>", "[", "<", "\\", "/s>", "INST]", " ok ", "\n", "é😀", "$1"]
    rows = [(c, t, rng.choice(["user", "assistant", "system", "a</s>b", "[INST]"]), "".join(rng.choices(pieces, k=rng.randint(0, 6))))
            for c in range(80) for t in range(rng.randint(1, 5))]
    return rows + [(200, 0, "user", "plain"), (200, 1, "assistant", None), (201, 0, None, "x" * 200000), (202, None, "assistant", "first"),
                   (202, 0, "assistant", "then"), (202, 0, "assistant", "then")]


def test_every_turn_is_read_back(spark):
    rows = _rows()
    table = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    formatted = format_conversations(table.repartition(3))
    found = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv)
        said = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        learnt = "".join(text for _, _, role, text in turns if role == "assistant")
        row = found[conv]
        assert (row.n_turns, row.turns_sha256) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    plain = formatted.where("conv_id = 200").first()
    assert plain.formatted == "[INST]user[/INST]plain</s>[INST]assistant[/INST]</s>"
    assert conversation_digests(format_conversations(table.limit(0))).collect() == []


def test_parser_reads_only_its_grammar(spark):
    row = spark.range(1).select(parse(F.lit("noise[INST]user[/INST]a<\\/s>b</s>")).alias("turns")).first()
    assert [tuple(t) for t in row.turns] == [("user", "a</s>b")]
