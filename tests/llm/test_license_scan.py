import re

from pawprint.llm.license_scan import TEMPLATES, scan_licences


def _pairs(text):
    words = re.sub(r"[\W_]+", " ", text.lower()).strip().split(" ")
    return set(zip(words, words[1:], strict=False))


def _expected(docs):
    out = set()
    for key, text in docs:
        for number, line in enumerate((text or "").split("\n"), 1):
            own = _pairs(line)
            rated = [(-2 * len(own & _pairs(t)) / (len(own) + len(_pairs(t))), name) for name, t in TEMPLATES]
            if own and min(rated)[0] <= -0.8:
                out.add((key, number, min(rated)[1], round(-min(rated)[0], 9)))
    return out


def test_notices_equal_brute_force(spark):
    docs = [(k, f"some prose here\n{text.upper()}\nmore") for k, (_, text) in enumerate(TEMPLATES)]
    docs += [(100 + k, " ".join(text.split(" ")[k % 3:]) + " indeed" * (k % 4)) for k, (_, text) in enumerate(TEMPLATES * 3)]
    docs += [(200, None), (201, ""), (202, "MIT"), (203, "word " * 50000), (204, "\n\n!!\n"), (None, "Released under the MIT License"),
             (205, "released under the MIT License\nreleased under the MIT License")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, line string")
    found = {(r.doc_id, r.line_no, r.licence, round(r.likeness, 9)) for r in scan_licences(table).collect()}
    assert found == _expected(docs)
    assert len(found) > 20
    assert scan_licences(table.limit(0)).collect() == []
