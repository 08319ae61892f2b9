"""Fill-in-the-middle texts against a plain version that splits tokens in Python."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from moderato.llm.fill_in_middle import fill_in_middle, parts, restored


def expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, plain, spm = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or plain % 100 >= 90:
        return len(units), "plain", text, None
    a, b = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if spm % 100 < 20:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", (prefix, middle, suffix)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", (prefix, middle, suffix)


def test_texts_are_cut_and_restored(spark):
    r = random.Random(3)
    pieces = ["one", "Two", " ", "\n", "\r\n", "é", "🙂", "$1", "\\", "<", "<P", ">", "S>", "<M", "0", " "]
    texts = [None, "", "a", "\n", "a <P> b", "<S>", "<M>x", "x" * 70_000, "ab 1\n" * 40_000]
    texts += ["".join(r.choices(pieces, k=r.randint(1, 30))) for _ in range(400)]
    rows = [*enumerate(texts), (7, "again"), (7, "again"), (None, "no id at all"), (None, None)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, FORM string")
    made = fill_in_middle(docs)
    assert made.columns == [*docs.columns, "n_units", "form_", "output"]
    back = made.select("*", parts(F.col("output"), F.col("form_")).alias("parts"), restored(F.col("output"), F.col("form_")).alias("restored"))
    found = back.collect()
    assert len(found) == len(rows)
    for row in found:
        cut = tuple(row["parts"]) if row["parts"] else None
        assert (row["n_units"], row["form_"], row["output"], cut) == expected(row["doc_id"], row["text"])
        assert row["restored"] == (row["text"] or "") and row["FORM"] == "kept"
    assert {row["form_"] for row in found} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
