"""Moved middles against a plain version with regular expressions."""

import hashlib
import re

from eventflow.llm import fill_middle

TEXTS = [None, "", "\n", "\n\n\n", "one line", "a\nb\nc", "é\n🙂🙂\n\nlast", "ends\n", "a <P> b\nc", "<\nP>\n<", "x\r\ny\n" * 3000, "no line end " * 9000]


def plain_version(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    a, b, _, order = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    if not text or re.search("<[PSM]>", text):
        return n, "plain", None, None, text
    low, high = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if order % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_match_a_plain_version_and_can_be_undone(spark):
    texts = TEXTS * 12
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    moved = fill_middle.move_middles(docs)
    rows = moved.withColumn("back", fill_middle.restored_text(moved.output, moved.form)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_version(r.doc_id, texts[r.doc_id])
        assert r.back == (texts[r.doc_id] or "")


def test_shares_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, "a\nb") for i in range(400)] + [(None, "a\nb")] * 2, "doc_id long, text string")
    forms = [r.form for r in fill_middle.move_middles(docs, share=50, suffix_first=0).collect()]
    assert set(forms) == {"plain", "psm"} and 140 < forms.count("plain") < 260
    assert fill_middle.move_middles(docs.where("doc_id < 0")).count() == 0
