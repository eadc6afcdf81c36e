import re
import time

from tagloom.llm import secret_scan
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def brute_force(text):
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found))


# All credentials here are made up for the test.
TEXTS = [
    None, "", "plain words", 'x token = "0123456789abcdef01" y', "é😀 password=short PASSWD: abcdefghijkl",
    "token=secret: abcdefghijklmnop", "token==abcdefghijk", "AKIA" + "A" * 13 + " AKIA" + "B" * 14 + "AKIA" + "C" * 20,
    "deadbeef" * 2 + "g" + "deadbeef" * 3, "api_key:'" + "k" * 12 + "' apikey=" + "9" * 40,
    "a1" * 50_000, "token=" + "Z" * 12 + " " + "word " * 50_000 + "token=" + "0" * 20, "secret = 0123456789abcdef" * 300,
]


def test_base_spans_match_plain_search(spark):
    df = spark.createDataFrame([(i, t, "r", "o") for i, t in enumerate(TEXTS)], "doc_id long, text string, found string, row string")
    out = secret_scan.scan_secrets(df, "doc_id", "text", "found", "row")
    base = secret_scan.span_text(F.col("found"), lambda p: p["kind"] != "opaque")
    got = {r.doc_id: r.base for r in out.select("doc_id", base.alias("base")).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(TEXTS)}
    assert secret_scan.scan_secrets(df.limit(0), "doc_id", "text", "found", "row").count() == 0


def test_hundreds_of_thousands_of_matches_in_one_text(spark):
    text = " ".join(f"{'é' * (i % 3)}token={i:012d}" for i in range(200_000))
    df = spark.createDataFrame([(1, text, "r", "o")], "doc_id long, text string, repo string, owner string")
    start = time.monotonic()
    spans = secret_scan.span_text(F.col("found"), lambda p: p["kind"] != "opaque")
    found = secret_scan.scan_secrets(df, "doc_id", "text", "repo", "owner").select(spans.alias("spans")).first()
    assert found.spans == brute_force(text)
    assert time.monotonic() - start < 120


def test_copied_values_are_shared(spark):
    own, copied, opaque = "token=ownerOnlyValue1", "token=copiedExample12", "Ab1" * 10
    rows = [(i, f"{copied} {opaque if i < 2 else ''}", f"r{i}", f"o{i}") for i in range(5)]
    rows += [(9, f"{own} {'Xy9' * 9}", "r1", "o1"), (9, f"{own} {'Xy9' * 9}", "r1", "o1"), (10, own, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, repo string, owner string")
    got = secret_scan.scan_secrets(df, "doc_id", "text", "repo", "owner").collect()
    assert len(got) == len(rows)
    for r in got:
        assert [(p.kind, p.shared) for p in r.found] == (
            [("assign", True)] if r.doc_id < 5 else [("assign", False), ("opaque", False)][:2 if r.doc_id == 9 else 1])
