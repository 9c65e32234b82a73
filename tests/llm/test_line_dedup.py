from collections import defaultdict

from coview.llm import line_dedup

WHITE = " \t\n\x0b\x0c\r"
SHARED = "A line that several documents share"
# Made-up texts: shared lines in other case and spacing, short shared lines, repeats inside a document.
TEXTS = [f"own line number {i} of the first kind\n{SHARED}\nshort" for i in range(9)] + [
    f"  {SHARED.upper()}\t\n{SHARED}\nend", None, "", "\n\n", "twice in two documents only\nx", "twice in two documents only",
    "É" * 20, "É" * 20, "é" * 20 + "\n" + "É" * 20, "x" * 19, "x" * 19, "x" * 19, "long line " * 5000, "long line " * 5000,
    "y\n" + "long line " * 5000 + "\r\nz"]


def expected(rows, min_docs=3):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))
    holders = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if not (len(key(x)) >= 20 and len(holders[key(x)]) >= min_docs
                                         and i < max(holders[key(x)]))]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_matches_brute_force(spark):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, "n") for i, t in rows], "doc_id long, text string, line string")
    for batches in (1, 4, 7):
        got = {r.doc_id: (r.text, r.n_lines, r.n_dropped)
               for r in line_dedup.drop_repeated_lines(docs, batches=batches).collect()}
        assert got == expected(rows)


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, SHARED)] * 4 + [(1, SHARED)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, schema)).collect()
    assert [r.n_dropped for r in got] == [0] * 5
