import re
from collections import Counter

from coview.llm import quality_rules as Q

# Made-up texts with repeated lines and windows, symbols, wide characters and odd white space.
TEXTS = ["a b c d e a b c d e f", "a b c d e f g h i j k l", None, "", " \n ", "x\nx\n x\n\n\nx", "#*$ |<>& %% é漢 🙂",
         "one two\x0bthree\x0cfour five six one two three four five six seven eight nine ten", "w " * 3000,
         "a a a a a a", "l\n" * 12 + "é", "no-break space is part of a word and so is   this one too"]


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        dup += line in seen and bool(re.search(r"[^\x20\x09-\x0D]", line))
        seen.add(line)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered))


def test_figures_match_brute_force(spark):
    docs = spark.createDataFrame([(i, t, None, 5) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, source string, n_words int")
    for r in Q.apply_rules(docs.coalesce(1)).collect():
        figures = expected(TEXTS[r.doc_id])
        assert tuple(r[k] for k in Q.FIGURES) == figures, TEXTS[r.doc_id]
        assert r.base_failed == (figures[0] < 10 or 100 * figures[4] > 20 * figures[0])
        assert r.kept == (not r.base_failed and accepted(figures, TEXTS[r.doc_id] or ""))
        assert r.text == (TEXTS[r.doc_id] or "")


def accepted(figures, text):
    """Words of 3 to 10 characters on average, at most 10 symbols to 100 words and 30 repeated lines of 100."""
    n_words, chars, symbols, dup, _ = figures
    return 3 * n_words <= chars <= 10 * n_words and 10 * symbols <= n_words and 10 * dup <= 3 * (text.count("\n") + 1)


def test_symbols_word_lengths_and_repeated_lines_are_judged(spark):
    # Made-up texts of 20 different words: plain, with symbols, with short and long words, with repeated lines.
    words = [f"word{chr(97 + k)}" for k in range(20)]
    texts = {"plain": " ".join(words), "two symbols": " ".join(words) + "%%", "three symbols": " ".join(words) + "%%%",
             "short": " ".join(w[-1] for w in words), "long": " ".join(w * 3 for w in words),
             "lines": "\n".join(words + ["again"] * 9), "more lines": "\n".join(words[:10] + ["x y", words[0]] * 6)}
    docs = spark.createDataFrame([(i, t, "site") for i, t in enumerate(texts.values())], "doc_id long, text string, source string")
    found = {name: r for name, r in zip(texts, sorted(Q.apply_rules(docs, Q.Limits(max_repeat_percent=100)).collect()))}
    assert [name for name, r in found.items() if r.kept] == ["plain", "two symbols", "lines"]


def test_boilerplate_lines_are_removed(spark):
    # Made-up pages: the menu goes, whatever its case and the blanks around it; blank and other lines stay.
    menu = "All products and prices of this shop"
    own = [f"The article number {i} is about\n\na thing that no other page of the shop has described yet, item {i}" for i in range(25)]
    rows = [(i, f"{menu}\n{x}\n {menu.upper()} ", None) for i, x in enumerate(own)] + [(99, menu, "other shop")]
    found = {r.doc_id: r.text for r in Q.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == dict(enumerate(own)) | {99: menu}


def test_documents_of_boilerplate_are_rejected(spark):
    menu = "Home Products Prices Contact and terms of use for every visitor of this site"
    rows = [(i, f"{menu}\nitem {i}", "shop") for i in range(30)]
    rows += [(100 + i, f"{menu}\n" + f"a long and proper article number {i} " * 1 + " ".join(
        f"word{i}x{k}" for k in range(60)), "shop") for i in range(30)]
    # The same line on a host where it is rare, and a text that was copied whole.
    rows += [(200, f"{menu}\nitem x", "other")] + [(300 + i, "one text copied whole to many places of the site " + menu,
                                                     "copies") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.kept for r in Q.apply_rules(docs).collect()}
    assert {i for i, k in kept.items() if not k} == set(range(30))


def test_blanks_in_boilerplate_do_not_count(spark):
    # Made-up documents of 1000 characters in words: 400 are their own, 600 are in a line with 119 blanks.
    shared = " ".join(f"m{k:04}" for k in range(120))
    rows = [(i, shared + "\n" + " ".join(f"{i:02}{k:03}" for k in range(80)), "shop") for i in range(30)]
    found = Q.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {(r.word_chars, r.boiler_chars, r.kept) for r in found} == {(1000, 600, True)}


def rejected_by_hand(rows, limits):
    """Places of the rows that are unlike prose or have too little left without their host's boilerplate, by plain loops."""
    texts = {(host, text or "") for _, text, host in rows}
    key = lambda line: line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})
    docs = Counter((host, line) for host, text in texts for line in {key(x) for x in text.split("\n")})
    size = Counter(host for host, _ in texts)
    for place, (_, text, host) in enumerate(rows):
        solid = lambda x: len(re.sub(r"[\x20\x09-\x0D]", "", x))
        common = [x for x in (text or "").split("\n") if docs[host, key(x)] >= limits.line_docs
                  and docs[host, key(x)] > limits.line_share * size[host]]
        if (solid(text or "") - sum(map(solid, common)) < limits.min_left * solid(text or "")
                or not accepted(expected(text), text or "")):
            yield place


def test_boilerplate_verdicts_match_brute_force(spark):
    import random
    draw, limits = random.Random(4), Q.Limits(min_words=0, max_repeat_percent=100, line_docs=4)
    lines = [f"Shared line number {k} of a made-up site " * (1 + k % 3) for k in range(12)]
    rows = [(draw.choice([None, 1, i]), "\n".join(draw.choices(lines, k=draw.randint(0, 4)) + [f"own {i} " * draw.randint(0, 9)]),
             draw.choice([None, "", "a", "b"])) for i in range(300)]
    rows += rows[:40] + [(5, None, "a")]  # rows that occur twice, with and without an id
    docs = spark.createDataFrame([(*r, n) for n, r in enumerate(rows)], "doc_id long, text string, source string, place long")
    found = Q.apply_rules(docs.withColumnRenamed("doc_id", "old"), limits, "place").collect()
    rejected = set(rejected_by_hand(rows, limits))
    assert {r.place for r in found if not r.kept} == rejected and 20 < len(rejected) < 300
    # With the real ids, null and repeated ones, every row still has its own verdict.
    by_id = Q.apply_rules(docs, limits).collect()
    assert Counter((r.doc_id, r.kept) for r in by_id) == Counter((r[0], n not in rejected) for n, r in enumerate(rows))


def test_empty_table(spark):
    assert Q.apply_rules(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
