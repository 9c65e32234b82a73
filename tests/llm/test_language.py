import random

from coview.llm import language

WORDS = {"en": "the and with this from that have which their would".split(),
         "de": "und der nicht eine werden schon zwischen über für ich".split(),
         "fr": "les des une dans pour avec être cette nous où".split()}


def page(seed, lang, declared, n=30):
    """A made-up page: words of one language, markup that may declare another."""
    text = " ".join(random.Random(seed).choices(WORDS[lang], k=n))
    return f'<html lang="{declared}"><script>var the = "and with";</script><body><p>{text}</p></body></html>'


def test_evidence_is_fused(spark):
    rows, truth = [], {}
    for i in range(300):
        lang = ("en", "de", "fr")[i % 3]
        declared = "en" if i % 10 == 0 else lang  # a tenth keep the template's language
        rows.append((i, f"https://{lang}{i % 4}.example.{lang}/p/{i}", page(i, lang, declared)))
        truth[i] = lang
    # Without words, or without any mark-up: address and host decide.
    rows += [(1000, "https://de1.example.de/empty", "<html></html>"), (1001, None, None), (1002, "no address", ""),
             (1003, "https://fr2.example.fr/", page(1, "fr", "fr", 40000)), (5, rows[5][1], rows[5][2])]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    got = [(r.page_id, r.language, r.probability) for r in language.page_languages(pages.repartition(3)).collect()]
    assert len(got) == len(rows) and all(0 < p <= 1 + 1e-9 for _, _, p in got)
    found = {i: x for i, x, _ in got}
    assert all(found[i] == x for i, x in truth.items())
    assert found[1000] == "de" and found[1003] == "fr"


def test_rare_languages_are_answers_too(spark):
    # Made-up languages, more than one block of them: each has its own code and words.
    codes = [a + b for a in "abcdefghijklmnop" for b in "abcdefghijklmn"]
    rows = [(3 * k + i, f"https://{c}.example/{i}", f'<html lang="{c}"><p>' + " ".join(f"{c}{w}{c}" for w in "uvwxyz") * 4)
            for k, c in enumerate(codes) for i in range(3 if k < 200 else 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = language.page_languages(pages).collect()
    assert len(codes) > 200 and len(found) == len(rows)
    assert [r for r in found if not r.language == r.text_language == r.declared] == []


def test_no_pages_and_nothing_declared(spark):
    schema = "page_id long, url string, html string"
    assert language.page_languages(spark.createDataFrame([], schema)).count() == 0
    one = language.page_languages(spark.createDataFrame([(1, None, "text")], schema)).first()
    assert one.language is None and one.declared == "none"
