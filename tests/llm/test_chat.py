from collections import defaultdict

from coview.llm import chat

# Made-up dialogues: three speakers, a system turn, a mark inside a text, nulls, repeats and a far turn number.
TURNS = [(1, 0, "system", "Be brief."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob lee", "Hello"), (1, 3, "ann", None),
         (1, 5000, "cy", "Bye"), (2, 0, "user", "x"), (2, 0, "user", "x"), (2, None, None, "y"), (None, 0, "user", "z"),
         (None, 1, "assistant", "long " * 5000), (3, 0, "system", "alone")]


def expected():
    talks = defaultdict(list)
    for c, n, who, text in TURNS:
        talks[c].append((n is not None, n or 0, who or "unknown", (text or "").replace("<|", "< |")))
    out = {}
    for c, turns in talks.items():
        for me in {w for _, _, w, _ in turns} - {"system"}:
            whole, learn = "", []
            for _, _, who, text in sorted(turns):
                head = ("assistant" if who == me else "system" if who == "system"
                        else "user name=" + who.replace(" ", "_"))
                whole += f"<|start|>{head}\n"
                if who == me:
                    learn.append((len(whole), len(whole) + len(text) + len("<|end|>")))
                whole += text + "<|end|>\n"
            out[c, me] = whole, learn
    return out


def test_every_view_matches_plain_rendering(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string").repartition(3)
    turns = turns.selectExpr("*", "'x' AS speaker", "1 AS start")
    got = {(r.conv_id, r.perspective): (r.text, [tuple(x) for x in r.learn]) for r in chat.dialogues(turns).collect()}
    assert got == expected()
    assert chat.perspectives(turns.limit(0)).count() == 0
