import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom.llm import toxicity as tx

# All texts here are made up for the test.


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(12)
    words = [f"{a}{b}" for a in "ba ke li mo nu pra sto".split() for b in "dan fel gor hin jup kat len".split()]
    rows = []
    for i in range(900):
        text = [rng.choice(words) for _ in range(rng.randrange(20, 90))]
        toxic = i % 6 == 0
        if toxic:
            for _ in range(3):
                text.insert(rng.randrange(len(text)), rng.choice(["zorgle", "Zorgled!", "vexnark,", "***vexnarks"]))
        rows.append((i, " ".join(text), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_documents(corpus):
    trained = F.col("doc_id") % 5 != 0
    grammar = tx.learn_grammar(corpus, corpus.where(trained).select("doc_id", "toxic"))
    assert {s[:4] for s in grammar.stems} == {"zorg", "vexn"}
    rest = corpus.where(~trained).select("toxic", tx.toxicity(F.col("text"), grammar).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in rest]) > 0.98


def test_clauses_are_scored_as_a_whole():
    labels = tx.Labels({"zorg": 1.0})
    kind = lambda text: int(np.argmax(tx.clause_features(text, labels)[:4]))
    assert [kind(t) for t in ("a zorg here", "you zorg", "you are not a zorg", "she said you zorg")] == [0, 1, 2, 3]
    assert kind("She said so. You zorg") == 1
    assert [kind(t) for t in ("Don't be shy, you zorg", "Nobody likes you, zorg", "zorgs like you", "She wrote: you zorg")] == [1, 1, 1, 3]
    assert tx.clause_features("They will kill you", labels)[4] > 0
    assert tx.clause_features("They will not kill you", labels)[4] == 0


def _read_word_by_word(words):
    """Sums of plain, aimed, denied and reported insults and of aimed threats, found by looking
    around each match in its clause."""
    found, clause = [0.0] * 5, []
    for word in words + ["so."]:
        clause.append(word.strip(",."))
        if word.endswith(","):
            clause.append(",")
        if not word.endswith("."):
            continue
        places = [i for i, w in enumerate(clause) if w != ","]
        plain = [clause[i] for i in places]
        held = []

        def settle(aimed):
            for match in held:
                if match == "kill":
                    found[4] += aimed
                else:
                    found[aimed] += 1
            held.clear()

        last = None
        for n, w in enumerate(plain):
            if w in ("zorg", "kill"):
                denied = any(plain[m] == "not" and "," not in clause[places[m]:places[n]] for m in range(max(n - 4, 0), n))
                if "said" in plain[:n]:
                    found[3] += w == "zorg"
                elif denied:
                    found[2] += w == "zorg"
                else:
                    if held and n - last > 6:
                        settle(False)
                    held.append(w)
                    last = n
                    if "you" in plain[max(n - 6, 0):n]:
                        settle(True)
            elif w == "you" and held:
                settle(n - last <= 6)
        settle(False)
        clause = []
    return found


def test_composed_transducers_find_what_a_look_around_each_match_finds():
    rng = random.Random(5)
    labels = tx.Labels({"zorg": 1.0})
    for _ in range(4000):
        words = [rng.choice(["zorg", "kill", "you", "not", "said"] + ["so"] * rng.choice([2, 12])) + rng.choice(["", "", "", "", "", ",", "."])
                 for _ in range(rng.randrange(1, 40))]
        assert np.allclose(np.expm1(tx.clause_features(" ".join(words), labels)[:5]), _read_word_by_word(words)), words


def test_short_words_can_be_insults(spark):
    rows = [(i, f"some text {'zog' if i % 2 else 'zogger'} here", i % 2) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert set(tx.learn_grammar(docs, docs.select("doc_id", "toxic")).stems) == {"zog"}


def test_odd_texts_and_labels(spark, corpus):
    odd = spark.createDataFrame([(None, None, None), (1, "", 3), (1, "", 0), (2, "zorgle " * 50_000, None)], "doc_id long, text string, toxic int")
    for labels in (odd, odd.limit(0)):
        grammar = tx.learn_grammar(odd, labels)
        scores = [r[0] for r in odd.select(tx.toxicity(F.col("text"), grammar)).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
