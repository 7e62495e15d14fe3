"""Held-out accuracy on invented insults, and how context changes a clause's weight."""

from __future__ import annotations

import random

from rfmstore.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity, train_toxicity


def labelled(count: int, seed: int):
    """Made-up texts; toxic ones hold a word that starts with a made-up insult."""
    draw = random.Random(seed)
    syllables = "ka lo mi ne pu ra so ti vu we".split()
    word = lambda: "".join(draw.choice(syllables) for _ in range(draw.randint(1, 4)))
    docs, labels = [], []
    for i in range(count):
        words = [word() for _ in range(draw.randint(5, 80))]
        toxic = int(i % 8 == 0)
        if toxic:
            words[draw.randrange(len(words))] = draw.choice(["gromf", "zubbel"]) + word()
        docs.append((i, " ".join(words) + "."))
        labels.append((i, toxic))
    return docs, labels


def test_held_out_accuracy(spark):
    docs, labels = labelled(2400, 7)
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    model = train_toxicity(docs, spark.createDataFrame(labels[:1600], "doc_id long, toxic int"))
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    wrong = [i for i, toxic in labels[1600:] if (scores[i] >= 0.7) != toxic]
    assert len(scores) == 2400 and len(wrong) <= 8


def test_context_changes_the_weight():
    model = ToxicityModel({"idiot": 1.0})
    weight = lambda text: model.clause_weights(text)[0]
    assert weight("you are an idiot") > weight("an idiot") > weight("not an idiot")
    assert weight("an idiot") > weight("she said an idiot came") > 0 == weight("a clown. Not here")


def test_odd_tables(spark):
    schema = "doc_id long, text string, score string, toxic int"
    rows = [(None, None, "a", 1), (1, "", "b", None), (1, "you idiot " * 50_000, None, 0), (2, "fine", "c", 1)]
    docs = spark.createDataFrame(rows, schema)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = train_toxicity(docs, none)
    assert score_toxicity(docs, model).count() == 4
    assert sorted(r.score or "" for r in drop_toxic(docs, model).collect()) == ["a", "b", "c"]
    assert drop_toxic(spark.createDataFrame([], schema), model).count() == 0
    odd = spark.createDataFrame([(None, 1), (1, None), (1, 7), (99, 1), (2, 0)], "doc_id long, toxic int")
    assert score_toxicity(docs, train_toxicity(docs, odd)).count() == 4
