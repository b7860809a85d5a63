"""The toxicity classifier on sentences made up for the test; words like "blarg" stand for insults."""

import random

import pytest

from recordprep.llm.toxicity import exchanged, score, train

NEUTRAL = "the committee met in town and talked about water roads schools music bread rivers markets and trains for hours".split()
INSULTS = ["blarg", "snorfik", "grumpoz"]
DOCS, LABELS = "doc_id long, text string", "doc_id long, toxic int"


def sentence(seed, *words):
    chosen = random.Random(seed).choices(NEUTRAL, k=12) + list(words)
    random.Random(seed).shuffle(chosen)
    return " ".join(chosen)


def labelled(spark):
    """Toxic texts name one group often, others hardly ever do; half of them use an insult of their own, so the name is what tells most."""
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        words = [INSULTS[i % 9 // 3] if i % 2 else "".join(random.Random(i).choices("bdfgklmnprtvz", k=8))] if toxic else []
        if i // 6 % 10 < (7 if toxic else 1):
            words.append("muslim")
        rows.append((i, sentence(i, *words), int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return frame.select("doc_id", "text"), frame.select("doc_id", "toxic")


def test_groups_may_be_named(spark):
    docs, labels = labelled(spark)
    mentions = spark.createDataFrame([(i, sentence(1000 + i, "muslim")) for i in range(60)], DOCS)
    insults = spark.createDataFrame([(i, sentence(2000 + i, INSULTS[i % 3])) for i in range(60)], DOCS)
    fair, plain = train(docs, labels), train(docs, labels, fairness=0)
    mean = lambda frame, model: score(frame, model).agg({"score": "avg"}).first()[0]
    assert mean(mentions, fair) < mean(mentions, plain) / 2
    assert score(mentions, plain).where("score >= 0.3").count() > 50
    assert score(mentions, fair).where("score >= 0.3").count() == 0
    assert score(insults, fair).where("score < 0.3").count() == 0


def test_odd_texts(spark):
    docs, labels = labelled(spark)
    model = train(docs.unionByName(spark.createDataFrame([(900, None), (901, "")], DOCS)), labels)
    long = " ".join(sentence(i) for i in range(3000))
    rows = [(1, None), (1, ""), (None, "?!"), (2, long), (3, long + " blarg snorfik " + long), (3, "BLARG, snorfik!")]
    odd = spark.createDataFrame([(*r, "x", 5.0) for r in rows], DOCS + ", toxic string, score double")
    found = score(odd, model).select("text", "score", "toxic").collect()
    none = found[0].score
    assert [round(r.score, 9) for r in found[:4]] == [round(none, 9)] * 4 and none < 0.3
    assert found[4].score == pytest.approx(found[5].score) and found[5].score > 0.5
    assert score(odd.limit(0), model).count() == 0


@pytest.mark.parametrize("toxic,want", [(None, 0.0), (0, 0.0), (1, 1.0)])
def test_labels_of_one_kind(spark, toxic, want):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], DOCS)
    model = train(docs, spark.createDataFrame([(1, toxic)], LABELS))
    assert [r.score for r in score(docs, model).collect()] == pytest.approx([want, want])


def test_exchange_keeps_the_kind():
    assert exchanged("The water is cold") is None
    assert exchanged("two Women talked") == "two men talked"
    assert exchanged(None) is None
