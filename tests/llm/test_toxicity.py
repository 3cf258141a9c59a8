import random

from tierhouse.llm.toxicity import drop_toxic, held_out, score_toxicity


def made_up_corpus(count=1500):
    """Made-up documents; a tenth holds an invented slur whose endings vary. A few labels are wrong."""
    rng = random.Random(4)
    syllables = "ka lo mi ne ru sa te vo zi pu".split()
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randrange(1, 5)))
    docs, labels = [], []
    for i in range(count):
        toxic = rng.random() < 0.1
        text = [word() for _ in range(rng.randrange(5, 150))]
        if toxic:
            text.insert(rng.randrange(len(text)), "grobble" + word())
        docs.append((" ".join(text), i, 1.0))
        labels.append((i, int(toxic != (rng.random() < 0.01))))
    return docs, labels, {i for t, i, _ in docs if "grobble" in t}


def test_held_out_accuracy(spark):
    docs, labels, toxic = made_up_corpus()
    extra = [(None, 9001, 0.0), ("", 9002, 0.0), ("You idiot", None, 0.0), ("ka " * 60_000, 9003, 0.0), (docs[0][0], 0, 0.0)]
    frame = spark.createDataFrame(docs + extra, "text string, doc_id long, score double")
    marks = spark.createDataFrame([*labels, (None, 1), (9001, None)], "doc_id long, toxic int")
    got = score_toxicity(frame, marks.where(~held_out("doc_id"))).collect()
    assert len(got) == len(docs) + len(extra) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    found = {r.doc_id for r in got if r.predicted}
    assert len(toxic - found) <= 0.02 * len(toxic) and len(found - toxic - {None}) <= 5 and None in found
    left = drop_toxic(frame, marks)
    assert left.columns == frame.columns and left.count() == sum(not r.predicted for r in got)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "what an idiot"), (2, "what a day")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.doc_id: r.predicted for r in score_toxicity(docs, none).collect()} == {1: 1, 2: 0}
    assert score_toxicity(docs.limit(0), none).collect() == []
