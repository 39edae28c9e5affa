"""Toxicity scores: accuracy on labels kept from training, and odd input."""

import random

from pyspark.sql import functions as F

from msgledger.llm import toxicity


# Made-up texts: toxic ones hold some of a few telling words among plain ones.
def made_up_texts(n):
    rng = random.Random(8)
    plain, telling = [f"plain{i}" for i in range(200)], [f"nasty{i}" for i in range(6)]
    rows = []
    for i in range(n):
        toxic = int(rng.random() < 0.2)
        words = rng.choices(plain, k=40) + (rng.sample(telling, 3) if toxic else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_labels_are_found(spark):
    rows = made_up_texts(1200)
    table = spark.createDataFrame(rows, "doc_id long, text string, truth int").repartition(4)
    labels = table.where("doc_id % 2 = 0").select("doc_id", F.col("truth").alias("toxic"))
    docs = table.withColumn("toxicity", F.lit("kept out"))
    scored = toxicity.score(docs, toxicity.fit(docs, labels)).where(toxicity.held_out(F.col("doc_id"))).collect()
    found = [r.toxicity >= toxicity.REJECT_FROM for r in scored]
    toxic = [r.truth == 1 for r in scored]
    assert sum(f and t for f, t in zip(found, toxic)) >= 0.9 * sum(toxic) > 0
    assert sum(f and not t for f, t in zip(found, toxic)) <= 0.02 * len(toxic)


def test_odd_and_empty_input(spark):
    docs = spark.createDataFrame([(1, None), (None, "x"), (2, ""), (2, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([(None, 1), (7, None), (9, 1)], "doc_id long, toxic int")
    scores = [r.toxicity for r in toxicity.score(docs, toxicity.fit(docs, none)).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    empty = docs.where("false")
    assert toxicity.score(empty, toxicity.fit(empty, none)).count() == 0
