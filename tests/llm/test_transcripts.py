import os
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import transcripts


def test_viterbi_equals_trying_every_path():
    rng = np.random.default_rng(4)
    follow, shown = rng.normal(size=(4, 3)), rng.normal(size=(6, 3))

    def score(path):
        return sum(follow[a, b] + shown[i, b] for i, (a, b) in enumerate(zip((3, *path), path)))

    assert tuple(transcripts.viterbi(follow, shown)) == max(product(range(3), repeat=6), key=score)


def test_hidden_roles_are_recovered(spark, sf001):
    turns = spark.read.parquet(os.path.join(sf001, "conversations.parquet"))
    hidden = F.pmod(F.xxhash64("conv_id", "turn"), F.lit(4)) == 0
    got = transcripts.recover_roles(turns.withColumn("role", F.when(~hidden, F.col("role"))))
    both = got.withColumnRenamed("role", "found").join(turns.where(hidden).select("conv_id", "turn", "role"), ["conv_id", "turn"]).collect()
    assert len(both) > 50
    assert np.mean([r.role == r.found for r in both]) > 0.9


def test_odd_turns(spark, odd):
    turns = spark.read.parquet(os.path.join(odd, "conversations.parquet"))
    got = transcripts.rendered_conversations(spark, odd).collect()
    assert len(got) == turns.count() and {r.role for r in got} <= set(transcripts.ROLES)
    # These chat turns are made up for the test.
    rows = [(1, 0, None, "Human: hi?", 1), (1, 1, None, "AI: hello", 1), (1, 2, "narrator", None, 1), (None, None, None, None, 1), (2, 0, "USER ", "Q: kept", 1)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, marker int")
    found = {(r.conv_id, r.turn): r for r in transcripts.recover_roles(df).collect()}
    assert found[1, 0].rendered == "<|user|>\nhi?\n<|end|>" and found[1, 1].rendered == "<|assistant|>\nhello\n<|end|>"
    assert found[2, 0].rendered == "<|user|>\nQ: kept\n<|end|>" and len(found) == 5
    assert transcripts.recover_roles(df.limit(0)).count() == 0


def test_long_conversations_are_decoded_whole(spark):
    """Cut into many stretches, the path scores as well as that of one plain pass, and is the same."""
    rng = np.random.default_rng(7)
    follow, shown = rng.normal(size=(4, 3)), rng.normal(size=(10_000, 3))
    cuts = [0, 1, 700, 5_000, 5_001, 10_000]
    parts = [shown[a:b] for a, b in zip(cuts, cuts[1:])]
    enter, leave = transcripts.borders([transcripts.passage(follow, p) for p in parts])
    path = [r for p, a, b in zip(parts, enter, leave) for r in transcripts.viterbi(follow, p, a, b)]
    assert path == transcripts.viterbi(follow, shown)

    # These chat turns are made up for the test: a long conversation without a
    # system turn, with unmarked turns near its end, and many short ones.
    speak = [("user", "what is this, and why?"), ("assistant", "a long answer " * 9)]
    rows = [(1, i, None if i >= 2_000 else speak[i % 2][0], speak[i % 2][1]) for i in range(2_010)]
    rows += [(c, i, r, t) for c in range(2, 300) for i, (r, t) in enumerate([("system", "be brief"), *speak])]
    rows += [(None, None, "user", "same")] * 500
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole, cut = ({(r.conv_id, r.turn): r.role for r in transcripts.recover_roles(turns, s).collect()} for s in (transcripts.STRETCH, 64))
    assert whole == cut and all(cut[1, i] == speak[i % 2][0] for i in range(2_010))


def test_places_count_every_turn_of_a_conversation(spark, scratch):
    rows = [(c, i, "user", "x") for c, n in ((1, 3_000), (2, 1), (None, 40)) for i in range(n)]
    seen = transcripts._seen(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7))
    placed = transcripts._placed(transcripts.write_table(seen, f"{scratch}/seen"), f"{scratch}/ordered", 100)
    got = placed.join(spark.read.parquet(f"{scratch}/seen").select("line", "turn"), "line").collect()
    assert len(got) == 3_041 and all(r.place == r.turn and r.stretch == r.turn // 100 for r in got)
    assert {(r.conv_id, r.size) for r in got} == {(1, 3_000), (2, 1), (None, 40)}


def test_a_transcript_in_one_text_is_cut_into_turns(spark):
    # This transcript is made up for the test.
    text = "Human: is it open: now?\nyes or no\r\nAI: it is\n### User: thanks"
    df = spark.createDataFrame([(1, 0, None, text), (2, 0, "user", text)], "conv_id long, turn long, role string, text string")
    got = sorted((r.conv_id, r.part, r.role, r.rendered.split("\n", 1)[1]) for r in transcripts.recover_roles(df).collect())
    assert got == [
        (1, 0, "user", "is it open: now?\nyes or no\n<|end|>"),
        (1, 1, "assistant", "it is\n<|end|>"),
        (1, 2, "user", "thanks\n<|end|>"),
        (2, 0, "user", text + "\n<|end|>"),
    ]
