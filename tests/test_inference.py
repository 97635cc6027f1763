"""Batch generation: row alignment, blank prompts, equal prompts and per-row failures."""

from __future__ import annotations

import os
import sys
import uuid

from pyspark import cloudpickle

from shoken.plans import inference

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlakyModel:
    """A model that fails on prompts mentioning 故障 (made up for the test)."""

    def __call__(self, prompt: str) -> str:
        if "故障" in prompt:
            raise RuntimeError("model unavailable")
        return "reply:" + str(len(prompt))


def flaky_factory():
    return FlakyModel()


def test_reply_drafts_rows_and_failures(spark):
    # Made-up customer comments for the test.
    rows = [(1, "店員さんが親切でした。"), (2, "  "), (3, None), (4, "レジが故障していました。"), (5, "店員さんが親切でした。"), (6, "　")]
    fb = spark.createDataFrame(rows, "feedback_id long, body string")
    got = {r.feedback_id: r for r in inference.reply_drafts(fb, flaky_factory).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    for i in (2, 3, 6):
        assert got[i].response is None and got[i].error is None
    assert got[4].response is None and "model unavailable" in got[4].error
    assert got[1].response == got[5].response and got[1].error is None
    assert all(not (r.response and r.error) for r in got.values())


def counting_factory():
    """A model that answers with its worker and with a number of its own."""
    name = f"{os.getpid()} {uuid.uuid4().hex}"
    return lambda prompt: name


def test_one_model_per_worker(spark):
    prompts = spark.range(400).selectExpr("concat('comment ', id) AS p").repartition(40)
    seen = set()
    for _ in range(2):
        seen |= {r.response for r in inference.generate(prompts, "p", counting_factory).collect()}
    assert len(seen) == len({name.split()[0] for name in seen})


def test_responses_outlast_a_run(spark, scratch_dir):
    # Made-up customer comments for the test.
    fb = spark.createDataFrame([(1, "親切でした。"), (2, "故障していました。"), (3, None)], "feedback_id long, body string")
    path = os.path.join(scratch_dir, "answers")
    first = {r.feedback_id: r for r in inference.reply_drafts(fb, flaky_factory, path).collect()}
    assert first[1].response and first[2].error and first[3].response is None and first[3].error is None
    more = fb.union(spark.createDataFrame([(4, "広い。")], fb.schema))
    again = {r.feedback_id: r for r in inference.reply_drafts(more, counting_factory, path).collect()}
    assert again[1] == first[1] and again[2].response == again[4].response and again[2].error is None and len(again) == 4


def test_default_model_is_deterministic(spark, sf0001):
    a = sorted(tuple(r) for r in inference.feedback_reply_drafts(spark, sf0001).collect())
    b = sorted(tuple(r) for r in inference.feedback_reply_drafts(spark, sf0001).collect())
    assert a == b and len(a) == spark.read.parquet(sf0001 + "/feedback.parquet").count()


class BatchModel:
    """A model answering several prompts per call (made up for the test)."""

    def batch(self, prompts):
        return [p.upper() for p in prompts]

    def __call__(self, prompt):
        return prompt.upper()


def batch_factory():
    return BatchModel()


def test_batched_model_calls(spark):
    df = spark.createDataFrame([(i, f"p{i % 7}") for i in range(40)], "id long, prompt string")
    out = {r.prompt: r.response for r in inference.generate(df, "prompt", batch_factory, batch_size=3).collect()}
    assert out == {f"p{i}": f"P{i}" for i in range(7)}
