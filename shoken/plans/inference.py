"""Batch text generation with a caller-supplied model: reply drafts and store commentary.

The model runs inside `mapInPandas` tasks. It is built once per Python worker
process and kept there for later tasks, never per row. Equal prompts are sent
once: prompts are deduplicated before inference and the answers joined back.
A failing call sets `error` for that prompt and the job continues. The default
model is a deterministic template writer, so reruns and task retries give the
same text; any callable taking a prompt and returning text can replace it.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Callable, Iterator
from types import ModuleType

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoken.functions.text import trim_space
from shoken.plans import common
from shoken.plans.gold import store_summary
from shoken.plans.text import store_scorecard
from shoken.sources.catalog import Workspace, ensure_checkpoint_dir, session_workspace
from shoken.sources.tables import Sources

# Instruction placed before each customer comment in a reply prompt.
REPLY_INSTRUCTION = "次のお客様の声に、店舗スタッフとして丁寧な返信文を作成してください。\nお客様の声: "
# Instruction placed before each store's figures in a commentary prompt.
INSIGHT_INSTRUCTION = "次の店舗指標から、店長向けの短い分析コメントを日本語で作成してください。\n"

ModelFactory = Callable[[], Callable[[str], str]]

# Ship this module's code with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TemplateReplyModel:
    """Offline stand-in for a language model: a polite, deterministic template answer.

    The wording depends on the whole comment (the number of points it makes), so
    equal prompts always get equal answers.
    """

    def __call__(self, prompt: str) -> str:
        if prompt.startswith(INSIGHT_INSTRUCTION):
            facts = prompt[len(INSIGHT_INSTRUCTION):].replace("\n", "、")
            return f"指標の要約: {facts}。前年との比較と客層の変化に注目してください。"
        body = prompt[len(REPLY_INSTRUCTION):] if prompt.startswith(REPLY_INSTRUCTION) else prompt
        points = len({p.strip() for p in re.split(r"[。！？!?\n]", body) if p.strip()})
        return (f"貴重なご意見をありがとうございます。いただいた{points}点のご指摘を店舗で共有し、"
                "改善に努めてまいります。今後ともよろしくお願いいたします。")


def template_model() -> Callable[[str], str]:
    return TemplateReplyModel()


def _model_for(factory: ModelFactory, key: str) -> Callable[[str], str]:
    """The worker's model for `key`, built on first use.

    Models are kept in a module of their own: it lasts as long as the worker, while the globals of
    code shipped with a task last as long as the task.
    """
    kept = sys.modules.setdefault("shoken_worker_models", ModuleType("shoken_worker_models")).__dict__
    if key not in kept:
        kept[key] = factory()
    return kept[key]


def _call_all(model, prompts: list[str]) -> tuple[list, list]:
    """Call the model on prompts; a failing call fails only its own rows."""
    if hasattr(model, "batch"):
        try:
            return [str(r) for r in model.batch(prompts)], [None] * len(prompts)
        except Exception:
            pass  # Fall back to one call per prompt, so only the failing prompts carry an error.
    responses, errors = [], []
    for p in prompts:
        try:
            responses.append(str(model(p)))
            errors.append(None)
        except Exception as exc:
            responses.append(None)
            errors.append(f"{type(exc).__name__}: {exc}")
    return responses, errors


def generate(prompts: DataFrame, prompt_col: str, factory: ModelFactory = template_model, batch_size: int = 32) -> DataFrame:
    """Run the model once per distinct non-NULL prompt; returns (prompt, response, error).

    Prompts reach the model in chunks of `batch_size` when it offers a
    `batch(prompts)` method, one by one otherwise.
    """
    distinct = prompts.select(F.col(prompt_col).alias("prompt")).where(F.col("prompt").isNotNull()).distinct()

    key = hashlib.sha256(cloudpickle.dumps(factory)).hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model_for(factory, key)
        for pdf in batches:
            items = list(pdf["prompt"])
            responses, errors = [], []
            for i in range(0, len(items), batch_size):
                r, e = _call_all(model, items[i:i + batch_size])
                responses += r
                errors += e
            yield pd.DataFrame({"prompt": items, "response": responses, "error": errors})

    return distinct.mapInPandas(run, "prompt string, response string, error string")


def remembered(prompts: DataFrame, factory: ModelFactory, path: str) -> DataFrame:
    """Like `generate` for the column `prompt`, but responses stored at `path` by earlier runs are used again.

    New responses are added there. Failed prompts are not, so the next run tries them once more.
    """
    spark = prompts.sparkSession
    ensure_checkpoint_dir(spark)
    try:
        known = spark.read.parquet(path).groupBy("prompt").agg(F.min("response").alias("response")).checkpoint()
    except AnalysisException:  # nothing stored yet
        known = spark.createDataFrame([], "prompt string, response string")
    answers = generate(prompts.join(known, "prompt", "left_anti"), "prompt", factory).checkpoint()
    answers.where("response is not null").select("prompt", "response").write.mode("append").parquet(path)
    return answers.unionByName(known, allowMissingColumns=True)


def reply_drafts(feedback: DataFrame, factory: ModelFactory = template_model, answers_path: str | None = None) -> DataFrame:
    """One row (feedback_id, response, error) per comment; with `answers_path`, responses are kept for later runs."""
    body = trim_space(F.col("body"))
    f = feedback.select("feedback_id", F.when(body != "", F.concat(F.lit(REPLY_INSTRUCTION), body)).alias("prompt"))
    answers = remembered(f, factory, answers_path) if answers_path else generate(f, "prompt", factory)
    out = f.join(answers, "prompt", "left")
    return out.select("feedback_id", "response", "error")


def feedback_reply_drafts(spark: SparkSession, root: str, factory: ModelFactory = template_model, ws: Workspace | None = None) -> DataFrame:
    ws = ws or session_workspace(spark, "replies")
    return reply_drafts(Sources(spark, root).feedback, factory, ws.state("reply_answers"))


def store_insights(vr: DataFrame, stores: DataFrame, feedback: DataFrame, factory: ModelFactory = template_model) -> DataFrame:
    """A short commentary per store written by the model from its Gold figures."""
    s = store_summary(vr, stores)
    card = store_scorecard(feedback, stores).select("store_id", "mean_rating", "top_topic")
    s = s.join(card, "store_id", "left")
    facts = F.format_string(
        "店舗: %s\n売上: %s円\n客数: %d\n会員数: %d\n売上順位: %d\n平均評価: %s\n主な話題: %s",
        F.col("store_name"), F.col("revenue").cast("string"), F.col("sales_count"), F.col("member_count"),
        F.col("revenue_rank"), F.coalesce(F.format_number("mean_rating", 2), F.lit("なし")),
        F.coalesce(F.col("top_topic"), F.lit("なし")),
    )
    s = s.withColumn("prompt", F.concat(F.lit(INSIGHT_INSTRUCTION), facts))
    answers = generate(s, "prompt", factory)
    out = s.join(answers, "prompt", "left")
    return out.select("store_id", "store_name", "revenue", "revenue_rank", F.col("response").alias("commentary"), "error")


def generate_store_insights(spark: SparkSession, root: str, factory: ModelFactory = template_model) -> DataFrame:
    src = Sources(spark, root)
    return store_insights(common.valid_receipts(src.receipts, src.stores), src.stores, src.feedback, factory)
