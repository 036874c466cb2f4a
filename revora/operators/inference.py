"""Running prompts through named text models, batch by batch.

A backend is a Python callable from a list of prompts to a list of answers.
It runs inside ``mapInPandas`` on executors, on Arrow batches of *distinct*
prompts (identical prompts are answered once and joined back), with bounded
retries; a prompt that still fails gets an error instead of an answer, and
every row records token counts and latency, so model runs can be compared.

The built-in backends are small offline models that make the pipeline
runnable and testable anywhere; a team plugs a hosted model in with
:func:`register_model`.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revora.functions import lexicon as L
from revora.sources.tables import materialize

Backend = Callable[[list[str]], list[str]]
RESULT_COLUMNS = "answer{end} string, error{end} string, answer_tokens{end} int, latency_ms{end} double"
_WORD = re.compile(r"\w+", re.UNICODE)
_MARK = re.compile(r"[^\w\s]|_", re.UNICODE)


def count_tokens(text: str | None) -> int:
    """Word-piece estimate used for token accounting (words and punctuation)."""
    if not text:
        return 0
    return len(_WORD.findall(text)) + len(_MARK.findall(text))


def _review_part(prompt: str) -> str:
    return prompt.split(":", 1)[-1] if ":" in prompt else prompt


def _words(text: str) -> list[str]:
    return [w.lower() for w in _WORD.findall(text)]


def lexicon_sentiment(prompts: list[str]) -> list[str]:
    """Bag-of-words sentiment without negation handling: a deliberately
    simpler model than the SQL rules, useful as a comparison baseline."""
    out = []
    for p in prompts:
        words = _words(_review_part(p))
        score = sum(w in L.POSITIVE_CUES for w in words) - sum(w in L.NEGATIVE_CUES for w in words)
        out.append("positive" if score > 0 else "negative" if score < 0 else "neutral")
    return out


def keyword_reasons(prompts: list[str]) -> list[str]:
    """Lists the aspects a review names when it contains a negative cue."""
    out = []
    for p in prompts:
        words = set(_words(_review_part(p)))
        if not words & set(L.NEGATIVE_CUES):
            out.append("sem motivos de insatisfação")
            continue
        found = [a for a, ws in L.ASPECT_WORDS.items() if words & set(ws)]
        out.append("motivos: " + ", ".join(found) if found else "motivos não identificados")
    return out


_REPLY_REQUEST = re.compile(r"para (?P<name>.+?) sobre o produto (?P<product>.+?) com problemas em: ?(?P<issues>.*?)\.?$")


def template_reply(prompts: list[str]) -> list[str]:
    """Writes a polite reply from a reply instruction's named fields."""
    out = []
    for p in prompts:
        m = _REPLY_REQUEST.search(p or "")
        if not m:
            out.append("Olá! Sentimos muito pelo ocorrido e vamos entrar em contato para ajudar.")
            continue
        issues = f" ({m['issues']})" if m["issues"] else ""
        out.append(f"Olá, {m['name']}! Sentimos muito pelos problemas com o {m['product']}{issues}. "
                   "Nossa equipe vai entrar em contato para resolver isso o quanto antes.")
    return out


def echo(prompts: list[str]) -> list[str]:
    return list(prompts)


MODELS: dict[str, Backend] = {
    "lexicon-sentiment/v1": lexicon_sentiment,
    "keyword-reasons/v1": keyword_reasons,
    "template-reply/v1": template_reply,
    "echo/v1": echo,
}
# Price per 1,000 tokens, for cost estimates in model comparisons.
PRICES: dict[str, float] = {
    "lexicon-sentiment/v1": 0.0005, "keyword-reasons/v1": 0.001, "template-reply/v1": 0.002, "echo/v1": 0.0,
}


def register_model(name: str, backend: Backend, price_per_1k_tokens: float = 0.0) -> None:
    MODELS[name] = backend
    PRICES[name] = price_per_1k_tokens


def _ask(backend: Backend, chunk: list[str], retries: int) -> list[tuple[str | None, str | None]]:
    """(answer, error) for each prompt. A chunk that keeps failing is asked again
    prompt by prompt, so an error stays with the prompt that causes it."""
    error = None
    for _ in range(retries + 1):
        try:
            got = backend(chunk)
            if len(got) != len(chunk):
                raise ValueError(f"backend returned {len(got)} answers for {len(chunk)} prompts")
            return [(answer, None) for answer in got]
        except Exception as exc:  # the error is kept per row, not raised
            error = f"{type(exc).__name__}: {exc}"
    if len(chunk) == 1:
        return [(None, error)]
    return [_ask(backend, [prompt], retries)[0] for prompt in chunk]


def _answered(backend: Backend, prompts: list[str], retries: int, batch_rows: int) -> dict[str, list]:
    """Answer, error, answer tokens and latency of each prompt, by column name."""
    answered, latency = [], []
    for start in range(0, len(prompts), batch_rows):
        chunk = prompts[start:start + batch_rows]
        began = time.perf_counter()
        answered += _ask(backend, chunk, retries)
        latency += [(time.perf_counter() - began) * 1000.0 / len(chunk)] * len(chunk)
    answers, errors = [a for a, _ in answered], [e for _, e in answered]
    return {"answer": answers, "error": errors, "answer_tokens": [count_tokens(a) for a in answers], "latency_ms": latency}


def _run_batches(backends: dict[str, Backend], retries: int, batch_rows: int):
    """Ask each backend every prompt; the columns of its answers end in its key."""
    def run(batches):
        for pdf in batches:
            prompts = pdf["prompt"].tolist()
            # One frame per Arrow batch: a frame for every call costs more time than the answers.
            columns = {"prompt": prompts, "prompt_tokens": [count_tokens(p) for p in prompts]}
            for end, backend in backends.items():
                found = _answered(backend, prompts, retries, batch_rows)
                columns |= {name + end: values for name, values in found.items()}
            yield pd.DataFrame(columns)

    return run


def query_model(df: DataFrame, prompt_col: str, model: str | Sequence[str], retries: int = 2,
                batch_rows: int = 64) -> DataFrame:
    """Add answer, error, token and latency columns for each row's prompt.

    NULL prompts get NULL answers without a model call. Identical prompts are
    sent once: distinct prompts are hash-partitioned, answered in Arrow
    batches, and joined back on the prompt text.

    A sequence of models is asked in the same pass, so its prompts and answers
    move once for all of them. Each model's columns then end in its place in
    the sequence (``answer_0``, ``error_0``, ...), and there is no model column.
    """
    models = {"": model} if isinstance(model, str) else {f"_{at}": m for at, m in enumerate(model)}
    for name in models.values():
        if name not in MODELS:
            raise KeyError(f"unknown model {name!r}; known: {sorted(MODELS)}")
    backends = {end: MODELS[name] for end, name in models.items()}
    schema = ", ".join(["prompt string", "prompt_tokens int", *[RESULT_COLUMNS.format(end=end) for end in models]])
    distinct = df.select(F.col(prompt_col).alias("prompt")).where(F.col("prompt").isNotNull()).distinct()
    answered = distinct.mapInPandas(_run_batches(backends, retries, batch_rows), schema)
    answered = answered.withColumnRenamed("prompt", "_answered_prompt")
    out = df.join(answered, df[prompt_col] == answered["_answered_prompt"], "left").drop("_answered_prompt")
    return out.withColumn("model", F.lit(model)) if isinstance(model, str) else out


def compare(df: DataFrame, text_col: str, reference_col: str, models: Sequence[str],
            instructions: Sequence[str]) -> DataFrame:
    """Per (model, instruction): rows, errors, agreement with a reference
    label column, mean latency, tokens and estimated cost."""
    # Every model and instruction reads the rows, so they are worked out once.
    df = materialize(df.select(text_col, reference_col))
    results = None
    for m in models:
        for i, instruction in enumerate(instructions):
            prompted = df.select(
                text_col, reference_col, F.concat(F.lit(instruction), F.col(text_col)).alias("_prompt")
            )
            answered = query_model(prompted, "_prompt", m).withColumn("instruction_id", F.lit(i))
            results = answered if results is None else results.unionByName(answered)
    price = F.create_map(*[x for name, p in PRICES.items() for x in (F.lit(name), F.lit(p))])
    tokens = F.col("prompt_tokens") + F.col("answer_tokens")
    return results.groupBy("model", "instruction_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
        F.avg((F.lower(F.trim("answer")) == F.col(reference_col)).cast("double")).alias("agreement"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.sum(tokens).alias("tokens"),
        (F.sum(tokens) / 1000.0 * F.coalesce(F.try_element_at(price, F.col("model")), F.lit(0.0))).alias(
            "estimated_cost"
        ),
    )
