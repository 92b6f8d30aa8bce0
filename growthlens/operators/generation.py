"""Batch text generation over a table of prompts, one Python worker call per Arrow batch.

The model is pluggable: a *factory* returns a callable that maps a list of prompts to a
list of (text, score) pairs. The factory runs once per Python worker process (workers are
reused across tasks), so a heavy model is loaded once per executor core rather than once
per row or per task. Failures are isolated per prompt and reported in an `error` column.

Generation is the one step here that is not deterministic in general and can be costly,
so callers persist its output (`saved`) before anything reads it twice; a retried
downstream stage then reads the saved table instead of calling the model again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from growthlens.session import factory_key

Generate = Callable[[Sequence[str]], Sequence[tuple[str | None, float | None]]]
GeneratorFactory = Callable[[], Generate]

_LOADED: dict[str, Generate] = {}


def _model_for(key: str, factory: GeneratorFactory) -> Generate:
    """The worker-wide instance built by the factory named `key`, created on first use."""
    if key not in _LOADED:
        _LOADED[key] = factory()
    return _LOADED[key]


def transformers_generator(model_name: str, **kwargs) -> GeneratorFactory:
    """Factory for a Hugging Face text-generation pipeline, when that library is installed."""

    def factory() -> Generate:
        from transformers import pipeline  # imported on the executor, only when used

        pipe = pipeline("text-generation", model=model_name, **kwargs)

        def run(prompts: Sequence[str]) -> list[tuple[str | None, float | None]]:
            out = pipe(list(prompts), return_full_text=False)
            return [(o[0]["generated_text"], None) for o in out]

        return run

    return factory


def generate(
    prompts: DataFrame,
    factory: GeneratorFactory,
    prompt_col: str = "prompt",
    batch_size: int = 8,
    partitions: int | None = None,
) -> DataFrame:
    """Append `completion`, `score` and `error` to every prompt row.

    `partitions` bounds how many model instances work at once. A failing batch is retried
    prompt by prompt so one bad prompt only fails itself.
    """
    source = prompts.repartition(partitions) if partitions else prompts
    schema = StructType(
        [
            *source.schema.fields,
            StructField("completion", StringType()),
            StructField("score", DoubleType()),
            StructField("error", StringType()),
        ]
    )

    key = factory_key(factory)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model_for(key, factory)
        for pdf in batches:
            texts: list[str | None] = []
            scores: list[float | None] = []
            errors: list[str | None] = []
            values = pdf[prompt_col].tolist()
            for start in range(0, len(values), batch_size):
                chunk = values[start : start + batch_size]
                try:
                    outs = list(model(chunk))
                    if len(outs) != len(chunk):
                        raise ValueError("model returned a different number of answers")
                    results = [(t, s, None) for t, s in outs]
                except Exception:
                    results = []
                    for p in chunk:
                        try:
                            t, s = list(model([p]))[0]
                            results.append((t, s, None))
                        except Exception as exc:
                            results.append((None, None, f"{type(exc).__name__}: {exc}"))
                for t, s, e in results:
                    texts.append(t)
                    scores.append(None if s is None else float(s))
                    errors.append(e)
            yield pdf.assign(completion=texts, score=scores, error=errors)

    return source.mapInPandas(run, schema)
