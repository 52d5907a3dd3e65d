"""Configured processing steps as a pipeline that can be saved, loaded and combined with Spark's own stages.

A configuration is a list such as ``[{"step": "fill_missing", "values": {"age": 0}}, {"step": "my.module:clean"}]``.
``step`` names a function of ``sparkwise.operators.prepare``, or any importable one as ``module:function``; it gets
the table and the other settings. Settings are plain JSON, so a saved pipeline holds no code.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from importlib import import_module

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame


class Step(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """One named step and its settings."""

    function = Param(Params._dummy(), "function", "module:function that takes a table and the settings", TypeConverters.toString)
    settings = Param(Params._dummy(), "settings", "keyword arguments as a JSON object", TypeConverters.toString)

    def named(self) -> Callable[..., DataFrame]:
        module, _, name = self.getOrDefault(self.function).partition(":")
        return getattr(import_module(module), name)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.named()(dataset, **json.loads(self.getOrDefault(self.settings)))


def configured_pipeline(steps: list[dict]) -> PipelineModel:
    """The steps in order; a name that leads to no function is refused at once."""
    stages = []
    for step in steps:
        name, settings = step["step"], {k: v for k, v in step.items() if k != "step"}
        stage = Step()
        stage.set(stage.function, name if ":" in name else f"sparkwise.operators.prepare:{name}")
        stage.set(stage.settings, json.dumps(settings))
        if not callable(stage.named()):
            raise TypeError(f"{name} is no function")
        stages.append(stage)
    return PipelineModel(stages)
