"""Dataclass-based ``pyspark.ml`` stages that fit, save and load in a standard ``Pipeline``.

A fitted stage is serialized as one line of JSON plus a Parquet folder for each DataFrame it holds.
Nothing is pickled, so loading a model never executes code from the saved files.
"""

from __future__ import annotations

import base64
import dataclasses
import importlib
import itertools
import json
import zlib
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame

from twofold.runtime.storage import read_file, write_file


class Stage(Estimator):
    """Base class for estimator dataclasses that hold parameters and fit a ``FittedStage``."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class FittedStage(Model, MLWritable, MLReadable):
    """Base class for dataclasses of fitted state, with ``transform``, ``save`` and ``load``."""

    def __post_init__(self) -> None:
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: FittedStage):
        super().__init__()
        self._stage = stage
        self._table_numbers = itertools.count()

    def saveImpl(self, path: str) -> None:
        metadata = json.dumps(self._to_json(self._stage, path))
        write_file(self.sparkSession, f"{path}/metadata", metadata.encode())

    def _to_json(self, value: Any, path: str) -> Any:
        if dataclasses.is_dataclass(value):
            field_names = [field.name for field in dataclasses.fields(value)]
            return {
                "class": f"{type(value).__module__}.{type(value).__name__}",
                "fields": {
                    name: self._to_json(getattr(value, name), path)
                    for name in field_names
                },
            }
        if isinstance(value, DataFrame):
            name = f"table_{next(self._table_numbers)}"
            value.write.parquet(f"{path}/{name}")
            return {"table": name}
        if isinstance(value, np.ndarray):
            content = base64.b64encode(zlib.compress(value.tobytes(), 1)).decode()
            return {"array": content, "dtype": value.dtype.str, "shape": value.shape}
        if isinstance(value, dict):
            return {"items": self._to_json(list(value.items()), path)}
        if isinstance(value, list | tuple):
            return [self._to_json(item, path) for item in value]
        return value.item() if isinstance(value, np.generic) else value


class _StageReader(MLReader):
    def __init__(self, expected_type: type):
        super().__init__()
        self._expected = expected_type

    def load(self, path: str) -> FittedStage:
        stage = self._from_json(
            json.loads(read_file(self.sparkSession, f"{path}/metadata")), path
        )
        if not isinstance(stage, self._expected):
            raise TypeError(
                f"{path} holds a {type(stage).__name__}, not {self._expected.__name__}"
            )
        return stage

    def _from_json(self, value: Any, path: str) -> Any:
        match value:
            case {"class": name, "fields": fields}:
                kwargs = {
                    field: self._from_json(item, path) for field, item in fields.items()
                }
                return _resolve_package_dataclass(name)(**kwargs)
            case {"table": name}:
                return self.sparkSession.read.parquet(f"{path}/{name}")
            case {"array": content, "dtype": dtype, "shape": shape}:
                array_bytes = zlib.decompress(base64.b64decode(content))
                return np.frombuffer(array_bytes, dtype).reshape(shape)
            case {"items": items}:
                return dict(self._from_json(items, path))
            case list():
                return tuple(self._from_json(item, path) for item in value)
        return value


def _resolve_package_dataclass(qualified_name: str) -> type:
    module_name, _, class_name = qualified_name.rpartition(".")
    if module_name.partition(".")[0] == __name__.partition(".")[0]:
        cls = getattr(importlib.import_module(module_name), class_name, None)
        if dataclasses.is_dataclass(cls):
            return cls
    raise ValueError(f"{qualified_name} is not part of a saved stage")
