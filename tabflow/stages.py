"""Base class and persistence for ``pyspark.ml`` pipeline stages defined as dataclasses."""

import dataclasses
import json
from typing import Any

from pyspark.ml.param import Params
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from tabflow.sources.files import FileSystem

# A row can hold a multi-megabyte tree, and by default Parquet buffers 100 rows before checking the page size.
_SIZE_CHECKS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
}


class Stage(Params, MLReadable, MLWritable):
    """Mixin that lets a dataclass ``Estimator`` or ``Transformer`` be used, saved and loaded in a ``Pipeline``.

    A field may hold JSON-serializable values, a DataFrame (saved as Parquet), another stage or a list of stages.
    """

    def __post_init__(self) -> None:
        Params.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        fields = {
            field.name: self._save_field(
                getattr(self.stage, field.name), f"{path}/{field.name}"
            )
            for field in dataclasses.fields(self.stage)
        }
        metadata = {
            "class": f"{self.stage.__module__}.{type(self.stage).__name__}",
            "fields": fields,
        }
        FileSystem(self.sparkSession, path).write_text(
            f"{path}/metadata/stage.json", json.dumps(metadata)
        )

    def _save_field(self, value: Any, path: str) -> dict:
        if isinstance(value, DataFrame):
            value.write.options(**_SIZE_CHECKS).parquet(path)
            return {"kind": "table"}
        if isinstance(value, MLWritable):
            value.save(path)
            return {"kind": "stage"}
        if isinstance(value, list) and any(
            isinstance(item, MLWritable) for item in value
        ):
            return {
                "kind": "list",
                "items": [
                    self._save_field(item, f"{path}/{i}")
                    for i, item in enumerate(value)
                ],
            }
        return {"kind": "value", "value": value}


class _StageReader(MLReader):
    def __init__(self, stage_type: type):
        super().__init__()
        self.stage_type = stage_type

    def load(self, path: str) -> Stage:
        fields = DefaultParamsReader.loadMetadata(path, self.sparkSession)["fields"]
        return self.stage_type(
            **{
                name: self._load_field(metadata, f"{path}/{name}")
                for name, metadata in fields.items()
            }
        )

    def _load_field(self, metadata: dict, path: str) -> Any:
        if metadata["kind"] == "table":
            return self.sparkSession.read.parquet(path)
        if metadata["kind"] == "stage":
            return DefaultParamsReader.loadParamsInstance(path, self.sparkSession)
        if metadata["kind"] == "list":
            return [
                self._load_field(item, f"{path}/{i}")
                for i, item in enumerate(metadata["items"])
            ]
        return metadata["value"]
