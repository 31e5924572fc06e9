"""Save and load bounded-size models so that a fitted model can be reused across corpora.

A model is a dataclass of arrays, plain values and nested dataclasses. It is stored as a NumPy
archive without pickles, so loading it cannot execute arbitrary code.
"""

import io
from collections.abc import Iterator, Mapping
from dataclasses import fields, is_dataclass

import numpy as np
from pyspark.sql import SparkSession

from claimscope.sources.files import exists, read_bytes, write_bytes


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write a `LanguageFilter`, `PiiDetector` or `QualityClassifier`. `path` must not exist."""
    require_unused(spark, path)
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **dict(_flatten_fields(model, type(model).__name__)))
    write_bytes(spark, path, buffer.getvalue())


def load_model[Model](spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    """Load a model written by `save_model`. Raise `ValueError` if `path` has no `model_cls`."""
    if not exists(spark, path):
        raise ValueError(f"there is no model at {path}")
    with np.load(io.BytesIO(read_bytes(spark, path)), allow_pickle=False) as archive:
        try:
            return _deserialize_value(model_cls, model_cls.__name__, archive)
        except KeyError as exc:
            raise ValueError(f"{path} holds no {model_cls.__name__}") from exc


def require_unused(spark: SparkSession, path: str) -> None:
    """Raise `ValueError` if `path` already exists."""
    if exists(spark, path):
        raise ValueError(f"{path} exists already, and is not replaced")


def _flatten_fields(value: object, key: str) -> Iterator[tuple[str, np.ndarray]]:
    if is_dataclass(value):
        for field in fields(value):
            yield from _flatten_fields(
                getattr(value, field.name), f"{key}.{field.name}"
            )
    else:
        yield key, np.asarray(value)


def _deserialize_value(cls: type, key: str, archive: Mapping[str, np.ndarray]):
    if is_dataclass(cls):
        return cls(
            *(
                _deserialize_value(field.type, f"{key}.{field.name}", archive)
                for field in fields(cls)
            )
        )
    return archive[key] if cls is np.ndarray else archive[key].tolist()
