"""Feed-forward regressors of any depth, applied to Arrow batches.

A network is a list of layers, each a matrix product, an optional normalisation and, except after the
last layer, ``max(value, 0)``. A linear model is a network of one layer. Saved networks name their tensors
``fc1.weight``, ``fc1.bias``, ``bn1.running_mean`` and so on, counted from one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from kiln.sources.model_store import LoadedModel

NORM_EPS = 1e-5
NORM_PARTS = ("running_mean", "running_var", "weight", "bias")


@dataclass(frozen=True)
class Layer:
    weight: np.ndarray  # (output, input)
    bias: np.ndarray
    scale: np.ndarray | None = None  # inference-mode normalisation as one factor and one shift
    shift: np.ndarray | None = None

    @staticmethod
    def normalised(weight: np.ndarray, bias: np.ndarray, mean: np.ndarray, var: np.ndarray, gamma: np.ndarray,
                   beta: np.ndarray) -> Layer:
        scale = gamma / np.sqrt(var + NORM_EPS)
        return Layer(weight, bias, scale, beta - mean * scale)


@dataclass(frozen=True)
class Network:
    layers: tuple[Layer, ...]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """One value for each row of ``x``."""
        for i, layer in enumerate(self.layers):
            x = x @ layer.weight.T + layer.bias
            if layer.scale is not None:
                x = x * layer.scale + layer.shift
            if i < len(self.layers) - 1:
                x = np.maximum(x, 0.0)
        return x[:, 0]


def tensor_names(hidden: int) -> list[str]:
    """Tensors that a saved network with so many hidden layers needs."""
    norms = [f"bn{i}.{part}" for i in range(1, hidden + 1) for part in NORM_PARTS]
    return [f"fc{i}.{part}" for i in range(1, hidden + 2) for part in ("weight", "bias")] + norms


def hidden_layers(names: Sequence[str]) -> int:
    """How many hidden layers tensors of these names make up."""
    return max((int(n[2:-len(".weight")]) for n in names if n.startswith("fc") and n.endswith(".weight")), default=1) - 1


def from_tensors(model: LoadedModel) -> Network:
    """The network that a saved model holds."""
    hidden = hidden_layers(list(model.tensors))
    layers = []
    for i in range(1, hidden + 2):
        weight, bias = model[f"fc{i}.weight"].array(), model[f"fc{i}.bias"].vals
        norm = [model[f"bn{i}.{part}"].vals for part in NORM_PARTS] if i <= hidden else None
        layers.append(Layer.normalised(weight, bias, *norm) if norm else Layer(weight, bias))
    return Network(tuple(layers))


def stand_in(widths: Sequence[int], inputs: int) -> Network:
    """A network with hidden layers of these widths whose weights follow a fixed rule instead of training.

    For timing and testing a scorer where no trained weights exist; its predictions mean nothing.
    """
    layers, last = [], inputs
    for level, width in enumerate([*widths, 1]):
        o, i = np.arange(width), np.arange(last)
        weight = ((7 * o[:, None] + 3 * i + 5 * level) % 11 - 5) / 16
        bias = (o % 3 - 1) / 8
        if level < len(widths):
            layers.append(Layer.normalised(weight, bias, (o % 5 - 2) / 8, (1 + o % 2) / 16, np.ones(width), (o % 2) / 4))
        else:
            layers.append(Layer(weight, bias))
        last = width
    return Network(tuple(layers))


def predict_all(networks: Mapping[str, Network]):
    """A UDF of an input vector that gives the prediction of each network, in order, computed batch by batch."""
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql.types import ArrayType, DoubleType

    held = list(networks.values())
    inputs = held[0].layers[0].weight.shape[1]

    def load():
        return lambda x: np.column_stack([network.predict(x.astype(np.float64)) for network in held])

    return predict_batch_udf(load, return_type=ArrayType(DoubleType()), batch_size=4096, input_tensor_shapes=[[inputs]])
