"""The network's weights and its forward pass: dense, batch normalisation, dense, softmax."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from vitalrisk.functions.batches import unbuffered

KERNELS = ("w1", "w2", "w3")
BATCH_NORM_EPSILON = 1e-3
# Small enough for the activations to fit in the CPU cache, and a multiple of common tile sizes.
FORWARD_BATCH_SIZE = 1008


class NetworkShape(NamedTuple):
    """Layer widths and the layout of the tensors in a flat weight vector."""

    features: int
    first: int
    second: int
    classes: int

    def tensors(self) -> dict[str, tuple[int, ...]]:
        """Return tensor shapes by name. Kernels are indexed [input][output]."""
        return {
            "w1": (self.features, self.first),
            "b1": (self.first,),
            "w2": (self.first, self.second),
            "b2": (self.second,),
            "w3": (self.second, self.classes),
            "b3": (self.classes,),
            "bn_gamma": (self.first,),
            "bn_beta": (self.first,),
            "bn_mean": (self.first,),
            "bn_var": (self.first,),
        }

    @property
    def size(self) -> int:
        return sum(math.prod(dims) for dims in self.tensors().values())

    @property
    def penalised(self) -> np.ndarray:
        """Boolean mask of the weights subject to the L2 penalty: the two hidden-layer kernels."""
        mask = np.zeros(self.size, bool)
        for name in KERNELS[:2]:
            self.views(mask)[name][:] = True
        return mask

    def views(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Return named, writable tensor views into a weight vector or a stack of weight vectors."""
        views, start = {}, 0
        for name, dims in self.tensors().items():
            stop = start + math.prod(dims)
            views[name] = flat[..., start:stop].reshape(flat.shape[:-1] + dims)
            start = stop
        return views

    def layers(self, stack: np.ndarray) -> list[np.ndarray]:
        """Return views of the three kernels in a stack, each with its bias as the last row."""
        layers, start = [], 0
        for n_inputs, n_outputs in pairwise(self):
            stop = start + (n_inputs + 1) * n_outputs
            layers.append(stack[:, start:stop].reshape(-1, n_inputs + 1, n_outputs))
            start = stop
        return layers


@dataclass(frozen=True, eq=False)
class Network:
    """A feed-forward neural network that takes standardised features."""

    shape: NetworkShape
    weights: np.ndarray

    @classmethod
    def random(cls, shape: NetworkShape, seed: int) -> Network:
        """Initialise with Glorot-uniform kernels, zero biases and identity batch normalisation."""
        rng = np.random.default_rng(seed)
        network = cls(shape, np.zeros(shape.size))
        tensors = network.tensors
        for name in KERNELS:
            limit = math.sqrt(6 / sum(tensors[name].shape))
            tensors[name][:] = rng.uniform(-limit, limit, tensors[name].shape)
        tensors["bn_gamma"][:] = 1.0
        tensors["bn_var"][:] = 1.0 - BATCH_NORM_EPSILON
        return network

    @classmethod
    def from_tensors(
        cls, tensors: Mapping[str, object], n_features: int, n_classes: int
    ) -> Network:
        """Build a network from nested lists, rejecting missing, malformed or non-finite tensors."""
        shape = NetworkShape(
            n_features,
            _parse_numeric_array(tensors, "b1").size,
            _parse_numeric_array(tensors, "b2").size,
            n_classes,
        )
        network = cls(shape, np.zeros(shape.size))
        for name, view in network.tensors.items():
            values = _parse_numeric_array(tensors, name)
            if values.shape != view.shape:
                raise ValueError(
                    f"{name} has shape {values.shape}, expected {view.shape}"
                )
            view[:] = values
        if (network.tensors["bn_var"] < 0).any():
            raise ValueError("bn_var holds a negative variance")
        return network

    @property
    def tensors(self) -> dict[str, np.ndarray]:
        return self.shape.views(self.weights)

    def document(self) -> dict[str, list]:
        return {name: tensor.tolist() for name, tensor in self.tensors.items()}

    def penalty(self, l2: float) -> float:
        """Return the L2 penalty: `l2` times the sum of squares of the two hidden-layer kernels."""
        return l2 * float(np.square(self.weights[self.shape.penalised]).sum())

    def quantized_document(self, bits: int) -> dict[str, object]:
        """Return a quantized `document` for mobile deployment.

        Each kernel is stored as signed `bits`-bit integers (`levels`) and one scale (`step`).
        """
        if bits < 2:
            raise ValueError("a signed weight needs at least two bits")
        document: dict[str, object] = self.document()
        for name in KERNELS:
            kernel = self.tensors[name]
            step = float(np.abs(kernel).max() / (2 ** (bits - 1) - 1)) or 1.0
            document[name] = {
                "step": step,
                "levels": np.rint(kernel / step).astype(int).tolist(),
            }
        return document

    def quantized(self, bits: int) -> Network:
        """Return the network reconstructed from its `quantized_document`."""
        document = self.quantized_document(bits)
        return Network.from_tensors(document, self.shape.features, self.shape.classes)

    def normalisation(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the scale and offset that batch normalisation applies at inference time."""
        tensors = self.tensors
        scale = tensors["bn_gamma"] / np.sqrt(tensors["bn_var"] + BATCH_NORM_EPSILON)
        return scale, tensors["bn_beta"] - scale * tensors["bn_mean"]

    def _dense_layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's kernel and bias, with batch normalisation folded into the second."""
        tensors = self.tensors
        scale, offset = self.normalisation()
        folded_layer = (
            scale[:, None] * tensors["w2"],
            offset @ tensors["w2"] + tensors["b2"],
        )
        return [
            (tensors["w1"], tensors["b1"]),
            folded_layer,
            (tensors["w3"], tensors["b3"]),
        ]

    def forward(self, z: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return both hidden layers' activations and the logits, with one column per record."""
        return _forward(self._dense_layers(), z)

    def logits(self, z: np.ndarray) -> np.ndarray:
        """Compute the logits in zero-padded, fixed-size batches.

        A BLAS library may round the partial tiles of a matrix product differently. Padding avoids
        partial tiles, so a record's result does not depend on its position in the batch.
        """
        n_batches = z.shape[1] // FORWARD_BATCH_SIZE + 1
        padded = np.zeros((len(z), n_batches * FORWARD_BATCH_SIZE))
        padded[:, : z.shape[1]] = z
        layers = self._dense_layers()
        with unbuffered():
            logits = [
                _forward(layers, batch)[-1] for batch in np.hsplit(padded, n_batches)
            ]
        return np.hstack(logits)[:, : z.shape[1]]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Compute a numerically stable softmax over the class axis (axis -2)."""
    probs = np.exp(logits - logits.max(axis=-2, keepdims=True))
    probs /= probs.sum(axis=-2, keepdims=True)
    return probs


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the log of `softmax`, which stays finite even where `softmax` underflows to 0."""
    shifted = logits - logits.max(axis=-2, keepdims=True)
    shifted -= np.log(np.exp(shifted).sum(axis=-2, keepdims=True))
    return shifted


def _forward(
    layers: list[tuple[np.ndarray, np.ndarray]], z: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # `np.maximum` is several times faster against an array than against a scalar.
    zeros = np.zeros(z.shape[1])
    hidden1 = _dense(*layers[0], z)
    np.maximum(hidden1, zeros, out=hidden1)
    hidden2 = _dense(*layers[1], hidden1)
    np.maximum(hidden2, zeros, out=hidden2)
    return hidden1, hidden2, _dense(*layers[2], hidden2)


def _dense(kernel: np.ndarray, bias: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    outputs = kernel.T @ inputs
    outputs += bias[:, None]
    return outputs


def _parse_numeric_array(tensors: Mapping[str, object], name: str) -> np.ndarray:
    tensor = tensors.get(name)
    if tensor is None:
        raise ValueError(f"the model has no {name}")
    try:
        if isinstance(tensor, Mapping):
            tensor = np.multiply(tensor["levels"], tensor["step"])
        values = np.array(tensor, dtype=float)
    except (KeyError, TypeError, ValueError) as error:
        raise ValueError(f"{name} is not a rectangular array of numbers") from error
    if not np.isfinite(values).all():
        raise ValueError(f"{name} holds a value that is not finite")
    return values
