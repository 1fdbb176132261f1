"""A trained model: a network and the feature scaler used to train it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from vitalrisk.learning.network import Network, softmax
from vitalrisk.operators.scaling import Scaler

# Records with a larger feature magnitude are scaled down to this. Softmax saturates well below it.
MAX_FEATURE_MAGNITUDE = 1e150


def limit_feature_magnitude(x: np.ndarray) -> np.ndarray:
    """Scale down records (one per column) with a feature magnitude over `MAX_FEATURE_MAGNITUDE`."""
    if np.abs(x).max(initial=0) <= MAX_FEATURE_MAGNITUDE:
        return x
    return x / np.maximum(np.abs(x).max(axis=0) / MAX_FEATURE_MAGNITUDE, 1.0)


@dataclass(frozen=True, eq=False)
class RiskModel:
    """A classifier that maps raw features to class probabilities."""

    scaler: Scaler
    network: Network

    @classmethod
    def from_documents(
        cls, scaler_document: Mapping, tensors: Mapping, n_features: int, n_classes: int
    ) -> RiskModel:
        """Load a serialised model. Raise ValueError on a feature or class count mismatch."""
        scaler = Scaler.from_document(scaler_document)
        if len(scaler.mean) != n_features:
            raise ValueError(
                f"the scaler has {len(scaler.mean)} features, expected {n_features}"
            )
        return cls(scaler, Network.from_tensors(tensors, n_features, n_classes))

    def quantized(self, bits: int) -> RiskModel:
        return RiskModel(self.scaler, self.network.quantized(bits))

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Predict class probabilities from finite raw features. Both have one column per record."""
        if len(x) != self.network.shape.features:
            raise ValueError(
                f"expected {self.network.shape.features} features, got {len(x)}"
            )
        return softmax(
            self.network.logits(self.scaler.standardized(limit_feature_magnitude(x)))
        )
