"""Tests for the memory usage of a neural network forward pass."""

import tracemalloc

import numpy as np
import pytest

from hazeline.models.neural import NetworkSettings


@pytest.mark.parametrize("activation", ["relu", "tanh"])
def test_forward_pass_allocates_only_layer_outputs(activation):
    network = NetworkSettings((128,), activation, alpha=0.0)
    x = np.ones((4_096, 12))
    layers = network.layers(network.initial_weights())
    tracemalloc.start()
    try:
        _, hidden, _ = network.forward(layers, x)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.2 * hidden.nbytes
