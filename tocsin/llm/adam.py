"""Adam optimiser for the models trained in this package."""

from __future__ import annotations

import math

import numpy as np


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates a copy of ``weights``.

    ``decay`` enables decoupled weight decay (Loshchilov and Hutter, 2019): each step scales the weights by
    ``1 - rate * decay``, which keeps them bounded over any number of steps. ``averaged`` is a polynomial-decay average
    of the weights over roughly the last ninth of the steps, which smooths out batch noise (Shamir and Zhang, 2013).
    """

    _MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99
    # Adam's epsilon, sized for gradients summed over a batch. It keeps the weights of unseen features from drifting.
    _DAMPING = 0.01
    _RECENCY = 8

    def __init__(self, weights: np.ndarray, rate: float, decay: float = 0.0) -> None:
        self.weights = weights.copy()
        self._rate = rate
        self._steps = 0
        self.averaged = weights.copy()
        self._kept = 1 - rate * decay
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        # Without this offset, the moment estimates of unseen features decay to denormal floats, which are very slow.
        gradient = gradient + 1e-12
        self._mean += (1 - self._MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - self._SQUARE_DECAY) * (gradient * gradient - self._square)
        step_size = (
            self._rate
            * math.sqrt(1 - self._SQUARE_DECAY**self._steps)
            / (1 - self._MEAN_DECAY**self._steps)
        )
        self.weights *= self._kept
        self.weights -= step_size * self._mean / (np.sqrt(self._square) + self._DAMPING)
        self.averaged += (
            (1 + self._RECENCY)
            / (self._steps + self._RECENCY)
            * (self.weights - self.averaged)
        )
