"""Gated-attention multiple-instance classifier for passages (Ilse, Tomczak and Welling, 2018)."""

from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np

from rollbook.llm.words import run_indices, run_starts

Weights = dict[str, np.ndarray]


class Bags(NamedTuple):
    """A batch of documents, with one ``features`` row per passage and passage counts in ``sizes``."""

    features: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        """Return the bags at the given indices."""
        bag_idx, offsets = run_indices(self.sizes[indices])
        return Bags(
            self.features[run_starts(self.sizes)[indices][bag_idx] + offsets],
            self.sizes[indices],
        )


class ForwardPass(NamedTuple):
    """The intermediate activations and per-bag logits of a forward pass."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray

    @property
    def scores(self) -> np.ndarray:
        """The predicted probability of label 1 for each bag."""
        return _sigmoid(self.logits)


@dataclass(frozen=True)
class AttentionModel:
    """Encodes each passage, applies attention pooling per bag, and classifies the pooled vector."""

    center: np.ndarray
    weights: Weights

    def forward(self, bags: Bags) -> ForwardPass:
        """Run the forward pass. Every bag must contain at least one passage."""
        w, starts = self.weights, run_starts(bags.sizes)
        inputs = bags.features - self.center
        encoded = np.tanh(inputs @ w["encoder"] + w["encoder_bias"])
        content = np.tanh(encoded @ w["content"])
        gate = _sigmoid(encoded @ w["gate"])
        energy = (content * gate) @ w["attention"]
        exp_energy = np.exp(
            energy - np.maximum.reduceat(energy, starts).repeat(bags.sizes)
        )
        attention = exp_energy / np.add.reduceat(exp_energy, starts).repeat(bags.sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        logits = pooled @ w["output"] + w["output_bias"]
        return ForwardPass(inputs, encoded, content, gate, attention, pooled, logits)

    def loss(self, bags: Bags, labels: np.ndarray) -> float:
        """Compute the mean cross-entropy loss, evaluating the bags in batches."""
        batches = np.array_split(np.arange(len(labels)), 1 + len(labels) // 256)
        logits = np.concatenate(
            [self.forward(bags.take(batch_idx)).logits for batch_idx in batches]
        )
        return float(np.mean(np.logaddexp(0, logits) - labels * logits))

    def gradient(self, bags: Bags, labels: np.ndarray) -> Weights:
        """Compute the gradient of ``loss`` with respect to the weights."""
        w, fwd = self.weights, self.forward(bags)
        d_logits = (fwd.scores - labels) / len(labels)
        d_weighted = np.outer(d_logits.repeat(bags.sizes) * fwd.attention, w["output"])
        d_energy = (
            (fwd.encoded - fwd.pooled.repeat(bags.sizes, axis=0)) * d_weighted
        ).sum(axis=1)
        d_gated = np.outer(d_energy, w["attention"]) * fwd.gate
        d_content = d_gated * (1 - fwd.content**2)
        d_gate = d_gated * fwd.content * (1 - fwd.gate)
        d_encoded = d_weighted + d_content @ w["content"].T + d_gate @ w["gate"].T
        d_encoder = d_encoded * (1 - fwd.encoded**2)
        return {
            "encoder": fwd.inputs.T @ d_encoder,
            "encoder_bias": d_encoder.sum(axis=0),
            "content": fwd.encoded.T @ d_content,
            "gate": fwd.encoded.T @ d_gate,
            "attention": (fwd.content * fwd.gate).T @ d_energy,
            "output": fwd.pooled.T @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }


def init_attention_model(
    center: np.ndarray, hidden_dim: int = 24, attention_dim: int = 12
) -> AttentionModel:
    """Initialize a model with fixed-seed random hidden weights that predicts 0.5 for every bag."""
    rng = np.random.default_rng(0)

    def lecun_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    weights = {
        "encoder": lecun_normal(len(center), hidden_dim),
        "encoder_bias": np.zeros(hidden_dim),
        "content": lecun_normal(hidden_dim, attention_dim),
        "gate": lecun_normal(hidden_dim, attention_dim),
        "attention": lecun_normal(attention_dim),
        "output": np.zeros(hidden_dim),
        "output_bias": np.zeros(1),
    }
    return AttentionModel(center, weights)


def train(
    bags: Bags,
    labels: np.ndarray,
    prior_precision: float = 0.3,
    tolerance: float = 1e-3,
    batch_size: int = 64,
    steps_per_check: int = 100,
) -> AttentionModel:
    """Train a model with Adam and a Gaussian prior on the weights (L2 regularization).

    The learning rate is reduced whenever the regularized loss improves by less than ``tolerance``
    over ``steps_per_check`` steps, and training stops at the third such plateau. Termination is
    guaranteed because the loss is bounded below by 0.
    """
    model = init_attention_model(bags.features.mean(axis=0, dtype=np.float64))
    weights = model.weights
    weight_decay = prior_precision / len(labels)
    first_moment = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moment = {name: np.zeros_like(values) for name, values in weights.items()}
    rng = np.random.default_rng(1)
    learning_rates = [0.02, 0.007, 0.002]
    best_loss = np.inf
    for step in count(1):
        batch_idx = rng.choice(len(labels), min(batch_size, len(labels)), replace=False)
        for name, grad in model.gradient(
            bags.take(batch_idx), labels[batch_idx]
        ).items():
            grad += weight_decay * weights[name]
            first_moment[name] += 0.1 * (grad - first_moment[name])
            second_moment[name] += 0.01 * (grad**2 - second_moment[name])
            scale = np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-4
            weights[name] -= (
                learning_rates[0] * first_moment[name] / (1 - 0.9**step) / scale
            )
        if step % steps_per_check == 0:
            l2_penalty = (
                weight_decay / 2 * sum((values**2).sum() for values in weights.values())
            )
            loss = model.loss(bags, labels) + l2_penalty
            if not loss < best_loss - tolerance:
                del learning_rates[0]
            if not learning_rates:
                return model
            best_loss = min(best_loss, loss)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
