"""A tree-structured conditional random field that labels each node as content or non-content.

A node's unary potential is the sum of its feature weights. The pairwise potential between a node
and its parent depends on the edge type, and is learned separately for the two ways their labels
can differ. An upward and a downward pass of sum-product message passing give exact marginals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from practice_marts.llm.blocks import find_run_offsets

_TRAINING_STEPS = 120
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class Forest:
    """Trees stored as a parent array. ``levels`` lists the nodes at depth 1, 2 and so on."""

    parents: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, parents: list[int], depths: list[int]) -> Forest:
        order = np.argsort(depths, kind="stable")
        by_depth = np.split(order, find_run_offsets(np.take(depths, order))[1:-1])
        return cls(np.array(parents, np.int64), by_depth[1:])

    def upward(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``values`` over each node and all its descendants."""
        totals = values.copy()
        for nodes in reversed(self.levels):
            combine.at(totals, self.parents[nodes], totals[nodes])
        return totals

    def downward(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum of ``values`` over each node and its ancestors."""
        maxima = values.copy()
        for nodes in self.levels:
            maxima[nodes] = np.maximum(maxima[nodes], maxima[self.parents[nodes]])
        return maxima


@dataclass(frozen=True)
class ObservedForest:
    """A forest with each node's feature ids and parent edge type."""

    forest: Forest
    features: np.ndarray
    edges: np.ndarray


@dataclass(frozen=True)
class TreeModel:
    """CRF log-potentials: ``weights`` by feature, ``disagreement`` by edge type and parent label."""

    weights: np.ndarray
    disagreement: np.ndarray

    def marginals(self, observed: ObservedForest) -> np.ndarray:
        """Return each node's marginal probability of being content."""
        return self._infer(observed)[0]

    def fit(
        self, views: list[ObservedForest], labels: np.ndarray, l2_penalty: float = 1.0
    ) -> TreeModel:
        """Maximise the likelihood of ``labels`` across several ``views`` of the same trees.

        The current model is the mean of a Gaussian prior with precision ``l2_penalty``, so
        parameters the training data says nothing about stay unchanged. Optimises with AdaGrad.
        """
        prior = np.append(self.weights, self.disagreement)
        model, params, sum_sq_grad = self, prior.copy(), np.ones(len(prior))
        for _ in range(_TRAINING_STEPS):
            grad = sum(model.gradient(view, labels) for view in views) - l2_penalty * (
                params - prior
            )
            sum_sq_grad += grad**2
            params = params + _LEARNING_RATE * grad / np.sqrt(sum_sq_grad)
            weights, disagreement = np.split(params, [len(self.weights)])
            model = TreeModel(weights, disagreement.reshape(-1, 2))
        return model

    def gradient(self, observed: ObservedForest, labels: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient: observed minus expected counts for each potential."""
        probs, cond_probs = self._infer(observed)
        residuals = np.repeat(labels - probs, observed.features.shape[1])
        feature_grad = np.bincount(
            observed.features.ravel(), residuals, len(self.weights)
        )

        nodes = np.flatnonzero(observed.forest.parents >= 0)
        parents = observed.forest.parents[nodes]
        enter_grad = (labels[nodes] > labels[parents]) - (
            1 - probs[parents]
        ) * cond_probs[0, nodes]
        exit_grad = (labels[nodes] < labels[parents]) - probs[parents] * (
            1 - cond_probs[1, nodes]
        )
        edge_types = observed.edges[nodes]
        num_edge_types = len(self.disagreement)
        edge_grad = [
            np.bincount(edge_types, grad, num_edge_types)
            for grad in (enter_grad, exit_grad)
        ]
        return np.append(feature_grad, np.transpose(edge_grad))

    def _infer(self, observed: ObservedForest) -> tuple[np.ndarray, np.ndarray]:
        """Return content probabilities, both marginal and conditional on each parent label."""
        parents = observed.forest.parents
        levels = observed.forest.levels
        enter_weight, exit_weight = self.disagreement[observed.edges].T
        # Upward pass: each belief accumulates the log-odds from the node's features and subtrees.
        belief = self.weights[observed.features].sum(axis=1)
        for nodes in reversed(levels):
            logits = belief[nodes]
            message = np.logaddexp(exit_weight[nodes], logits) - np.logaddexp(
                0, enter_weight[nodes] + logits
            )
            np.add.at(belief, parents[nodes], message)
        # Downward pass: the parent's marginal supplies the evidence from the rest of the tree.
        cond_probs = _sigmoid(np.stack([belief + enter_weight, belief - exit_weight]))
        probs = _sigmoid(belief)
        for nodes in levels:
            parent_probs = probs[parents[nodes]]
            probs[nodes] = (1 - parent_probs) * cond_probs[
                0, nodes
            ] + parent_probs * cond_probs[1, nodes]
        return probs, cond_probs


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
