"""A skip-chain conditional random field (Sutton and McCallum, 2004) over a batch of texts.

Nodes have hashed features. Chain edges connect adjacent nodes, and skip edges connect distant
mentions of the same entity. Each edge type has a learned table of pairwise label potentials. The
graph has cycles, so both training and inference compute marginals with loopy belief propagation.

The tables are row-normalised, which makes a mention with no local evidence uninformative. No
number of such mentions can turn an ordinary word into an entity or outweigh a mention with evidence.
"""

from dataclasses import dataclass

import numpy as np

from dialyield.llm.text_arrays import HashIndex, positions_within_runs

UNKNOWN = -1  # marks a label to be inferred in ``Graph.observed``
NO_FEATURE = 0

# Evidence feature selection: minimum count, and minimum fraction of occurrences on entities.
_LEAST_SEEN, _LEAST_SHARE = 6, 0.9
_TRAINING_ROUNDS = 8
_MIN_MESSAGE = np.float32(1e-6)  # prevents underflow when multiplying messages


@dataclass(frozen=True)
class Graph:
    """A CRF graph with low node degrees. Each edge is a column (earlier node, later node)."""

    features: (
        np.ndarray
    )  # hashes, one column per node: row 0 is the prior, the rest are evidence
    observed: np.ndarray  # each node's known label, or UNKNOWN
    chain: np.ndarray
    skips: np.ndarray


@dataclass(frozen=True)
class SkipChainCrf:
    """CRF log potentials: a row of ``weights`` per sorted feature hash, and two pairwise tables."""

    keys: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray  # chain edge table, then skip edge table
    rounds: int = 24  # evidence propagates one edge per round

    def tables(self) -> np.ndarray:
        """Return row-normalised potentials, indexed by (edge type, earlier label, later label)."""
        potentials = np.exp(self.pairs)
        return potentials / potentials.sum(axis=2, keepdims=True)

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label (column) at each node (row)."""
        return _BeliefPropagation(graph, self.keys).run(self)[0]


def fit_crf(
    graph: Graph,
    labels: np.ndarray,
    n_labels: int,
    steps: int = 50,
    learning_rate: float = 0.5,
    l2: float = 0.01,
) -> SkipChainCrf:
    """Maximise the L2-regularised likelihood of ``labels`` with Adam. Label 0 means no entity."""
    evidence_keys, inverse_idx, counts = np.unique(
        graph.features[1:], return_inverse=True, return_counts=True
    )
    entity_counts = np.bincount(
        inverse_idx[:, labels > 0].ravel(), minlength=len(counts)
    )
    selected_keys = evidence_keys[
        (counts >= _LEAST_SEEN) & (entity_counts >= _LEAST_SHARE * counts)
    ]
    keys = np.union1d(graph.features[0], selected_keys)
    keys = keys[keys != NO_FEATURE]
    shapes = (len(keys), n_labels), (2, n_labels, n_labels)
    model = SkipChainCrf(
        keys, *(np.zeros(shape, np.float32) for shape in shapes), _TRAINING_ROUNDS
    )
    propagation = _BeliefPropagation(graph, keys)
    one_hot_labels = np.eye(n_labels, dtype=np.float32)[labels]
    empirical_pair_counts = np.stack(
        [
            one_hot_labels[src].T @ one_hot_labels[dst]
            for src, dst in (graph.chain, graph.skips)
        ]
    )
    weight_idx = propagation.rows.ravel()
    n_templates = len(graph.features)
    moments = [np.zeros((2, *shape)) for shape in shapes]
    for step in range(1, steps + 1):
        marginals, expected_pair_counts = propagation.run(model)
        feature_gradients = [
            np.bincount(weight_idx, np.tile(error, n_templates), len(keys) + 1)
            for error in (marginals - one_hot_labels).T
        ]
        pair_gradients = expected_pair_counts - empirical_pair_counts
        pair_gradients -= model.tables() * pair_gradients.sum(axis=2, keepdims=True)
        gradients = np.stack(feature_gradients, axis=1)[:-1], pair_gradients
        for params, gradient, (first_moment, second_moment) in zip(
            (model.weights, model.pairs), gradients, moments
        ):
            gradient = gradient + l2 * params
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.1 * (gradient * gradient - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.9**step)) + 0.02
            params -= (
                learning_rate
                * (1 - step / (steps + 1))
                * first_moment
                / (1 - 0.8**step)
                / scale
            )
    return SkipChainCrf(keys, model.weights, model.pairs)


class _BeliefPropagation:
    """Sum-product message passing on one graph. All forward messages precede the backward ones."""

    def __init__(self, graph: Graph, keys: np.ndarray) -> None:
        self._observed = graph.observed
        # Map each feature to its weight row. Unknown features map to a trailing row of zeros.
        self.rows = np.full(graph.features.shape, len(keys))
        matched_idx, key_idx = HashIndex(keys).find(graph.features.ravel())
        self.rows.flat[matched_idx] = key_idx
        edges = np.hstack([graph.chain, graph.skips])
        self._kinds = slice(graph.chain.shape[1]), slice(graph.chain.shape[1], None)
        self._senders = edges
        receivers = edges[::-1].ravel()
        # Index each node's incoming messages. Unused slots point to a trailing all-ones message.
        degrees = np.bincount(receivers, minlength=len(graph.observed))
        order = np.argsort(receivers)
        self._inbox = np.full((degrees.max(initial=0), len(degrees)), len(receivers))
        self._inbox[positions_within_runs(degrees), receivers[order]] = order

    def run(self, model: SkipChainCrf) -> tuple[np.ndarray, np.ndarray]:
        """Return the node beliefs and the expected label pair counts for each edge type."""
        n_labels = model.weights.shape[1]
        logits = (
            np.pad(model.weights, ((0, 1), (0, 0))).take(self.rows, axis=0).sum(axis=0)
        )
        unary_potentials = np.exp(logits - logits.max(axis=1, keepdims=True))
        is_observed = self._observed != UNKNOWN
        unary_potentials[is_observed] = np.eye(n_labels)[self._observed[is_observed]]
        tables = model.tables()
        ones = np.ones((n_labels, n_labels), np.float32)

        padded_messages = np.ones((self._senders.size + 1, n_labels), np.float32)
        messages = padded_messages[:-1].reshape(2, -1, n_labels)
        beliefs = unary_potentials
        cavities = unary_potentials.take(self._senders, axis=0)
        for _ in range(model.rounds):
            for edge_slice, table in zip(self._kinds, tables):
                np.matmul(cavities[0, edge_slice], table, out=messages[0, edge_slice])
                np.matmul(cavities[1, edge_slice], table.T, out=messages[1, edge_slice])
            messages /= messages @ ones
            messages += _MIN_MESSAGE
            beliefs = unary_potentials.copy()
            for incoming_idx in self._inbox:
                beliefs *= padded_messages.take(incoming_idx, axis=0)
            beliefs /= beliefs @ ones
            # Cavity distribution: the sender's belief excluding the message from the receiver.
            cavities = beliefs.take(self._senders, axis=0) / messages[::-1]

        expected_pair_counts = []
        for edge_slice, table in zip(self._kinds, tables):
            src_cavity, dst_cavity = cavities[:, edge_slice]
            expected_pair_counts.append(
                table
                * (
                    (src_cavity / (((src_cavity @ table) * dst_cavity) @ ones)).T
                    @ dst_cavity
                )
            )
        return beliefs, np.stack(expected_pair_counts)
