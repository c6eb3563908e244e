"""A small gated recurrent unit (GRU) network over token ids, with a class-factored softmax.

A token's probability is P(class) * P(token | class), so the cost of a step is about twice the square
root of the vocabulary size. Sequences are laid out time-major (all first tokens, then all second
tokens) and processed in windows. The hidden state always carries over from one window to the next,
while gradients are truncated at the start of each window.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

from fleetgauge.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

# Terminates every sequence. As an input, it starts the next sequence from a zero hidden state.
END_TOKEN_ID = 0

_HALF = np.array(0.5, np.float32)
_SCORING_BATCH_SIZE = 16_384
_MAX_LANES, _MIN_UPDATES = 384, 96
# Adam's first and second moment decay rates (beta1, beta2), and the epsilon that prevents division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-6


@dataclass(frozen=True)
class Network:
    """A GRU with a flat ``weights`` vector. Class ``c`` covers token ids ``[class_bounds[c], class_bounds[c + 1])``."""

    hidden: int
    class_bounds: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, class_bounds: np.ndarray, hidden: int
    ) -> "Network":
        """Initialise a network whose predictions approximate the unigram distribution."""
        num_params = sum(
            map(math.prod, _parameter_shapes(hidden, class_bounds).values())
        )
        network = cls(
            hidden,
            class_bounds,
            np.random.default_rng(0).standard_normal(num_params, np.float32),
        )
        params = network.parts()
        class_frequencies = np.add.reduceat(frequencies, class_bounds[:-1])
        params.input *= hidden**-0.5
        params.recurrent *= hidden**-0.5
        params.to_class *= 0.01
        params.to_token *= 0.01
        # Bias the update gate towards retaining the previous state.
        params.gate_bias[:] = [[[1]], [[0]], [[0]]]
        params.class_bias[:, 0] = np.log(class_frequencies / class_frequencies.sum())
        params.token_bias[:, 0] = np.log(
            frequencies / np.repeat(class_frequencies, np.diff(class_bounds))
        )
        return network

    def parts(self, vector: np.ndarray | None = None) -> SimpleNamespace:
        """Return named parameter views of the weights, or of another ``vector`` of the same length."""
        shapes = _parameter_shapes(self.hidden, self.class_bounds)
        split_points = np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
        views = np.split(self.weights if vector is None else vector, split_points)
        return SimpleNamespace(
            **{name: view.reshape(shapes[name]) for name, view in zip(shapes, views)}
        )

    def log_likelihoods(
        self, tokens: np.ndarray, lengths: np.ndarray, window: int = _SCORING_BATCH_SIZE
    ) -> np.ndarray:
        """Return the natural log probability of each END-terminated sequence concatenated in ``tokens``."""
        params = self.parts()
        gate_inputs = params.embedding @ params.input + params.gate_bias
        longest_first = np.argsort(-lengths, kind="stable")
        sequence_starts = lengths_to_offsets(lengths)[longest_first]
        # Number of sequences still active at each time step.
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        state = np.zeros((len(lengths), self.hidden), np.float32)
        log_probs = np.zeros(len(lengths))
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(batch_sizes)[:-1] // window)
        ):
            sequence_indices = concat_ranges(0, batch_sizes[start:end])
            positions = sequence_starts[sequence_indices] + np.repeat(
                np.arange(start, end), batch_sizes[start:end]
            )
            # Every sequence is preceded by an END token. For the first one, index -1 wraps around to the last END.
            inputs = gate_inputs.take(tokens[positions - 1], axis=1)
            states = np.empty((len(positions), self.hidden), np.float32)
            for low, high in pairwise(
                lengths_to_offsets(batch_sizes[start:end]).tolist()
            ):
                state = states[low:high] = _gru_step(
                    params.recurrent, inputs[:, low:high], state[: high - low]
                )[0]
            log_probs[longest_first] += np.bincount(
                sequence_indices,
                self._output(params, states, tokens[positions])[0],
                len(lengths),
            )
        return log_probs

    def trained(
        self, tokens: np.ndarray, window: int, learning_rate: float
    ) -> "Network":
        """Return a copy trained with Adam for one epoch over ``tokens``, split into a batch of parallel streams."""
        batch_size = min(max(len(tokens) // (window * _MIN_UPDATES), 1), _MAX_LANES)
        num_steps = math.ceil(len(tokens) / batch_size)
        # Pad the last stream by wrapping around to the first tokens.
        targets, inputs = (
            np.resize(stream, (batch_size, num_steps)).T.copy()
            for stream in (tokens, np.roll(tokens, 1))
        )
        network = Network(self.hidden, self.class_bounds, self.weights.copy())
        first_moment, second_moment = np.zeros((2, len(self.weights)), np.float32)
        state = np.zeros((batch_size, self.hidden), np.float32)
        for iteration, start in enumerate(range(0, num_steps, window), 1):
            window_slice = slice(start, start + window)
            _, gradient, state = network.gradient(
                inputs[window_slice], targets[window_slice], state
            )
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
            bias_correction = math.sqrt(1 - _SQUARE_DECAY**iteration) / (
                1 - _MEAN_DECAY**iteration
            )
            annealed_rate = learning_rate * min(1.0, 2 * (1 - start / num_steps))
            network.weights[:] -= (
                annealed_rate
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + _EPSILON)
            )
        return network

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean loss, its gradient and the final hidden state for a (steps, batch size) token window."""
        params = self.parts()
        gradient = np.zeros_like(self.weights)
        grads = self.parts(gradient)
        flat_shape = (-1, self.hidden)
        embedded = params.embedding.take(inputs, axis=0)
        gate_inputs = params.embedding @ params.input + params.gate_bias
        sequence_starts = [np.flatnonzero(ids == END_TOKEN_ID) for ids in inputs]

        prev_states = np.empty_like(embedded)
        next_states = np.empty_like(embedded)
        activation_cache = []
        for step in range(len(inputs)):
            prev_states[step] = state
            prev_states[step, sequence_starts[step]] = 0
            state, *activations = _gru_step(
                params.recurrent,
                gate_inputs.take(inputs[step], axis=1),
                prev_states[step],
            )
            next_states[step] = state
            activation_cache.append(activations)
        log_probs, grad_output = self._output(
            params, next_states.reshape(flat_shape), targets.ravel(), grads
        )

        grad_output = grad_output.reshape(next_states.shape)
        grad_embedded = np.empty_like(embedded)
        grad_state = 0
        grad_gates = np.empty((3, *state.shape), state.dtype)
        ones = np.ones((1, len(state)), state.dtype)
        for step in reversed(range(len(inputs))):
            update, reset, candidate, candidate_projection = activation_cache[step]
            grad_state = grad_state + grad_output[step]
            candidate_weight = 1 - update
            grad_candidate = np.multiply(
                grad_state * candidate_weight,
                1 - candidate * candidate,
                out=grad_gates[2],
            )
            np.multiply(
                grad_state * (prev_states[step] - candidate) * update,
                candidate_weight,
                out=grad_gates[0],
            )
            np.multiply(
                grad_candidate * candidate_projection * reset,
                1 - reset,
                out=grad_gates[1],
            )
            grads.input += embedded[step].T @ grad_gates
            grads.gate_bias += ones @ grad_gates
            grad_embedded[step] = (grad_gates @ params.input.mT).sum(axis=0)
            grad_gates[2] *= reset
            grads.recurrent += prev_states[step].T @ grad_gates
            grad_state = grad_state * update + (grad_gates @ params.recurrent.mT).sum(
                axis=0
            )
            grad_state[sequence_starts[step]] = 0
        flat_indices = inputs.reshape(-1, 1) * self.hidden + np.arange(self.hidden)
        np.add.at(grads.embedding.ravel(), flat_indices.ravel(), grad_embedded.ravel())
        return -log_probs.mean(), gradient / inputs.size, state

    def _output(
        self,
        params: SimpleNamespace,
        states: np.ndarray,
        targets: np.ndarray,
        grads: SimpleNamespace | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities. Given ``grads``, accumulate into it and also return the state gradients."""
        class_sizes = np.diff(self.class_bounds)
        classes = np.repeat(
            np.arange(len(class_sizes), dtype=np.uint16), class_sizes
        ).take(targets)
        order = np.argsort(classes, kind="stable")
        states = states.take(order, axis=0)
        log_probs = np.zeros(len(targets))
        grad_states = np.zeros_like(states)
        for layer, weight_rows, target_rows, labels in self._softmaxes(
            classes[order], targets[order]
        ):
            weights = getattr(params, f"to_{layer}")[weight_rows]
            scores = weights @ states[target_rows].T
            scores += getattr(params, f"{layer}_bias")[weight_rows]
            scores -= scores.max(axis=0)
            label_indices = labels, np.arange(len(labels))
            log_probs[target_rows] += scores[label_indices]
            sum_exp = np.exp(scores, out=scores).sum(axis=0)
            log_probs[target_rows] -= np.log(sum_exp)
            if grads:
                scores /= sum_exp
                scores[label_indices] -= 1
                getattr(grads, f"to_{layer}")[weight_rows] += (
                    scores @ states[target_rows]
                )
                getattr(grads, f"{layer}_bias")[weight_rows] += scores.sum(
                    axis=1, keepdims=True
                )
                grad_states[target_rows] += scores.T @ weights
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], (
            grad_states.take(inverse_order, axis=0) if grads else None
        )

    def _softmaxes(
        self, classes: np.ndarray, targets: np.ndarray
    ) -> Iterator[tuple[str, slice, slice, np.ndarray]]:
        """Yield (layer, weight rows, target rows, labels) for each softmax. Targets must be sorted by class."""
        yield "class", slice(None), slice(None), classes
        for start, end in pairwise(run_offsets(classes).tolist()):
            low, high = self.class_bounds[classes[start] :][:2]
            if high - low > 1:
                yield "token", slice(low, high), slice(start, end), targets[
                    start:end
                ] - low


def _parameter_shapes(
    hidden: int, class_bounds: np.ndarray
) -> dict[str, tuple[int, ...]]:
    vocab_size = int(class_bounds[-1])
    num_classes = len(class_bounds) - 1
    return {
        "embedding": (vocab_size, hidden),
        "input": (3, hidden, hidden),
        "recurrent": (3, hidden, hidden),
        "gate_bias": (3, 1, hidden),
        "to_class": (num_classes, hidden),
        "class_bias": (num_classes, 1),
        "to_token": (vocab_size, hidden),
        "token_bias": (vocab_size, 1),
    }


def _gru_step(
    recurrent_weights: np.ndarray, inputs: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the next state, update gate, reset gate, candidate and the candidate's pre-reset recurrent projection."""
    projections = state @ recurrent_weights
    # Compute in place, since allocating an array costs about as much as the arithmetic on it.
    gates = projections[:2]
    candidate_projection = projections[2]
    gates += inputs[:2]
    gates *= _HALF
    np.tanh(gates, out=gates)
    gates *= _HALF
    gates += _HALF
    update, reset = gates[0], gates[1]
    candidate = reset * candidate_projection
    candidate += inputs[2]
    np.tanh(candidate, out=candidate)
    next_state = state - candidate
    next_state *= update
    next_state += candidate
    return next_state, update, reset, candidate, candidate_projection
