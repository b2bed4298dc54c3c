"""Find the minimum-cost edits that make a conversation's role codes match `(s?(ua)+)?`.

Each turn is a transition cost matrix over four states, and costs are combined with min-plus
products. These are evaluated in parallel chunks, as in Maleki et al., "Parallelizing Dynamic
Programming Through Rank Convergence" (2014).

Turns are encoded as two equal-length strings, with one character from `ROLE_CODES` and one from
`FAULT_CODES` per turn. In both strings, `END` follows the last turn of a conversation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkhealth.llm.batches import lengths_to_offsets, binary_to_numpy

END, OTHER_ROLE = "$", "?"
SOUND = "-"
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"
ROLE_CODES = f"sua{OTHER_ROLE}{END}"
FAULT_CODES = SOUND + BLANK + DUPLICATE + TRUNCATED + END

# The state is the last role in the repaired conversation so far.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)

# A move is up to two insertions followed by the turn's own edit (delete, keep or re-role). A turn's
# valid moves are prefix-free, so breaking cost ties by sort order at each turn gives the
# lexicographically smallest audit string.
_MOVES = sorted(
    "I" * n_inserted + edit for n_inserted in range(3) for edit in ("", "D", "K", "R")
)

_MIN_PLUS_IDENTITY = np.where(np.eye(len(STATES)), 0, np.inf)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free, but retaining a `truncated` one adds a penalty."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert <= 0:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )


class RoleViterbi:
    """Vectorized Viterbi decoder that repairs batches of conversation segments.

    In addition to its turns, each segment has two boundary cost vectors. `exits` is the cost of all
    subsequent segments from each state, up to an additive constant. `entries` is 0 for the state
    reached by the preceding segments and infinite for all other states.
    """

    def __init__(self, costs: EditCosts, chunk_rows: int):
        self._chunk_rows = chunk_rows
        cases = product(ROLE_CODES, FAULT_CODES, STATES, _MOVES)
        shape = len(ROLE_CODES) * len(FAULT_CODES), len(STATES), len(_MOVES)
        move_costs, next_states = zip(
            *(_evaluate_transition(costs, *case) for case in cases)
        )
        self._prices = np.reshape(move_costs, shape)
        self._targets = np.reshape(next_states, shape)
        self._matrices = (
            self._prices[..., None] + _MIN_PLUS_IDENTITY[self._targets]
        ).min(axis=2)
        self._edits = pa.array(
            [list(_edits(state, move)) for state, move in product(STATES, _MOVES)],
            pa.list_(pa.struct({"edit": pa.string(), "role": pa.string()})),
        )

    def transfers(self, segments: pa.StructArray) -> pa.Array:
        """Return the matrix that maps each segment's `exits` to those of the previous segment."""
        turn_codes, offsets = _encode_turns(segments)
        return _products(
            self._matrices[turn_codes[start:end]] for start, end in pairwise(offsets)
        )

    def passages(self, segments: pa.StructArray) -> pa.Array:
        """Return the matrix that maps each segment's `entries` to those of the next segment."""
        turn_codes, offsets = _encode_turns(segments)
        transitions = self._steps(
            turn_codes, self._best_moves(turn_codes, offsets, segments)
        )
        return _products(
            transitions[start:end][::-1] for start, end in pairwise(offsets)
        )

    def repairs(self, segments: pa.StructArray) -> pa.Array:
        """Return each segment's `cost`, `audit` and per-turn `edits` with their assigned roles."""
        turn_codes, offsets = _encode_turns(segments)
        best_moves = self._best_moves(turn_codes, offsets, segments)
        transitions = self._steps(turn_codes, best_moves)
        entry_costs = _extract_cost_vectors(segments, "entries")
        states = self._incoming(transitions, offsets[:-1], entry_costs).argmin(axis=1)
        moves = best_moves[np.arange(len(turn_codes)), states]
        columns = {
            "cost": np.diff(
                lengths_to_offsets(self._prices[turn_codes, states, moves].astype(int))[
                    offsets
                ]
            ),
            "audit": pc.binary_join(
                _to_list_array(pa.array(_MOVES).take(moves), offsets), ""
            ),
            "edits": _to_list_array(
                self._edits.take(states * len(_MOVES) + moves), offsets
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _best_moves(
        self, turn_codes: np.ndarray, offsets: np.ndarray, segments: pa.Array
    ) -> np.ndarray:
        """Run the backward pass and return the first minimum-cost move for each turn and state."""
        reversed_inputs = (
            self._matrices[turn_codes[::-1]],
            len(turn_codes) - offsets[:0:-1],
        )
        backward_costs = self._incoming(
            *reversed_inputs, _extract_cost_vectors(segments, "exits")[::-1]
        )[::-1]
        rows = np.arange(len(turn_codes))[:, None, None]
        return (
            self._prices[turn_codes] + backward_costs[rows, self._targets[turn_codes]]
        ).argmin(axis=2)

    def _steps(self, turn_codes: np.ndarray, best_moves: np.ndarray) -> np.ndarray:
        """Return per-turn transition matrices that apply the best move from each state."""
        return _MIN_PLUS_IDENTITY[
            self._targets[turn_codes[:, None], STATES, best_moves]
        ].transpose(0, 2, 1)

    def _incoming(
        self, matrices: np.ndarray, starts: np.ndarray, initial_costs: np.ndarray
    ) -> np.ndarray:
        """Return each matrix's input cost vector, resetting to `initial_costs` at `starts`."""
        # A matrix with identical columns acts as a reset: it yields that column for any input.
        with_resets = np.insert(matrices, starts, initial_costs[:, :, None], axis=0)
        last_indices = np.append(starts[1:], len(matrices)) + np.arange(len(starts))
        return np.delete(
            propagate_cost_vectors(with_resets, self._chunk_rows), last_indices, axis=0
        )


def propagate_cost_vectors(matrices: np.ndarray, chunk_rows: int) -> np.ndarray:
    """Run a min-plus scan from a zero vector, returning each result shifted to a minimum of 0.

    All chunks first run speculatively in parallel, assuming a zero input vector. Each fix-up pass
    recomputes the chunks whose predecessor's output changed. A chunk stops early once it matches
    its previous run up to an additive constant, since its remaining rows would match too.
    """
    padding = np.broadcast_to(
        _MIN_PLUS_IDENTITY, (-len(matrices) % chunk_rows, *_MIN_PLUS_IDENTITY.shape)
    )
    chunks = np.concatenate([matrices, padding]).reshape(
        -1, chunk_rows, *_MIN_PLUS_IDENTITY.shape
    )
    vectors = np.full(chunks.shape[:3], np.nan)
    active = np.arange(len(chunks))
    current = np.zeros((len(chunks), len(STATES)))
    while len(active):
        for row in range(chunk_rows):
            current = (chunks[active, row] + current[:, None, :]).min(axis=2)
            current -= current.min(axis=1, keepdims=True)
            changed = (current != vectors[active, row]).any(axis=1)
            active = active[changed]
            current = current[changed]
            vectors[active, row] = current
        has_next = active + 1 < len(chunks)
        active = active[has_next] + 1
        current = current[has_next]
    return vectors.reshape(-1, len(STATES))[: len(matrices)]


def _evaluate_transition(
    costs: EditCosts, role_code: str, fault_code: str, state: int, move: str
) -> tuple:
    """Return the cost of a move (infinite if invalid) and the resulting state."""
    edit = move.lstrip("I")
    cost = float(costs.insert * move.count("I"))
    for _ in range(move.count("I")):
        state = _next_expected_state(state)
    if (role_code == END) != (edit == ""):
        return np.inf, state
    if edit == "":
        return cost if state in (NOTHING, ASSISTANT) else np.inf, NOTHING
    if edit == "D":
        return cost + costs.delete, state
    cost += {SOUND: 0, TRUNCATED: costs.truncated}.get(fault_code, np.inf)
    if edit == "R":
        return cost + costs.rerole, _next_expected_state(state)
    if role_code == "s" and state == NOTHING:
        return cost, SYSTEM
    return (
        cost if role_code == _role_name(_next_expected_state(state))[0] else np.inf
    ), _next_expected_state(state)


def _edits(state: int, move: str) -> Iterator[tuple[str, str | None]]:
    for edit in move:
        state = _next_expected_state(state)
        yield edit, _role_name(state) if edit in "IR" else None


def _next_expected_state(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _role_name(state: int) -> str:
    return "user" if state == USER else "assistant"


def _encode_turns(segments: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each turn's (role, fault) pair, and the segment offsets."""
    turn_codes = 0
    for name, alphabet in (("initials", ROLE_CODES), ("faults", FAULT_CODES)):
        chars, offsets = binary_to_numpy(segments.field(name))
        lookup = np.zeros(256, np.int64)
        lookup[list(alphabet.encode())] = range(len(alphabet))
        turn_codes = turn_codes * len(alphabet) + lookup[chars]
    return turn_codes, offsets


def _extract_cost_vectors(segments: pa.StructArray, name: str) -> np.ndarray:
    return segments.field(name).flatten().to_numpy().reshape(-1, len(STATES))


def _to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets, values)


def _products(sequences: Iterator[np.ndarray]) -> pa.Array:
    """Compute the min-plus product of each sequence of matrices by pairwise reduction."""
    products = []
    for matrices in sequences:
        while len(matrices) > 1:
            pair_products = (matrices[0:-1:2, :, :, None] + matrices[1::2, None]).min(
                axis=2
            )
            matrices = np.concatenate(
                [pair_products, matrices[2 * len(pair_products) :]]
            )
        products.append(matrices[0].tolist())
    return pa.array(products)
