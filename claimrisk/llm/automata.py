"""Compile regular expressions into a single minimal deterministic finite automaton (DFA) over bytes.

The ``patterns`` are compiled to an NFA, determinized by subset construction and minimized by partition refinement.

Long inputs are split into fixed-size lanes that are processed in lockstep. Each lane maps an entry state to an exit
state, and composing these maps gives every lane's actual state (Mytkowicz, Musuvathi and Schulte, 2014). Maps are
evaluated only for the states encountered, and two runs over a lane are merged as soon as they converge, usually
within a few bytes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate

import numpy as np

from claimrisk.llm.patterns import (
    Alternation,
    Pattern,
    Repeat,
    parse,
    strip_optional_suffix,
)
from claimrisk.llm.words import SEPARATOR

_LANE_BYTES = 256
# For matches up to this length, a byte-by-byte scan is faster than a vectorized scan over lanes.
_SHORT_MATCH_BYTES = 1 << 14


@dataclass(frozen=True)
class DFA:
    """``transitions[state, classes[byte]]`` is the next state; bit ``i`` of ``accepts[state]`` flags pattern ``i``."""

    classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray
    start: int

    @classmethod
    def matching(cls, pattern: str) -> DFA:
        """Build a DFA that accepts exactly the strings matching ``pattern``."""
        return (
            _NFA([parse(pattern)], backwards=False)
            .determinized(restarting=False)
            .minimized()
        )

    @classmethod
    def finding_starts(cls, patterns: Sequence[str]) -> DFA:
        """Build a reverse DFA that scans text backwards and accepts at each position where a pattern match starts."""
        prefixes = [strip_optional_suffix(parse(pattern)) for pattern in patterns]
        return _NFA(prefixes, backwards=True).determinized(restarting=True).minimized()

    def minimized(self) -> DFA:
        """Return the equivalent minimal DFA, using Moore's partition refinement algorithm."""
        blocks = np.unique(self.accepts, return_inverse=True)[1]
        num_blocks = 0
        while num_blocks <= blocks.max():
            num_blocks = blocks.max() + 1
            signatures = np.column_stack([blocks, blocks[self.transitions]])
            signature_bytes = signatures.view(f"V{signatures[0].nbytes}").ravel()
            _, representatives, blocks = np.unique(
                signature_bytes, return_index=True, return_inverse=True
            )
        transitions = blocks[self.transitions[representatives]].astype(np.int32)
        return DFA(
            self.classes,
            transitions,
            self.accepts[representatives],
            int(blocks[self.start]),
        )

    def states_after(self, data: bytes, start: int | None = None) -> np.ndarray:
        """Return the state after each byte, beginning in state ``start`` (by default, the DFA's start state)."""
        start = self.start if start is None else start
        padding = bytes([SEPARATOR]) * (_LANE_BYTES - len(data) % _LANE_BYTES)
        symbols = (
            np.frombuffer((data + padding).translate(self.classes), np.uint8)
            .reshape(-1, _LANE_BYTES)
            .T.copy()
        )
        states = np.empty(symbols.shape, np.int32)
        current = np.full(symbols.shape[1], start, np.int32)
        for step, step_symbols in enumerate(symbols):
            current = states[step] = self._advanced(current, step_symbols)
        entry_states = self._true_entries(symbols, states, start)
        for step, lanes, actual_states in self._departures(
            symbols, states, np.arange(len(entry_states)), entry_states
        ):
            states[step, lanes] = actual_states
        return states.T.ravel()[: len(data)]

    def match_ends(self, data: bytes, start: int) -> list[int]:
        """Return the end offsets of all matches that begin at ``start``, in ascending order."""
        transitions, is_accepting, is_live = self._as_lists
        state = self.start
        pos = start
        ends = [start] * is_accepting[self.start]
        for pos in range(start + 1, min(start + _SHORT_MATCH_BYTES, len(data)) + 1):
            state = transitions[state][self.classes[data[pos - 1]]]
            if is_accepting[state]:
                ends.append(pos)
            elif not is_live[state]:
                break
        while is_live[state] and pos < len(data):
            states = self.states_after(data[pos : pos + 8 * (pos - start)], state)
            ends += (pos + 1 + np.flatnonzero(self.accepts[states])).tolist()
            state, pos = int(states[-1]), pos + len(states)
        return ends

    def _advanced(self, states: np.ndarray, classes: np.ndarray) -> np.ndarray:
        return self.transitions.take(states * self.transitions.shape[1] + classes)

    def _departures(
        self,
        symbols: np.ndarray,
        speculative_states: np.ndarray,
        lanes: np.ndarray,
        states: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Rescan ``lanes`` from ``states``, yielding ``(step, run_ids, states)`` for runs that have not converged."""
        run_ids = np.arange(len(lanes))
        for step in range(_LANE_BYTES):
            states = self._advanced(states, symbols[step].take(lanes))
            differs = states != speculative_states[step].take(lanes)
            if not differs.all():
                run_ids = run_ids[differs]
                lanes = lanes[differs]
                states = states[differs]
            if not len(run_ids):
                return
            yield step, run_ids, states

    def _true_entries(
        self, symbols: np.ndarray, speculative_states: np.ndarray, start: int
    ) -> np.ndarray:
        """Resolve each lane's entry state, given the ``speculative_states`` from scanning every lane from ``start``."""
        # A node encodes a (lane, entry state) pair as ``lane * num_states + state``. Its successor is in the next lane.
        num_states = len(self.accepts)
        num_lanes = symbols.shape[1]
        nodes = np.arange(num_lanes) * num_states + start
        successors = nodes - start + num_states + speculative_states[-1]
        while len(
            frontier := np.setdiff1d(
                successors[successors < num_lanes * num_states], nodes
            )
        ):
            if len(nodes) > num_lanes:
                # A state that persists across one lane may persist across many, so scan all later lanes from it at once.
                frontier = np.setdiff1d(
                    np.append(
                        frontier,
                        np.arange(frontier[0], num_lanes * num_states, num_states),
                    ),
                    nodes,
                )
            lanes, states = np.divmod(frontier, num_states)
            exit_states = speculative_states[-1, lanes]
            for step, run_ids, run_states in self._departures(
                symbols, speculative_states, lanes, states
            ):
                if step == _LANE_BYTES - 1:
                    exit_states[run_ids] = run_states
            nodes = np.append(nodes, frontier)
            successors = np.append(successors, (lanes + 1) * num_states + exit_states)
        next_node = dict(zip(nodes.tolist(), successors.tolist()))
        return (
            np.fromiter(
                accumulate(
                    range(num_lanes - 1), lambda node, _: next_node[node], initial=start
                ),
                int,
            )
            % num_states
        )

    @cached_property
    def _as_lists(self) -> tuple[list[list[int]], list[bool], list[bool]]:
        has_exit = (self.transitions != np.arange(len(self.accepts))[:, None]).any(
            axis=1
        )
        return (
            self.transitions.tolist(),
            (self.accepts != 0).tolist(),
            (has_exit | (self.accepts != 0)).tolist(),
        )


class _NFA:
    """A nondeterministic finite automaton whose start state is 0."""

    def __init__(self, patterns: Sequence[Pattern], backwards: bool) -> None:
        self._backwards = backwards
        self._free_moves: list[list[int]] = [[]]
        self._byte_moves: dict[int, list[tuple[frozenset[int], int]]] = defaultdict(
            list
        )
        self._accepts = {}
        for pattern_id, pattern in enumerate(patterns):
            self._accepts[self._state(self._read(self._state(0), pattern))] = (
                1 << pattern_id
            )

    def determinized(self, restarting: bool) -> DFA:
        """Convert to a DFA by subset construction. With ``restarting``, matches are unanchored and may start anywhere."""
        byte_sets = list(
            {byte_set for moves in self._byte_moves.values() for byte_set, _ in moves}
        )
        membership = np.array(
            [
                [True, *(byte in byte_set for byte_set in byte_sets)]
                for byte in range(256)
            ]
        )
        _, representatives, classes = np.unique(
            membership, axis=0, return_index=True, return_inverse=True
        )
        subsets = [self._closure([0])]
        restart_states = [0] * restarting
        # Key each subset by the target states of the last byte, so each epsilon closure is computed only once.
        subset_ids, transitions = {frozenset([0]): 0}, []
        for subset in subsets:
            moves = [
                move for state in subset for move in self._byte_moves.get(state, ())
            ]
            for byte in representatives.tolist():
                targets = frozenset(
                    [target for byte_set, target in moves if byte in byte_set]
                    + restart_states
                )
                if targets not in subset_ids:
                    subset_ids[targets] = len(subsets)
                    subsets.append(self._closure(targets))
                transitions.append(subset_ids[targets])
        accepts = np.array(
            [
                sum(self._accepts.get(state, 0) for state in subset)
                for subset in subsets
            ],
            np.int64,
        )
        return DFA(
            bytes(classes.tolist()),
            np.reshape(transitions, (len(subsets), -1)),
            accepts,
            0,
        )

    def _closure(self, states: Iterable[int]) -> frozenset[int]:
        visited = set(states)
        stack = list(visited)
        while stack:
            new_states = set(self._free_moves[stack.pop()]) - visited
            visited |= new_states
            stack += new_states
        return frozenset(visited)

    def _state(self, *sources: int) -> int:
        """Add and return a state with an epsilon transition from each of ``sources``."""
        self._free_moves.append([])
        for source in sources:
            self._free_moves[source].append(len(self._free_moves) - 1)
        return len(self._free_moves) - 1

    def _read(self, state: int, pattern: Pattern) -> int:
        """Add the NFA fragment that matches ``pattern`` starting at ``state``, and return its end state."""
        match pattern:
            case Alternation(options):
                branches = (
                    reversed(option) if self._backwards else option
                    for option in options
                )
                return self._state(
                    *[
                        reduce(self._read, branch, self._state(state))
                        for branch in branches
                    ]
                )
            case Repeat(inner, min_count, None):
                loop = self._state(reduce(self._read, [inner] * min_count, state))
                self._free_moves[self._read(loop, inner)].append(loop)
                return self._state(loop)
            case Repeat(inner, min_count, max_count):
                return self._state(
                    *list(accumulate([inner] * max_count, self._read, initial=state))[
                        min_count:
                    ]
                )
        self._byte_moves[state].append(
            (pattern - {SEPARATOR}, next_state := self._state())
        )
        return next_state
