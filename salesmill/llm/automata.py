"""Build a sample's suffix automaton (Blumer et al., 1985) and count greedy longest-match phrases in other texts."""

from collections.abc import Sequence

import numpy as np

_LANE_BYTES = 512
_WARM_UP_BYTES = 64
_LABEL_BITS = 9
_NO_LABEL = 256


class SuffixAutomaton:
    """Substring index of a ``sample`` without null bytes. Uses about 25 bytes per input byte, for any alphabet.

    Transitions are packed into one table by row displacement (Tarjan and Yao, 1979). A state is identified by its row
    offset, and each entry holds a target state and its byte label. State 0 means no active match and has no transitions.
    """

    def __init__(self, sample: bytes):
        transitions = _build_transitions(sample)
        offsets = [0]
        occupied_slots = set()
        for edges in transitions:
            offset = offsets[-1] + 1
            while not occupied_slots.isdisjoint(
                slots := [offset + byte for byte in edges]
            ):
                offset += 1
            occupied_slots.update(slots)
            offsets.append(offset)
        row_offsets = np.array(offsets[1:])
        labels = np.array([byte for edges in transitions for byte in edges], int)
        targets = row_offsets[
            [state for edges in transitions for state in edges.values()]
        ]

        dtype = np.int32 if row_offsets[-1] < 1 << 31 - _LABEL_BITS else np.int64
        self._table = np.full(row_offsets[-1] + 256, _NO_LABEL, dtype)
        self._table[np.repeat(row_offsets, list(map(len, transitions))) + labels] = (
            targets << _LABEL_BITS | labels
        )
        self._restart = np.zeros(256, dtype)
        self._restart[list(transitions[0])] = row_offsets[list(transitions[0].values())]

    def count_phrases(self, texts: Sequence[bytes]) -> np.ndarray:
        """Count the phrases in each text, where a phrase is the longest match in the sample or a single unseen byte.

        The texts are concatenated and split into lanes that run in lockstep. Each lane's start state is predicted from
        the preceding bytes, and the lane is rerun until its start state matches the previous lane's end state.
        """
        joined = b"\0".join([*texts, b""])
        steps = (
            np.frombuffer(joined + bytes(-len(joined) % _LANE_BYTES), np.uint8)
            .reshape(-1, _LANE_BYTES)
            .T.copy()
        )
        start_states = np.zeros(steps.shape[1], self._table.dtype)
        start_states[1:], _ = self._run(steps[-_WARM_UP_BYTES:, :-1], start_states[1:])
        end_states, phrase_starts = self._run(steps, start_states)
        while len(
            mispredicted := np.flatnonzero(start_states[1:] != end_states[:-1]) + 1
        ):
            start_states[mispredicted] = end_states[mispredicted - 1]
            end_states[mispredicted], phrase_starts[:, mispredicted] = self._run(
                steps[:, mispredicted], start_states[mispredicted]
            )
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])[:-1]
        # Subtract 1 because each text's null terminator counts as a phrase.
        return (
            np.add.reduceat(
                phrase_starts.T.ravel()[: len(joined)], text_offsets, dtype=np.int64
            )
            - 1
        )

    def _run(
        self, steps: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the automaton on all lanes, and return their end states and a boolean mask of phrase starts."""
        phrase_starts = np.empty(steps.shape, bool)
        for step, is_phrase_start in zip(steps, phrase_starts):
            entries = self._table.take(states + step)
            np.not_equal(entries & (1 << _LABEL_BITS) - 1, step, out=is_phrase_start)
            states = entries >> _LABEL_BITS
            states += is_phrase_start * (self._restart.take(step) - states)
        return states, phrase_starts


def _build_transitions(sample: bytes) -> list[dict[int, int]]:
    """Build each state's mapping from input byte to next state. State 0 represents the empty string."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions
