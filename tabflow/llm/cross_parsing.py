"""Ziv-Merhav cross parsing: greedily split a text into the longest phrases that occur in a language sample.

The sample's suffix automaton accepts exactly its substrings, so following transitions until one fails finds each
longest match. The automaton is stored as a dense transition table in which a failed transition starts the next
phrase. Many text segments (lanes) are then processed in lockstep, one byte at a time.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabflow import segments
from tabflow.llm import arrays

# Texts are split into lanes of this many bytes. Each lane starts a new phrase, regardless of language.
LANE_BYTES = 512

_SPACE = ord(" ")
# Pads the last lane of a text. This byte never occurs in the output of ``normalize_letters``.
_PADDING = 0


def normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize the texts and return their bytes and offsets.

    Each text is lowercased and padded with a space at both ends, then each run of ASCII non-letters becomes one space.
    """
    data, bounds = arrays.flatten_bytes(pc.utf8_lower(texts))
    data = np.insert(data, np.repeat(bounds, 2)[1:-1], _SPACE)
    bounds = bounds + 2 * np.arange(len(bounds))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[bounds[:-1]] = True
    num_dropped = np.searchsorted(np.flatnonzero(~keep_mask), bounds)
    return np.where(is_letter, data, _SPACE)[keep_mask], bounds - num_dropped


def build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Build the suffix automaton of ``sample`` and return each state's transitions. State 0 is the initial state."""
    transitions, links, lengths = [{}], [-1], [0]

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        transitions.append(state_transitions)
        links.append(suffix_link)
        lengths.append(max_length)
        return len(transitions) - 1

    last = 0
    for byte in sample:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = links[state]
        if state < 0:
            continue
        target = links[last] = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            links[last] = links[target] = add_state(
                dict(transitions[target]), links[target], lengths[state] + 1
            )
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = links[last]
                state = links[state]
    return transitions


def phrase_table(sample: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte-to-column mapping and the dense transition table for the sample's automaton.

    Column 0 is for padding and column 1 for bytes not in the sample. Row 0 is the state between phrases. Rows in
    ``[1, number of columns)`` are the states after a phrase's first byte, so entering one counts as a new phrase.
    """
    alphabet = sorted(set(sample))
    width = len(alphabet) + 2
    byte_to_column = np.ones(256, np.int32)
    byte_to_column[_PADDING], byte_to_column[alphabet] = 0, np.arange(2, width)

    transitions = build_suffix_automaton(sample)
    table = np.tile(np.arange(width, dtype=np.int32), (width + len(transitions), 1))
    edges = [
        (state, byte, target)
        for state, outgoing in enumerate(transitions)
        for byte, target in outgoing.items()
    ]
    states, input_bytes, targets = np.array(edges).T
    table[width + states, byte_to_column[input_bytes]] = width + targets
    table[2:width] = table[table[width, 2:]]
    return byte_to_column, table.astype(np.min_scalar_type(len(table)))


def count_phrases(
    data: np.ndarray, bounds: np.ndarray, tables: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Count phrases in ``normalize_letters`` output, returning one row per text and one column per ``phrase_table``."""
    lengths = np.diff(bounds)
    lane_counts = -(-lengths // LANE_BYTES)
    remaining_bytes = np.repeat(
        lengths, lane_counts
    ) - LANE_BYTES * segments.concat_ranges(0, lane_counts)
    lanes = np.full((len(remaining_bytes), LANE_BYTES), _PADDING, np.uint8)
    lanes[np.arange(LANE_BYTES) < remaining_bytes[:, None]] = data
    bytes_by_step = np.ascontiguousarray(lanes.T[: remaining_bytes.max()])

    phrase_counts = np.empty((len(lanes), len(tables)), np.int64)
    for table_index, (byte_to_column, table) in enumerate(tables):
        width = np.int64(table.shape[1])
        states = np.zeros((len(bytes_by_step) + 1, len(lanes)), table.dtype)
        for step, column in enumerate(byte_to_column[bytes_by_step]):
            states[step + 1] = table.take(states[step] * width + column)
        phrase_counts[:, table_index] = np.count_nonzero(
            (states > 0) & (states < width), axis=0
        )
    return np.add.reduceat(phrase_counts, segments.bounds_from_counts(lane_counts)[:-1])
