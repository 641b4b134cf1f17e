"""Suffix automaton construction and vectorized Ziv-Merhav cross-parsing.

An automaton is a pair of arrays: ``columns`` maps a byte to a column of ``transitions``, which has
one row per state. Column 0 is reserved for bytes that don't occur in the reference text.
"""

import numpy as np

from hashpulse.llm.texts import Lists, concat_ranges

Automaton = tuple[np.ndarray, np.ndarray]

# The dead state (no outgoing transitions) and the initial state (the empty string).
DEAD, ROOT = 0, 1
# Chunk size in bytes. Each chunk starts a new phrase, so a text's chunks can be parsed in parallel.
LANE_BYTES = 512


def build_suffix_automaton(reference: bytes) -> Automaton:
    """Build an automaton that accepts exactly the substrings of ``reference``.

    Uses the online construction of Blumer et al. (1985), which adds at most two states per byte.
    """
    edges = [{}, {}]
    suffix_link = [DEAD, DEAD]
    max_len = [0, 0]
    last = ROOT

    def add_state(out_edges: dict[int, int], link: int, length: int) -> int:
        edges.append(out_edges)
        suffix_link.append(link)
        max_len.append(length)
        return len(edges) - 1

    for byte in reference:
        state = last
        last = add_state({}, ROOT, max_len[last] + 1)
        while state != DEAD and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_link[state]
        if state == DEAD:
            continue
        next_state = suffix_link[last] = edges[state][byte]
        if max_len[next_state] > max_len[state] + 1:
            clone = add_state(
                dict(edges[next_state]), suffix_link[next_state], max_len[state] + 1
            )
            suffix_link[next_state] = suffix_link[last] = clone
            while edges[state].get(byte) == next_state:
                edges[state][byte] = clone
                state = suffix_link[state]

    alphabet = sorted(set(reference))
    columns = np.zeros(256, np.intp)
    columns[alphabet] = np.arange(1, len(alphabet) + 1)
    transitions = np.zeros(
        (len(edges), len(alphabet) + 1), np.min_scalar_type(len(edges))
    )
    for state, state_edges in enumerate(edges):
        for byte, target in state_edges.items():
            transitions[state, columns[byte]] = target
    return columns, transitions


def count_phrases(texts: Lists, automata: list[Automaton]) -> np.ndarray:
    """Return cross-parse phrase counts, with one row per automaton and one column per text.

    A phrase is the longest prefix of the remaining bytes that occurs in the reference text, or a
    single byte if there is no match.
    """
    chunk_counts = -(-texts.sizes() // LANE_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), chunk_counts)
    starts = texts.offsets[text_indices] + LANE_BYTES * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    lengths = np.minimum(texts.offsets[text_indices + 1] - starts, LANE_BYTES)
    # Sort chunks by descending length so the active chunks at each step form a prefix.
    order = np.argsort(-lengths, kind="stable")
    text_indices, starts = text_indices[order], starts[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    bytes_by_step = [
        texts.values[starts[:count] + step] for step, count in enumerate(active_counts)
    ]

    counts = np.zeros((len(automata), len(texts)))
    for row, (columns, transitions) in enumerate(automata):
        states = np.full(len(starts), DEAD)
        phrase_counts = np.zeros(len(starts), np.int32)
        for step_bytes in bytes_by_step:
            column = columns.take(step_bytes)
            next_states = transitions.take(
                states[: len(step_bytes)] * transitions.shape[1] + column
            )
            is_new_phrase = next_states == DEAD
            phrase_counts[: len(step_bytes)] += is_new_phrase
            states[: len(step_bytes)] = next_states + is_new_phrase * transitions[
                ROOT
            ].take(column)
        counts[row] = np.bincount(text_indices, phrase_counts, len(texts))
    return counts
